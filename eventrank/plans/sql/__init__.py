"""Reference SQL for the jobs, one ``<job>.sql`` file per job.

Each file states in plain SQL (DuckDB dialect, over the input tables as
views of the same names) what the job of the same name returns. The tests
run both and compare the rows. Iterative rankings are written as recursive
common table expressions that send one contribution per edge, so they check
the Spark jobs' collapsing of parallel edges independently.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return (FOLDER / f"{name}.sql").read_text()
