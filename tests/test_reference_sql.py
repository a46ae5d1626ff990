"""Every job with a reference SQL file returns the same rows as that SQL.

The SQL runs in DuckDB over the same parquet tables; rankings there are
recursive queries that send one contribution per edge.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_rows
from eventrank.plans import edge_jobs, event_jobs, export_jobs, sql

MODULES = (event_jobs, export_jobs, edge_jobs)


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, name, folder):
    df = job(name)(spark, folder)
    cols, expected = duck_rows(folder, sql.load(name))
    assert set(cols) <= set(df.columns), (cols, df.columns)
    problem = diff(df.select(*cols).collect(), expected)
    assert not problem, problem
