"""eventrank: find the influential actors of large event logs with Spark.

The package turns "who acted on whom" records into a weighted directed graph,
ranks the actors with an iterative PageRank, computes each actor's event and
mention statistics, and writes joined, ordered reports. Every step is a plain
function from DataFrame to DataFrame built on Spark's own expressions, so
Catalyst prunes columns, pushes filters into the scan and plans the shuffles.

Subpackages:

* ``functions``  column expressions (missing values, field splitting, number
  parsing and Python-style number text).
* ``sources``    readers for event tables, raw export lines and edge lists.
* ``operators``  graph building, ranking, statistics, data-quality checks,
  approximate summaries and learned models.
* ``plans``      the end-to-end jobs and their sinks.
* ``streaming``  Structured Streaming versions of the ingest and statistics jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
