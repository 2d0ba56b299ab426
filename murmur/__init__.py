"""murmur: Spark jobs that rank trending topics, select and enrich social-media posts.

The package is organised by role:

* ``functions``  – column expressions (text cleaning steps, time parsing, device class).
* ``operators``  – DataFrame -> DataFrame transformations (trends, tracking, sentiment,
  language identification, enrichment, counts).
* ``sources``    – readers for tables, topic logs, trend files, CSV and JSON-lines files.
* ``sinks``      – index writers (append, bulk export, write counts with retries).
* ``streaming``  – Structured Streaming jobs over a topic log.
* ``plans``      – named jobs ``(spark, tables_dir) -> DataFrame`` that read whole tables and
  compose the operators above; each is one report or pipeline a data team runs.

Everything runs as Spark expressions, joins and aggregations on the executors; nothing
is collected to the driver except size-checked model tables and single parameters.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
