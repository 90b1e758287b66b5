"""Deterministic database snapshots and drift detection on Spark.

The package turns catalog dumps, table contents and agent-job metadata of
many databases into reproducible DDL scripts, ordered and masked data
scripts and a JSON Lines catalog; keeps them as a hashed snapshot table;
and compares that snapshot with a published file tree or with another
environment.

Layout:

* ``functions`` - column expressions (quoting, literals, type text).
* ``sources`` - readers for the input tables and the published tree.
* ``operators`` - DataFrame-to-DataFrame steps, one per job stage.
* ``plans`` - whole jobs of ``(spark, root)`` over a folder of tables.
* ``streaming`` - Structured Streaming versions of the log and drift jobs.
"""

__version__ = "0.1.0"
