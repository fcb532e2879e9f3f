"""shoplens: the shop's batch report and job telemetry as Spark jobs.

Subpackages:

- ``sources``: readers and writers (Parquet feeds, JSON array files, JSON Lines
  logs, stored tables that are merged batch by batch).
- ``functions``: column expressions (JSON truthiness, shipment classes, exact
  decimal rounding, the adaptive sampling interval, run-record text).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named jobs, each taking a SparkSession and a folder of tables.
- ``streaming``: the Structured Streaming forms of the jobs.
"""
