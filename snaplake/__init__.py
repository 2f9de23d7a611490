"""snaplake: Spark jobs that turn periodic catalogue and audience-statistics snapshots
into a raw landing zone, keyed lake tables, first-seen history tables and a wide report.

Layout:

* ``functions``  column-level helpers (JSON value casts, date rules, orderings, URLs)
* ``operators``  DataFrame -> DataFrame building blocks (unnesting, triage, history, report)
* ``sources``    readers and writers (raw JSON snapshots, table folders, paged HTTP source)
* ``plans``      composite jobs and the ``(spark, tables_dir)`` entry points
* ``streaming``  Structured Streaming variants of the promotion and ingest jobs
"""

__version__ = "0.1.0"
