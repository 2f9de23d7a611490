"""Composite jobs and their ``(spark, tables_dir)`` entry points, grouped by area: ``catalog``,
``fetch``, ``ingest``, ``lake``, ``warehouse``, ``report``, ``backfill``, ``streams`` and
``trends``. Each module also states the results of its read-only jobs as SQL constants."""
