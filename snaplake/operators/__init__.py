"""DataFrame -> DataFrame steps, free of I/O: catalogue snapshot and analyses (``catalog``),
response triage and consolidation (``responses``), sketches (``sketches``), unnesting
(``nested``), first-seen and latest-wins rules (``history``), staging parsing and promotion
(``warehouse``), the report (``report``), backfills (``backfill``), lake tables (``lake``),
trends (``trends``) and skew-safe ranking (``ranking``)."""
