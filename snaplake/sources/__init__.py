"""Readers and writers: input table folders (``tables``), the raw JSON landing zone
(``raw_json``), keyed lake tables (``lake``), the warehouse tables (``warehouse``), and the HTTP
connectors with their transports (``paged``, ``lookup``, ``transports``)."""
