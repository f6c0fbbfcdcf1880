"""logfold: keyed event-log analytics on Spark.

The library turns dumps of keyed logs (binary key and value, topic, partition,
offset, log time) into typed columns and keeps per-key aggregates over them, in
batch and with Structured Streaming:

* ``sources``   - reading and writing log tables, de-duplication, compaction and
  the schema registry table.
* ``functions`` - column-level codecs: UTF-8 text, JSON transactions and totals,
  framed Avro payloads.
* ``operators`` - DataFrame-to-DataFrame building blocks: validity filters,
  re-keying, keyed aggregates, chunked ordered scans, sessions, sketches and
  graph components.
* ``plans``     - the ready-made jobs over the account and ticket logs.
* ``streaming`` - the same jobs as restart-safe streaming queries that publish
  changelogs.
"""

__version__ = "0.1.0"
