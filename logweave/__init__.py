"""logweave: service-log analytics on Spark, in batch and with Structured Streaming.

Collector and shipper steps turn log lines and HTTP batches into keyed
protobuf records on a topic; the stream job decodes, validates, enriches and
samples them, sets aside malformed and late records, and maintains a log
store, an hourly archive and per-service window metrics; the query functions
answer what happened to a request, which service is failing, whether an
alert fires and whether the pipeline keeps up.

Start with ``logweave.catalog`` (every job over a folder of tables) or
``python -m logweave list``.
"""
