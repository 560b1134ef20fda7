"""Structured Streaming versions of the loads and reports.

Each stream reads new files of a raw extract, and a ``foreachBatch`` sink
applies the same insert-if-absent rule as the batch loads.  Sinks are
idempotent: every micro-batch has its own partition (its number), which is
written once; a micro-batch replayed after a failure finds it and leaves it.
No watermark is used unless asked for: a late row is loaded however late it
arrives.  Running reports are streaming aggregates over the tables that the
ingest streams write.
"""
