"""Structured Streaming jobs: stream scoring, topic consumption, relaying,
per-location state and the event log.

Every job checkpoints its progress; sinks are either Spark's exactly-once
file sink or ``foreachBatch`` writers that overwrite one folder per batch id,
so replaying a batch after a restart rewrites the same output instead of
adding to it.  The ``(spark, data_dir)`` entry points run a stream over the
tables with ``availableNow`` - process everything present, then stop - and
return the sink's final content.
"""
