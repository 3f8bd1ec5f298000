"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive days late and must still be processed, so no job uses a watermark to drop late data.
State that would grow unbounded is kept in the date-partitioned tables themselves. Each micro-batch
reads only the affected partitions and, for updated rows, writes only the new versions.

Every job produces the same table regardless of input order and batching, and replaying a batch
after a restart is idempotent.

``stream_<name>`` starts a job on any streaming DataFrame. A table must stay paired with its
checkpoint, because rows are stored by batch ID. ``run_stream_<name>`` replays a stored input
table through the job and returns the final table.
"""
