"""Structured Streaming jobs.

Results are independent of arrival order, batch sizes and restarts. Late data is always accepted, so
no job sets a watermark. Small state, such as monthly counts, is kept in Spark's state store.
Unbounded state, such as the ids seen so far, is kept in Parquet tables, which use no executor
memory and allow messages to be deduplicated before the shuffle.

Every job has a ``start_*`` function that returns the running query and a ``read_*`` function that
reads its output. All job data, including the checkpoint, is stored under its ``destination``.
"""
