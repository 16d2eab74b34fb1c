"""Structured Streaming jobs that incrementally maintain tables.

Records can arrive weeks late and must still be counted, so no job sets a watermark, and Spark's state store could
never evict a key. State is kept in tables instead, and each micro-batch rewrites only the affected partitions. Every
update is either idempotent or committed atomically with its batch ID, so a batch replayed after a restart is never
double-counted.

Each job processes all available files and returns its output table. Rerun it with the same `work_dir` to
ingest new files, or set `poll_seconds` to keep it running.
"""
