"""Streaming jobs that update the store as Parquet files arrive in an inbox folder.

Each module's ``stream`` returns a ``DataStreamWriter``, so the caller chooses the trigger. State
is kept in the store's tables, where it is also visible to batch jobs and readers. A stream first
partitions its target tables. Each micro-batch then reads and replaces only the affected
partitions and commits them atomically with its batch ID, giving exactly-once semantics.

Each stream has a dry-run function that takes ``(spark, location)`` and replays a stored table
through the stream on a scratch branch, with a restart midway.
"""
