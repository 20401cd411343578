"""Batch jobs that write to the store.

A job takes a ``TableStore``, validates its feed, publishes its tables in one transaction and
returns what it wrote. If validation fails, it raises ``LoadRefused`` without changing anything.

Each job has a dry-run function that takes ``(spark, location)``. It runs the job on a temporary
branch of the tables at ``location`` and returns the result, so changes can be previewed. Dry runs
use half the stored table's row count as the feed's minimum row count, so they work on extracts
as well as on the full tables.
"""
