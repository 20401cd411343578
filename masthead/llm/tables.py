"""Helpers for reading corpus tables and managing scratch space for multi-pass operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from masthead import scratch

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark gives a scan task at least 4 MB, but text processing is costly enough to justify less.
MIN_SCAN_BYTES = 4 << 20
MIN_TASK_BYTES = 512 << 10

BUCKET_TASKS_PER_PARTITION = 8


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table at ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table whose scan would leave cores idle. Return larger tables unchanged."""
    n_bytes = int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if MIN_TASK_BYTES < n_bytes < n_cores * MIN_SCAN_BYTES:
        return df.repartition(min(n_cores, math.ceil(n_bytes / MIN_TASK_BYTES)))
    return df


def deduplicate_by_id(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``key_col``, cast to long, and ``value_col``, with one row per non-null key.

    Duplicate keys keep their maximum value. The duplicate check reads only the key column, so a
    table with unique keys avoids shuffling its values by key.
    """
    df = df.select(F.col(key_col).cast("long"), value_col).filter(F.isnotnull(key_col))
    if has_duplicate_keys(df, key_col):
        return df.groupBy(key_col).agg(F.max(value_col).alias(value_col))
    return repartition_if_small(df)


def has_duplicate_keys(df: DataFrame, key_col: str) -> bool:
    """Return whether ``key_col`` contains duplicates. No other column is read."""
    return (
        not df.select(key_col)
        .groupBy(key_col)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )


def sample_rows(
    df: DataFrame, key_col: str, max_rows: int, seed: int | str
) -> DataFrame:
    """Return a deterministic pseudo-random sample of ``max_rows`` rows, or all if there are fewer.

    Rows are prefiltered by hash during the scan, so few reach the final sort and limit.
    """
    sample_hash = F.xxhash64(F.lit(seed), key_col)
    fraction = 2 * (max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, key_col)
        .limit(max_rows)
    )


def by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, assigning buckets to partitions round-robin instead of by hash."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_buckets, shuffle_partitions * BUCKET_TASKS_PER_PARTITION)
    return df.repartitionById(n_tasks, "bucket").groupBy("bucket")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch.scope`` that deletes each pass's shuffle files once it is materialized.

    Later passes read the materialized table and never need those files, so an operator's peak
    disk usage is that of its largest pass rather than the sum of all passes.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch.scope(spark) as persist:
            yield persist
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
