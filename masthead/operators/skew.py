"""Join strategies for skewed keys and for inputs of very different sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.scratch import materialize

# Only the most frequent keys in a sample are salted. Any other key has under 1% of the rows, or
# too few rows to cause skew.
MAX_HOT_KEYS = 100
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 3

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16

# Approximate number of rows per block on each side of a many-to-many join.
BLOCK_ROWS = 128
JOINED_ROWS_PER_TASK = 20_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, parts: int = 1) -> bool:
    """Return whether ``df``, or one of its equal ``parts``, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold * parts


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the keys of ``filter_df`` if they are small enough to broadcast.

    Otherwise return ``df`` unchanged. Use this to reduce the shuffle of a join that would discard
    unmatched rows anyway. ``filter_df`` should be stored or materialized so that its size estimate
    is accurate.
    """
    keys_df = filter_df.select(*key)
    return df.join(keys_df, list(key), "left_semi") if fits_broadcast(keys_df) else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has at most one row per key.

    Spark broadcasts a lookup table that is within the session's threshold, so skew has no effect.
    Above the threshold, each hot key, including null, is salted in proportion to its share of the
    rows, and its lookup row is replicated for each salt. Detecting hot keys scans ``rows`` a second
    time, so pass stored or materialized data rather than an expensive plan.

    Args:
        rows: The large side, which may have duplicate keys.
        lookup: The side that is unique by ``key``.
        key: Join key columns, present on both sides.
        how: Join type: left, inner, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    num_partitions = _shuffle_partitions(rows)
    num_salts = _salts_per_key(rows, key, num_partitions * SALTS_PER_PARTITION)
    # Salts must be deterministic across task retries. Including the partition ID spreads out
    # duplicate rows, which hashing the column values alone would not.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if fits_broadcast(lookup, parts=num_partitions):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def join_in_blocks(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of two stored or materialized DataFrames.

    The output can be far larger than the input. Spark sizes tasks by input, so it would assign a
    high-fanout key to a single task. Instead, each key's rows are hashed into blocks on both sides,
    and the block pairs are repartitioned using a partition count based on the output size.
    """
    keys_df = left.select(*key, F.lit(True).alias("is_left")).union(
        right.select(*key, F.lit(False))
    )
    count_exprs = F.count_if("is_left").alias("_left"), F.count_if(
        ~F.col("is_left")
    ).alias("_right")
    output_rows = F.col("_left").cast("double") * F.col("_right")
    key_counts = materialize(
        keys_df.groupBy(*key).agg(*count_exprs).filter(output_rows > 0)
    )
    num_tasks = math.ceil(
        (key_counts.agg(F.sum(output_rows)).first()[0] or 0) / JOINED_ROWS_PER_TASK
    )
    block_key = [*key, "_left_block", "_right_block"]

    def to_blocks(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.ceil(F.col(side) / BLOCK_ROWS) for side in (this_side, other_side)
        )
        blocks_df = join_lookup(rows, key_counts, key, "inner").select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), num_blocks).alias(f"{this_side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return blocks_df.repartition(
            max(num_tasks, _shuffle_partitions(rows)), *block_key
        )

    joined = to_blocks(left, "_left", "_right").join(
        to_blocks(right, "_right", "_left").hint("merge"), block_key
    )
    return joined.drop("_left_block", "_right_block")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salts_per_key(rows: DataFrame, key: Sequence[str], total_salts: int) -> Column:
    """Allocate ``total_salts`` to hot keys by sampled frequency. Other keys get one salt."""
    sample = rows.select(*key).sample(SAMPLE_FRACTION, seed=0)
    # The rollup's grand total row, which has a null hash, gives the sample size.
    counts = (
        sample.select(F.xxhash64(*key).alias("key_hash")).rollup("key_hash").count()
    )
    frequent_keys = counts.filter(F.col("count") >= MIN_SAMPLED_ROWS).orderBy(
        F.desc("count")
    )
    hot_key_counts = dict(frequent_keys.take(MAX_HOT_KEYS + 1))
    sample_size = hot_key_counts.pop(None, 0)
    if not hot_key_counts:
        return F.lit(1)
    entries = (
        f"{key_hash}L, {math.ceil(total_salts * n / sample_size)}"
        for key_hash, n in hot_key_counts.items()
    )
    return F.coalesce(F.expr(f"map({', '.join(entries)})")[F.xxhash64(*key)], F.lit(1))
