"""Resample a corpus so that each source contributes its target share of the words.

Uses systematic sampling, stratified by source. Documents get consecutive intervals whose lengths
are their expected numbers of copies, shifted by one random offset per source. A document is emitted
once for every integer in its interval, so its copy count is the expected value rounded up or down.
Ordering documents by size keeps each source's word count within about one document of its target.

Planning shuffles only ids and sizes, and runs entirely in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.llm.columns import count_words
from masthead.llm.tables import read_table, repartition_if_small, workspace
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

# Takes one row per ``source`` and adds its ``weight``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

# Partition each source by size band, then by hash, so no task gets a large part of one source.
BANDS_PER_DOUBLING = 16
SHARDS_PER_BAND = 256

# Decimal sums are exact, so the result does not depend on summation order.
_DECIMAL_TYPE = "decimal(26, 12)"


def weight_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeightFn:
    """Return a function that weights sources by name. Unlisted and null sources get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        by_name = F.create_map(*map(F.lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        return sources.withColumn(
            "weight", F.coalesce(by_name[F.col("source")], F.lit(default))
        )

    return add_weights


def weight_round_robin(weights: Sequence[float] = (5, 2, 1)) -> SourceWeightFn:
    """Return a function that weights sources round-robin in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        rank_columns = {"range": F.spark_partition_id(), "step": F.lit(1)}
        partitioned = materialize(
            sources.repartitionByRange(order).withColumns(rank_columns)
        )
        ranked = _with_exclusive_cumsum(partitioned, [], ["range"], [order])
        index = (F.col("before") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(map(float, weights)))[index].alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The plan is deterministic for the same documents and seed, regardless of partitioning.

    Args:
        docs: ``doc_id``, ``text`` and ``source``. A null text has size 0, and null is a valid
            source or id. Rows with the same id and source count as one document, and their sizes
            are summed.
        weight_fn: Assigns a weight to each source; see ``weight_by_name`` for an example.
        share: The size of the mix, as a multiple of the corpus's word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight; if no source has capacity, the mix is smaller than requested.
        seed: Random seed for the per-source offsets.

    Returns:
        One row per document: ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, ``taken`` (words sampled from the document), ``source`` and ``copies``.
    """
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    with workspace(docs.sparkSession) as persist_result:
        sizes = materialize(
            texts.groupBy("doc_id", stratum).agg(
                F.sum(count_words("text")).alias("size")
            )
        )
        sources = sizes.groupBy("stratum.source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _with_targets(
            materialize(weight_fn(materialize(sources))), share, max_epochs
        )
        targets = materialize(targets.select(stratum, "source_size", "target"))

        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
        sharded = join_lookup(sizes, targets, ["stratum"]).withColumns(
            {
                "step": sampling_rate.cast(_DECIMAL_TYPE),
                "band": F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING),
                "shard": F.pmod(
                    F.xxhash64("doc_id", F.lit(seed)), F.lit(SHARDS_PER_BAND)
                ),
            }
        )
        intervals = _with_exclusive_cumsum(
            sharded, ["stratum"], ["band", "shard"], [F.col("doc_id")]
        )

        offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(10**9)) / 10**9
        start = F.col("before") + offset.cast(_DECIMAL_TYPE)
        copies = (F.floor(start + F.col("step")) - F.floor(start)).cast("int")
        return persist_result(
            intervals.select(
                *("doc_id", "size", "source_size", "target"),
                (copies * F.col("size")).alias("taken"),
                "stratum.source",
                copies.alias("copies"),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its ``copies`` in a plan from ``plan_mix``."""
    sampled = plan.filter(F.col("copies") > 0)
    sampled = sampled.select(F.struct("doc_id", "source").alias("document"), "copies")
    joined = docs.join(
        sampled, F.struct(docs["doc_id"], docs["source"]) == sampled["document"]
    )
    return joined.select(
        F.inline(F.array_repeat(F.struct(docs["*"]), sampled["copies"]))
    )


def plan_corpus_mix(spark: SparkSession, location: str) -> DataFrame:
    """Plan a mix the size of the corpus at ``location``, with round-robin weights 5, 2 and 1."""
    return plan_mix(read_table(spark, location, "documents"), weight_round_robin())


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, allocated by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * max_epochs, 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = share * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0))
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = next_level


def _with_exclusive_cumsum(
    df: DataFrame, group_cols: list[str], block_cols: list[str], order_by: list[Column]
) -> DataFrame:
    """Add ``before``, the exclusive cumulative sum of ``step`` within each ``group_cols`` group.

    Rows are ordered by ``block_cols``, then by ``order_by``. Each window covers only one block's
    rows or its sub-block totals, so a large group is never processed by a single task.
    """
    keys = [*group_cols, *block_cols]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_cumsum = F.coalesce(F.sum("step").over(window), F.lit(0)).cast(_DECIMAL_TYPE)
    if not block_cols:
        return df.withColumn("before", local_cumsum)
    totals = materialize(
        df.groupBy(*keys).agg(F.sum("step").cast(_DECIMAL_TYPE).alias("step"))
    )
    offsets = _with_exclusive_cumsum(
        totals, group_cols, block_cols[:-1], [F.col(block_cols[-1])]
    )
    joined = df.join(offsets.drop("step"), keys)
    return joined.withColumn(
        "before", (F.col("before") + local_cumsum).cast(_DECIMAL_TYPE)
    )
