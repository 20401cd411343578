"""Approximate reports that use fixed-size sketches to avoid shuffling the full data."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.operators.frames import union_all
from masthead.store import TableStore

ISSN_SOURCES = (
    "issn_map",
    "db_catalog_map",
    "api_catalog_map",
    "seen_issns",
    "doi_issns",
)

# A theta sketch keeps 2^15 hashes, for a standard error of 0.6%.
THETA_PRECISION = 15

# Pre-aggregate the per-partition sketches into this many groups so no single task merges them all.
MERGE_GROUPS = 256

# Count-min sketch dimensions: the depth, and the counters per row for each possible heavy hitter.
COUNTER_ROWS = 2
COUNTERS_PER_HEAVY_HITTER = 16


def approx_source_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct ISSN counts for each pair of sources, their union and their intersection.

    A sudden drop in a catalog's overlap with the registry is a reason to pause its sync.
    """
    store = TableStore(spark, location)
    issns = union_all(
        store.read(source, "issn").dropna().withColumn("source", F.lit(source))
        for source in ISSN_SOURCES
    )
    partial_sketches = (
        issns.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
            "source", "merge_group"
        )
        # Hash first, because sketches ignore empty strings.
        .agg(F.theta_sketch_agg(F.xxhash64("issn"), THETA_PRECISION).alias("sketch"))
    )

    def merge_sketches(source: str) -> Column:
        source_sketch = F.when(F.col("source") == source, F.col("sketch"))
        return F.theta_union_agg(source_sketch, THETA_PRECISION).alias(source)

    def estimate_size(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    pair_stats = [
        F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            estimate_size(a).alias("size_a"),
            estimate_size(b).alias("size_b"),
            estimate_size(F.theta_union(a, b, THETA_PRECISION)).alias("union_size"),
            estimate_size(F.theta_intersection(a, b)).alias("shared_size"),
        )
        for a, b in combinations(sorted(ISSN_SOURCES), 2)
    ]
    return partial_sketches.agg(*map(merge_sketches, ISSN_SOURCES)).select(
        F.inline(F.array(*pair_stats))
    )


def approx_heavy_issns(
    spark: SparkSession, location: str, share: float = 0.001
) -> DataFrame:
    """Return the ISSNs that appear in more than ``share`` of all DOI rows.

    The first pass builds a count-min sketch whose size depends only on ``share``. It has no false
    negatives, because all of a heavy hitter's counters exceed the threshold. The second pass counts
    only the resulting candidates, which removes false positives and makes the counts exact.
    """
    issns = TableStore(spark, location).read("doi_issns", "issn").dropna()
    total_rows = issns.count()
    exceeds_threshold = F.col("count") > total_rows * share

    width = math.ceil(COUNTERS_PER_HEAVY_HITTER / share)
    counter_ids = [
        F.pmod(F.xxhash64(F.lit(row), "issn"), F.lit(width)) + row * width
        for row in range(COUNTER_ROWS)
    ]
    sketch = (
        issns.select(F.explode(F.array(*counter_ids)).alias("counter"))
        .groupBy("counter")
        .count()
    )
    # Safe to collect: fewer than 1 / share counters per sketch row can exceed the threshold.
    heavy_counter_ids = [
        row.counter for row in sketch.filter(exceeds_threshold).collect()
    ]

    candidates = issns
    for counter_id in counter_ids:
        candidates = candidates.filter(counter_id.isin(heavy_counter_ids))
    heavy_hitters = (
        candidates.groupBy("issn")
        .count()
        .filter(exceeds_threshold)
        .toDF("issn", "approx_rows")
    )
    return heavy_hitters.withColumn("total_rows", F.lit(total_rows).cast("bigint"))
