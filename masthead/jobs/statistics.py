"""Table statistics and sketches, stored so that later queries can avoid a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions.dates import utc_date
from masthead.operators.frames import union_all
from masthead.sources import named_tables
from masthead.store import TableStore

CATALOG_MAPS = ("db_catalog_map", "api_catalog_map")

# A sketch has at most 2^14 registers, or 8 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def analyze_tables(
    store: TableStore, table_names: Sequence[str] = CATALOG_MAPS
) -> DataFrame:
    """Register tables in the Spark catalog, analyze them and return their column statistics."""
    stats_dfs = []
    for name in table_names:
        with store.exposed(name) as catalog_name:
            named_tables.analyze(store.spark, catalog_name)
            statistics = named_tables.get_column_statistics(store.spark, catalog_name)
        stats_dfs.append(statistics.select(F.lit(name).alias("table_name"), "*"))
    return union_all(stats_dfs)


def sketch_dois(store: TableStore) -> DataFrame:
    """Publish ``doi_sketches``, with one HyperLogLog sketch of DOIs per journal and year."""
    year = F.year(utc_date(F.col("deposited_at"))).cast("string")
    sketches = (
        store.read("doi_issns")
        .filter(F.isnotnull("issn_l"))
        .groupBy("issn_l", F.coalesce(year, F.lit("unknown")).alias("period"))
        # Hash the DOI first, because sketches ignore empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("doi"), SKETCH_PRECISION).alias("sketch"))
    )
    return store.publish("doi_sketches", sketches)


def estimate_dois(sketches: DataFrame) -> DataFrame:
    """Estimate each journal's distinct DOI count from the sketches, per period and overall."""
    overall = sketches.groupBy("issn_l").agg(
        F.lit("all").alias("period"), F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_dois")
    return sketches.unionByName(overall).select("issn_l", "period", estimate)


def catalog_map_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Compact both catalog maps and return their row, null and distinct counts and id ranges."""
    store = TableStore.for_trial(spark, location)
    for name in CATALOG_MAPS:
        store.compact(name)
    return analyze_tables(store)


def approx_dois_per_journal(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct DOI counts per journal, by deposit year and overall."""
    return estimate_dois(sketch_dois(TableStore.for_trial(spark, location)))
