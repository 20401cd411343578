"""Pre-load data quality checks for incoming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.errors import LoadRefused
from masthead.functions import json_values
from masthead.jobs.outcome import report_outcome
from masthead.jobs.refresh import Floors
from masthead.operators import guards
from masthead.operators.frames import filter_to_latest, empty_dataframe, union_all
from masthead.plans import api_pages, catalogs, registry
from masthead.scratch import materialize
from masthead.sources.web import HTTP_OK
from masthead.store import TableStore


def check_feed_floors(
    spark: SparkSession, location: str, floors: Floors = Floors()
) -> DataFrame:
    """Check each of the three incoming feeds against its minimum row count.

    Run this before loading: a feed that fails the check would be rejected. It counts lines in the
    latest registry snapshot, ISSNs listed in the database catalog, and records in the latest API
    catalog crawl.
    """
    store = TableStore(spark, location)
    responses = api_pages.get_first_successful_responses(
        filter_to_latest(store.read("api_pages"), "crawl_date")
    )
    results = json_values.elements_at(F.col("document"), "results", as_type="struct<>")
    feeds = {
        "registry": (
            filter_to_latest(store.read("registry_lines"), "feed_date"),
            floors.registry_lines,
        ),
        "db_catalog": (
            catalogs.db_claims(catalogs.live_journals(store.read("db_catalog"))),
            floors.db_claims,
        ),
        "api_catalog": (responses.select(F.explode(results)), floors.api_records),
    }
    feed_counts = union_all(
        df.select(
            F.lit(feed).alias("feed"),
            F.count("*").alias("measured"),
            F.lit(min_count).cast("bigint").alias("required"),
        )
        for feed, (df, min_count) in feeds.items()
    )
    return feed_counts.withColumn("passes", F.col("measured") >= F.col("required"))


def validate_registry_snapshots(
    spark: SparkSession, location: str, floor: int | None = None
) -> DataFrame:
    """Report each daily snapshot's size, its validation errors and whether it can be loaded.

    ``floor`` is the minimum line count and defaults to half the size of the stored map.
    """
    store = TableStore(spark, location)
    lines = store.read("registry_lines")
    if floor is None:
        floor = guards.min_count_from_stored(store.read("issn_map"))
    file_counts = lines.groupBy("feed_date").agg(
        F.count_distinct("file_name").alias("file_count")
    )
    return file_counts.join(registry.validate_snapshots(lines, floor), "feed_date")


def find_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Find null and duplicate keys in the curated titles and both external catalogs.

    A merge on such a key would be ambiguous. A ``variant_count`` of 1 means harmless duplicates,
    and a higher count means that the rows conflict. The API catalog is skipped if its latest crawl
    is incomplete.
    """
    store = TableStore(spark, location)
    try:
        records = api_pages.get_latest_records(store.read("api_pages"))
    except LoadRefused as error:
        report_outcome("find_key_violations", error)
        records = empty_dataframe(spark, api_pages.RECORD_SCHEMA)
    datasets = {
        "manual_props": (store.read("manual_props"), "issn_l", ["title", "publisher"]),
        "db_catalog": (
            catalogs.live_journals(store.read("db_catalog")),
            "issn_l",
            ["issns_json"],
        ),
        "api_catalog": (records, "catalog_id", ["issn_l", "issns"]),
    }
    return union_all(
        guards.find_invalid_keys(df, key, value_columns).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, (df, key, value_columns) in datasets.items()
    )


def audit_api_crawls(spark: SparkSession, location: str) -> DataFrame:
    """Report request counts, pagination progress and page count changes for each crawled listing.

    A sync rejects a crawl unless every listing is ``complete``; an incomplete listing stopped at
    page ``pages_read + 1``. If ``count_changed`` is true, the catalog was modified during the crawl
    and pagination may have skipped records.
    """
    requests = TableStore(spark, location).read("api_pages")
    listing_key = list(api_pages.LISTING_KEY)
    request_counts = requests.groupBy(*listing_key).agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK)).alias("failed_requests"),
    )
    pages = materialize(api_pages.parse_pages(requests))
    progress = materialize(api_pages.get_listing_progress(pages))
    page_stats = (
        api_pages.filter_reachable_pages(pages, progress)
        .groupBy(*listing_key)
        .agg(
            F.sum(F.array_size("results")).alias("records"),
            (F.min("stated_pages") != F.max("stated_pages")).alias("count_changed"),
        )
    )
    return (
        request_counts.join(progress, listing_key)
        .join(page_stats, listing_key, "left")
        .fillna({"records": 0, "count_changed": False})
        .select(
            *request_counts.columns,
            "pages_read",
            "records",
            "complete",
            "count_changed"
        )
    )
