"""Sync ISSN lists from the external API catalog, whose raw responses are in ``api_pages``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from masthead.errors import LoadRefused
from masthead.functions import json_values
from masthead.jobs.outcome import report_issues, report_outcome
from masthead.operators import guards, merge
from masthead.operators.frames import empty_dataframe, union_all
from masthead.plans import api_pages, catalogs, members
from masthead.scratch import materialize
from masthead.sources.web import DEFAULT_RETRIES
from masthead.store import TableStore

# Minimum number of journal records expected in a full crawl.
RECORDS_FLOOR = 90_000

MAP = "api_catalog_map"
RECORDS_EXPORT = "api_records_json"
DOCUMENTS_EXPORT = "api_documents_json"

_OPENING, _CLOSING = '{"journals": [', "]}"


def retrieve(
    store: TableStore, pages_df: DataFrame, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Export the records of the latest crawl in ``pages_df`` as JSON and read them back."""
    records_df = api_pages.get_latest_records(pages_df, retries)
    with store.change() as transaction:
        export_dir = transaction.export(RECORDS_EXPORT, records_df.write.json)
    return read_records(store.spark, export_dir)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported records, matching fields to the schema by name."""
    return spark.read.schema(api_pages.RECORD_SCHEMA).json(path, mode="FAILFAST")


def replace_map(store: TableStore, records_df: DataFrame) -> DataFrame:
    """Rebuild the catalog map without updating journals, and return the diff."""
    existing_df = store.read(MAP)
    return merge.diff_by_key(
        existing_df, store.publish(MAP, _build_map(records_df)), ["issn"]
    )


def sync(
    store: TableStore, records_df: DataFrame, floor: int = RECORDS_FLOOR
) -> DataFrame:
    """Replace the catalog map and update journal ISSN lists from it in one transaction.

    Records with ignored ISSN claims are reported in ``api_catalog_issues``. Returns the
    journals with the ``action`` taken on each.
    """
    guards.require_min_count(records_df.count(), floor, "records in the API catalog")
    issues_df = catalogs.record_issues(
        records_df, "listing_id", "page_no", "record_no", "catalog_id"
    )
    with store.change() as transaction:
        new_map_df = transaction.replace(MAP, _build_map(records_df))
        report_issues(transaction, "api_catalog_issues", issues_df)
        return transaction.replace(
            "journals", catalogs.set_lists(store.read("journals"), new_map_df)
        )


def stage_documents(store: TableStore, pages_df: DataFrame) -> DataFrame:
    """Merge pages into ``{"journals": [...]}`` documents and stage the ISSNs they list.

    Incomplete crawls are included. Crawls already in ``api_catalog_staging`` are skipped,
    so the job is idempotent. Returns the appended rows.
    """
    staged_dates = store.read("api_catalog_staging", "crawl_date").distinct().collect()
    lines_df = _build_document_lines(
        pages_df.filter(~F.col("crawl_date").isin([row[0] for row in staged_dates]))
    )
    with store.change() as transaction:
        export_dir = transaction.export(
            DOCUMENTS_EXPORT, lines_df.write.partitionBy(*api_pages.LISTING_KEY).text
        )
        records_df = read_documents(store.spark, export_dir, record_per_line=True)
        issns_df = records_df.select(
            *api_pages.LISTING_KEY,
            F.explode("issns").alias("issn"),
            "issn_l",
            F.col("id").alias("catalog_id"),
        )
        return transaction.append("api_catalog_staging", issns_df)


def read_documents(
    spark: SparkSession, path: str, *, record_per_line: bool = False
) -> DataFrame:
    """Load ``{"journals": [...]}`` documents as one typed row per record.

    ``crawl_date`` and ``listing_id`` come from partition directories, if present. By default, each
    document can have any layout and is read whole by a single task. With ``record_per_line`` (the
    layout ``stage_documents`` writes), documents are read in parallel and can be any size. An
    invalid document fails the load.
    """
    text = F.col("value")
    if record_per_line:
        raw_df = spark.read.text(path, lineSep="\n").filter(
            ~text.isin(_OPENING, _CLOSING)
        )
        text = F.concat(F.lit(_OPENING), F.substr(text, F.lit(2)), F.lit(_CLOSING))
    else:
        raw_df = spark.read.text(path, wholetext=True)
    raw_df = raw_df.to(
        StructType.fromDDL("value string, crawl_date date, listing_id bigint")
    )
    document = F.coalesce(
        api_pages.parse_records(text), F.raise_error(f"invalid JSON in {path}")
    )
    return raw_df.select(
        *api_pages.LISTING_KEY,
        F.inline(api_pages.extract_records(document, "journals")),
    )


def records_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read records from externally produced documents into the schema that ``sync`` expects."""
    records_df = read_documents(spark, path).withColumnRenamed("id", "catalog_id")
    return materialize(records_df.to(StructType.fromDDL(api_pages.RECORD_SCHEMA)))


def _build_document_lines(pages_df: DataFrame) -> DataFrame:
    """Build each listing's header, record and footer lines, sorted within a single partition."""
    listing_cols = list(api_pages.LISTING_KEY)
    sort_cols = ["part", "page_no", "position"]
    elements = F.posexplode(json_values.elements_at(F.col("document"), "results"))
    records_df = (
        api_pages.get_first_successful_responses(pages_df, all_fields=True)
        .select(*listing_cols, "page_no", elements.alias("position", "record"))
        .withColumns(
            {"part": F.lit(1), "text": json_values.to_json_text(F.col("record"))}
        )
        .drop("record")
    )
    header_footer_map = F.create_map(
        F.lit(0), F.lit(_OPENING), F.lit(2), F.lit(_CLOSING)
    )
    header_footer_df = (
        pages_df.select(*listing_cols)
        .distinct()
        .select("*", F.explode(header_footer_map).alias("part", "text"))
    )

    follows_record = (
        F.lag("part").over(Window.partitionBy(*listing_cols).orderBy(*sort_cols)) == 1
    )
    prefix = F.when(F.col("part") != 1, "").when(follows_record, ",").otherwise(" ")
    lines_df = union_all([records_df, header_footer_df]).withColumn(
        "text", F.concat(prefix, "text")
    )
    return lines_df.sortWithinPartitions(*listing_cols, *sort_cols).select(
        *listing_cols, "text"
    )


def _build_map(records_df: DataFrame) -> DataFrame:
    return catalogs.build_map(
        catalogs.claims(records_df, F.col("issns"), "catalog_id"), "catalog_id"
    )


def retrieve_api_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest crawl's journal records, or no rows if a page is missing or unreadable."""
    store = TableStore.for_trial(spark, location)
    try:
        return retrieve(store, store.read("api_pages"))
    except LoadRefused as error:
        report_outcome("retrieve_api_catalog", error)
        return empty_dataframe(spark, api_pages.RECORD_SCHEMA)


def stage_api_documents(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run staging and return the staging table: one row per ISSN per record, for all crawls."""
    store = TableStore.for_trial(spark, location)
    stage_documents(store, store.read("api_pages"))
    return store.read("api_catalog_staging")


def replace_api_catalog_map(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run a rebuild of the API catalog map and return the diff by ISSN."""
    store = TableStore.for_trial(spark, location)
    try:
        return replace_map(store, api_pages.get_latest_records(store.read("api_pages")))
    except LoadRefused as error:
        report_outcome("replace_api_catalog_map", error)
        return merge.diff_by_key(store.read(MAP), store.read(MAP), ["issn"])


def sync_api_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the API catalog sync and return the journals with the action taken on each.

    The action is updated, inserted or kept. If the load is rejected, every journal is kept.
    """
    store = TableStore.for_trial(spark, location)
    try:
        records_df = retrieve(store, store.read("api_pages"))
        journals_df = sync(
            store, records_df, guards.min_count_from_stored(store.read(MAP))
        )
    except LoadRefused as error:
        report_outcome("sync_api_catalog", error)
        journals_df = store.read("journals").withColumn("action", F.lit(merge.KEPT))
    return members.build_master_list(journals_df, "action")
