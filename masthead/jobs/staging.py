"""Validate raw input, staging valid rows and quarantining invalid rows with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions import json_values
from masthead.jobs.outcome import report_issues
from masthead.operators.frames import filter_without_pushdown, union_all
from masthead.plans import registry, titles
from masthead.sources import registry_files
from masthead.sources.web import HTTP_OK
from masthead.store import TableStore


def stage_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Stage valid registry lines by date, quarantine the rest, and return all with their status."""
    classified = registry.classify_lines(lines)
    is_valid = F.col("status") == registry.OK
    with store.change() as txn:
        valid_lines = classified.filter(is_valid).drop("line_text")
        staged = txn.replace("registry_staging", valid_lines, partition_by="feed_date")
        quarantined = txn.replace("registry_quarantine", classified.filter(~is_valid))
    return staged.unionByName(quarantined.drop("line_text"))


def unpack_archives(store: TableStore, path: str) -> DataFrame:
    """Return the well-formed lines of the registry archives under ``path`` as typed rows.

    Keys are not validated here. Malformed lines are written to ``registry_quarantine``.
    """
    parsed = registry.parse_lines(registry_files.read_archives(store.spark, path))
    malformed = parsed.filter(F.col("status") == registry.MALFORMED)
    with store.change() as txn:
        report_issues(txn, "registry_quarantine", malformed)
    well_formed = parsed.filter(F.col("status").isin(registry.OK, registry.NULL_KEY))
    return well_formed.select("feed_date", "issn", "issn_l")


def quarantine_json(store: TableStore) -> DataFrame:
    """Publish ``json_quarantine``: JSON values that would fail a load or silently yield no data."""
    document = F.col("document")
    is_object = json_values.is_object(document)
    has_message = json_values.is_object(document, "message")
    has_graph = is_object & ~titles.has_malformed_graph(document)
    journals = store.read("journals")
    catalog = store.read("db_catalog")
    responses = store.read("metadata_responses").filter(F.col("http_status") == HTTP_OK)
    failures = [
        _find_json_failures(
            "journal_crossref", journals, "issn_l", "api_raw_crossref", has_message
        ),
        _find_json_failures(
            "journal_registry", journals, "issn_l", "api_raw_issn", has_graph
        ),
        _find_json_failures(
            "catalog_issns",
            catalog,
            "journal_id",
            "issns",
            json_values.is_array(document),
        ),
        _find_json_failures(
            "response_body", responses, "response_id", "body", is_object
        ).distinct(),
    ]
    return store.publish("json_quarantine", union_all(failures))


def _find_json_failures(
    source: str, df: DataFrame, key_col: str, json_col: str, is_valid: Column
) -> DataFrame:
    non_null = df.filter(F.isnotnull(json_col))
    parsed = non_null.withColumn("document", json_values.parse(json_col))
    return filter_without_pushdown(parsed, ~is_valid).select(
        F.lit(source).alias("place"),
        F.col(key_col).cast("string").alias("row_key"),
        F.when(F.isnull("document"), "invalid")
        .otherwise("wrong_shape")
        .alias("reason"),
        F.col(json_col).alias("raw_text"),
    )


def parse_registry_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return every parsed registry data line, with the rejection reason for invalid lines."""
    store = TableStore.for_trial(spark, location)
    lines = stage_lines(store, store.read("registry_lines"))
    return lines.select("file_name", "line_no", "feed_date", "issn", "issn_l", "status")


def quarantine_bad_json(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored JSON values that are malformed or have an unexpected structure."""
    return quarantine_json(TableStore.for_trial(spark, location)).drop("raw_text")
