"""Parse paginated API catalog responses, track listing progress and extract records.

A crawl fetches the catalog as several listings. Each listing is read from page 1 to the first
page that reports being the last. One listing may contain most of the catalog, so progress is
computed with aggregations rather than by iterating over a listing in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.errors import LoadRefused
from masthead.functions import json_values
from masthead.operators.frames import filter_to_latest, union_all
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize
from masthead.sources.web import DEFAULT_RETRIES, HTTP_OK

LISTING_KEY = ("crawl_date", "listing_id")
RECORD_SCHEMA = (
    "listing_id bigint, page_no int, record_no int,"
    " catalog_id string, issn_l string, issns array<string>"
)

# Fields extracted from each journal record.
_RECORD_FIELDS = "struct<id: string, issn_l: string, issns: array<string>>"
_KEPT_FIELDS = json_values.build_field_patterns("pages", "id", "issn_l", "issns")


def parse_records(json_text: Column | str, *, all_fields: bool = False) -> Column:
    """Parse a JSON object containing an array of records, preserving their values verbatim."""
    verbatim_patterns = (
        _KEPT_FIELDS + json_values.ANY_NUMBER_PATTERNS if all_fields else _KEPT_FIELDS
    )
    return json_values.parse(json_text, verbatim_patterns)


def extract_records(document: Column, field: str) -> Column:
    """Extract ``id``, ``issn_l`` and ``issns`` by name, as text, from each record in an array."""

    def restore_raw_values(record: Column) -> Column:
        scalar_fields = (
            json_values.unsealed(record[name]).alias(name) for name in ("id", "issn_l")
        )
        return F.struct(
            *scalar_fields,
            F.transform(record["issns"], json_values.unsealed).alias("issns"),
        )

    return F.transform(
        json_values.elements_at(document, field, as_type=_RECORD_FIELDS),
        restore_raw_values,
    )


def get_first_successful_responses(
    api_pages: DataFrame, max_retries: int | None = None, *, all_fields: bool = False
) -> DataFrame:
    """Return each requested page with the parsed ``document`` of its first successful attempt.

    The document is null if the body is invalid or no attempt succeeded within ``max_retries``.
    """
    succeeded = F.col("http_status") == HTTP_OK
    if max_retries is not None:
        succeeded &= F.col("attempt") <= max_retries + 1
    body = F.min_by("body", F.when(succeeded, F.col("attempt"))).alias("body")
    document = parse_records("body", all_fields=all_fields)
    pages = api_pages.groupBy(*LISTING_KEY, "page_no").agg(body)
    return pages.select(*LISTING_KEY, "page_no", document.alias("document"))


def parse_pages(api_pages: DataFrame, max_retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Parse each requested page's ``results`` and ``stated_pages`` (null unless a JSON integer)."""
    document = F.col("document")
    page_count = F.to_json(json_values.value_at(document, "pagination", "pages"))
    return get_first_successful_responses(api_pages, max_retries).select(
        *LISTING_KEY,
        "page_no",
        page_count.try_cast("decimal(38, 0)").alias("stated_pages"),
        extract_records(document, "results").alias("results"),
    )


def get_listing_progress(pages: DataFrame) -> DataFrame:
    """Compute ``pages_read`` and ``complete`` for each listing in the output of ``parse_pages``.

    Pagination stops after the last page, or before a page that is missing or has no page count.
    It therefore ends at the lowest page, counting from 0, that is last or has no valid next page.
    """
    page_no = F.col("page_no")
    valid_pages = pages.filter((page_no >= 1) & F.isnotnull("stated_pages"))
    page_flags = union_all(
        [
            pages.select(
                *LISTING_KEY, F.lit(0).alias("page_no"), F.lit(False).alias("is_last")
            ),
            valid_pages.select(
                *LISTING_KEY,
                page_no,
                (page_no >= F.col("stated_pages")).alias("is_last"),
            ),
            valid_pages.select(
                *LISTING_KEY,
                (page_no - 1).alias("page_no"),
                F.lit(True).alias("has_next"),
            ),
        ]
    )
    return (
        page_flags.groupBy(*LISTING_KEY, "page_no")
        .agg(
            F.bool_or("is_last").alias("is_last"),
            F.bool_or("has_next").alias("has_next"),
        )
        .filter(F.col("is_last") | F.isnull("has_next"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.min(page_no).cast("bigint").alias("pages_read"),
            F.min_by("is_last", page_no).alias("complete"),
        )
    )


def filter_reachable_pages(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Keep each listing's parsed pages from 1 to ``pages_read`` (see ``get_listing_progress``)."""
    return join_lookup(pages, progress, LISTING_KEY).filter(
        F.col("page_no").between(1, F.col("pages_read"))
    )


def get_latest_records(
    api_pages: DataFrame, max_retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return all journal records from the latest crawl, conforming to ``RECORD_SCHEMA``.

    Raises:
        LoadRefused: A listing cannot be read to its last page, so records would be missing.
    """
    pages = materialize(
        parse_pages(filter_to_latest(api_pages, "crawl_date"), max_retries)
    )
    progress = materialize(get_listing_progress(pages))
    incomplete = progress.filter(~F.col("complete")).orderBy("listing_id").first()
    if incomplete:
        raise LoadRefused(
            f"page {incomplete.pages_read + 1} of listing {incomplete.listing_id} is missing or unreadable"
            f" in the crawl of {incomplete.crawl_date}"
        )
    records = F.posexplode("results").alias("position", "record")
    return (
        filter_reachable_pages(pages, progress)
        .select("listing_id", "page_no", records)
        .select(
            "listing_id",
            "page_no",
            (F.col("position") + 1).alias("record_no"),
            F.col("record.id").alias("catalog_id"),
            "record.issn_l",
            "record.issns",
        )
    )
