"""Schema and key definitions for every table. Schemas are never inferred from data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        columns: The schema as a DDL string.
        key: The primary key columns, if any.
        day: The date or timestamp column that streams use to partition the table by day. If
            unset, streams partition by a hash of the first key column.
    """

    columns: str
    key: tuple[str, ...] = ()
    day: str | None = None


# Feeds, curated tables and the master list. Reading one that does not exist is an error.
CORE_TABLES = {
    "registry_lines": TableSpec(
        "file_name string, line_no bigint, feed_date date, line_text string"
    ),
    "doi_issns": TableSpec(
        "doi string, issn string, issn_l string, deposited_at timestamp, loaded_at timestamp"
    ),
    "metadata_responses": TableSpec(
        "response_id bigint, issn_l string, provider string, fetched_at timestamp,"
        " http_status int, body string"
    ),
    "db_catalog": TableSpec(
        "journal_id bigint, issn string, issns string, merge_into_id bigint, display_name string",
        key=("journal_id",),
    ),
    "api_pages": TableSpec(
        "listing_id bigint, crawl_date date, page_no int, attempt int, http_status int, body string"
    ),
    "manual_map": TableSpec("issn string, issn_l string", key=("issn",)),
    "manual_props": TableSpec("issn_l string, title string, publisher string"),
    # Until a job first writes the map, last_feed_date is absent and reads as null.
    "issn_map": TableSpec(
        "issn string, issn_l string, last_feed_date date", key=("issn",)
    ),
    "journals": TableSpec(
        "issn_l string, issns array<string>, title string, publisher string,"
        " api_raw_crossref string, api_raw_issn string",
        key=("issn_l",),
    ),
    "seen_issns": TableSpec("issn string", key=("issn",)),
    "db_catalog_map": TableSpec(
        "issn string, issn_l string, journal_id bigint", key=("issn",)
    ),
    "api_catalog_map": TableSpec(
        "issn string, issn_l string, catalog_id string", key=("issn",)
    ),
}

# Tables maintained by jobs and streams. Each reads as empty until it is first written.
DERIVED_TABLES = {
    "issn_map_mirror": TableSpec("issn string, issn_l string", key=("issn",)),
    "issn_map_history": TableSpec(
        "issn string, valid_from date, issn_l string, valid_to date, snapshots int",
        key=("issn", "valid_from"),
    ),
    "registry_snapshot_log": TableSpec(
        "feed_date date, line_count bigint, malformed_lines bigint, null_keys bigint,"
        " repeated_keys bigint, verdict string",
        key=("feed_date",),
    ),
    "registry_staging": TableSpec(
        "file_name string, line_no bigint, issn string, issn_l string, feed_date date"
    ),
    "registry_quarantine": TableSpec(
        "file_name string, line_no bigint, feed_date date, line_text string, status string"
    ),
    "registry_stream_quarantine": TableSpec(
        "file_name string, line_no bigint, feed_date date, line_text string, status string",
        day="feed_date",
    ),
    "json_quarantine": TableSpec(
        "place string, row_key string, reason string, raw_text string"
    ),
    "payload_issues": TableSpec("issn_l string, problem string"),
    "db_catalog_staging": TableSpec("issn string, issn_l string, journal_id bigint"),
    "db_catalog_issues": TableSpec("journal_id bigint, problem string"),
    "remote_catalog": TableSpec(
        "journal_id bigint, issn_l string, issns_json string", key=("journal_id",)
    ),
    "api_catalog_staging": TableSpec(
        "crawl_date date, listing_id bigint, issn string, issn_l string, catalog_id string"
    ),
    "api_catalog_issues": TableSpec(
        "listing_id bigint, page_no int, record_no int, catalog_id string, problem string"
    ),
    "doi_journals": TableSpec(
        "doi string, issn_l string, candidates int, title string, publisher string",
        key=("doi",),
    ),
    "doi_sketches": TableSpec(
        "issn_l string, period string, sketch binary", key=("issn_l", "period")
    ),
    "staged_lists": TableSpec(
        "issn_l string, issns array<string>, list_from string", key=("issn_l",)
    ),
    "staged_responses": TableSpec(
        "issn_l string, provider string, fetched_at timestamp, response_id bigint, body string",
        key=("issn_l", "provider"),
    ),
    "new_issn_log": TableSpec("issn string", key=("issn",)),
    "created_journals": TableSpec(
        "issn_l string, issns array<string>, list_from string, first_loaded_at timestamp",
        key=("issn_l",),
    ),
    "applied_responses": TableSpec(
        "issn_l string, provider string, fetched_at timestamp, response_id bigint",
        key=("issn_l", "provider"),
    ),
    "counted_deposits": TableSpec(
        "issn_l string, doi string, deposited_at timestamp, deposit_date date",
        key=("issn_l", "doi", "deposited_at", "deposit_date"),
        day="deposit_date",
    ),
    "daily_deposits": TableSpec(
        "issn_l string, deposit_date date, deposits bigint",
        key=("issn_l", "deposit_date"),
        day="deposit_date",
    ),
    "journal_redirects": TableSpec(
        "former_issn_l string, issn_l string", key=("former_issn_l",)
    ),
    "failed_crawl_pages": CORE_TABLES["api_pages"],
    "late_deposits": TableSpec(CORE_TABLES["doi_issns"].columns, day="loaded_at"),
}

TABLES = CORE_TABLES | DERIVED_TABLES
