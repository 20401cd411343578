"""Parse and validate the registry's daily snapshots.

A snapshot consists of all files with the same ``feed_date``. Line 1 of each file is a header, and
each remaining line contains an ISSN and its ISSN-L.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masthead.functions import delimited
from masthead.functions.choice import first_matching_label
from masthead.operators.frames import filter_to_latest
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

HEADER_LINE_NO = 1
OK = "ok"
MALFORMED = "malformed"
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
HEADER = "header"
ACCEPTED = "accepted"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``issn``, ``issn_l`` and a line-level validation ``status``.

    The status is header, malformed, null_key or ok. ``issn`` is non-null exactly on ok lines.
    """
    text = F.col("line_text")
    is_header = F.col("line_no") == HEADER_LINE_NO
    is_pair = delimited.is_pair(text)
    is_data = ~is_header & is_pair
    parsed = lines.withColumns(
        {
            "issn": F.when(is_data, delimited.first_field(text)),
            "issn_l": F.when(is_data, delimited.second_field(text)),
        }
    )
    status = first_matching_label(
        {OK: F.isnotnull("issn"), HEADER: is_header, NULL_KEY: is_pair}, MALFORMED
    )
    return parsed.withColumn("status", status)


def listings(lines: DataFrame) -> DataFrame:
    """Return ``feed_date``, ``issn`` and ``issn_l`` for each well-formed line with an ISSN."""
    return (
        parse_lines(lines)
        .filter(F.isnotnull("issn"))
        .select("feed_date", "issn", "issn_l")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines, flagging every line whose ISSN is duplicated within its snapshot."""
    key = ["feed_date", "issn"]
    duplicate_keys = materialize(
        listings(lines).groupBy(*key).count().filter(F.col("count") > 1)
    )
    parsed = parse_lines(lines.filter(F.col("line_no") != HEADER_LINE_NO))
    status = F.when(F.isnotnull("count"), REPEATED_KEY).otherwise(F.col("status"))
    return (
        join_lookup(parsed, duplicate_keys, key)
        .withColumn("status", status)
        .drop("count")
    )


def get_latest_feed(lines: DataFrame) -> DataFrame:
    """Return ``issn`` and ``issn_l`` for ISSNs that appear exactly once in the latest snapshot."""
    latest_listings = listings(filter_to_latest(lines, "feed_date"))
    by_issn = latest_listings.groupBy("issn").agg(
        F.max("issn_l").alias("issn_l"), F.count("*").alias("lines")
    )
    return by_issn.filter(F.col("lines") == 1).drop("lines")


def validate_snapshots(lines: DataFrame, floor: int) -> DataFrame:
    """Count each snapshot's validation errors and assign a ``verdict``.

    The verdict is the first match among short (fewer lines than ``floor``, including headers),
    malformed, bad_keys and accepted.
    """
    line_counts = parse_lines(lines).groupBy("feed_date", "status", "issn").count()
    count_by_status = {
        status: F.sum(F.when(F.col("status") == status, F.col("count")).otherwise(0))
        for status in (MALFORMED, NULL_KEY)
    }
    snapshot_counts = line_counts.groupBy("feed_date").agg(
        F.sum("count").alias("line_count"),
        count_by_status[MALFORMED].alias("malformed_lines"),
        count_by_status[NULL_KEY].alias("null_keys"),
        F.count_if(F.isnotnull("issn") & (F.col("count") > 1)).alias("repeated_keys"),
    )
    error_conditions = {
        "short": F.col("line_count") < floor,
        "malformed": F.col("malformed_lines") > 0,
        "bad_keys": F.col("null_keys") + F.col("repeated_keys") > 0,
    }
    return snapshot_counts.withColumn(
        "verdict", first_matching_label(error_conditions, ACCEPTED)
    )


def get_accepted_dates(validation_results: DataFrame) -> list[date]:
    """Return the sorted dates of accepted snapshots. There is at most one per calendar day."""
    accepted = validation_results.filter(F.col("verdict") == ACCEPTED).select(
        "feed_date"
    )
    return sorted(row.feed_date for row in accepted.collect())


def compute_link_periods(lines: DataFrame, accepted_dates: Sequence[date]) -> DataFrame:
    """Compute each ISSN mapping's validity periods, as runs of consecutive accepted snapshots.

    ISSNs are unique within an accepted snapshot, so a window partition has at most one row per day.
    """
    snapshot_dates = F.lit(list(accepted_dates)).cast("array<date>")
    accepted_listings = listings(
        lines.filter(F.col("feed_date").isin(list(accepted_dates)))
    )
    # Gaps and islands: snapshot number minus row number is constant across consecutive snapshots.
    mapping_window = Window.partitionBy("issn", "issn_l").orderBy("feed_date")
    island_id = F.array_position(
        snapshot_dates, F.col("feed_date")
    ) - F.row_number().over(mapping_window)
    last_snapshot_no = F.array_position(snapshot_dates, F.max("feed_date")).cast("int")
    return (
        accepted_listings.withColumn("run", island_id)
        .groupBy("issn", "issn_l", "run")
        .agg(
            F.min("feed_date").alias("valid_from"),
            F.get(snapshot_dates, last_snapshot_no).alias("valid_to"),
            F.count("*").cast("int").alias("snapshots"),
        )
        .select("issn", "valid_from", "issn_l", "valid_to", "snapshots")
    )
