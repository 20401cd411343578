"""Read raw registry snapshots: tab-separated files, either plain or in ZIP archives."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.errors import LoadRefused
from masthead.scratch import materialize
from masthead.sources.lines import (
    list_files,
    list_members,
    read_archive_lines,
    read_text_lines,
)

# Selects the mapping file from the files that the registry ships. Its name has a date prefix.
MAPPING_FILE_PATTERN = "*.ISSN-to-ISSN-L.txt"


def read_files(
    spark: SparkSession,
    path: str,
    feed_date: date | None = None,
    *,
    newest_only: bool = False,
) -> DataFrame:
    """Read the mapping files under ``path`` as rows of ``registry_lines``.

    Each file's date is parsed from its name, unless ``feed_date`` overrides it for all files. With
    ``newest_only``, files with earlier dates are not opened.
    """
    pattern = MAPPING_FILE_PATTERN
    if newest_only and not feed_date:
        files = list_files(spark, path, pattern).select(
            F.col("path").alias("file_name")
        )
        dated_df = _require_dates(
            files.withColumn("feed_date", _parse_date_from_name("file_name"))
        )
        latest_date = dated_df.agg(F.max("feed_date")).first()[0]
        pattern = f"{latest_date:%Y%m%d}{pattern}" if latest_date else pattern
    return _require_dates(
        read_text_lines(spark, path, pattern, feed_date=_resolve_feed_date(feed_date))
    )


def read_archives(
    spark: SparkSession,
    path: str,
    feed_date: date | None = None,
    *,
    newest_only: bool = False,
) -> DataFrame:
    """Like ``read_files``, but read the mapping file inside each ZIP archive under ``path``.

    With ``newest_only``, archives with earlier dates are not extracted. If their own names have a
    date prefix, they are not opened at all.
    """
    archives = list_files(spark, path, "*.zip")
    if newest_only and not feed_date:
        members = materialize(
            list_members(
                _filter_latest_or_undated(archives, _parse_date_from_name("path")),
                MAPPING_FILE_PATTERN,
            )
        )
        latest_rows = (
            _filter_latest_or_undated(members, _parse_date_from_name("member"))
            .select("path")
            .collect()
        )
        archives = archives.filter(
            F.col("path").isin([row.path for row in latest_rows])
        )
    return _require_dates(
        read_archive_lines(
            archives, MAPPING_FILE_PATTERN, feed_date=_resolve_feed_date(feed_date)
        )
    )


def _filter_latest_or_undated(files: DataFrame, file_date: Column) -> DataFrame:
    """Keep files with the latest date, plus undated files since they could be the latest."""
    return files.filter(
        F.isnull(file_date)
        | (file_date == F.lit(files.agg(F.max(file_date)).first()[0]))
    )


def _resolve_feed_date(override: date | None) -> Column:
    return F.lit(override) if override else _parse_date_from_name("file_name")


def _parse_date_from_name(name: str) -> Column:
    return F.try_to_date(F.regexp_extract(name, r"(?:^|/)(\d{8})[^/]*$", 1), "yyyyMMdd")


def _require_dates(lines: DataFrame) -> DataFrame:
    undated_row = lines.filter(F.isnull("feed_date")).select("file_name").first()
    if undated_row:
        raise LoadRefused(
            f"{undated_row.file_name}: the name does not start with a date"
        )
    return lines
