"""Lossless CSV I/O: nulls are empty fields, empty strings are ``""``, and quotes are doubled."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from masthead import scratch

_CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files are not splittable, so limit the size of each file.
ROWS_PER_FILE = 1_000_000

# Spark reads "" as null unless nullValue is set to another string, which must not be in the data.
_SENTINEL_TEXT = uuid.uuid4().hex


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    header: bool = True,
    partition_by: str | None = None,
) -> None:
    """Write ``rows`` as CSV files to a new folder, optionally partitioned by one column."""
    writer = rows.write.options(
        maxRecordsPerFile=ROWS_PER_FILE,
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # Force quoting when a row starts with U+FEFF, so readers do not mistake it for a BOM.
        comment="\ufeff",
        **_CSV_OPTIONS,
    )
    writer.save(folder, "csv", partitionBy=partition_by)


def read_csv(
    spark: SparkSession, path: str, columns: str, *, header: bool = True
) -> DataFrame:
    """Read CSV files, mapping fields by position to the DDL schema in ``columns``.

    Header names are ignored, but the header's line ending is used to detect LF or CRLF. A
    malformed row fails the read.
    """
    options = {**_CSV_OPTIONS, "lineSep": None} if header else _CSV_OPTIONS
    return spark.read.schema(columns).csv(
        path,
        header=header,
        multiLine=True,
        nullValue=_SENTINEL_TEXT,
        mode="FAILFAST",
        **options,
    )


def read_leading_fields(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Like ``read_csv``, but ignore any extra trailing columns listed in the header."""
    names = StructType.fromDDL(columns).names
    num_fields = len(
        spark.read.csv(path, header=True, multiLine=True, escape='"').columns
    )
    extra_ddl = "".join(
        f", _field{position} string" for position in range(len(names), num_fields)
    )
    return read_csv(spark, path, columns + extra_ddl).select(*names)


@contextmanager
def handed_over(
    rows: DataFrame, columns: str, *, header: bool = True
) -> Iterator[DataFrame]:
    """Round-trip ``rows`` through temporary CSV files, which are deleted on exit.

    Systems exchange feeds as CSV. Jobs that compute their own feed use the same round trip, so
    that validation and merges all read one immutable snapshot.
    """
    spark = rows.sparkSession
    with scratch.temporary_folder(spark, "dump") as folder:
        write_csv(rows, f"{folder}/csv", header=header)
        yield read_csv(spark, f"{folder}/csv", columns, header=header)
