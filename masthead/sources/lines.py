"""Read numbered lines from text files and ZIP archive members."""

import fnmatch
import io
import itertools
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from masthead.errors import LoadRefused
from masthead.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_CHUNK = 20_000
_CHUNK_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("lines_before", pa.int64()),
        ("lines", pa.list_(pa.string())),
        ("fault", pa.string()),
    ]
)


def read_text_lines(
    spark: SparkSession, path: str, name_pattern: str, **file_columns: Column
) -> DataFrame:
    """Read matching text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    ``file_columns`` are extra columns derived from ``file_name``, evaluated per split, not per line.
    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    a running total of the splits' line counts to get their position in the file.
    """
    raw_df = spark.read.text(
        path, pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    lines = materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.withColumns(
        {"shift": last_line_no - F.col("last_serial"), **file_columns}
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    joined_df = lines.join(materialize(offsets), ["file_name", "split"])
    return joined_df.select("file_name", line_no, *file_columns, "line_text")


def list_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    """Return each matching file's ``path`` and ``content``. The content is read only if used."""
    reader = spark.read.options(pathGlobFilter=name_pattern, recursiveFileLookup=True)
    files = reader.load(path, "binaryFile")
    # Filters on _metadata.file_path are pushed down to the listing, before any file is opened.
    return files.select(F.col("_metadata.file_path").alias("path"), "content")


def list_members(archives: DataFrame, member_pattern: str) -> DataFrame:
    """Return the ``path`` and matching ``member`` of each archive from ``list_files``.

    Nothing is extracted. The member is null if the archive is unreadable or does not have exactly
    one matching member.
    """

    def find_member(content: bytes) -> str | None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = fnmatch.filter(archive.namelist(), member_pattern)
        except zipfile.BadZipFile:
            return None
        return members[0] if len(members) == 1 else None

    def inspect_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [find_member(content.as_py()) for content in batch["content"]]
            yield pa.record_batch(
                {"path": batch["path"], "member": pa.array(members, pa.string())}
            )

    return archives.mapInArrow(inspect_archives, "path string, member string")


def read_archive_lines(
    archives: DataFrame, member_pattern: str, **file_columns: Column
) -> DataFrame:
    """Read each archive's single matching member, with the same schema as ``read_text_lines``.

    ``file_name`` is the archive path followed by the member path. Archives are extracted in
    chunks on the executors. Spark limits each archive to 2 GB compressed.

    Raises:
        LoadRefused: An archive is unreadable or does not have exactly one matching member.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in _iter_member_chunks(content.as_py(), member_pattern):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive": archive, **chunk}], _CHUNK_SCHEMA
                    )

    extracted_df = archives.mapInArrow(extract_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    chunks = materialize(extracted_df.repartition("archive", "lines_before"))
    error_row = chunks.where(F.isnotnull("fault")).select("archive", "fault").first()
    if error_row:
        raise LoadRefused(f"{error_row.archive}: {error_row.fault}")
    named_chunks = chunks.withColumn("file_name", F.concat_ws("/", "archive", "member"))
    line_no = (F.col("lines_before") + F.col("position") + 1).alias("line_no")
    return (
        named_chunks.withColumns(file_columns)
        .select("*", F.posexplode("lines").alias("position", "line_text"))
        .select("file_name", line_no, *file_columns, "line_text")
    )


def _iter_member_chunks(content: bytes, member_pattern: str) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = fnmatch.filter(archive.namelist(), member_pattern)
            if len(members) != 1:
                yield {
                    "fault": f"{len(members)} members match {member_pattern}, expected one"
                }
                return
            text = io.TextIOWrapper(archive.open(members[0]), encoding="utf-8-sig")
            for line_offset in itertools.count(step=_LINES_PER_CHUNK):
                lines = [
                    line.rstrip("\n")
                    for line in itertools.islice(text, _LINES_PER_CHUNK)
                ]
                if not lines:
                    return
                yield {
                    "member": members[0],
                    "lines_before": line_offset,
                    "lines": lines,
                }
    except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError) as error:
        yield {"fault": f"unreadable archive ({error})"}
