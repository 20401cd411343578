"""Partitioning of tables maintained by streaming jobs, by date or by key hash."""

import math
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from masthead.functions.dates import utc_date
from masthead.operators.skew import estimate_size_bytes
from masthead.schemas import TABLES

# Partition directories are named ``part=<partition_id>``.
PARTITION_COLUMN = "part"

MIN_BUCKETS = 8

# Assumed overhead of one additional file, expressed as bytes rewritten.
_FILE_COST_BYTES = 4096


def choose_bucket_count(df: DataFrame) -> int:
    """Choose the number of hash buckets for a stored table.

    Bucket count and bucket size both grow with the square root of the table size: a gigabyte gets
    512 buckets of 2 MB, and a terabyte 16,384 of 64 MB.
    """
    return max(MIN_BUCKETS, math.isqrt(estimate_size_bytes(df) // _FILE_COST_BYTES))


def partition_id_expr(name: str, num_buckets: int) -> Column:
    """Build the partition ID expression for the named table."""
    table = TABLES[name]
    if not table.day:
        return F.pmod(F.xxhash64(table.key[0]), F.lit(num_buckets))
    is_date = StructType.fromDDL(table.columns)[table.day].dataType == DateType()
    return F.zeroifnull(
        F.unix_date(table.day if is_date else utc_date(F.col(table.day)))
    )


def get_affected_partitions(df: DataFrame, name: str, num_buckets: int) -> list[int]:
    """Return the IDs of the named table's partitions that the rows of ``df`` belong to."""
    return [
        part_id
        for (part_id,) in df.select(partition_id_expr(name, num_buckets))
        .distinct()
        .collect()
    ]


def select_folders(paths: Sequence[str], partition_ids: Sequence[int]) -> list[str]:
    """Return the directories that match the given partition IDs."""
    dir_names = {f"{PARTITION_COLUMN}={part_id}" for part_id in partition_ids}
    return [path for path in paths if posixpath.basename(path) in dir_names]


def merge_folders(old_paths: Sequence[str], new_paths: Sequence[str]) -> list[str]:
    """Merge two lists of partition directories, preferring the new path for each partition."""
    paths_by_name = {
        posixpath.basename(path): path for path in [*old_paths, *new_paths]
    }
    return [
        path
        for name, path in paths_by_name.items()
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob pattern that Spark's readers expand to exactly these directories."""
    parent = posixpath.dirname(posixpath.commonprefix(paths))
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in paths)}}}"
