"""Data quality checks that reject a feed before any table is modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.errors import LoadRefused


def require_min_count(count: int, floor: int, description: str) -> None:
    """Raise ``LoadRefused`` if ``count`` is below ``floor``, which suggests a truncated feed."""
    if count < floor:
        raise LoadRefused(f"{count:,} {description}, but the floor is {floor:,}")


def require_unique_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``LoadRefused`` on a null or duplicate key, which would make a merge ambiguous."""
    is_invalid = F.col("count") > 1
    for column in key_cols:
        is_invalid |= F.isnull(column)
    example = df.groupBy(*key_cols).count().filter(is_invalid).first()
    if example:
        raise LoadRefused(
            f"null or repeated key in the feed, for example {example.asDict()}"
        )


def find_invalid_keys(
    df: DataFrame, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``row_count`` and ``variant_count``.

    Variants are distinct combinations of ``value_cols``, so a count of 1 means exact duplicates.
    """
    variants = df.groupBy(F.col(key_col).alias("key_value"), *value_cols).count()
    key_counts = variants.groupBy("key_value").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    )
    return key_counts.filter(F.isnull("key_value") | (F.col("row_count") > 1))


def min_count_from_stored(stored: DataFrame) -> int:
    """Return a minimum row count that scales with the table: half the stored rows, rounded up."""
    return (stored.count() + 1) // 2
