"""Helpers for creating, unioning and filtering DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return spark.range(0).limit(0).to(StructType.fromDDL(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a ``where`` below the projection by inlining each column's expression at every
    reference. Using a generator that emits zero or one row avoids this predicate pushdown.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of ``column``.

    The maximum is collected first, so the filter is pushed down to the scan and skips other files.
    """
    return df.filter(F.col(column) == F.lit(df.agg(F.max(column)).first()[0]))
