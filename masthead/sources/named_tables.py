"""Manage tables in the Spark catalog for SQL consumers."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead import scratch
from masthead.operators.frames import union_all


def register(spark: SparkSession, name: str, folder: str, columns: str) -> None:
    """Create an external table over a Parquet folder, or update its location if it exists.

    The switch is a single catalog update and leaves the previous version's files untouched.
    """
    params = {"name": name, "folder": folder}
    if spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", params)
    else:
        statement = (
            f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING parquet LOCATION :folder"
        )
        spark.sql(statement, params)


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Save ``df`` as a catalog table that is dropped on exit, even after a failure."""
    spark = df.sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    with scratch.temporary_folder(spark, "table") as folder:
        try:
            df.write.saveAsTable(name, format="parquet", path=f"{folder}/{name}")
            yield spark.table(name)
        finally:
            unregister(spark, name)


def analyze(spark: SparkSession, name: str) -> None:
    """Compute table and column statistics and store them in the catalog."""
    spark.sql(
        "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS FOR ALL COLUMNS",
        {"name": name},
    )


def get_column_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return the catalog statistics of an analyzed table, one row per column."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    row_count = json.loads(details.first().json_metadata)["statistics"]["num_rows"]

    def describe_column(column: str) -> DataFrame:
        statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) `{column}`"
        return spark.sql(statement, {"name": name}).withColumn(
            "column_name", F.lit(column)
        )

    def extract_statistic(statistic: str) -> Column:
        value = F.col("info_value").try_cast("bigint")
        return F.max(F.when(F.col("info_name") == statistic, value))

    column_details = union_all(map(describe_column, spark.table(name).columns))
    return column_details.groupBy("column_name").agg(
        F.lit(row_count).cast("bigint").alias("row_count"),
        extract_statistic("num_nulls").alias("null_count"),
        extract_statistic("distinct_count").alias("distinct_count"),
        extract_statistic("min").alias("min_value"),
        extract_statistic("max").alias("max_value"),
    )
