"""Helpers for building small tables and comparing results."""

import io
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from masthead.schemas import CORE_TABLES


def make_arrow_table(columns: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the DDL schema ``columns``, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame, where ``columns`` is a DDL schema or the name of a core table."""
    columns = CORE_TABLES[columns].columns if columns in CORE_TABLES else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), columns)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all core tables as Parquet files. Those missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in CORE_TABLES.items():
        pq.write_table(
            make_arrow_table(table.columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the ``run_sql`` result as tuples, sorted the same way as ``collect_rows``."""
    columns = run_sql(query, data_dir).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=repr)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} rows too many, such as {list(extra)[:3]};"
        f" {missing.total()} missing, such as {list(missing)[:3]}"
    )


def _column_types(table: pa.Table) -> list[tuple]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    def normalize_value(column: str, value: object) -> object:
        if column == "node_json":
            return json.dumps(json.loads(value), sort_keys=True)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )
