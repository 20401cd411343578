"""Per-key row selection and list aggregation, both using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_sorted(column: str, where: Column | None = None) -> Column:
    """Aggregate a column into a sorted array, keeping duplicates and placing nulls last."""
    condition = F.lit(True) if where is None else where
    nulls = F.array_repeat(
        F.lit(None), F.count_if(condition & F.isnull(column)).cast("int")
    )
    return F.concat(
        F.sort_array(F.collect_list(F.when(condition, F.col(column)))), nulls
    )


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``rank_cols`` for each key. Nulls rank lowest.

    The remaining columns break ties, so the result never depends on row order. Unlike a ranking
    window, this does not shuffle all rows of a key to one task.
    """
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *rank_cols)
    ]
    top_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*rank_cols, *other_cols)).alias("_best")
    )
    return top_rows.select(*key_cols, "_best.*").select(*df.columns)
