"""Key-based merge operations that take a table's current rows and return its next version.

Source keys must be unique; use ``guards.require_unique_key`` to validate a feed. On a match,
source values overwrite target values even when they are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.functions.choice import first_matching_label

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
ADDED = "added"
REMOVED = "removed"
SAME = "same"
CHANGED = "changed"


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _filter_by_key(df, other, key_cols, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _filter_by_key(df, other, key_cols, "left_anti")


def filter_new_or_higher_ranked(
    df: DataFrame, stored: DataFrame, key_cols: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is new or whose ``rank_cols`` exceed the stored row's."""
    stored_ranks = stored.select(*key_cols, F.struct(*rank_cols).alias("_to_beat"))
    is_new_or_higher = F.isnull("_to_beat") | (F.struct(*rank_cols) > F.col("_to_beat"))
    return (
        df.join(stored_ranks, list(key_cols), "left")
        .filter(is_new_or_higher)
        .drop("_to_beat")
    )


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Insert rows with new keys, replace matched rows and keep the rest."""
    return anti_join(target, source, key_cols).unionByName(source)


def insert_if_absent(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, filling missing columns with null. Existing rows are unchanged."""
    return target.unionByName(
        anti_join(source, target, key_cols), allowMissingColumns=True
    )


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    action: str | None = None,
) -> DataFrame:
    """Update matched rows with the source's columns, and insert new keys with other columns null.

    If given, ``action`` names a column recording whether each row was kept, updated or inserted.
    """
    return _merge_columns(target, source, key_cols, "full", action)


def update_matched(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Update matched rows with the source's columns, ignoring unmatched source rows."""
    return _merge_columns(target, source, key_cols, "left", action=None)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return target.filter(~condition.eqNullSafe(True))


def diff_by_key(old: DataFrame, new: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compare two versions of a table by key.

    Returns the key, the new values, the previous values as ``old_<column>``, and ``outcome``:
    added, removed, same or changed.
    """
    value_cols = [column for column in new.columns if column not in key_cols]
    before = old.select(*key_cols, F.struct(*value_cols).alias("before"))
    after = new.select(*key_cols, F.struct(*value_cols).alias("after"))
    outcomes = {
        ADDED: F.isnull("before"),
        REMOVED: F.isnull("after"),
        SAME: F.equal_null("before", "after"),
    }
    return after.join(before, list(key_cols), "full").select(
        *key_cols,
        "after.*",
        *(F.col("before")[column].alias(f"old_{column}") for column in value_cols),
        first_matching_label(outcomes, CHANGED).alias("outcome"),
    )


def _filter_by_key(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(F.col(column).alias(f"_other_{column}") for column in key_cols)
    )
    return df.join(
        other_keys,
        [F.equal_null(column, f"_other_{column}") for column in key_cols],
        how,
    )


def _merge_columns(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    how: str,
    action: str | None,
) -> DataFrame:
    update_cols = [column for column in source.columns if column not in key_cols]
    updates = source.select(*key_cols, F.struct(*update_cols).alias("_new"))
    joined = target.withColumn("_stored", F.lit(True)).join(
        updates, list(key_cols), how
    )
    in_source = F.isnotnull("_new")
    assignments = {
        column: F.when(in_source, F.col("_new")[column]).otherwise(F.col(column))
        for column in update_cols
    }
    if action:
        assignments[action] = first_matching_label(
            {INSERTED: F.isnull("_stored"), UPDATED: in_source}, KEPT
        )
    return joined.withColumns(assignments).drop("_stored", "_new")
