"""Conditional labeling and null-safe comparison expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)
