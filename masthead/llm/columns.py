"""Shared column expressions for text and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    """Return the word count as a long, or 0 for null."""
    return F.size(extract_words(text)).cast("long")


def total(values: Column, data_type: str = "long") -> Column:
    """Sum an array as ``data_type``, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def indices(start: Column, stop: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )
