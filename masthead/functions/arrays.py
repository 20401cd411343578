"""Helpers for building per-row array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not apply subexpression elimination to lambda bodies. Without this binding, an array
    referenced inside a lambda is recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sums or maxima of ``numbers``, in O(n log n) steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
    return F.aggregate(exponents, F.array_prepend(numbers, 0), scan_step)
