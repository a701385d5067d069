"""Helpers for Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body reuses it."""
    return transform(array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: coalesce(x + get(acc, i - stride), x))

    def scan(values: Column) -> Column:
        max_level = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), values, scan_step)

    return let(numbers, scan)
