"""Numeric expressions that safely handle nulls, NaN and infinities."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, exp, isnan, lit, when

from clickrank.settings import Prior

# Sentinel that some loggers write for a missing timestamp. Subtracting from it overflows.
MIN_BIGINT = -(2**63)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return is_true(F.abs(value) < float("inf"))


def all_finite(values: Iterable[Column | str]) -> Column:
    """Return true if every value is finite."""
    return reduce(and_, map(is_finite, values))


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def valid_price(price: Column | str = "price") -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when(is_finite(price) & (as_column(price) > 0), as_column(price))


def logistic(value: Column) -> Column:
    """Compute the logistic sigmoid, 1 / (1 + exp(-value))."""
    return 1 / (1 + exp(-value))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Compute floor(value / divisor) using integer arithmetic, which is exact for any bigint."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def smoothed_rate(
    successes: Column | str, impressions: Column | str, prior: Prior
) -> Column:
    """Compute a success rate smoothed towards the prior. Null counts yield the prior mean."""
    smoothed_successes = coalesce(successes, lit(0)) + float(prior.successes)
    return smoothed_successes / (
        coalesce(impressions, lit(0)) + float(prior.impressions)
    )
