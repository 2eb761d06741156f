"""Helpers for building structs and arrays and unpivoting columns into rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in the mapping with its key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles, passed as JSON to avoid one JVM call per value."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with its fields as columns.

    Reports use this to compute all variants (rankers, cutoffs) in a single aggregation and then
    unpivot them. Every variant produces a row, even if the input is empty.
    """
    return inline(array(*structs))
