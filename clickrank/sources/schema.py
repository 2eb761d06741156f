"""Source schemas and column validation.

Jobs refer to columns by role, a canonical name such as `search_id` or `clicked`. Source columns
with other names are renamed once, at ingestion, by `map_roles`. Each operator then calls
`require_columns` for only the roles it reads, so an invalid schema fails before any processing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clickrank.errors import SchemaError

# Declared schemas of the source tables, used for streaming reads.
SCHEMAS = {
    "impressions": (
        "search_id bigint, user_id bigint, city_id bigint, day int, ts bigint, is_explore boolean, "
        "item_id bigint, position int, price double, prod_score double, clicked boolean, "
        "booked boolean, true_relevance double, grade int, logged_at timestamp"
    ),
    "searches": (
        "search_id bigint, user_id bigint, city_id bigint, day int, ts bigint, is_explore boolean, "
        "device string"
    ),
    "listings": "item_id bigint, city_id bigint, quality double, price double, description string",
    "candidates": (
        "search_id bigint, item_id bigint, price double, prod_score double, true_relevance double"
    ),
    "challenger_scores": (
        "search_id bigint, item_id bigint, neural_score double, linear_score double, "
        "rule_score double"
    ),
    "feedback_events": (
        "event_id bigint, search_id bigint, item_id bigint, kind string, ts bigint, "
        "received_at timestamp"
    ),
    "app_pages": (
        "page_key string, revision int, visitor string, market bigint, shown_at timestamp, "
        "arm string, results array<struct<listing: string, cents: bigint, tapped: boolean, "
        "reserved: boolean>>, uploaded_at timestamp"
    ),
}


@dataclass(frozen=True)
class ColumnType:
    """The Spark data types allowed for a role."""

    description: str
    types: tuple[type[DataType], ...]


KEY = ColumnType("an integer or a string", (IntegralType, StringType))
INTEGER = ColumnType("an integer", (IntegralType,))
NUMBER = ColumnType("a number", (NumericType,))
BOOLEAN = ColumnType("a boolean", (BooleanType,))
STRING = ColumnType("a string", (StringType,))
TIMESTAMP = ColumnType("a timestamp", (TimestampType,))
TIME = ColumnType(
    "an integer or a timestamp", (IntegralType, TimestampType, TimestampNTZType)
)
ARRAY = ColumnType("an array", (ArrayType,))

_ROLES_BY_TYPE = {
    KEY: "search_id item_id user_id city_id event_id page_key market listing",
    INTEGER: "day ts position grade revision",
    BOOLEAN: "is_explore clicked booked tapped reserved",
    STRING: "device kind arm visitor",
    TIMESTAMP: "logged_at received_at shown_at uploaded_at",
    ARRAY: "results",
}
_TYPE_BY_ROLE = {
    role: col_type
    for col_type, roles in _ROLES_BY_TYPE.items()
    for role in roles.split()
}


def require_columns(
    source: DataFrame | StructType, *roles: str, **overrides: ColumnType
) -> None:
    """Raise a single `SchemaError` listing any missing columns and type mismatches.

    Columns that are not known roles, such as prices, scores or features, must be numeric. Keyword
    arguments override a role's default type.
    """
    schema = source.schema if isinstance(source, DataFrame) else source
    actual_types = {field.name: field.dataType for field in schema}
    expected_types = {
        role: _TYPE_BY_ROLE.get(role, NUMBER) for role in roles
    } | overrides
    errors = []
    for name, expected in expected_types.items():
        if name not in actual_types:
            errors.append(f"column '{name}' is missing")
        elif not isinstance(actual_types[name], expected.types):
            actual = actual_types[name].simpleString()
            errors.append(
                f"column '{name}' must be {expected.description}, not {actual}"
            )
    if errors:
        raise SchemaError(f"{'; '.join(errors)} (found: {', '.join(actual_types)})")


def project(df: DataFrame, *roles: str) -> DataFrame:
    """Select the given columns after validating them with `require_columns`."""
    require_columns(df, *roles)
    return df.select(*roles)


def map_roles(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Rename source columns to their roles using a {role: column} mapping."""
    errors = [
        f"column '{column}' for the role '{role}' is missing"
        for role, column in roles.items()
        if column not in df.columns
    ] + [
        f"the role '{role}' is already taken by a column of that name"
        for role in roles
        if role in df.columns and role not in roles.values()
    ]
    if len(set(roles.values())) < len(roles):
        errors.append("a column can have only one role")
    if errors:
        raise SchemaError(f"{'; '.join(errors)} (found: {', '.join(df.columns)})")
    role_by_column = {column: role for role, column in roles.items()}
    return df.toDF(*[role_by_column.get(column, column) for column in df.columns])
