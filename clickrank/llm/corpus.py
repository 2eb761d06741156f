"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    transform,
    translate,
    when,
)

from clickrank.functions.numeric import total
from clickrank.operators.skew import find_hot_keys, salted_join
from clickrank.sources.schema import INTEGER, STRING, require_columns

# Session config key for the maximum number of entries in a broadcast table.
BROADCAST_ROWS_SETTING = "spark.clickrank.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def validate_document_schema(docs: DataFrame) -> None:
    """Raise `SchemaError` unless `docs` has an integer `doc_id` and a string `text` column."""
    require_columns(docs, doc_id=INTEGER, text=STRING)


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as empty strings, and any extra columns."""
    validate_document_schema(docs)
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def row_struct() -> Column:
    """Pack all columns into a struct named `row` to pass them through an operator."""
    return struct("*").alias("row")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is several times faster than `translate` and equivalent for ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]+"), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in an array lambda."""
    return transform(array(value), lambda x: func(x))[0]


def fold_id(num_folds: int) -> Column:
    """Assign each document to a fold: the CRC-32 of its ID as a string, modulo `num_folds`."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def is_broadcastable(df: DataFrame, entries: Column | int = 1) -> bool:
    """Check whether a narrow table is within the broadcast threshold, counting `entries` per row."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return df.agg(total(lit(entries))).first()[0] <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    spread_by: str | None = None,
    entries: Column | int = 1,
) -> DataFrame:
    """Join a narrow, materialized lookup table to `df`, by broadcast if small or else by shuffle.

    If the join key is skewed, set `spread_by` to a column that distinguishes rows sharing a key,
    and hot keys will be salted. For lookup rows that contain arrays, `entries` is how much each
    row counts towards the broadcast threshold.
    """
    if is_broadcastable(lookup_df, entries):
        return df.join(broadcast(lookup_df), join_key, how)
    if spread_by is None:
        return df.join(lookup_df, join_key, how)
    return salted_join(df, lookup_df, find_hot_keys(df, join_key), how, spread_by)
