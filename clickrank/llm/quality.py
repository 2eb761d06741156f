"""Quality filtering and boilerplate removal using only native DataFrame operations.

Menus, banners and notices are detected as lines that occur in many documents from the same host.
These lines are removed, and documents with too little remaining text are rejected, as are very
short or highly repetitive documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickrank.functions.reshape import named_struct
from clickrank.llm.corpus import (
    join_lookup,
    evaluate_once,
    select_texts,
    row_struct,
    split_on_whitespace,
)
from clickrank.sources.schema import KEY, require_columns
from clickrank.sources.scratch import stored, materialize_result

REPEAT_WINDOW = 5

_SYMBOLS = r"[#*$%&|<>]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are integers so that results never depend on rounding.

    A line is boilerplate if it occurs in more than `max_line_documents` of its host's documents and
    in more than `max_line_percent` of them. A document is rejected if boilerplate removal leaves
    fewer than `min_words` words, or less than `min_remaining_percent` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_percent: int = 1
    min_remaining_percent: int = 30


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the quality metrics, filter result and `clean_text` for each input row.

    - `n_words`, `word_chars` and `n_symbols` count words, their code points, and any of `#*$%&|<>`.
    - `n_dup_lines` counts the non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words` counts the words covered by 5-grams that occur more than once in the text.
    - `base_failed` is true if the text is too short (including empty) or too repetitive.
    - `n_removed_lines` and `n_removed_words` count the boilerplate removed.
    - `kept` is true if the document passes the base checks and retains enough text after cleaning.

    Boilerplate matching ignores case, whitespace and numeric values. Rows with identical text count
    as one document, so duplicates do not turn a text into boilerplate. Rows with a null host are
    grouped as one separate host.
    """
    return _apply_quality_rules(docs_df, rules, host_col).drop("row")


def filter_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with boilerplate removed from `text`."""
    cleaned_row = col("row").withField("text", col("clean_text")).alias("row")
    return (
        _apply_quality_rules(docs_df, rules, host_col)
        .where("kept")
        .select(cleaned_row)
        .select("row.*")
    )


def _apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    require_columns(docs_df, **{host_col: KEY})
    doc_key = named_struct(
        doc_id=col("doc_id"), host=col("host"), content=xxhash64("text")
    )
    keyed_df = select_texts(
        docs_df, xxhash64(host_col).alias("host"), row_struct()
    ).withColumn("identity", doc_key)
    boilerplate_df = materialize_result(
        docs_df.sparkSession, lambda: _find_boilerplate_lines(keyed_df, rules)
    )

    # Use a generator so the metrics are computed once, however many filters reference them.
    metrics_df = keyed_df.select(
        "*",
        inline(transform(array(split_on_whitespace(col("text"))), _quality_metrics)),
    )
    num_words = col("n_words")
    num_removed = coalesce("removed_words", lit(0))
    base_failed = (num_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    num_remaining = num_words - num_removed
    too_few_remaining = (num_remaining < rules.min_words) | (
        100 * num_remaining < rules.min_remaining_percent * num_words
    )
    return join_lookup(
        metrics_df, boilerplate_df, "identity", entries=size("removed_lines")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        num_removed.alias("n_removed_words"),
        _remove_lines(col("text"), col("removed_lines")).alias("clean_text"),
        "row",
    )


def _find_boilerplate_lines(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` (indices) and `removed_words` (count) per document with boilerplate."""
    exploded_lines = posexplode(split("text", "\n")).alias("number", "content")
    normalised_words = split_on_whitespace(
        regexp_replace(lower("content"), "[0-9]+", "0")
    )
    lines_df = stored(
        docs_df.select("identity", "host", exploded_lines)
        .where(_has_word(col("content")))
        .withColumn("words", normalised_words)
        .select(
            "identity",
            "host",
            "number",
            xxhash64("host", "words").alias("line"),
            size("words").alias("words"),
        )
    )
    doc_count = count_distinct("identity.content")
    host_counts_df = stored(
        lines_df.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    frequent_lines_df = stored(
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .where(col("documents") > rules.max_line_documents)
    )
    boilerplate_df = (
        join_lookup(
            frequent_lines_df, host_counts_df, "host", "inner", spread_by="line"
        )
        .where(100 * col("documents") > rules.max_line_percent * col("host_documents"))
        .select("line")
    )
    return (
        join_lookup(
            lines_df, stored(boilerplate_df), "line", "left_semi", spread_by="identity"
        )
        .groupBy("identity")
        .agg(collect_set(struct("number", "words")).alias("lines"))
        .select(
            "identity",
            col("lines.number").alias("removed_lines"),
            _array_sum(col("lines.words")).alias("removed_words"),
        )
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def _quality_metrics(words: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(_SYMBOLS)),
        "n_dup_lines": evaluate_once(
            F.filter(split("text", "\n"), _has_word), count_duplicates
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_ngram_words(words)
        ).otherwise(0),
    }
    return named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting within the row.

    N-grams are first sorted as integers that pack a truncated hash followed by the position. Only
    those with a duplicate hash are then built as strings and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return named_struct(window=concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    ngram_codes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), encode_ngram)
    candidates = _filter_duplicate_keys(
        ngram_codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["window"]
    )
    return evaluate_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate key. Sorting the values must make equal keys adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return evaluate_once(sort_array(values), filter_sorted)


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
