"""Deduplicate results and partition them by search, as input to the ranking operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, first, lit, row_number, when, xxhash64

from clickrank.errors import SchemaError
from clickrank.functions.orderings import by_score
from clickrank.operators.skew import (
    HotKeys,
    find_hot_keys,
    salt,
    salted_join,
    scan_hot_keys,
    required_task_count,
)
from clickrank.operators.windows import with_group_totals, with_ranks
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored

# Deduplication key: rows that match on these columns are redelivered duplicates of one result.
RESULT_KEY = ["search_id", "item_id"]

# Hashing assigns whole output partitions to tasks unevenly, so size each task for this multiple of
# the average load.
_HEADROOM = 4


def rank_column_name(ordering: str) -> str:
    """Return the name of the rank column for a score or other ordering."""
    return f"{ordering}_rank"


def distinct_searches(searches_df: DataFrame, *columns: str) -> DataFrame:
    """Select `search_id` and the given columns, deduplicated by `search_id`."""
    require_columns(searches_df, "search_id", *columns)
    return searches_df.select("search_id", *columns).dropDuplicates(["search_id"])


def join_results_with_scores(log: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Deduplicate the log and the scores, then inner-join them on `RESULT_KEY`."""
    require_columns(log, *RESULT_KEY)
    require_columns(scores_df, *RESULT_KEY)
    return log.dropDuplicates(RESULT_KEY).join(
        scores_df.dropDuplicates(RESULT_KEY), RESULT_KEY
    )


def deduplicate_by_day(
    log: DataFrame, merge: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Merge duplicate results, using the same shuffle to partition the log for writing by day.

    `merge` receives a DataFrame and its grouping columns. Rows are range-partitioned by day and
    search. This keeps each page's rows together, so their repeated values compress well.
    """
    key_cols = ["day", *RESULT_KEY]
    hot = find_hot_keys(log, *RESULT_KEY)
    num_partitions = required_task_count(log, hot.table_rows)
    return hot.route(
        log,
        lambda df: merge(df.repartitionByRange(num_partitions, *key_cols), key_cols),
        lambda df: merge(df, key_cols),
    )


def new_results(
    log: DataFrame, known: DataFrame | None, filing: Sequence[str]
) -> DataFrame:
    """Return the deduplicated results in `log` but not in `known`, partitioned for writing.

    `filing` lists the output partition columns. Duplicates share a partition, so one shuffle on
    those columns colocates them with each other and with any matching key in `known`. Each page's
    rows stay together, so their repeated values compress well. Large partitions are salted by
    search, and hot searches also by item.
    """
    df = log.withColumn("_new", lit(True))
    if known is not None:
        existing_keys_df = stored(
            known.select(*RESULT_KEY, *filing).dropna(subset=RESULT_KEY)
        )
        df = df.unionByName(
            existing_keys_df.withColumn("_new", lit(False)), allowMissingColumns=True
        )

    hot_searches, hot_partitions = scan_hot_keys(df, ["search_id"], filing)
    # Duplicates of a single row can make a search hot, so deduplicate hot searches first to
    # benefit from map-side aggregation.
    df = hot_searches.route(
        df,
        lambda regular_df: regular_df,
        lambda hot_df: hot_df.dropDuplicates([*RESULT_KEY, "_new"]),
    )
    if hot_partitions:
        salt_hash = xxhash64("search_id", when(hot_searches.holds(), col("item_id")))
        df = df.withColumn("_piece", salt(hot_partitions, salt_hash))
        hot_partitions = hot_partitions.split_by("_piece")

    # Existing keys sort first, so new rows that duplicate them are dropped.
    dedup_window = Window.partitionBy(*hot_partitions.columns, *RESULT_KEY).orderBy(
        "_new"
    )
    return (
        hot_partitions.weighing(_HEADROOM)
        .shuffled(df)
        .withColumn("_copy", row_number().over(dedup_window))
        .where((col("_copy") == 1) & col("_new"))
        .select(*log.columns)
    )


@dataclass(frozen=True)
class Pages:
    """Deduplicated search results, partitioned for per-search operations.

    Regular searches are shuffled once. Deduplication, any number of rankings and per-search
    aggregations all reuse that shuffle. Hot searches, if any, are isolated in a second entry of
    `parts`, so skew handling adds no overhead to the others.
    """

    parts: Sequence[tuple[DataFrame, HotKeys]]

    @classmethod
    def of(cls, results: Results, *columns: str, hot: HotKeys | None = None) -> Pages:
        """Group results by search, keeping the key and the given columns (all by default).

        Pass `hot` to skip the hot key scan if the hot searches are already known.
        """

        def select_columns(df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
            require_columns(df, *RESULT_KEY, *columns)
            return (
                df.select(*dict.fromkeys([*RESULT_KEY, *key_cols, *columns]))
                if columns
                else df
            )

        if isinstance(results, Pages):
            return results.map(lambda df: select_columns(df, results.key))
        return cls._merged(
            select_columns(results), hot, lambda df: df.dropDuplicates(RESULT_KEY)
        )

    @classmethod
    def with_scores(cls, log: DataFrame, scores_df: DataFrame) -> Pages:
        """Group a log by search and add offline scores, which are null for unscored results.

        The inputs are unioned and aggregated rather than joined, so each is shuffled only once.
        """
        require_columns(log, *RESULT_KEY)
        require_columns(scores_df, *RESULT_KEY)
        conflicting_cols = set(log.columns) & set(scores_df.columns) - set(RESULT_KEY)
        if conflicting_cols:
            raise SchemaError(
                f"both the log and the scores have {', '.join(sorted(conflicting_cols))}"
            )
        union_df = log.withColumn("_shown", lit(True)).unionByName(scores_df, True)
        agg_exprs = [
            first(column, ignorenulls=True).alias(column)
            for column in union_df.columns
            if column not in RESULT_KEY
        ]

        def merge(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*RESULT_KEY).agg(*agg_exprs).where("_shown").drop("_shown")
            )

        return cls._merged(union_df, None, merge)

    @classmethod
    def _merged(
        cls, df: DataFrame, hot: HotKeys | None, merge: Callable[[DataFrame], DataFrame]
    ) -> Pages:
        if hot is None:
            hot = find_hot_keys(df, "search_id")
        no_hot_keys = HotKeys(hot.types, table_rows=hot.table_rows)
        if not hot:
            return cls([(merge(hot.shuffled(df)), no_hot_keys)])
        regular_df = merge(hot.shuffled(df.where(~hot.holds())))
        hot_df = stored(merge(df.where(hot.holds())))
        # Rescan, since searches that were hot only because of duplicates no longer are.
        remaining_hot_keys = replace(find_hot_keys(hot_df, "search_id"), exclusive=True)
        return cls([(regular_df, no_hot_keys), (hot_df, remaining_hot_keys)])

    @property
    def rows(self) -> DataFrame:
        """The union of all parts as one DataFrame."""
        return reduce(lambda acc, df: acc.unionByName(df), [df for df, _ in self.parts])

    @property
    def key(self) -> list[str]:
        """The columns that identify a page: `search_id` plus any additional hot key columns."""
        return self.parts[0][1].columns

    @property
    def input_rows(self) -> float:
        """The estimated input row count, or 0 if the input fits in one task."""
        return self.parts[0][1].table_rows

    def apply(self, transform: Callable[[DataFrame, HotKeys], DataFrame]) -> Pages:
        """Apply a per-search transformation that receives each part's DataFrame and hot keys."""
        return Pages([(transform(df, hot), hot) for df, hot in self.parts])

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Pages:
        """Apply a row-wise transformation to each part."""
        return self.apply(lambda df, _: transform(df))

    def with_columns(self, columns: Mapping[str, Column]) -> Pages:
        """Add or replace columns."""
        return self.map(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> Pages:
        """Filter the results by `condition`."""
        return self.map(lambda df: df.where(condition))

    def ranked(self, orderings: Mapping[str, Column]) -> Pages:
        """Add a 1-based rank for each {rank column: ordering}, breaking ties by lower `item_id`."""
        sort_orders = {
            name: [order, asc("item_id")] for name, order in orderings.items()
        }
        return self.apply(partial(with_ranks, orders=sort_orders))

    def ranked_by(self, scores: Iterable[str]) -> Pages:
        """Add a rank column named `rank_column_name(score)` for each score."""
        return self.ranked(
            {rank_column_name(score): by_score(score) for score in scores}
        )

    def with_totals(self, **aggregates: Column) -> Pages:
        """Add per-search aggregates to each result."""
        return self.apply(partial(with_group_totals, **aggregates))

    def join(self, per_search_df: DataFrame, how: str = "left") -> Pages:
        """Join a DataFrame that has one row per `search_id`."""
        return self.apply(
            lambda df, hot: salted_join(df, per_search_df, hot, how, "item_id")
        )


# Input to ranking operators: a DataFrame that may contain duplicates, or already grouped `Pages`.
Results = DataFrame | Pages


def rerank(results: Results, rank_to_score: Mapping[str, str]) -> DataFrame:
    """Deduplicate the results and add a 1-based rank for each {rank column: score column}.

    NaN scores sort first and null scores last. Ties are broken by lower `item_id`.
    """
    pages = Pages.of(results)
    require_columns(pages.rows, *rank_to_score.values())
    return pages.ranked(
        {rank_col: by_score(score) for rank_col, score in rank_to_score.items()}
    ).rows
