"""Skew-aware window functions that stay parallel when one group is very large.

Regular groups use a standard Spark window. Hot groups are range-partitioned by the sort order; each
partition is processed by its own task, starting from the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from clickrank.functions.numeric import as_column
from clickrank.functions.reshape import alias_columns
from clickrank.operators.skew import HotKeys, find_hot_keys, salted_join
from clickrank.sources.scratch import stored


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose function can also merge its partial results, such as sum or max."""

    fold: Callable[[Column | str], Column]
    value: Column
    start: int | None = None

    def of(self, partial_col: str) -> RunningAggregate:
        """Return the same aggregate applied to a column of partial results."""
        return RunningAggregate(self.fold, col(partial_col), self.start)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(F.sum, as_column(value), 0)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for the first row."""
    return RunningAggregate(F.max, as_column(value))


def with_group_totals(rows: DataFrame, hot: HotKeys, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. `hot` specifies the grouping columns."""

    def aggregate_regular(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*hot.columns)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def aggregate_hot(df: DataFrame) -> DataFrame:
        # A struct join key is null-safe. One row per hot key is small enough to broadcast.
        df = df.withColumn("_group", struct(*hot.columns))
        totals = df.groupBy("_group").agg(*alias_columns(aggregates))
        return df.drop(*aggregates).join(broadcast(totals), "_group").drop("_group")

    return hot.route(rows, aggregate_regular, aggregate_hot)


def with_ranks(
    rows: DataFrame, hot: HotKeys, orders: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add a 1-based row number per group for each sort order. The orders must not have ties."""

    def rank_regular(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*hot.columns)
        return df.withColumns(
            {
                name: row_number().over(window.orderBy(*order))
                for name, order in orders.items()
            }
        )

    def rank_hot(df: DataFrame) -> DataFrame:
        for name, order in orders.items():
            df = _rank_by_range(df, hot, order, name)
        return df

    return hot.route(rows, rank_regular, rank_hot)


def with_running_totals(
    rows: DataFrame,
    hot: HotKeys,
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each group, excluding the current row.

    A group's rows must not tie in `order`, so aggregate tied rows first.
    """
    return hot.route(
        rows,
        lambda df: _running_totals_by_window(
            df, aggregates, Window.partitionBy(*hot.columns).orderBy(*order)
        ),
        lambda df: _running_totals_by_range(df, hot, order, aggregates),
    )


def with_sum_below(
    rows: DataFrame, hot: HotKeys, level_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add the sum of `value` over the group's rows with a strictly smaller integer `level_col`."""

    def sum_regular(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*hot.columns).orderBy(
            col(level_col).cast("decimal(20, 0)")
        )
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn(
            output_col, coalesce(F.sum(value).over(preceding_window), lit(0))
        )

    def sum_hot(df: DataFrame) -> DataFrame:
        level_totals = df.groupBy(*hot.columns, level_col).agg(
            F.sum(value).alias(output_col)
        )
        running_totals = _running_totals_by_range(
            level_totals, hot, [level_col], {output_col: running_sum(output_col)}
        )
        return salted_join(
            df, running_totals, find_hot_keys(df, *hot.columns, level_col)
        )

    return hot.route(rows, sum_regular, sum_hot)


def _running_totals_by_window(
    rows: DataFrame, aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: coalesce(agg.fold(agg.value).over(preceding_window), lit(agg.start))
            for name, agg in aggregates.items()
        }
    )


def _range_partition(
    rows: DataFrame, hot: HotKeys, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows. Materialize the result, as Spark resamples boundaries per plan."""
    partitioned = rows.repartitionByRange(hot.all_pieces, *hot.columns, *order)
    return partitioned.withColumn("_slice", spark_partition_id())


def _rank_by_range(
    rows: DataFrame, hot: HotKeys, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Rank hot groups by position in the partition plus the group's row count in earlier ones."""
    partitioned = stored(
        _range_partition(rows, hot, order)
        .sortWithinPartitions(*hot.columns, *order)
        .withColumn("_place", monotonically_increasing_id())
    )
    # Each boundary splits at most one group, so there are at most (partitions + hot groups) offsets.
    join_key = struct(*hot.columns, "_slice").alias("_part")
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*hot.columns).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*hot.columns, "_slice")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
        .select(join_key, (cumulative_count - col("_last")).alias("_shift"))
    )
    return (
        partitioned.select("*", join_key)
        .join(broadcast(offsets), "_part")
        .withColumn(output_col, (col("_place") + col("_shift")).cast("int"))
        .drop("_part", "_slice", "_place", "_shift")
    )


def _running_totals_by_range(
    rows: DataFrame,
    hot: HotKeys,
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates for hot groups, with one range partition per task."""
    keys = hot.columns
    values = {name: agg.value for name, agg in aggregates.items()}
    partitioned = stored(_range_partition(rows, hot, order).withColumns(values))
    merge_aggregates = {name: agg.of(name) for name, agg in aggregates.items()}

    # Prepend an offset row to each partition, holding the totals of the preceding partitions.
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *[agg.fold(name).alias(name) for name, agg in aggregates.items()]
    )
    offsets = _running_totals_by_window(
        partition_totals, merge_aggregates, Window.partitionBy(*keys).orderBy("_slice")
    )
    combined = partitioned.withColumn("_real", lit(True)).unionByName(
        offsets.withColumn("_real", lit(False)), allowMissingColumns=True
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy("_real", *order)
    return (
        _running_totals_by_window(combined, merge_aggregates, partition_window)
        .where("_real")
        .drop("_real", "_slice")
    )
