"""Count inversions (discordant pairs) between two rankings without enumerating the pairs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    when,
)

from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import Pages, rank_column_name
from clickrank.operators.skew import HotKeys
from clickrank.sources.scratch import stored

# Pages up to SHORT_PAGE rows use bitmasks; longer pages use a block size of at least MIN_BLOCK.
SHORT_PAGE = 1_024
MIN_BLOCK = 16_384

_MAX_BLOCKS = 1_000
_WORD_SHIFT = 6

ColumnPairs = Mapping[str, tuple[str, str]]


def ranks_and_inversions(pages: Pages, score_pairs: ColumnPairs) -> DataFrame:
    """Return the rows of multi-result searches with page `size`, score ranks and inversion counts.

    For each `name` in `score_pairs`, summing column `name` over a search gives the number of
    inversions between its two scores. Extra rows that only hold a partial count have null ranks.
    """
    score_cols = sorted(
        {score_col for pair in score_pairs.values() for score_col in pair}
    )
    pairs = {
        name: (rank_column_name(a), rank_column_name(b))
        for name, (a, b) in score_pairs.items()
    }
    ranked = (
        pages.ranked_by(score_cols).with_totals(size=count("*")).where(col("size") > 1)
    )
    is_long = col("size") > SHORT_PAGE

    def count_short_page_inversions(rows: DataFrame, hot: HotKeys) -> DataFrame:
        if not hot:
            return _count_inversions_by_bitmask(rows, pairs)
        short_page_counts = _count_inversions_by_bitmask(rows.where(~is_long), pairs)
        return short_page_counts.unionByName(
            rows.where(is_long), allowMissingColumns=True
        )

    # Materialize so that filtering for long pages does not repeat the shuffle and ranking.
    counted = stored(ranked.apply(count_short_page_inversions).rows.drop(*score_cols))
    return counted.unionByName(
        _count_inversions_by_block(counted.where(is_long), pairs),
        allowMissingColumns=True,
    )


def _count_inversions_by_bitmask(rows: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """For each result, count those ranked above it in the first ranking but below it in the second.

    The second ranking is split into 64-bit words, one bit per rank. Preceding results in the same
    word are tracked in a bitmask, and those in later words are counted directly. A typical page
    fits in one word. Long pages pass through with null counts.
    """
    word = col("word")
    is_short = col("size") <= SHORT_PAGE
    last_word = when(is_short, shiftright(col("size") - 1, _WORD_SHIFT)).otherwise(0)
    inversions = {}
    for name, (first_rank, second_rank) in pairs.items():
        window = Window.partitionBy("search_id", word).orderBy(first_rank)
        rank_index = col(second_rank) - 1
        rank_word = shiftright(rank_index, _WORD_SHIFT)
        bit = call_function("shiftleft", lit(1).cast("long"), rank_index)
        seen_mask = bit_or(when(rank_word == word, bit)).over(window)
        same_word_count = (
            bit_count(call_function("shiftrightunsigned", seen_mask, rank_index)) - 1
        )
        later_word_count = count_if(rank_word > word).over(window)
        inversions[name] = when(
            is_short & (rank_word == word), same_word_count + later_word_count
        )
    ranks_on_first_copy = {
        rank: when(word == 0, col(rank)) for pair in pairs.values() for rank in pair
    }
    exploded = rows.withColumn("word", explode(sequence(lit(0), last_word)))
    return (
        exploded.withColumns(inversions).withColumns(ranks_on_first_copy).drop("word")
    )


def _count_inversions_by_block(rows: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute partial inversion counts for long pages, in groups small enough for one task.

    Both rankings are split into at most `_MAX_BLOCKS` blocks. Two results share a block of the
    first ranking (case 0), of only the second (case 1), or of neither (case 2). In case 2 only
    the block indices matter, so inversions are counted on the block grid.
    """
    block_size = greatest(ceil(col("size") / _MAX_BLOCKS), lit(MIN_BLOCK))
    points = []
    for name, rank_cols in pairs.items():
        x, y = (col(rank).cast("long") for rank in rank_cols)
        x_block = floor(x / block_size)
        y_block = floor(y / block_size)
        points += [
            named_struct(pair=name, case=0, block=x_block, x=x, y=y),
            named_struct(pair=name, case=1, block=y_block, x=x_block, y=y),
            named_struct(
                pair=name, case=2, block=lit(0).cast("long"), x=x_block, y=y_block
            ),
        ]
    group_cols = ["search_id", "size", "pair", "case", "block"]
    weighted_points = (
        rows.select("search_id", "size", explode_structs(points))
        .groupBy(*group_cols, "x", "y")
        .count()
    )
    counts = weighted_points.groupBy(*group_cols).applyInArrow(
        _make_inversion_counter(), weighted_points.drop("x", "y").schema
    )
    count_cols = [when(col("pair") == name, col("count")).alias(name) for name in pairs]
    return counts.select("search_id", "size", *count_cols)


def _make_inversion_counter() -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow UDF that counts pairs of weighted points where the larger x has the smaller y.

    At the highest bit where two y values differ, the larger has a 1. Among points with the same
    higher bits, each 0 therefore forms an inversion with every preceding 1. The UDF is
    self-contained, so executors do not need this package installed.
    """

    def count_inversions(points: pa.Table) -> pa.Table:
        points = points.sort_by([("x", "ascending"), ("y", "ascending")])
        y = points["y"].to_numpy()
        weights = points["count"].to_numpy()
        inversions = 0
        for bit in reversed(range(int(y.max()).bit_length())):
            high_bits = y >> (bit + 1)
            ones = weights * ((y >> bit) & 1)
            preceding_ones = np.cumsum(ones) - ones
            inversions += int(
                np.sum(
                    (weights - ones)
                    * (
                        preceding_ones
                        - preceding_ones[np.searchsorted(high_bits, high_bits)]
                    )
                )
            )
            order = np.argsort(y >> bit, kind="stable")
            y, weights = y[order], weights[order]
        group_key = points.slice(0, 1).drop_columns(["x", "y", "count"])
        return group_key.append_column("count", pa.array([inversions]))

    return count_inversions
