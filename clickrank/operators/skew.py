"""Hot key detection and skew-safe joins.

A shared account, a city, a crawler's unbounded result page or a heavily duplicated row can each
make up a large fraction of a log. Aggregations tolerate this skew because of map-side partial
aggregation. Joins and windows do not: they send all rows of a key to one task. Operators therefore
detect hot keys first, spread only those across tasks, and use the cheapest plan for all other rows.

Detection samples the key columns. It only affects the choice of plan, never the output rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from clickrank.functions.numeric import total
from clickrank.sources.scratch import copy_if_small

# Session config for the minimum row count of a hot key.
HOT_ROWS_SETTING = "spark.clickrank.hotKeyRows"
DEFAULT_HOT_ROWS = 250_000

# Session config for the target rows per task when a large table is partitioned by a key.
TASK_ROWS_SETTING = "spark.clickrank.taskRows"
DEFAULT_TASK_ROWS = 400_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS_PER_LIMIT = 4
_MOST_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class HotKeys:
    """The hot (skewed) values of a set of key columns. Falsy if there are none.

    Attributes:
        fingerprints: Hashes of the hot values. A collision is harmless: it only causes a regular
            key to be treated as hot.
        pieces: Number of salt buckets (tasks) needed for the most frequent value.
        all_pieces: Total number of salt buckets needed for all hot values.
        table_rows: Estimated row count of the scanned table, or 0 if it is too small to have hot
            keys.
        exclusive: Whether the data contains only hot keys, so no filtering is needed.
        row_weight: Per-row memory multiplier; see `weighing`.
    """

    types: Mapping[str, DataType]
    fingerprints: Sequence[int] = ()
    pieces: int = 0
    all_pieces: int = 0
    table_rows: float = 0
    exclusive: bool = False
    subkeys: Sequence[str] = ()
    row_weight: float = 1

    def __bool__(self) -> bool:
        return self.pieces > 0

    @property
    def columns(self) -> list[str]:
        """The key columns."""
        return [*self.types, *self.subkeys]

    def split_by(self, *columns: str) -> HotKeys:
        """Extend the key with `columns`. Only hot groups have hot subgroups, so no rescan is needed."""
        return replace(self, subkeys=[*self.subkeys, *columns])

    def weighing(self, row_weight: float) -> HotKeys:
        """Return a copy that sizes tasks for `row_weight` times the usual memory per row."""
        return replace(self, row_weight=row_weight)

    def holds(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return _fingerprint(self.types).isin(list(self.fingerprints))

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition data without hot keys by the key, keeping the rows per task bounded.

        Spark sizes partitions by compressed bytes, which for narrow rows puts millions of rows in
        each downstream hash table and sort. The partition count is therefore left to Spark only
        for small tables.
        """
        num_tasks = required_task_count(df, self.table_rows * self.row_weight)
        if num_tasks == 1:
            return df.repartition(*self.columns)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(num_tasks, parallelism), *self.columns)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the key if there are no hot keys, so later steps reuse one shuffle."""
        return df if self else self.shuffled(df)

    def route(
        self,
        df: DataFrame,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform_hot` to rows with hot keys and `transform_regular` to all others."""
        if not self:
            return transform_regular(df)
        if self.exclusive:
            return transform_hot(df)
        return transform_regular(df.where(~self.holds())).unionByName(
            transform_hot(df.where(self.holds()))
        )


def _fingerprint(types: Mapping[str, DataType]) -> Column:
    """Hash the key columns, casting first so that int and bigint join keys hash identically."""
    return xxhash64(*[col(name).try_cast(dtype) for name, dtype in types.items()])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(df: DataFrame) -> int:
    """Return the session's target number of rows per task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def required_task_count(df: DataFrame, row_count: float) -> int:
    """Return the number of tasks needed to process `row_count` rows."""
    return max(1, math.ceil(row_count / get_rows_per_task(df)))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def uniform_hot_keys(df: DataFrame, column: str, rows_per_value: float) -> HotKeys:
    """Build `HotKeys` for windows over a low-cardinality key with known, similar group sizes."""
    required_buckets = math.ceil(
        _SALT_BUCKETS_PER_LIMIT * rows_per_value / _get_hot_key_threshold(df)
    )
    num_buckets = (
        min(required_buckets, get_shuffle_partitions(df))
        if required_buckets > _SALT_BUCKETS_PER_LIMIT
        else 0
    )
    return HotKeys(
        {column: df.schema[column].dataType},
        (),
        num_buckets,
        num_buckets,
        exclusive=True,
    )


def scan_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Find the hot values of several keys in one pass over their columns.

    A value is hot if it exceeds both the configured minimum row count and half of an average
    shuffle partition. Each key therefore has at most two hot values per partition, regardless of
    table size, which bounds what is collected to the driver.
    """
    min_hot_rows = _get_hot_key_threshold(df)
    max_hot_values = 2 * get_shuffle_partitions(df)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    # The other side of a join is cast to these types, and may have nulls inside a struct key.
    schema = df.schema.toNullable()
    types = [{name: schema[name].dataType for name in key} for key in keys]

    # Add a constant fingerprint to count the whole sample in the same pass.
    fingerprints = array(*map(_fingerprint, types), lit(0))
    largest_groups = (
        df.select(*sorted({name for key in keys for name in key}))
        .sample(sample_fraction, seed=0)
        .select(posexplode(fingerprints).alias("key", "fingerprint"))
        .groupBy("key", "fingerprint")
        .agg((count("*") / sample_fraction).alias("size"))
        .where(col("size") > min_hot_rows)
        .orderBy(desc("size"))
        .take(max_hot_values * len(keys) + 1)
    )
    table_rows = largest_groups[0].size if largest_groups else 0
    threshold = max(min_hot_rows, table_rows / max_hot_values)
    hot_keys = []
    for key_index, key_types in enumerate(types):
        hot_groups = [
            group
            for group in largest_groups
            if group.key == key_index and group.size > threshold
        ]
        bucket_counts = [
            math.ceil(_SALT_BUCKETS_PER_LIMIT * group.size / threshold)
            for group in hot_groups
        ]
        hashes = [group.fingerprint for group in hot_groups]
        hot_keys.append(
            HotKeys(
                key_types,
                hashes,
                max(bucket_counts, default=0),
                sum(bucket_counts),
                table_rows,
            )
        )
    return hot_keys


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Find the hot values of one key."""
    return scan_hot_keys(df, columns)[0]


def salt(hot: HotKeys, value: Column) -> Column:
    """Return the salt bucket: `value` modulo the bucket count for hot keys, and 0 otherwise."""
    if not hot:
        return lit(0)
    return when(hot.holds(), pmod(value, hot.pieces).cast("int")).otherwise(0)


def _salt_round_robin(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Assign hot rows to salt buckets round-robin, which also spreads exact duplicates.

    Rows are first sorted by content hash within each partition. Unlike with a random salt, a
    retried task then assigns the same rows to the same buckets, regardless of read order.
    """
    row_hash = xxhash64(*[name for name, dtype in df.dtypes if "map<" not in dtype])
    sorted_df = df.sortWithinPartitions(when(hot.holds(), row_hash).asc_nulls_last())
    return sorted_df.withColumn("_salt", salt(hot, monotonically_increasing_id()))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    hot: HotKeys,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join on `hot.columns`, salting the hot keys of `left_df` to spread them across tasks.

    Rows of `right_df` with a hot key are replicated to every salt bucket, so `how` must not be a
    right or full outer join. To avoid a sort, set `spread_by` to a column that distinguishes rows
    within a key. The columns of `left_df` come first in the result, in their original order.
    """
    if hot:
        num_buckets = when(hot.holds(), hot.pieces).otherwise(1)
        replicated_df = right_df.withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        if spread_by:
            salted_df = left_df.withColumn("_salt", salt(hot, xxhash64(spread_by)))
        else:
            salted_df = _salt_round_robin(left_df, hot)
        joined_df = salted_df.join(replicated_df, [*hot.columns, "_salt"], how).drop(
            "_salt"
        )
    else:
        joined_df = left_df.join(right_df, hot.columns, how)
    return _left_columns_first(left_df, joined_df)


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow, file-backed table to avoid sorting the other side.

    The hint would override a broadcast join, so tables within the broadcast threshold get none.
    """
    threshold_conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", threshold_conf.lower()).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    size_bytes = files_df.agg(total("file_size")).first()[0]
    return df if size_bytes <= threshold_bytes else df.hint("shuffle_hash")


def semi_join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of `left_df` whose key occurs in `right_df`, salting any hot keys."""
    keys_df = right_df.select(*join_keys).distinct()
    return salted_join(
        left_df, keys_df, find_hot_keys(left_df, *join_keys), "left_semi"
    )


def split_by_bloom_filter(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `left_df` into rows that may match a key in `right_df` and rows that definitely do not.

    Only the first DataFrame needs a shuffle join. The Bloom filter sets three bits in one word per
    key. Its size is capped, so additional keys only increase the false positive rate.
    """
    if left_df.select(*join_keys).dtypes != right_df.select(*join_keys).dtypes:
        return left_df, left_df.limit(0)
    key_hash = xxhash64(*join_keys)
    one = lit(1).cast("long")
    word_index = pmod(
        shiftright(key_hash, 18),
        lit(min(_MOST_FILTER_WORDS, right_df.count() // 3 + 1)),
    )
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = right_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = left_df.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.where(might_match).select(*left_df.columns), joined_df.where(
        ~might_match
    ).select(*left_df.columns)


def join_lookup(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join a narrow lookup table by broadcast, falling back to a salted join if it is large."""
    small_df = copy_if_small(lookup_df)
    if small_df is None:
        return salted_join(df, lookup_df, find_hot_keys(df, *join_keys))
    return _left_columns_first(
        df, df.join(broadcast(small_df), list(join_keys), "left")
    )


def _left_columns_first(left_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    left_cols = left_df.columns
    return joined_df.select(
        *left_cols, *[column for column in joined_df.columns if column not in left_cols]
    )
