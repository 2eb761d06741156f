"""Exact text deduplication with an extendible hash index, using only DataFrame operations.

Each text is hashed to a *key*. A *directory* maps the leading bits of a key to a *bucket*, so each
bucket covers a key range. The directory starts with one slot. Buckets over capacity are split, and
the directory doubles whenever a local depth would exceed the global depth (Fagin et al., TODS 1979).

Each bucket is processed by one task, which compares texts with the same key byte for byte and chains
collisions, so distinct texts are never merged. Duplicates share a key, so splitting cannot fix the
skew they cause. A skewed bucket instead gets overflow pages that are processed independently, and
only one representative per group and page is compared across pages. The directory and the pages are
stored as Parquet tables in the shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.corpus import ascii_lower, join_lookup, select_texts, row_struct
from clickrank.settings import validate_positive
from clickrank.sources.scratch import stored, materialize_result

# The directory is broadcast, so cap it at 2^20 slots. Past that, buckets grow beyond their capacity.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashIndexConfig:
    """Hash index settings: distinct keys per bucket before a split, and key width in bits."""

    capacity: int = 1_024
    key_bits: int = 62

    def __post_init__(self) -> None:
        validate_positive(capacity=self.capacity)
        if not 1 <= self.key_bits <= 62:
            raise ValueError(f"a key has 1 to 62 bits, got {self.key_bits}")

    def key(self, text: Column) -> Column:
        """Return the hash key of a normalized text."""
        return shiftrightunsigned(xxhash64(text), 64 - self.key_bits).alias("key")

    def slot(self, depth: int) -> Column:
        """Return the directory slot of `key` at the given global depth."""
        return shiftright("key", self.key_bits - depth).alias("slot")


def find_exact_duplicates(
    docs: DataFrame, config: HashIndexConfig = HashIndexConfig()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are byte-identical after lowercasing A-Z. Exactly one row per group
    is `kept`: the one with the largest id, which is the group's `keep_id`. Repeated rows all count
    toward `group_size`, and at most one is kept. A row with a null id is kept only if every id in
    its group is null.
    """
    resolved = _resolve_overflow_groups(_build_index_pages(docs, config))
    return resolved.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, config: HashIndexConfig = HashIndexConfig()
) -> DataFrame:
    """Return the input rows that `find_exact_duplicates` marks as `kept`, unchanged.

    The lookup table holds only the rows to drop and the kept rows that are repeated in the input.
    """

    def find_duplicate_identities() -> DataFrame:
        return (
            _resolve_overflow_groups(_build_index_pages(docs, config))
            .where("group_size > 1")
            .groupBy("identity")
            .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
            .where(~col("all_stay"))
        )

    duplicates = materialize_result(docs.sparkSession, find_duplicate_identities)
    rows = select_texts(docs, row_struct()).select("row", _row_identity(), _row_salt())
    unaffected = join_lookup(
        rows, duplicates, "identity", "left_anti", spread_by="origin"
    )
    repeated = join_lookup(
        rows, duplicates.where("one_stays"), "identity", "left_semi", "origin"
    )
    return unaffected.unionByName(repeated.dropDuplicates(["identity"])).select("row.*")


def build_directory(
    key_counts: DataFrame, config: HashIndexConfig
) -> tuple[DataFrame, int]:
    """Build the hash directory and return it with its global depth.

    `key_counts` is a materialized table with each distinct `key` and its row count in `rows`.
    Each `slot` maps to a `bucket`, identified by the first key in its range, along with the bucket's
    local `depth` and number of `pages`. Each iteration splits a bucket that is over capacity as many
    times as its load requires.
    """
    max_depth = min(MAX_DEPTH, config.key_bits)
    slots = key_counts.sparkSession.range(1).select(
        col("id").alias("slot"), lit(0).alias("depth")
    )
    global_depth = 0
    while True:
        prefix = call_function("shiftright", col("slot"), global_depth - col("depth"))
        first_key = call_function("shiftleft", prefix, config.key_bits - col("depth"))
        slots = slots.withColumn("bucket", first_key)
        n_keys = count("*")
        n_splits = greatest(lit(0), ceil(log2(n_keys / config.capacity)))
        rows_per_page = 2 * greatest(n_keys, lit(config.capacity))
        bucket_stats = (
            key_counts.select(config.slot(global_depth), "rows")
            .join(broadcast(slots), "slot")
            .groupBy("bucket")
            .agg(
                least(F.max("depth") + n_splits, lit(max_depth))
                .cast("int")
                .alias("needed"),
                ceil(F.sum("rows") / rows_per_page).alias("pages"),
            )
        )
        directory = stored(slots.join(broadcast(bucket_stats), "bucket", "left"))
        required_depth = (
            directory.where("needed > depth").agg(F.max("needed")).first()[0]
        )
        if required_depth is None:
            return directory.select("slot", "bucket", "depth", "pages"), global_depth
        slots = directory.select("slot", coalesce("needed", "depth").alias("depth"))
        while global_depth < required_depth:
            slots = _double_directory(slots)
            global_depth = global_depth + 1


def _double_directory(slots: DataFrame) -> DataFrame:
    """Split each slot into two adjacent slots that point to the same bucket."""
    return slots.withColumn(
        "slot", explode(array(2 * col("slot"), 2 * col("slot") + 1))
    )


def _row_identity() -> Column:
    """Return a composite key of id and text hash, to distinguish rows with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("identity")


def _row_salt() -> Column:
    """Return a salt that spreads even identical rows and is stable across task retries."""
    return spark_partition_id().alias("origin")


def _build_index_pages(docs: DataFrame, config: HashIndexConfig) -> DataFrame:
    """Materialize the index with each row's `key`, `page` and collision chain position (`link`).

    Deduplication results are local to each page. In buckets with multiple pages, each chain entry
    retains one copy of its text for comparison across pages.
    """
    entries = select_texts(docs).select(
        "doc_id", _row_identity(), ascii_lower(col("text")).alias("text")
    )
    entries = entries.select("*", config.key(col("text")))
    key_counts = stored(entries.groupBy("key").agg(count("*").alias("rows")))
    directory, global_depth = build_directory(key_counts, config)

    key_window = Window.partitionBy("key", "bucket", "page")
    text_window = Window.partitionBy("key", "bucket", "page", "text")
    return stored(
        entries.select("*", config.slot(global_depth), _row_salt())
        .join(broadcast(directory), "slot")
        .withColumn("page", pmod(xxhash64("doc_id", "origin"), "pages"))
        .repartition("bucket", "page")
        .withColumn("link", dense_rank().over(key_window.orderBy("text")))
        .withColumns(_dedup_columns(text_window, lit(1)))
        .withColumns({"text_sha256": sha2("text", 256), "overflowed": col("pages") > 1})
        .withColumn("text", when(col("overflowed") & col("kept"), col("text")))
        .drop("slot", "origin", "depth", "pages")
    )


def _dedup_columns(window: WindowSpec, row_count: Column) -> dict[str, Column]:
    return {
        "keep_id": F.max("doc_id").over(window),
        "group_size": F.sum(row_count).over(window),
        "kept": row_number().over(window.orderBy(desc("doc_id"), "identity")) == 1,
    }


def _resolve_overflow_groups(pages: DataFrame) -> DataFrame:
    """Merge duplicate groups that span overflow pages by comparing their per-page representatives."""
    join_keys = ["key", "page", "link"]
    overflow = pages.where("overflowed")
    merged_groups = (
        overflow.where("kept")
        .withColumns(
            _dedup_columns(Window.partitionBy("key", "text"), col("group_size"))
        )
        .select(*join_keys, "keep_id", "group_size", col("kept").alias("page_wins"))
    )
    resolved = overflow.drop("keep_id", "group_size").join(merged_groups, join_keys)
    resolved = resolved.withColumn("kept", col("kept") & col("page_wins")).drop(
        "page_wins"
    )
    return pages.where(~col("overflowed")).unionByName(resolved)
