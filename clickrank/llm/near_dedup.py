"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each text. Texts with identical shingle sets share one representative.
2. Split signatures into bands. Texts that match in a band share an LSH *bucket*.
3. Compare each bucket member with the bucket's smallest id, the *pivot*. This takes one comparison
   per member and resolves a cluster of highly similar texts of any size.
4. In buckets that still contain multiple components, compare members pairwise so that no edge is
   missed, skipping pairs within the largest component. Oversized buckets, such as those caused by
   shared boilerplate, are first pruned of texts with too many unique shingles to match any member
   of an oversized bucket. Pruned texts remain in their other buckets.

Comparisons run in bounded-size *tiles*, each with a left and a right set of documents. A tile first
filters on signatures. Text is joined only for documents with a remaining candidate, and an edge is
added once exact Jaccard similarity confirms it. Candidate pairs are never materialized as rows: each
tile returns only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from clickrank.llm.arrays import to_list_array, lengths_to_offsets, rebatch
from clickrank.llm.components import connected_components
from clickrank.llm.corpus import join_lookup, is_broadcastable, select_texts, row_struct
from clickrank.llm.minhash import MinHash
from clickrank.llm.workers import ship_package
from clickrank.operators.skew import find_hot_keys, salted_join
from clickrank.settings import validate_positive
from clickrank.sources.scratch import stored, materialize_result

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 250_000

# Minimum weight of a document in shingles, which bounds the number of comparisons per tile.
_MIN_WEIGHT = 1_000
_BATCH_BYTES = 8 << 20

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"

# Each row assigns a document to a tile and a side.
_TILE_ASSIGNMENT_SCHEMA = "tile long, side int, doc_id long, component long"
_LEFT, _BOTH, _RIGHT = -1, 0, 1


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and that document is `kept`.
    Texts with no words never match. Rows with a null id never match either; they are kept and have a
    null component. Rows that share an id are treated as one node and get the same component.
    """
    sketches, components = _find_components(docs, minhash, tile_shingles)
    return join_lookup(sketches, components, "doc_id").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` marks as `kept`, unchanged."""
    _, components = _find_components(docs, minhash, tile_shingles)
    return join_lookup(
        select_texts(docs, row_struct()), components, "doc_id", "left_anti"
    ).select("row.*")


def _find_components(
    docs: DataFrame, minhash: MinHash, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches and a `doc_id` to `component` mapping that omits each component's smallest id."""
    validate_positive(tile_shingles=tile_shingles)
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    sketches = stored(_compute_sketches(texts, minhash))

    def compute_components() -> DataFrame:
        nodes = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        duplicates = _non_pivot_rows(
            nodes.select("doc_id", "fingerprint"), "fingerprint"
        )
        members = _candidate_bucket_members(
            join_lookup(nodes, duplicates, "doc_id", "left_anti"), minhash
        )
        pivot_components = connected_components(
            _verify_candidate_pairs(
                _assign_pivot_tiles(members, tile_shingles), nodes, texts, minhash
            )
        )
        labeled = join_lookup(
            members, pivot_components.withColumnRenamed("node", "doc_id"), "doc_id"
        )
        labeled = stored(
            labeled.withColumn("component", coalesce("component", "doc_id"))
        )
        remaining_edges = _verify_candidate_pairs(
            _assign_remaining_tiles(labeled, texts, minhash, tile_shingles),
            nodes,
            texts,
            minhash,
        )
        return connected_components(
            duplicates.select("doc_id", "pivot")
            .union(pivot_components)
            .union(remaining_edges)
        )

    return sketches, materialize_result(
        docs.sparkSession, compute_components
    ).withColumnRenamed("node", "doc_id")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            shingle_sets = minhash.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash.signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _non_pivot_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that share `key` with a smaller id, adding the group's smallest id as `pivot`."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    pivots = stored(groups.where("size > 1").drop("size"))
    return stored(
        join_lookup(df, pivots, key, "inner", spread_by="doc_id").where(
            "doc_id != pivot"
        )
    )


def _candidate_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the non-pivot members of each LSH `bucket`, with their `pivot`, `band` and `weight`."""
    band_bytes = 2 * minhash.rows
    band = explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    members = sketches.select("*", band).select(
        xxhash64("band", band_values).alias("bucket"),
        "band",
        "doc_id",
        greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"),
    )
    return _non_pivot_rows(members, "bucket")


def _assign_pivot_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles with a pivot on the left and one partition of its buckets' members on the right."""
    pairs = stored(members.select("pivot", "doc_id", "weight").distinct())
    partition_counts = stored(
        pairs.groupBy("pivot").agg(ceil(F.sum("weight") / tile_shingles).alias("parts"))
    )
    tiles = partition_counts.select(
        "pivot", explode(_index_range(col("parts"))).alias("part")
    )
    left = tiles.withColumns({"side": lit(_LEFT), "doc_id": col("pivot")})
    right = join_lookup(
        pairs, partition_counts, "pivot", "inner", "doc_id"
    ).withColumns({"side": lit(_RIGHT), "part": _hash_partition_id(col("parts"))})
    return left.unionByName(right.select(*left.columns)).select(
        xxhash64("pivot", "part").alias("tile"),
        "side",
        "doc_id",
        col("doc_id").alias("component"),
        lit(0).alias("band"),
    )


def _multi_component_buckets(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return multi-component buckets with their largest component (`main`) and partition count (`parts`).

    The first `loose` partitions hold the minor components, meaning all components except `main`.
    """
    n_minor_parts = ceil((F.sum("weight") - F.max("weight")) / tile_shingles)
    return stored(
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("main"),
            n_minor_parts.alias("loose"),
            (n_minor_parts + ceil(F.max("weight") / tile_shingles)).alias("parts"),
        )
        .where("loose > 0")
    )


def find_unlinkable_docs(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of texts that share too few shingles with all others combined to meet the threshold."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            shingle_sets = minhash.shingle_sets(batch["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([*map(len, shingle_sets)]),
            )
            columns = [batch["doc_id"], shingles.value_lengths(), shingles]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

    n_shingles = col("size").cast("long")
    n_unshared = col("count")
    return (
        texts.mapInArrow(
            shingle_partition, "doc_id long, size int, shingles array<long>"
        )
        .select("doc_id", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *[F.min(name).alias(name) for name in ("doc_id", "size")],
        )
        .where("texts = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(100 * (n_shingles - n_unshared) < minhash.threshold_percent * n_shingles)
        .join(texts.groupBy("doc_id").count().where("count > 1"), "doc_id", "left_anti")
        .select("doc_id")
    )


def _assign_remaining_tiles(
    members: DataFrame, texts: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Build tiles covering every pair of bucket members that could still connect two components.

    Members are hash-partitioned within their bucket. Each partition outside the main component is
    paired with itself and all later partitions.
    """
    unresolved_buckets = _multi_component_buckets(members, tile_shingles)
    oversized_buckets = unresolved_buckets.where("loose > 1")
    if not oversized_buckets.isEmpty():
        candidates = join_lookup(
            members, oversized_buckets, "bucket", "left_semi", "doc_id"
        )
        candidate_texts = join_lookup(
            texts, stored(candidates.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        linkable = join_lookup(
            candidates,
            stored(find_unlinkable_docs(candidate_texts, minhash)),
            "doc_id",
            "left_anti",
        )
        # A text with no match in the oversized buckets may still have one in its other buckets.
        other_members = join_lookup(
            members, oversized_buckets, "bucket", "left_anti", "doc_id"
        )
        members = other_members.unionByName(linkable)
        unresolved_buckets = _multi_component_buckets(members, tile_shingles)

    n_minor_parts, n_parts, part_id, other_part_id = map(
        col, ("loose", "parts", "own", "other")
    )
    in_main = col("component") == col("main")
    return (
        join_lookup(members, unresolved_buckets, "bucket", "inner", "doc_id")
        .withColumn(
            "own",
            when(
                in_main, n_minor_parts + _hash_partition_id(n_parts - n_minor_parts)
            ).otherwise(_hash_partition_id(n_minor_parts)),
        )
        .withColumn(
            "other",
            explode(_index_range(when(in_main, n_minor_parts).otherwise(n_parts))),
        )
        .select(
            xxhash64(
                "bucket",
                least(part_id, other_part_id),
                greatest(part_id, other_part_id),
            ).alias("tile"),
            when(part_id < other_part_id, _LEFT)
            .when(part_id > other_part_id, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "doc_id",
            "component",
            "band",
        )
    )


def _hash_partition_id(n_parts: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_parts)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _verify_candidate_pairs(
    assignments: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each tile's candidate pairs and return spanning forest edges between matching components."""

    def filter_by_signature(tile: pa.Table) -> pa.Table:
        left, right = _side_indices(tile)
        signature_bytes = b"".join(tile["signature"].to_numpy())
        signatures = np.frombuffer(signature_bytes, "<u2").reshape(tile.num_rows, -1)
        components = tile["component"].to_numpy()
        band = tile["band"][0].as_py()
        has_candidate = np.zeros(tile.num_rows, bool)
        for i in left:
            candidates = right[components[right] != components[i]]
            matches = candidates[
                minhash.plausible(signatures[i], signatures[candidates], band)
            ]
            has_candidate[matches] = True
            has_candidate[i] |= len(matches) > 0
        return tile.drop_columns(["signature", "band"]).filter(has_candidate)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left, right = _side_indices(tile)
        shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
        match_matrix = minhash.similar(
            [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
        )
        components = tile["component"].to_numpy().copy()
        edges = []
        for i, is_match in zip(left, match_matrix):
            for other_component in set(components[right[is_match]].tolist()) - {
                components[i]
            }:
                edges.append((components[i], other_component))
                components[components == other_component] = components[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    def group_by_tile(df: DataFrame, assignments: DataFrame) -> GroupedData:
        if is_broadcastable(assignments):
            return df.join(broadcast(assignments), "doc_id").groupBy("tile")
        # Salt the join to handle skew: the pivot of a very large group appears in many tiles.
        hot_keys = find_hot_keys(assignments, "doc_id")
        return salted_join(
            assignments, df, hot_keys, "inner", spread_by="tile"
        ).groupBy("tile")

    signatures_by_tile = group_by_tile(
        sketches.select("doc_id", "signature"), stored(assignments)
    )
    filtered_assignments = stored(
        signatures_by_tile.applyInArrow(filter_by_signature, _TILE_ASSIGNMENT_SCHEMA)
    )
    return group_by_tile(texts, filtered_assignments).applyInArrow(
        build_spanning_forest, "one long, other long"
    )


def _side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    side = tile["side"].to_numpy()
    return np.flatnonzero(side != _RIGHT), np.flatnonzero(side != _LEFT)
