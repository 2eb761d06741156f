"""Tests for exact deduplication and its extendible hash index."""

import hashlib
from collections import Counter, defaultdict

import pytest

from clickrank import SchemaError
from clickrank.llm import queries
from clickrank.llm.exact_dedup import (
    HashIndexConfig,
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from clickrank.sources.scratch import local_table
from tests.helpers import assert_same_rows, run_sql
from tests.llm.brute_force import lower
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sorted_rows, random_text


def test_query_matches_reference_sql(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").toArrow()
    expected = run_sql(queries.EXACT_COPIES_SQL, tiny_dir, documents=docs)
    assert_same_rows(queries.exact_duplicates(spark, tiny_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "shape",
    [HashIndexConfig(capacity=4), HashIndexConfig(2, key_bits=3)],
    ids=["overflow", "collisions"],
)
def test_groups_by_identical_lowercased_text(spark, shape):
    long_text = random_text(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "é",
        "É",
        long_text,
        long_text.upper(),
        f"{long_text}.",
        *["Hot", "hOT"] * 30,
    ]
    texts += [random_text(n % 40, 3) for n in range(60)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    actual = find_exact_duplicates(documents(spark, enumerate(texts)), shape)
    assert sorted(actual.collect()) == sorted(expected)


def test_directory_splits_only_overfull_buckets_and_uses_overflow_pages_for_duplicates(
    spark,
):
    # Of 256 possible keys, 20 are clustered at the low end, and one at the high end has 100 rows.
    counts = {**dict.fromkeys(range(20), 1), 200: 100}
    keys = local_table(spark, counts.items(), "key long, rows long")
    directory, depth = build_directory(keys, HashIndexConfig(capacity=4, key_bits=8))
    slots = sorted(directory.collect())
    assert [slot.slot for slot in slots] == list(range(2**depth)) and depth == 6
    assert max(Counter(slots[key >> 2].bucket for key in counts).values()) == 4
    assert slots[200 >> 2][1:] == (192, 3, 13)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (2, None),
        (0, ""),
    ]
    docs = documents(spark, rows)
    representatives = (
        find_exact_duplicates(docs).where("kept").drop("kept", "text_sha256")
    )
    assert sorted_rows(representatives.collect()) == [
        (1, 1, 3),
        (2, 2, 1),
        (2, 2, 2),
        (None, None, 2),
    ]
    expected = documents(spark, [(1, "a"), (None, "b"), (2, "c"), (2, None)])
    assert sorted_rows(drop_exact_duplicates(docs).collect()) == sorted_rows(
        expected.collect()
    )


def test_deduplicates_heavily_repeated_rows_in_large_table(crowded_spark):
    unique_rows = [(n, random_text(n, 5)) for n in range(10, 40)]
    rows = [
        *[(1, "stays"), (2, "goes"), (None, "no id")] * 60,
        (3, "GOES"),
        *unique_rows,
    ]
    actual = drop_exact_duplicates(
        documents(crowded_spark, rows), HashIndexConfig(capacity=4)
    )
    expected = documents(
        crowded_spark, [(1, "stays"), (3, "GOES"), (None, "no id"), *unique_rows]
    )
    assert sorted_rows(actual.collect()) == sorted_rows(expected.collect())


def test_empty_input_returns_no_rows_and_invalid_schema_raises(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(SchemaError, match="'text' is missing"):
        find_exact_duplicates(documents(spark, []).drop("text"))
