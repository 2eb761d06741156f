"""Tests for MinHash near-deduplication and connected components, against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import queries
from clickrank.llm.components import connected_components
from clickrank.llm.minhash import MinHash
from clickrank.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    find_unlinkable_docs,
)
from clickrank.llm.workers import ship_package
from clickrank.sources.scratch import local_table
from tests.llm.brute_force import (
    near_duplicate_components,
    shingles,
    smallest_reachable,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sorted_rows, random_text


def expected_rows(texts, threshold_percent):
    components = near_duplicate_components(texts, threshold_percent)
    return sorted(
        (n, len(shingles(texts[n])), root, n == root) for n, root in components.items()
    )


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash, match_counts = MinHash(85), []
    for seed in range(100):
        pair = minhash.shingle_sets(
            pa.array([random_text(seed, 104), random_text(seed, 89)])
        )
        sig_a, sig_b = (
            np.frombuffer(minhash.signature(shingle_set), "<u2") for shingle_set in pair
        )
        match_counts.append((sig_a == sig_b).sum())
        assert len(minhash.plausible(sig_a, sig_b[None], band=0)) == 1
        assert len(minhash.plausible(sig_a, sig_b[None], band=minhash.bands)) == 0
    assert np.mean(match_counts) == pytest.approx(256 * 0.85, abs=2)
    assert np.std(match_counts) == pytest.approx((256 * 0.85 * 0.15) ** 0.5, rel=0.25)


def test_band_size_is_derived_from_threshold():
    assert [MinHash(percent).rows for percent in (80, 85, 100)] == [6, 7, 256]
    with pytest.raises(ValueError, match="cannot keep misses below"):
        MinHash(50, hashes=8)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *[(150, n) for n in range(100, 200)], (7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        local_table(spark, [*edges, (1, None)], "a long, b long")
    )
    assert sorted(actual.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_finds_all_duplicates_in_large_cluster_near_threshold(crowded_spark):
    # The lowest-id variants fall below the threshold, yet they are the leaders of most buckets.
    base = random_text(1, 140)
    variants = [
        apply_random_edits(base, n, 4 if n < 8 else 1 + n % 3) for n in range(70)
    ]
    at_threshold = [
        random_text(2, 104),
        random_text(2, 89),
        random_text(3, 104),
        random_text(3, 88),
    ]
    long_text = random_text(4, 20_000)
    others = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        long_text,
        apply_random_edits(long_text, 0, 50),
        *[base.upper()] * 30,
    ]
    texts = dict(enumerate([*variants, *others]))
    actual = find_near_duplicates(
        documents(crowded_spark, texts.items()), MinHash(85), 12_000
    )
    assert sorted(actual.collect()) == expected_rows(texts, 85)


def test_finds_pair_that_matches_no_bucket_leader(spark):
    # Each bucket of the pair also holds one of the longer texts, which are 80% similar to it.
    base = random_text(1, 204)
    longer_texts = [f"{base} {random_text(n, 50)}" for n in range(100, 160)]
    texts = dict(enumerate([*longer_texts, base, f"{base} more"]))
    actual = find_near_duplicates(
        documents(spark, texts.items()), MinHash(85), tile_shingles=5_000
    )
    assert actual.where("NOT kept").select("doc_id", "component_id").collect() == [
        (61, 60)
    ]


def test_prunes_partially_overlapping_texts_without_pairwise_comparison(spark):
    passage = random_text(1, 89)
    rows = [
        (n, f"{passage} own{n} {random_text(n + 10, n_extra - 1)}")
        for n, n_extra in enumerate([15, 16, 60])
    ]
    rows += [
        (3, passage),
        (4, passage),
        (4, random_text(2, 50)),
        (5, ""),
        (6, random_text(3, 50)),
    ]
    ship_package(spark)
    pruned = find_unlinkable_docs(
        documents(spark, rows).select("doc_id", "text"), MinHash(85)
    )
    assert sorted(pruned.collect()) == [(1,), (2,), (6,)]


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_text_pruned_from_hot_bucket_still_matches_in_other_buckets(request, session):
    # Only the shortest prefix shares buckets with the hot-bucket texts. It is 86% similar to the
    # middle one, but 84% to the longest, which is the leader of every bucket those two share.
    longest, middle, shortest, passage = (
        random_text(15, n + 4) for n in (1020, 1000, 860, 500)
    )
    hot_bucket_texts = [f"{passage} {random_text(n, 100)}" for n in range(100, 140)]
    texts = dict(enumerate([longest, *hot_bucket_texts, middle, shortest]))
    docs = documents(request.getfixturevalue(session), texts.items())
    actual = sorted(
        find_near_duplicates(docs, MinHash(85), tile_shingles=5_000).collect()
    )
    assert actual == expected_rows(texts, 85)
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (41, 0),
        (42, 0),
    ]


def test_query_matches_brute_force(spark, tiny_dir, tiny_texts):
    assert sorted(queries.near_duplicates(spark, tiny_dir).collect()) == expected_rows(
        tiny_texts, 85
    )


def test_filter_keeps_empty_texts_and_null_ids(spark):
    expected = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (3, None),
        (4, ""),
        (5, random_text(1, 104)),
    ]
    docs = documents(
        spark, [*expected, (2, "A  B"), (2, "A  B"), (6, random_text(1, 84))]
    )
    assert sorted_rows(drop_near_duplicates(docs).collect()) == sorted_rows(
        documents(spark, expected).collect()
    )
