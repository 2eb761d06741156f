"""Tests for quality metrics and boilerplate removal."""

import random

from clickrank.llm import queries
from clickrank.llm.quality import assess_quality, filter_quality
from tests.helpers import rows_by_key, physical_plan
from tests.llm.brute_force import base_measures, cleaned_texts, words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sorted_rows, random_text


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices("abA", k=rng.randint(0, 60))) for _ in range(150)
    ]
    at_limit = f"a b c d e {random_text(1, 40)} a b c d e"
    over_limit = f"a b c d e {random_text(1, 39)} a b c d e"
    texts = [
        at_limit,
        over_limit,
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        f"{random_text(2, 150_000)} {random_text(2, 70)}",
    ]
    assessed = assess_quality(documents(spark, enumerate(texts))).drop("clean_text")
    rows = sorted(assessed.collect())
    assert [row[1:7] for row in rows] == list(map(base_measures, texts))
    assert [row.kept for row in rows[:2]] == [True, False]
    assert not any(row.kept and row.base_failed for row in rows)
    assert "Python" not in physical_plan(assessed)


def test_query_matches_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assessments = rows_by_key(queries.quality_assessments(spark, small_dir), "doc_id")
    for doc, cleaned in zip(
        docs, cleaned_texts([(doc.text, doc.source) for doc in docs])
    ):
        row = assessments[doc.doc_id]
        n_remaining = len(words(cleaned))
        assert (
            row[1:7] == base_measures(doc.text)
            and row.n_words - row.n_removed_words == n_remaining
        )
        assert row.kept == (
            not row.base_failed and n_remaining >= max(10, 0.3 * row.n_words)
        )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    crowded_spark,
):
    banner = "Cookie  NOTICE {} of our site: accept all of them or none of them"
    articles = [(n, random_text(n, 30), [None, "news"][n % 2]) for n in range(60)]
    rows = [
        (n, f"{banner.format(n)}\n{text}\n\nHome", host) for n, text, host in articles
    ]
    mostly_boilerplate = (60, f"{banner.lower().format(7)} \nonly this", "news")
    other_host_rows = [
        (70 + n, f"{banner.format(1)}\n{random_text(n, 30)}", "blog") for n in range(5)
    ]
    duplicates = [(80 + n, random_text(99, 30), "news") for n in range(30)]
    null_id_row = (None, f"Home\n{random_text(98, 30)}", "news")
    docs = documents(
        crowded_spark,
        [
            *rows,
            rows[0],
            mostly_boilerplate,
            *other_host_rows,
            *duplicates,
            null_id_row,
        ],
    )

    cleaned = [(n, f"{text}\n", host) for n, text, host in articles]
    expected_rows = [
        *cleaned,
        cleaned[0],
        *other_host_rows,
        *duplicates,
        (None, random_text(98, 30), "news"),
    ]
    actual = filter_quality(docs)
    expected = documents(crowded_spark, expected_rows)
    assert actual.columns == docs.columns
    assert sorted_rows(actual.collect()) == sorted_rows(expected.collect())


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
