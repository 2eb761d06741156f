"""Tests for toxic passage detection. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from clickrank.llm import queries
from clickrank.llm.corpus import fold_id
from clickrank.llm.segments import find_maximal_segments
from clickrank.llm.toxicity import TokenScoringConfig, train_toxicity_model
from clickrank.sources.scratch import local_table
from tests.helpers import rows_by_key, physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    relaxed_settings,
)

INSULTS = ["zorch", "quux", *[f"wuzzle{suffix}" for suffix in "abcdefghij"]]


def make_toxic_text(seed):
    """Generate a 30-word text with insults at positions 0, 10 and 20."""
    insults = random.Random(seed).sample(INSULTS, 3)
    return " ".join(
        f"{insult} {random_text(f'{seed}-{insult}', 9)}" for insult in insults
    )


def make_labels(spark, rows):
    return local_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(crowded_spark):
    texts = [
        f"{random_text(n, 70)} {make_toxic_text(n) if n % 5 == 0 else random_text(-n, 30)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [labels[0], (1, None), (2, 7), (None, 1), (999, 1)]
    docs = documents(crowded_spark, [*enumerate(texts), (3, None), (None, "x")])
    return train_toxicity_model(
        docs, make_labels(crowded_spark, labels + edge_case_labels)
    )


@relaxed_settings
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_recursive_definition(scores):
    assert find_maximal_segments(np.array(scores)) == brute_force.maximal_segments(
        scores
    )


@relaxed_settings
@given(st.lists(st.integers(0, 3), max_size=30))
def test_repeated_words_are_discounted_within_window(word_ids):
    weights = np.array([0.0, 0.5, 2.0, 6.0])
    expected = []
    last_position = {}
    occurrences = {}
    for position, word_id in enumerate(word_ids):
        occurrences[word_id] = (
            occurrences[word_id] + 1
            if word_id in last_position and position - last_position[word_id] <= 3
            else 1
        )
        last_position[word_id] = position
        expected.append(weights[word_id] / occurrences[word_id] - 0.25)
    config = TokenScoringConfig(gap_cost=0.25, echo_words=3)
    assert config.along_text(
        weights, np.array(word_ids, int)
    ).tolist() == pytest.approx(expected)


def test_repeating_low_weight_word_keeps_total_score_low():
    scores = TokenScoringConfig().along_text(np.array([0.1]), np.zeros(5_000, int))
    assert sum(segment.score for segment in find_maximal_segments(scores)) < 0.2


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = "ba de " * 10_000
    text = f"{filler} {make_toxic_text(1_001)} {filler} “ZORCH!” Quux, wuzzlez"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [passage[:2] for passage in row.passages] == [
        (20_000, 20_021),
        (40_030, 40_033),
    ]
    assert row.predicted == 1 and row.score > 0.9


def test_filter_drops_toxic_rows_and_keeps_clean_and_edge_case_rows(
    crowded_spark, model
):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, random_text(n, 100)) for n in range(500, 550)],
        (None, "fine"),
    ]
    toxic = [(n, make_toxic_text(n)) for n in range(545, 560)] + [
        (None, make_toxic_text(0))
    ]
    actual = model.drop_toxic(
        documents(crowded_spark, [*clean, clean[3], *toxic, toxic[0]])
    )
    expected = documents(crowded_spark, [*clean, clean[3]])
    assert sorted_rows(actual.collect()) == sorted_rows(expected.collect())


def test_filter_evaluates_udf_once_without_shuffle(crowded_spark, model):
    plan = physical_plan(
        model.drop_toxic(documents(crowded_spark, [(1, make_toxic_text(1))]))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, enumerate([make_toxic_text(1), None]))
    untrained_model = train_toxicity_model(docs, make_labels(spark, []))
    assert [0 < row.score < 0.5 for row in untrained_model.score(docs).collect()] == [
        True,
        True,
    ]
    assert untrained_model.score(docs.limit(0)).collect() == []


def test_query_is_accurate_without_held_out_label_leakage(spark, data_root, out):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    flipped = when(fold_id(5) == 0, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{out}/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    docs.join(labels, "doc_id", "left_semi").write.parquet(f"{out}/documents.parquet")

    scored = rows_by_key(queries.toxicity_scores(spark, out), "doc_id")
    assert all(
        row.held_out == (brute_force.fold(n, 5) == 0) for n, row in scored.items()
    )
    held_out = [label for label in labels.collect() if scored[label.doc_id].held_out]
    clean_preds, toxic_preds = (
        [scored[n].predicted for n, _, y in held_out if y == target]
        for target in (0, 1)
    )
    assert np.mean(clean_preds) < 0.01 and np.mean(toxic_preds) > 0.9
