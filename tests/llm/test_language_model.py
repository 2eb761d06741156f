"""Tests for the HMM, checked against sums over all state paths, and for the language model."""

from itertools import product

import numpy as np
import pytest

from clickrank.llm import queries
from clickrank.llm.arrays import lengths_to_offsets
from clickrank.llm.hmm import SPAN_LENGTH, Hmm
from clickrank.llm.language_model import HmmTrainingConfig, train_language_model
from tests.llm.brute_force import fold, unigram_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

SEQUENCES = [[0, 1], [2, 2, 0, 3, 1], [3], [1, 0, 0, 2, 3], [2, 1, 1]]
PACKED = np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))


@pytest.fixture
def hmm():
    rng = np.random.default_rng(1)
    return Hmm(rng.random(3), rng.random((3, 3)), rng.random((4, 3))).normalised()


def path_probabilities(hmm, symbols):
    return {
        path: hmm.start[path[0]]
        * hmm.transition[path[:-1], path[1:]].prod()
        * hmm.emission[symbols, path].prod()
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


@pytest.mark.parametrize("span", [1, 2, 3, 5])
def test_forward_algorithm_sums_over_all_paths(hmm, span):
    expected = [sum(path_probabilities(hmm, symbols).values()) for symbols in SEQUENCES]
    np.testing.assert_allclose(
        10 ** hmm.log10_likelihoods(*PACKED, span), expected, 1e-12
    )


@pytest.mark.parametrize("span", [1, 2, 3, 5])
def test_expected_counts_average_over_all_paths(hmm, span):
    expected = Hmm(*map(np.zeros_like, hmm))
    for symbols in SEQUENCES:
        path_probs = path_probabilities(hmm, symbols)
        for path, prob in path_probs.items():
            for counts, indices in zip(
                expected, [path[0], (path[:-1], path[1:]), (symbols, path)]
            ):
                np.add.at(counts, indices, prob / sum(path_probs.values()))
    np.testing.assert_allclose(
        hmm.expected_counts(*PACKED, span).flat(), expected.flat(), 1e-5
    )


def test_splitting_long_sequence_into_spans_preserves_results():
    model = Hmm.random(states=5, frequencies=np.geomspace(1, 1e-9, 40), seed=1)
    lengths = [3, 20_000, SPAN_LENGTH, SPAN_LENGTH + 1]
    packed = np.random.default_rng(2).integers(
        40, size=sum(lengths)
    ), lengths_to_offsets(lengths)
    unsplit = model.log10_likelihoods(*packed, span=max(lengths))
    np.testing.assert_allclose(model.log10_likelihoods(*packed), unsplit, 1e-12)

    counts, unsplit = (
        model.expected_counts(*packed, span) for span in (SPAN_LENGTH, max(lengths))
    )
    np.testing.assert_allclose(counts.flat(), unsplit.flat(), 1e-4)
    assert [round(part.sum()) for part in counts] == [4, sum(lengths) - 4, sum(lengths)]


def test_em_iterations_never_decrease_likelihood(hmm):
    likelihoods = []
    for _ in range(8):
        likelihoods.append(hmm.log10_likelihoods(*PACKED).sum())
        hmm = hmm.expected_counts(*PACKED).normalised()
    assert likelihoods == sorted(likelihoods)


def test_model_learns_word_order_and_probabilities_are_normalized(spark):
    texts = ["a b " * 10, "x y " * 10, "a b za " * 5, "x y ya " * 5] * 20
    config = HmmTrainingConfig(states=4, rounds=4, common_words=4, ending_classes=1)
    model = train_language_model(documents(spark, enumerate(texts)), config)
    single_words = ["a", "b", "x", "y", "za", "ya", "unknown"]
    eval_texts = ["a b a b x y x y", "a x b y a x b y", *single_words]
    scored = sorted(model.score(documents(spark, enumerate(eval_texts))).collect())
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[1].score + 1

    # The probabilities of the one-word texts sum to P(any non-end symbol, then the end symbol).
    start, transition, emission = model.hmm
    single_word_prob = (start * (1 - emission[0])) @ transition @ emission[0]
    assert sum(10**row.score for row in scored[2:]) == pytest.approx(single_word_prob)


@pytest.mark.parametrize(
    "training_texts", [[], EDGE_CASE_TEXTS[:9]], ids=["untrained", "trained"]
)
def test_edge_cases_get_exact_counts_and_finite_scores(spark, training_texts):
    model = train_language_model(
        documents(spark, enumerate(training_texts)), HmmTrainingConfig(rounds=1)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 30_000)),
        (21, "one"),
        (21, "one"),
        (None, "x"),
    ]
    scored = model.score(documents(spark, rows)).collect()
    scored.sort(key=lambda row: (row.doc_id is None, row.doc_id))
    expected = unigram_scores(training_texts, [text for _, text in rows])
    np.testing.assert_allclose([row[1:4] for row in scored], expected, 1e-9)
    assert all(-np.inf < row.score < 0 for row in scored)
    assert model.score(documents(spark, [])).collect() == []


def test_query_outperforms_unigram_model_on_held_out_texts(spark, tiny_dir, tiny_texts):
    rows = sorted(queries.language_model_scores(spark, tiny_dir).collect())
    training_texts = [
        text for doc_id, text in tiny_texts.items() if fold(doc_id, 7) != 2
    ]
    expected = unigram_scores(
        training_texts, [tiny_texts[doc_id] for doc_id in sorted(tiny_texts)]
    )
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    np.testing.assert_allclose(actual, expected, 1e-9)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }

    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(rows) - len(training_texts)
    assert (
        np.mean([(row.score - row.base_score) / row.n_tokens for row in held_out]) > 0.2
    )
