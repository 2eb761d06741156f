"""Test ranking metrics on small cases that can be verified by hand."""

import math
import random
from itertools import combinations, product

import pytest

from clickrank import Pages, SchemaError, compare_orderings, mrr, ndcg, rerank
from clickrank.operators import swaps
from clickrank.operators.agreement import exposure_concentration, ranker_agreement
from clickrank.operators.click_metrics import click_auc
from clickrank.operators.comparison import paired_t_test
from tests.helpers import rows_by_key, make_log, values


def make_pages(spark, *pages):
    """Build a log with one search per list of grades, ranked in list order by `prod_score`."""
    rows = [
        {"search_id": search_id, "grade": grade, "prod_score": -float(rank)}
        for search_id, grades in enumerate(pages)
        for rank, grade in enumerate(grades)
    ]
    return make_log(spark, rows)


@pytest.mark.parametrize(
    "pages, depth, expected",
    [
        ([[2, 1, 0]], 10, 1.0),
        ([[0, 1, 2]], 10, 0.5868827),
        ([[0, 0, 2]], 2, 0.0),
        ([[2, 0], [0, 2]], 10, 0.8154649),
        ([[None, 1]], 10, 1 / math.log2(3)),
    ],
)
def test_ndcg(spark, pages, depth, expected):
    assert ndcg(make_pages(spark, *pages), "prod_score", depth) == pytest.approx(
        expected
    )


def test_mrr_counts_only_hit_grade(spark):
    pages = make_pages(spark, [2, 0], [3, 2, 1])
    assert mrr(pages, "prod_score") == 0.75
    assert mrr(pages, "prod_score", hit_grade=1) == 1 / 3


def test_searches_without_relevant_items_are_excluded(spark):
    row = compare_orderings(
        make_pages(spark, [2, 0], [0, 1], [0, 0]), ["prod_score"]
    ).first()
    assert row[1:] == pytest.approx((0.8154649, 1, 2, 1))


@pytest.mark.parametrize("pages", [[], [[0, None]]])
def test_undefined_metric_is_null_in_dataframe_and_nan_as_scalar(spark, pages):
    log = make_pages(spark, *pages)
    assert compare_orderings(log, ["prod_score"]).collect() == [
        ("prod_score", None, None, 0, 0)
    ]
    assert math.isnan(ndcg(log, "prod_score")) and math.isnan(mrr(log, "prod_score"))


def test_rerank_sorts_nan_first_nulls_last_and_breaks_ties_by_item_id(spark):
    scores = [None, 1.0, -math.inf, math.nan, 1.0, math.inf]
    log = make_log(spark, [{"prod_score": score} for score in scores])
    assert values(rerank(log.union(log), {"rank": "prod_score"}), "rank") == [
        6,
        3,
        5,
        1,
        4,
        2,
    ]


@pytest.mark.parametrize("column", ["grade", "prod_score"])
def test_missing_column_raises_instead_of_falling_back_to_clicks(spark, column):
    with pytest.raises(SchemaError, match=f"'{column}' is missing"):
        compare_orderings(make_pages(spark, [2]).drop(column), ["prod_score"])


def test_with_scores_rejects_column_name_collisions(spark):
    log = make_pages(spark, [2])
    with pytest.raises(SchemaError, match="prod_score"):
        Pages.with_scores(log, log.select("search_id", "item_id", "prod_score"))


def test_identical_rankings_have_no_wins_or_losses(spark):
    log = make_pages(spark, [2, 0], [0, 1])
    row = paired_t_test(
        log.withColumn("twin", log.prod_score * 2), "prod_score", ["twin"]
    ).first()
    assert row == ("twin", 2, 0, 0, 0.0, 0.0, None)


@pytest.mark.parametrize("size", [2, 64, 65, swaps.SHORT_PAGE, swaps.SHORT_PAGE + 1])
def test_kendall_tau_matches_brute_force_pair_count(spark, monkeypatch, size):
    monkeypatch.setattr(swaps, "MIN_BLOCK", 100)
    prices = random.Random(size).sample(range(size), size)
    rows = [{"prod_score": float(n), "price": float(prices[n])} for n in range(size)]
    log = make_log(spark, [*rows, {"search_id": 2}])
    signs = [1 if first < second else -1 for first, second in combinations(prices, 2)]
    depth = size // 2
    overlap = sum(price >= size - depth for price in prices[-depth:]) / depth
    row = ranker_agreement(log, ["prod_score", "price"], depth).first()
    assert row[2:] == pytest.approx((1, sum(signs) / len(signs), overlap))


def test_auc_matches_brute_force_pair_count(spark):
    rng = random.Random(3)
    scores = [-math.inf, -0.0, 0.0, 1.0, 2.0, math.inf]
    rows = [
        {"prod_score": rng.choice(scores), "clicked": rng.random() < 0.4}
        for _ in range(60)
    ]
    pos, neg = (
        [r["prod_score"] for r in rows if r["clicked"] is label]
        for label in (True, False)
    )
    concordance = [(a > b) + (a == b) / 2 for a, b in product(pos, neg)]
    ignored = [{"prod_score": math.nan}, {"prod_score": None}, {"clicked": None}]
    log = make_log(spark, [{**row, "price": None} for row in rows + ignored])

    result = rows_by_key(click_auc(log, ["prod_score", "price"]), "ordering")
    auc = sum(concordance) / len(concordance)
    assert result["prod_score"][1:] == pytest.approx((len(pos), len(neg), auc, 1, auc))
    assert result["price"][1:] == (0, 0, None, 0, None)


def test_gini_matches_mean_absolute_difference_formula(spark):
    exposures = [5, 2, 2, 1] + [0] * 7
    top_items = [item for item, count in enumerate(exposures) for _ in range(count)]
    rows = [
        {"search_id": search_id, "item_id": item, "prod_score": float(item == top_item)}
        for search_id, top_item in enumerate(top_items)
        for item in range(len(exposures))
    ]
    gini = sum(abs(a - b) for a, b in product(exposures, exposures)) / (2 * 11 * 10)
    row = exposure_concentration(make_log(spark, rows), ["prod_score"], slots=1).first()
    assert row[1:] == pytest.approx((11, 4, gini, 0.7))
