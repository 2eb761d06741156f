"""Test report queries on small tables against hand-calculated expected values."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from clickrank.queries.catalog import QUERIES
from clickrank.settings import LOG_ORIGIN
from tests.helpers import make_log, make_table

# DCG discount at rank 2.
RANK_2_DISCOUNT = 1 / math.log2(3)


def make_search_impressions(search_id, day, user_id, is_explore, *results):
    base_row = dict(
        search_id=search_id, day=day, user_id=user_id, is_explore=is_explore
    )
    return [
        {**base_row, "ts": search_id, "position": n, **row}
        for n, row in enumerate(results, 1)
    ]


def make_search_result(item_id, clicked, **overrides):
    return {"item_id": item_id, "clicked": clicked, "true_relevance": None, **overrides}


# Randomized training pages are always clicked at position 1 and half the time at position 2.
IMPRESSION_LOG = [
    *make_search_impressions(
        1,
        0,
        1,
        True,
        make_search_result(1, True, booked=True, price=100.0),
        make_search_result(2, True),
    ),
    *make_search_impressions(
        2, 0, 1, True, make_search_result(2, True), make_search_result(1, False)
    ),
    *make_search_impressions(
        3,
        23,
        2,
        False,
        make_search_result(2, False),
        make_search_result(1, True),
        make_search_result(1, True, position=2),
    ),
    *make_search_impressions(
        4, 24, 1, True, make_search_result(1, False, true_relevance=0.8)
    ),
    *make_search_impressions(
        4, 24, 1, True, make_search_result(2, True, position=2, prod_score=1.0, grade=2)
    ),
    *make_search_impressions(
        5, 24, None, False, make_search_result(3, True, prod_score=1.0)
    ),
    *make_search_impressions(
        5, 24, 3, False, make_search_result(1, False, position=3, booked=True, grade=1)
    ),
]
SEARCHES = [
    dict(zip(("search_id", "day", "city_id", "is_explore"), row))
    for row in [
        *[(1, 0, 1, True)] * 2,
        (2, 0, 1, None),
        (3, 23, 1, False),
        (4, 24, 2, True),
    ]
    + [(6, 24, 2, False)]
]
# All challengers rank item 1 first, by score or by ID. The production ranker ranks it last.
CHALLENGER_SCORES = [
    {"search_id": 4, "item_id": n, "neural_score": 1 / n} for n in (1, 2)
]


def build_expected_ranker_rows(prod_values, challenger_values):
    challenger_rows = [
        (f"{name}_score", *challenger_values) for name in ("linear", "neural", "rule")
    ]
    return [("prod_score", *prod_values), *challenger_rows]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the default or supplied tables and checks its rows."""

    def run_and_compare(query_name, expected, impressions=IMPRESSION_LOG, **tables):
        pq.write_table(
            make_log(spark, impressions).toArrow(), tmp_path / "impressions.parquet"
        )
        default_tables = {"searches": SEARCHES, "challenger_scores": CHALLENGER_SCORES}
        for table, rows in (tables or default_tables).items():
            pq.write_table(
                make_table(spark, table, rows).toArrow(), tmp_path / f"{table}.parquet"
            )
        rows = sorted(
            map(tuple, QUERIES[query_name].run(spark, str(tmp_path)).collect())
        )
        assert rows == [pytest.approx(row) for row in sorted(expected)]

    return run_and_compare


def test_cascade_attractiveness(check):
    check("cascade_attractiveness", [(1, 3, 2, 2, 4 / 42), (2, 3, 2, 1, 3 / 42)])


def test_item_debiased_rates(check):
    expected = [
        (1, 4, 3, 2.5, 5, 7 / 44, 5 / 42.5),
        (2, 3, 2, 2.5, 3, 5 / 43, 4 / 42.5),
    ]
    check("item_debiased_rates", expected)


def test_item_rates_point_in_time(check):
    no_history = [
        (n, day, 0, 0, 0, 0.05, 0.0125) for n, day in [(1, 0), (2, 0), (3, 24)]
    ]
    with_history = [(1, 23, 2, 1, 1, 3 / 42, 2 / 82), (1, 24, 4, 3, 1, 5 / 44, 2 / 84)]
    with_history += [(2, 23, 2, 2, 0, 4 / 42, 1 / 82), (2, 24, 3, 2, 0, 4 / 43, 1 / 83)]
    check("item_rates_point_in_time", no_history + with_history)


def test_ips_clip_sweep(check):
    unclipped = [(percent, 5, 8, 2, 64 / 14) for percent in (1, 2, 5, 10, 20, 30, 50)]
    check("ips_clip_sweep", [*unclipped, (100, 5, 5, 1, 5)])


def test_counterfactual_click_value(check):
    check(
        "counterfactual_click_value",
        build_expected_ranker_rows(
            (2, 1, 1.5, 1), (2, RANK_2_DISCOUNT, 1.5 * RANK_2_DISCOUNT, 2)
        ),
    )


def test_explore_replay(check):
    check(
        "explore_replay",
        build_expected_ranker_rows((2, 0, 0, None, 0.5), (2, 2, 1, 0.5, 0.5)),
    )


def test_engagement_forecast(check):
    def make_daily_forecast(clicks):
        bookings = clicks / (1 + math.exp(1.4))
        return 24, clicks, bookings, 50 * bookings

    check(
        "engagement_forecast",
        build_expected_ranker_rows(
            make_daily_forecast(0.5 * 2**-0.65), make_daily_forecast(0.5)
        ),
    )


def test_metrics_by_segment(check):
    segments = {"city": "2", "day": "24", "traffic": "explore"}
    known = [
        (dimension, segment, 1, 1, RANK_2_DISCOUNT)
        for dimension, segment in segments.items()
    ]
    unknown = [(dimension, "unknown", 1, RANK_2_DISCOUNT, 1) for dimension in segments]
    check(
        "metrics_by_segment",
        [("all", "all", 2, *[(1 + RANK_2_DISCOUNT) / 2] * 2), *known, *unknown],
    )


def test_popularity_window_sweep(check):
    # Item 1 (relevant) has 1 click in 1 impression on day 23. Item 2 has 4 in 50 on day 22 and
    # ranks higher only under the strongest prior: 14/250 > 11/201, but 6/90 < 3/41. Item 1 also has
    # 30 unclicked impressions on day 0, which only the longest window includes.
    impressions = [
        {"day": 23, **make_search_result(1, True)},
        *[{"day": 0, **make_search_result(1, False)}] * 30,
    ]
    impressions += [{"day": 22, **make_search_result(2, n < 4)} for n in range(50)]
    impressions += make_search_impressions(
        9,
        24,
        1,
        False,
        make_search_result(1, False, grade=2),
        make_search_result(2, False),
    )
    ndcgs = {1: (1, 1, 1), 7: (1, 1, RANK_2_DISCOUNT), 24: (RANK_2_DISCOUNT,) * 3}
    expected = [
        (days, n, 1, ndcg)
        for days in ndcgs
        for n, ndcg in zip((20, 40, 200), ndcgs[days])
    ]
    check("popularity_window_sweep", expected, impressions)


def test_page_integrity_audit(check):
    expected = [
        (3, 2, True, *[False] * 5),
        (5, 2, False, True, False, True, True, True),
    ]
    check("page_integrity_audit", expected)


def test_explore_share_monitor(check):
    z_score = 8 / (3 * math.sqrt(2))
    expected = [(0, 2, 1, 1, 0.5, z_score, 2, 1), (23, 1, 0, 0, 0, -1 / 3, 1, 0)]
    check("explore_share_monitor", [*expected, (24, 2, 1, 0, 0.5, z_score, 1, 0)])


def test_explore_traffic_cost(check):
    first_city = [(1, "explore", 1, 1, 1, 1, 100, 100), (1, "ranked", 2, 2, 2, 0, 0, 0)]
    second_city = [(2, "explore", 1, 1, 1, 0, 0, 0), (2, "ranked", 1, 0, 0, 0, 0, None)]
    check("explore_traffic_cost", first_city + second_city)


def test_cold_start_report(check):
    check("cold_start_report", [(24, 4, 2, 1, 1, 1, 1, 1)])


def test_heavy_keys(check):
    impressions = [
        {"user_id": 7 if n < 30 else 1_000 + n, "city_id": None} for n in range(300)
    ]
    check("heavy_keys_approx", [("user_id", 7, 30, 300)], impressions)


def test_slate_retrieval_quality(check):
    # Of six candidates, the production ranker ranks the two with relevance labels second and last.
    candidates = [
        dict(
            search_id=1,
            item_id=n,
            prod_score=-1.0 * n,
            true_relevance={2: 1.0, 6: 2.0}.get(n),
        )
        for n in range(1, 7)
    ]
    idcg = 1 + RANK_2_DISCOUNT
    full_recall_rows = [
        (size, 1, 1, (RANK_2_DISCOUNT + 1 / math.log2(7)) / idcg, 1)
        for size in (10, 20, 50)
    ]
    expected = [(5, 1, 0.5, RANK_2_DISCOUNT / idcg, 1 / idcg), *full_recall_rows]
    check("slate_retrieval_quality", expected, candidates=candidates)


def test_visitor_history_ctr(check):
    def make_upload(page_key, revision, visitor, microseconds, *taps):
        shown_at = LOG_ORIGIN + timedelta(microseconds=microseconds)
        results = [None, *[{"tapped": tap} for tap in taps]]
        return dict(
            page_key=page_key, revision=revision, visitor=visitor, shown_at=shown_at
        ) | {"results": results}

    uploads = [
        make_upload("a", 1, "v", 0, False),
        make_upload("a", 2, "v", 0, True, None),
    ]
    uploads += [
        make_upload("b", 1, "v", 0, True),
        make_upload("c", 1, "v", 1),
        make_upload("d", 1, "V", 2, True),
    ]
    expected = [("c", 3, 2, 3 / 23), *[(page_key, 0, 0, 0.05) for page_key in "abd"]]
    check("visitor_history_ctr", expected, app_pages=uploads)


def test_browsing_model_comparison(check):
    # Predicted click probabilities for the clicked and unclicked rows of each held-out page.
    click_probabilities = {
        ("position", "explore"): (0.5, 0.999),
        ("position", "ranked"): (0.999, 0.001),
        ("item", "explore"): (4 / 5.8, 5 / 6.8),
        ("item", "ranked"): (5 / 7, 5 / 6.8),
        ("examination", "explore"): (2 / 4.5, 0.999),
        ("examination", "ranked"): (0.999, 0.999),
        ("cascade", "explore"): (9 / 14 / 7, 6 / 7),
        ("cascade", "ranked"): (3 / 4, 6 / 7 / 4),
    }
    expected = [
        (*case, 2, 1, p_clicked + p_skipped, -math.log(p_clicked * (1 - p_skipped)) / 2)
        for case, (p_clicked, p_skipped) in click_probabilities.items()
    ]
    check("browsing_model_comparison", expected)


def test_position_bias_harvest(check):
    outcomes = {(1, 1): "11", (1, 2): "10", (2, 1): "1", (2, 2): "0", (3, 2): "111"}
    outcomes |= {(1, 3): "0", (4, 5): "1", (4, 6): "1"}
    impressions = [
        make_search_result(item_id, outcome == "1", position=position)
        for (item_id, position), click_flags in outcomes.items()
        for outcome in click_flags
    ]
    chained_rows = [(1, 3, 0, None, 1), (2, 6, 2, 0.5 / 1.5, 1 / 3), (3, 1, 1, 0, 0)]
    check(
        "position_bias_harvest",
        [*chained_rows, (5, 1, 0, None, None), (6, 1, 1, 1, None)],
        impressions,
    )
