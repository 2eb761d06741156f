"""Tests for queries that train full-size models, evaluated on held-out days of a realistic log.

Model-independent values are checked exactly, and metrics over the scored rows are recomputed
in DuckDB.
"""

import pytest

from clickrank.queries import common, features, slates, training
from tests.helpers import assert_same_rows, rows_by_key, collect_rows, run_sql

IPS_WEIGHT = f"if(clicked, 1 / {common.EXPOSURE}, 1)"


@pytest.fixture(scope="module")
def ask(small_dir):
    """Return a function that fetches a DuckDB query's first row, exposing `result` as a table."""

    def fetch_first_row(sql, result=None):
        extra_tables = {} if result is None else {"result": result}
        return tuple(run_sql(sql, small_dir, **extra_tables).to_pylist()[0].values())

    return fetch_first_row


@pytest.fixture(scope="module")
def baselines(small_dir):
    """Return the model-independent holdout metrics, keyed by (name, measure)."""
    rows = run_sql(training.EXPERIMENT_RESULTS_SINK_SQL, small_dir).to_pylist()
    return {(row["name"], row["measure"]): row["value"] for row in rows}


def live_ndcg(ask, first_day, last_day):
    return ask(f"""
        WITH {common.scored_by_all_rankers(f"day BETWEEN {first_day} AND {last_day}")},
        {common.SEARCH_METRICS} SELECT count(ndcg), avg(ndcg) FROM rated WHERE ordering = 'prod_score'
    """)


def assert_scored_rows(result, score_col, expected_sql, data_dir):
    """Assert that `result` has the expected rows, with a score in [0, 1] iff `usable` is true."""
    expected = run_sql(expected_sql, data_dir)
    columns = ", ".join(expected.column_names)
    sql = f"SELECT {columns} FROM (SELECT *, ({score_col} BETWEEN 0 AND 1) IS TRUE AS usable FROM result)"
    assert_same_rows(run_sql(sql, data_dir, result=result), expected)


def feature_rows_sql(columns, where_clause=""):
    usable_expr = "isfinite(price_ratio_search) IS TRUE AS usable"
    return f"WITH {common.FEATURE_ROWS} SELECT {columns}, {usable_expr} FROM featured {where_clause}"


@pytest.mark.query("ranking_experiment")
def test_ranking_experiment(result, baselines):
    rows = rows_by_key(result, "ordering")
    split_sizes = (baselines["train", "rows"], baselines["eval", "rows"])
    prod = rows.pop("production ranker (logged)")
    popularity = rows.pop("item-CTR popularity")
    for row, score_col in ((prod, "prod_score"), (popularity, "item_ctr")):
        expected = (
            baselines[score_col, "ndcg@10"],
            baselines[score_col, "mrr"],
            *split_sizes,
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)
    assert set(rows) == {"GBT, unweighted clicks", "GBT, IPS-weighted clicks"}
    for row in rows.values():
        assert row.ndcg_at_10 >= max(
            prod.ndcg_at_10 + 0.1, popularity.ndcg_at_10 - 0.08
        )


@pytest.mark.query("reranker_train_and_score")
def test_reranker_train_and_score(result, small_dir, ask, baselines):
    expected_sql = feature_rows_sql(
        "DISTINCT search_id, item_id, position, item_ctr", "WHERE day >= 24"
    )
    assert_scored_rows(result, "score", expected_sql, small_dir)
    sql = f"""
        WITH {common.DISTINCT_IMPRESSIONS},
        scored AS (
            SELECT result.*, grade, clicked, 1 AS ordering
            FROM result JOIN shown USING (search_id, item_id)
        ), {common.SEARCH_METRICS}
        SELECT bool_and(rank = new_rank), avg(score) / avg(clicked::INT),
            (SELECT avg(ndcg) FROM rated)
        FROM ranked
    """
    ranks_follow_scores, lift, ndcg = ask(sql, result)
    assert ranks_follow_scores and lift >= 1.5
    assert ndcg >= baselines["prod_score", "ndcg@10"] + 0.1


@pytest.mark.parametrize(
    "weight",
    [
        pytest.param("1", marks=pytest.mark.query("click_model_unweighted")),
        pytest.param(IPS_WEIGHT, marks=pytest.mark.query("click_model_ips")),
    ],
    ids=["unweighted", "weighted"],
)
def test_click_models_outperform_constant_baseline(result, ask, weight):
    report = rows_by_key(result, "split")
    for split, day_filter in (("train", "day < 24"), ("eval", "day >= 24")):
        row = report[split]
        expected = ask(f"""
            WITH {common.FEATURE_ROWS}, {common.CURVE}
            SELECT count(*), sum(clicked::INT * {weight}) / sum({weight})
            FROM featured LEFT JOIN curve USING (position)
            WHERE {day_filter} AND clicked IS NOT NULL AND isfinite(price_ratio_search)
        """)
        assert (row.examples, row.click_rate) == pytest.approx(expected, rel=1e-9)
        assert row.mean_score == pytest.approx(row.click_rate, rel=0.25)
        assert row.log_loss < 0.96 * row.baseline_log_loss


@pytest.mark.query("click_model_scores")
def test_click_model_scores(result, small_dir, ask):
    expected_sql = f"SELECT *, usable AS scored FROM ({feature_rows_sql('search_id, item_id, day, clicked')})"
    mean_scores = {}
    for score_col in ("score_plain", "score_ips"):
        assert_scored_rows(result, score_col, expected_sql, small_dir)
        sql = f"SELECT avg({score_col}), corr({score_col}, clicked::INT) FROM result WHERE day >= 24"
        mean_scores[score_col], correlation = ask(sql, result)
        assert correlation > 0.2
    assert mean_scores["score_ips"] >= 1.5 * mean_scores["score_plain"]


@pytest.mark.query("booking_model")
def test_booking_model(result, small_dir, ask):
    expected_sql = feature_rows_sql(
        "DISTINCT search_id, item_id, booked, item_book_rate", "WHERE day >= 24"
    )
    assert_scored_rows(result, "score", expected_sql, small_dir)
    auc_sql = """
        SELECT avg(place) FILTER (booked) - avg(place) FILTER (NOT booked) + 0.5
        FROM (
            SELECT booked, (percent_rank() OVER by_score + cume_dist() OVER by_score) / 2 AS place
            FROM result WHERE score IS NOT NULL AND booked IS NOT NULL
            WINDOW by_score AS (ORDER BY score)
        )
    """
    assert ask(auc_sql, result)[0] >= 0.7


@pytest.mark.query("model_slates")
def test_model_slates(result, small_dir, ask):
    pools_sql = "(SELECT DISTINCT * FROM candidates)"
    sizes_sql = (
        f"(SELECT search_id, count(*) AS pool_size FROM {pools_sql} GROUP BY search_id)"
    )
    slots_sql = f"SELECT search_id, position, pool_size FROM ({slates.TOP_K_SLATE_SQL}) JOIN {sizes_sql}"
    assert_same_rows(
        result.select(range(3)), run_sql(f"{slots_sql} USING (search_id)", small_dir)
    )

    rank_expr = "row_number() OVER (PARTITION BY search_id ORDER BY score DESC NULLS LAST, item_id)"
    assert ask(
        f"SELECT count(*) FROM (FROM result QUALIFY position <> {rank_expr})", result
    ) == (0,)
    relevance_sql = f"SELECT avg(true_relevance) FROM {pools_sql} JOIN {{}} USING (search_id, item_id)"
    model_relevance, prod_relevance = (
        ask(f"{relevance_sql.format(slate_source)} WHERE position <= 5", result)
        for slate_source in ("result", f"({slates.TOP_K_SLATE_SQL})")
    )
    assert model_relevance > prod_relevance


@pytest.mark.query("stream_model_scoring")
def test_stream_model_scoring(result, small_dir, ask):
    expected_sql = f"""
        SELECT search_id, item_id, item_ctr, isfinite(price_ratio_search) IS TRUE AS usable
        FROM ({features.SERVING_FEATURES_SQL}) SEMI JOIN searches USING (search_id)
    """
    assert_scored_rows(result, "score", expected_sql, small_dir)
    sql = "SELECT corr(score, true_relevance) FROM result NATURAL JOIN candidates"
    assert ask(sql, result)[0] >= 0.4


@pytest.mark.query("reranker_tuning")
def test_reranker_tuning(result, ask):
    rows = collect_rows(result)
    search_count, prod_ndcg = live_ndcg(ask, 19, 23)
    assert sorted(row[:3] for row in rows) == [
        (8, 4, 5),
        (8, 4, 30),
        (30, 5, 5),
        (30, 5, 30),
    ]
    assert all(
        row.searches == search_count and row.ndcg_at_10 >= prod_ndcg + 0.1
        for row in rows
    )
    assert [row.ndcg_at_10 for row in rows if row.chosen] == [
        max(row.ndcg_at_10 for row in rows)
    ]


@pytest.mark.query("reranker_backtest")
def test_reranker_backtest(result, ask):
    rows = rows_by_key(result, "cutoff")
    assert sorted(rows) == [12, 18, 24]
    for cutoff, row in rows.items():
        train_size = ask(f"SELECT count(*) FROM impressions WHERE day < {cutoff}")
        assert row[1:4] == pytest.approx(
            (*train_size, *live_ndcg(ask, cutoff, cutoff + 5)), rel=1e-9
        )
        assert row.model_ndcg >= row.production_ndcg + 0.05


@pytest.mark.query("model_promotion")
def test_model_promotion(result, ask):
    candidate, current = sorted(collect_rows(result))
    search_count, prod_ndcg = live_ndcg(ask, 24, 99)
    assert current.searches == candidate.searches == search_count
    assert candidate.ndcg_at_10 > current.ndcg_at_10 >= prod_ndcg + 0.05
    assert (
        candidate.live == (candidate.gain > 1.96 * candidate.std_error) != current.live
    )


@pytest.mark.query("feature_ablation")
def test_feature_ablation(result, ask):
    rows = rows_by_key(result, "dropped")
    feature_counts = {name: row.feature_count for name, row in rows.items()}
    assert feature_counts == {"none": 5, "item": 3, "user": 4, "price": 3}
    for row in rows.values():
        assert row.searches == live_ndcg(ask, 24, 99)[0]
        assert row.ndcg_at_10 + row.ndcg_loss == pytest.approx(rows["none"].ndcg_at_10)
    assert rows["item"].ndcg_loss >= 0.1
    assert abs(rows["user"].ndcg_loss) <= 0.05 and abs(rows["price"].ndcg_loss) <= 0.05


@pytest.mark.query("user_item_affinity")
def test_user_item_affinity(result, small_dir, ask):
    expected_sql = """
        WITH seen AS (
            FROM impressions WHERE day < 24 AND user_id IS NOT NULL AND clicked IS NOT NULL
        )
        SELECT DISTINCT user_id, item_id,
            user_id IN (SELECT user_id FROM seen) AND item_id IN (SELECT item_id FROM seen) AS known
        FROM impressions WHERE day >= 24 AND user_id IS NOT NULL
    """
    assert_same_rows(result.drop_columns("affinity"), run_sql(expected_sql, small_dir))
    sql = """
        SELECT bool_and(known = (isfinite(affinity) IS TRUE)), corr(affinity, true_relevance)
        FROM result JOIN impressions USING (user_id, item_id) WHERE day >= 24
    """
    finite_if_known, correlation = ask(sql, result)
    assert finite_if_known and correlation >= 0.3
