"""Physical plan tests for the queries that matter most at scale."""

import re
from unittest import mock

import pytest

from clickrank import FEATURES, build_slates, feature_table
from clickrank.queries.catalog import QUERIES
from clickrank.queries.common import table
from clickrank.sources.scratch import stored
from tests.helpers import physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def plan_of(session, tiny_dir):
    return lambda name: physical_plan(QUERIES[name].run(session, tiny_dir))


def shuffle_keys(plan):
    """Return a sorted list with the partitioning keys of each hash shuffle in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\w+", "", keys) for keys in matches)


@pytest.mark.parametrize(
    "name",
    [
        "compare_orderings",
        "counterfactual_click_value",
        "dcg_per_search",
        "explore_replay",
        "first_hit_rank",
        "mrr",
        "ndcg_at_k",
        "price_percent_rank",
        "ranker_paired_test",
        "relevance_grading",
        "rerank_by_score",
        "slate_retrieval_quality",
        "top_k_slate",
    ],
)
def test_per_search_queries_shuffle_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert shuffle_keys(plan) == ["search_id"]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_auc_shuffles_by_search_once_then_only_for_aggregation(plan_of):
    assert shuffle_keys(plan_of("click_auc")) == [
        "ordering",
        "ordering, score",
        "search_id",
    ]


def test_agreement_ranks_once_for_short_and_long_pages(plan_of):
    with mock.patch("clickrank.operators.swaps.stored", wraps=stored) as stored_spy:
        downstream_plan = plan_of("ranker_agreement")
    assert shuffle_keys(physical_plan(*stored_spy.call_args.args)) == ["search_id"]
    assert (
        "search_id" not in shuffle_keys(downstream_plan)
        and "impressions.parquet" not in downstream_plan
    )


def test_ranking_reuses_feature_table_partitioning(session, tiny_dir):
    features_df = feature_table(table(session, tiny_dir, "impressions"))
    max_features_df = features_df.groupBy("search_id").max(*FEATURES)
    assert shuffle_keys(physical_plan(max_features_df)).count("search_id") == 1


def test_ips_weighting_uses_broadcast_join_without_shuffle(plan_of):
    plan = plan_of("ips_weights")
    assert "BroadcastHashJoin" in plan and not shuffle_keys(plan)


def test_explore_ctr_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("explore_ctr_by_position")
    assert "LessThan(day,24)" in plan and "EqualTo(is_explore,true)" in plan
    assert (
        "ReadSchema: struct<day:int,is_explore:boolean,position:int,clicked:boolean>"
        in plan
    )


def test_top_k_slate_uses_window_group_limit(plan_of):
    assert "WindowGroupLimit" in plan_of("top_k_slate")


def test_slates_do_not_join_on_city(session, tiny_dir):
    tables = [
        table(session, tiny_dir, name)
        for name in ("searches", "listings", "candidates")
    ]
    assert (
        shuffle_keys(physical_plan(build_slates(*tables)))
        == ["item_id"] * 2 + ["search_id"] * 2
    )


def test_history_is_preaggregated_by_timestamp_before_shuffle_by_user(plan_of):
    assert shuffle_keys(plan_of("user_history_ctr")) == ["user_id", "user_id, ts"]
