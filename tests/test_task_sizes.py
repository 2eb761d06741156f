"""The task count for per-search operations scales with the size of the log."""

import re
from unittest import mock

import pytest

from clickrank.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from clickrank.queries.catalog import QUERIES
from clickrank.sources.scratch import stored
from tests.helpers import assert_same_rows, physical_plan, run_sql

GROUPED_QUERIES = [
    "page_integrity_audit",
    "browsing_model_comparison",
    "cascade_attractiveness",
    "dcg_per_search",
    "ndcg_at_k",
    "click_auc",
    "popularity_window_sweep",
    "mrr",
    "first_hit_rank",
    "user_item_history",
]


@pytest.mark.parametrize("name", GROUPED_QUERIES)
def test_task_count_scales_with_row_count(spark, tiny_dir, name):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "500")
    session.conf.set(TASK_ROWS_SETTING, "50")
    with mock.patch("clickrank.operators.windows.stored", wraps=stored) as spy:
        result_df = QUERIES[name].run(session, tiny_dir)
    plans = "".join(
        map(physical_plan, [result_df, *[call.args[0] for call in spy.call_args_list]])
    )
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert max(map(int, partition_counts), default=0) > 10
    assert_same_rows(result_df.toArrow(), run_sql(QUERIES[name].sql, tiny_dir))
