"""Tests for skew handling: hot key detection, partition balance and parity with plain plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from clickrank import Pages
from clickrank.operators.skew import find_hot_keys, salted_join, scan_hot_keys
from clickrank.operators.windows import (
    running_max,
    running_sum,
    with_group_totals,
    with_ranks,
    with_running_totals,
)
from tests.helpers import assert_same_rows, make_log

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(touchy_spark):
    """Return a DataFrame with key 0 in a third of the rows and a null key in a sixth.

    AQE is disabled so that shuffle partitions are not coalesced.
    """
    session = touchy_spark.newSession()
    for conf_key in (
        "spark.clickrank.hotKeyRows",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(conf_key, touchy_spark.conf.get(conf_key))
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 1000 + 1 END AS key",
        "nullif(id * 7919 % 101, 5) AS value",
    )


def largest_partition_share(df):
    stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.sum(F.hash("*"))).collect()
    )
    return max(row[1] for row in stats) / ROWS


def test_detects_only_hot_keys(skewed):
    hot_keys, hot_ids = scan_hot_keys(skewed, ["key"], ["id"])
    assert {row.key for row in skewed.where(hot_keys.holds()).collect()} == {0, None}
    assert not hot_ids


def test_small_table_has_no_hot_keys(tiny_log):
    assert not find_hot_keys(tiny_log, "is_explore")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_across_key_types(skewed, how):
    right_df = skewed.sparkSession.range(900).selectExpr(
        "int(id DIV 2) AS key", "id AS partner"
    )
    salted_df = salted_join(skewed, right_df, find_hot_keys(skewed, "key"), how)
    expected_df = skewed.join(right_df, "key", how).select(*salted_df.columns)
    assert_same_rows(salted_df.toArrow(), expected_df.toArrow())


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    left_df = skewed.select("key")
    right_df = skewed.sparkSession.range(1_001).toDF("key")
    assert largest_partition_share(left_df.join(right_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            salted_join(left_df, right_df, find_hot_keys(left_df, "key"))
        )
        < 1 / 8
    )


def test_salts_are_independent_of_row_order_within_partitions(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    right_df = skewed.sparkSession.range(1).toDF("key")
    partition_maps = []
    for order in (asc("id"), desc("value")):
        sorted_df = skewed.sortWithinPartitions(order).checkpoint()
        joined_df = salted_join(sorted_df, right_df, hot_keys, "inner").select(
            "id", spark_partition_id()
        )
        partition_maps.append(dict(joined_df.collect()))
    assert (
        partition_maps[0] == partition_maps[1]
        and len(set(partition_maps[0].values())) > 16
    )


def test_hot_key_ranks_match_plain_window(skewed):
    orders = {"up": [asc_nulls_last("value"), asc("id")], "down": [desc("id")]}
    window = Window.partitionBy("key")
    expected_cols = {
        name: row_number().over(window.orderBy(*order))
        for name, order in orders.items()
    }
    ranked_df = with_ranks(skewed, find_hot_keys(skewed, "key"), orders)
    assert_same_rows(ranked_df.toArrow(), skewed.withColumns(expected_cols).toArrow())
    assert largest_partition_share(ranked_df) < 1 / 8


def test_hot_key_running_totals_match_plain_window(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        "sum": coalesce(F.sum("value").over(window), lit(0)),
        "max": F.max("value").over(window),
    }
    aggregates = {"sum": running_sum("value"), "max": running_max("value")}
    totals_df = with_running_totals(
        skewed, find_hot_keys(skewed, "key"), ["id"], aggregates
    )
    assert_same_rows(totals_df.toArrow(), skewed.withColumns(expected_cols).toArrow())
    assert largest_partition_share(totals_df) < 1 / 8


def test_hot_key_group_totals_match_plain_window(skewed):
    totals_df = with_group_totals(
        skewed, find_hot_keys(skewed, "key"), total=F.sum("value")
    )
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df.toArrow(), expected_df.toArrow())
    assert largest_partition_share(totals_df) < 1 / 8


def test_search_stays_hot_only_if_results_are_distinct(touchy_spark):
    for row, expected in (({}, True), ({"item_id": 1}, False)):
        pages = Pages.of(make_log(touchy_spark, [row] * 100))
        assert any(hot_keys for _, hot_keys in pages.parts) == expected


@pytest.mark.parametrize(
    "table, key",
    [
        ("impressions", ["user_id"]),
        ("impressions", ["search_id", "item_id"]),
        ("candidates", ["search_id"]),
        ("searches", ["city_id"]),
        ("feedback_events", ["search_id", "item_id"]),
    ],
)
def test_edge_case_tables_have_hot_keys(touchy_spark, awkward_dir, table, key):
    assert find_hot_keys(
        touchy_spark.read.parquet(f"{awkward_dir}/{table}.parquet"), *key
    )


def test_salted_join_matches_hot_struct_key_with_nullable_fields(touchy_spark):
    left_df = touchy_spark.range(200).select(
        struct(lit(7).alias("part")).alias("key"), "id"
    )
    right_df = touchy_spark.createDataFrame(
        [((7,), "found")], "key struct<part: int>, name string"
    )
    hot_keys = find_hot_keys(left_df, "key")
    assert (
        hot_keys
        and salted_join(left_df, right_df, hot_keys).where("name = 'found'").count()
        == 200
    )
