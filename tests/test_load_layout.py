"""Test that loading a log uses a single shuffle, which co-locates the rows of each page."""

from unittest import mock

from clickrank.plans.loading import load_impressions
from clickrank.sources.tables import Table
from tests.helpers import make_log, physical_plan, values


def test_accepted_rows_are_shuffled_once(spark, out):
    raw_df = make_log(spark, [{"item_id": 1}, {"item_id": 2}])
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        loaded = load_impressions(raw_df.union(raw_df.where("item_id = 2")), out)
    _, accepted_df, prepartitioned, *_ = write_spy.call_args.args
    assert prepartitioned is True and physical_plan(accepted_df).count("Exchange") == 1
    assert values(loaded.log, "copies") == [0, 1]
