"""Split a stored table into arrival-ordered deliveries for backfilling a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from clickrank.functions.reshape import double_array
from clickrank.settings import validate_positive
from clickrank.sources.schema import require_columns

DELIVERY_COUNT = 3

# The arrival-time column of each source table.
ARRIVAL_COLUMNS = {
    "impressions": "logged_at",
    "searches": "day",
    "feedback_events": "received_at",
    "app_pages": "uploaded_at",
}

_RANK_ACCURACY = 100


def split_into_deliveries(
    df: DataFrame, arrival_col: str, count: int = DELIVERY_COUNT
) -> list[DataFrame]:
    """Split all rows into `count` disjoint batches of similar size, ordered by `arrival_col`."""
    require_columns(df, arrival_col)
    validate_positive(count=count)
    quantiles = double_array(i / count for i in range(1, count))
    arrival_time = col(arrival_col).cast("long")
    cutoffs = (
        df.agg(percentile_approx(arrival_time, quantiles, _RANK_ACCURACY)).first()[0]
        or []
    )

    deliveries, remaining_df = [], df
    for cutoff in reversed(cutoffs):
        boundary = lit(cutoff).cast(df.schema[arrival_col].dataType)
        deliveries.insert(0, remaining_df.where(col(arrival_col) > boundary))
        remaining_df = df.where(
            (col(arrival_col) <= boundary) | col(arrival_col).isNull()
        )
    return [remaining_df, *deliveries]
