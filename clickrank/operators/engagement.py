"""Expected clicks and bookings under the position-based click model.

The examination probability of a result depends only on its position. The probabilities of a click
given examination, and of a booking given a click, depend only on its judged relevance.
Forecasts sum expected values; no sampling is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from clickrank.functions.numeric import (
    as_column,
    is_finite,
    logistic,
    total,
    valid_price,
)
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import Pages, Results, rank_column_name
from clickrank.sources.schema import require_columns


@dataclass(frozen=True)
class EngagementCurve:
    """Engagement model parameters. `fit_engagement_curve` estimates them from a log."""

    eta: float = 0.65
    click_slope: float = 1.5
    click_intercept: float = -1.2
    book_slope: float = 1.0
    book_intercept: float = -2.2

    def appeal(self, relevance: Column) -> Column:
        """Return the probability that a result is clicked, given that it is examined."""
        return logistic(self.click_slope * relevance + self.click_intercept)

    def chances(
        self, position: Column | str, relevance: Column | str
    ) -> dict[str, Column]:
        """Return the probability expressions `p_examine`, `p_click` and `p_book`.

        All are null if position < 1. The last two are also null without a finite relevance.
        """
        position = as_column(position)
        valid_relevance = when(is_finite(relevance), as_column(relevance))
        p_examine = when(position >= 1, F.pow(position, -self.eta))
        p_click = p_examine * self.appeal(valid_relevance)
        p_book = p_click * logistic(
            self.book_slope * valid_relevance + self.book_intercept
        )
        return {"p_examine": p_examine, "p_click": p_click, "p_book": p_book}


def with_expected_engagement(
    rows: DataFrame,
    curve: EngagementCurve = EngagementCurve(),
    relevance: str = "true_relevance",
) -> DataFrame:
    """Add the examination, click and booking probabilities at each row's position."""
    require_columns(rows, "position", relevance)
    return rows.withColumns(curve.chances("position", relevance))


def engagement_forecast(
    results: Results,
    scores: Sequence[str],
    curve: EngagementCurve = EngagementCurve(),
    relevance: str = "true_relevance",
) -> DataFrame:
    """Forecast daily clicks, bookings and revenue when pages are ranked by each score column."""
    ranked = (
        Pages.of(results, "day", "price", relevance, *scores).ranked_by(scores).rows
    )

    def build_forecast(score: str) -> Column:
        probabilities = curve.chances(rank_column_name(score), relevance)
        return named_struct(
            ordering=score,
            expected_clicks=total(probabilities["p_click"]),
            expected_bookings=total(probabilities["p_book"]),
            expected_revenue=total(probabilities["p_book"] * valid_price()),
        )

    daily = ranked.groupBy("day").agg(explode_structs(map(build_forecast, scores)))
    return daily.select(
        "ordering", *[column for column in daily.columns if column != "ordering"]
    )
