"""Forecast next week's confirmed cases for every country with a single pooled model.

The model uses log-transformed weekly counts. It predicts next week's growth from the growth of the
last two weeks and of the last three days, and is trained on all earlier weeks of all countries.
Pooling lets countries with short or noisy histories borrow strength from the others. Ridge
regularization shrinks the forecast towards zero growth when there is little training data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    when,
)

from epimart.datasets import CASES
from epimart.functions.aggregates import sum_or_zero
from epimart.operators.ridge import fit_robust_ridge
from epimart.runtime import checkpoint

_FEATURES = ("growth", "earlier_growth", "late_growth")
_LATE_DAYS = 3
# Growth far beyond this is often a reporting artifact, so it is down-weighted but never clipped.
_TYPICAL_GROWTH = 0.3
_PENALTY = 1.0


def forecast_next_week(cases: DataFrame, as_of: date) -> DataFrame:
    """Forecast the next seven days' cases per country that reported in the week ending ``as_of``.

    ``last_week`` is the count for that week, and ``actual`` is the count for the following week if
    it has reports. Reports after ``as_of`` do not affect ``forecast``.
    """
    weeks = checkpoint(_add_features(_weekly_counts(cases, as_of)))
    features = [
        _TYPICAL_GROWTH * asinh(col(name) / _TYPICAL_GROWTH) for name in _FEATURES
    ]
    predicted_growth = fit_robust_ridge(
        weeks.where(col("week_no") < 0),
        [lit(1.0), *features],
        target=log1p("actual") - col("level"),
        penalty=_PENALTY,
        residual_scale=_TYPICAL_GROWTH,
    )
    forecast = greatest(expm1(col("level") + predicted_growth), lit(0.0))
    return weeks.where(col("week_no") == 0).select(
        "country",
        col("confirmed").alias("last_week"),
        "actual",
        forecast.alias("forecast"),
    )


def _weekly_counts(cases: DataFrame, as_of: date) -> DataFrame:
    """Aggregate by country and week. Week 0 ends on ``as_of``, and week 1 is the forecast week."""
    days_ahead = datediff("report_day", lit(as_of))
    days_to_week_end = pmod(-days_ahead, lit(7))
    valid_count = when(col("dailyconfirmed") >= 0, col("dailyconfirmed"))
    return (
        CASES.country_days(cases)
        .withColumns({"week_no": ceil(days_ahead / 7), "days_left": days_to_week_end})
        .where(col("week_no") <= 1)
        .groupBy("country", "week_no")
        .agg(
            greatest(sum_or_zero("dailyconfirmed"), lit(0)).alias("confirmed"),
            count("*").alias("n_reports"),
            bit_count(bit_or(expr("shiftleft(1, days_left)"))).alias("n_days"),
            avg(valid_count).alias("per_report"),
            avg(when(col("days_left") < _LATE_DAYS, valid_count)).alias(
                "late_per_report"
            ),
        )
    )


def _add_features(weeks: DataFrame) -> DataFrame:
    """Add backward-looking model features, and the next week's count as ``actual``.

    ``level`` is the log count normalized to a full week of regular reports, so that missing days,
    duplicates and corrections are not mistaken for a trend.
    """
    country_window = Window.partitionBy("country").orderBy("week_no")

    def at_week_offset(name: str, offset: int) -> Column:
        return F.max(name).over(country_window.rangeBetween(offset, offset))

    trailing_window = country_window.rangeBetween(-2, 0)
    expected_reports = 7 * F.round(
        F.sum("n_reports").over(trailing_window) / F.sum("n_days").over(trailing_window)
    )
    levels = weeks.withColumns(
        {
            "level": log1p(coalesce(col("per_report") * expected_reports, "confirmed")),
            "late_level": log1p(col("late_per_report") * expected_reports),
        }
    )
    growth = col("level") - at_week_offset("level", -1)
    late_growth = col("late_level") - at_week_offset("late_level", -1)
    return levels.select(
        "country",
        "week_no",
        "confirmed",
        "level",
        growth.alias("growth"),
        (at_week_offset("level", -1) - at_week_offset("level", -2)).alias(
            "earlier_growth"
        ),
        coalesce(late_growth, growth).alias("late_growth"),
        at_week_offset("confirmed", 1).alias("actual"),
    ).fillna(0.0, list(_FEATURES))
