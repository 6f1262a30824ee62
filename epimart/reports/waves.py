"""Segment each country's case curve into waves.

The curve is smoothed with a two-week moving average to even out weekday patterns and late batches.
A wave ends at the trough between a significant fall from its peak and the next significant rise.
Every reported day belongs to exactly one wave.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from epimart.functions.aggregates import top_by
from epimart.reports.cases import aggregate_daily_cases


def detect_waves(cases: DataFrame, min_swing: float = 1.6) -> DataFrame:
    """Return one row per country and wave, with its start, peak, end, cases and deaths.

    A fall or rise is significant if the higher level exceeds ``min_swing`` times the lower, plus a
    margin for noise in small counts. ``peak_level`` is in smoothed cases per day. ``has_receded``
    is false for a final wave that has not yet fallen significantly. Countries with no cases are
    omitted.
    """
    country_window = Window.partitionBy("country").orderBy(unix_date("report_day"))
    # Negative counts are corrections to earlier days, so exclude them from the moving average.
    nonnegative_cases = when(col("confirmed") >= 0, col("confirmed"))
    level = coalesce(
        avg(nonnegative_cases).over(country_window.rangeBetween(-7, 6)), lit(0.0)
    )
    point = struct("report_day", "level", "confirmed", "deceased")

    # The collected arrays are bounded: at most one point per calendar day.
    curves = (
        aggregate_daily_cases(cases)
        .withColumn("level", level)
        .groupBy("country")
        .agg(sort_array(collect_list(point)).alias("curve"))
        .withColumn("troughs", _find_troughs(col("curve"), min_swing))
    )
    wave_no = size(F.filter("troughs", lambda trough: trough < col("report_day"))) + 1
    last_level = max_by("level", "report_day")
    return (
        curves.select("country", "troughs", inline("curve"))
        .groupBy("country", wave_no.alias("wave_no"))
        .agg(
            F.min("report_day").alias("start_day"),
            top_by(col("report_day"), col("level")).alias("peak_day"),
            F.max("report_day").alias("end_day"),
            F.max("level").alias("peak_level"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deceased").alias("deceased"),
            _exceeds_min_swing(F.max("level"), last_level, min_swing).alias(
                "has_receded"
            ),
        )
        .where(col("peak_level") > 0)
    )


def _exceeds_min_swing(high: Column, low: Column, min_swing: float) -> Column:
    return high > low * min_swing + sqrt(high)


def _find_troughs(curve: Column, min_swing: float) -> Column:
    """Find the trough dates between waves in one pass, tracking the running maximum or minimum."""

    def make_state(falling: bool, point: Column, troughs: Column) -> Column:
        return struct(
            lit(falling).alias("falling"),
            point.alias("extreme"),
            troughs.alias("troughs"),
        )

    def update_state(state: Column, point: Column) -> Column:
        level = point["level"]
        extreme = state["extreme"]["level"]
        troughs = state["troughs"]
        updated_troughs = array_append(troughs, state["extreme"]["report_day"])
        next_if_falling = when(level < extreme, make_state(True, point, troughs)).when(
            _exceeds_min_swing(level, extreme, min_swing),
            make_state(False, point, updated_troughs),
        )
        next_if_rising = when(level > extreme, make_state(False, point, troughs)).when(
            _exceeds_min_swing(extreme, level, min_swing),
            make_state(True, point, troughs),
        )
        return coalesce(
            when(state["falling"], next_if_falling).otherwise(next_if_rising), state
        )

    initial_state = make_state(False, curve[0], array().cast("array<date>"))
    return aggregate(curve, initial_state, update_state)["troughs"]
