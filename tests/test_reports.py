"""Tests for reports and time series checks, using inputs small enough to verify by hand."""

from datetime import date, datetime

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.quality import feed, series
from epimart.reports import cases, indicators, national, vaccinations
from tests.builders import make_dataset_df, make_reports, rows, make_updates_df
from tests.comparison import assert_same_rows

NAN = float("nan")


def january_date(day):
    return date(2021, 1, day)


def reported(spark, dataset, columns, *records):
    """Build a report DataFrame from (country, day of January 2021, *column values) tuples."""
    dated_records = [
        (name, str(january_date(day)), *values) for name, day, *values in records
    ]
    column_names = f"{dataset.name_column} {dataset.date_column} {columns}"
    return make_dataset_df(spark, dataset, rows(column_names, *dated_records))


def test_forward_fill_is_per_column_and_preserves_decreases(spark):
    vaccinations_df = reported(
        spark,
        VACCINATIONS,
        "total_vaccinations people_vaccinated",
        *[("a", 1, 10, None), ("A", 1, 7, None), ("A", 3, None, 4), ("A", 4, 8, None)],
    )
    assert_same_rows(
        vaccinations.forward_fill_daily_totals(vaccinations_df).collect(),
        [
            ("A", january_date(1), True, 10, None, None),
            ("A", january_date(2), False, 10, None, None),
            ("A", january_date(3), True, 10, 4, None),
            ("A", january_date(4), True, 8, 4, None),
        ],
    )


def test_rolling_weekly_window_spans_calendar_days_not_rows(spark):
    cases_df = reported(
        spark, CASES, "dailyconfirmed", ("A", 1, 10), ("A", 7, 5), ("A", 8, 20)
    )
    population_df = reported(
        spark, INDICATORS, "population", ("a", 1, 50_000), ("A", 2, 20)
    )
    assert_same_rows(
        cases.compute_rolling_weekly_cases(cases_df, population_df).collect(),
        [
            ("A", january_date(1), 10, 10, None, 20.0),
            ("A", january_date(7), 5, 15, None, 30.0),
            ("A", january_date(8), 20, 25, 2.5, 50.0),
        ],
    )


def test_peak_is_earliest_day_with_highest_daily_sum(spark):
    cases_df = reported(
        spark,
        CASES,
        "dailyconfirmed totalconfirmed totaldeceased",
        *[
            ("A", 1, 9, 9, 0),
            ("A", 1, -9, 0, 0),
            ("A", 2, 4, 4, 3),
            ("A", 3, 4, 12, None),
        ],
    )
    assert cases.summarize_countries(cases_df).collect() == [
        ("A", january_date(2), january_date(2), 4, 0.25, None)
    ]


def test_coverage_takes_effect_after_exactly_two_weeks(spark):
    coverage_df = reported(
        spark,
        VACCINATIONS,
        "people_vaccinated_per_hundred",
        ("A", 1, 9.9),
        ("A", 2, NAN),
    )
    cases_df = reported(
        spark,
        CASES,
        "dailyconfirmed dailydeceased",
        *[("A", 14, 0, 1), ("B", 20, None, 0), ("A", 15, 10, 1), ("A", 30, 30, 1)],
    )
    assert_same_rows(
        vaccinations.compute_deaths_by_coverage(cases_df, coverage_df).collect(),
        [(-1, 2, 2, 0, 1, None), (5, 2, 1, 40, 2, 0.05)],
    )


def test_vaccine_is_exclusive_only_when_country_reports_no_other(spark):
    vaccines_df = reported(
        spark, VACCINATIONS, "vaccines", ("A", 2, "x, x,"), ("B", 1, "x"), ("B", 3, "y")
    )
    assert_same_rows(
        vaccinations.summarize_vaccine_usage(vaccines_df).collect(),
        [("x", 2, 2, 1, january_date(1)), ("y", 1, 1, 0, january_date(3))],
    )


def test_stringency_is_paired_with_reproduction_rate_at_exact_lag(spark):
    indicators_df = reported(
        spark,
        INDICATORS,
        "stringency_index reproduction_rate",
        *[("A", day, 10.0 * day, 1.1) for day in (1, 2, 4)],
        *[("A", day + 7, None, 2.0 - day / 4) for day in (1, 2, 3, 4)],
    )
    assert_same_rows(
        indicators.compute_stringency_lag_correlations(indicators_df).collect(),
        [("A", 0, 3, None), ("A", 7, 3, -1.0)],
    )


def test_decrease_is_measured_against_previous_non_null_total(spark):
    totals_df = reported(
        spark, CASES, "totalconfirmed", ("A", 1, 9), ("A", 2, None), ("A", 9, 8)
    )
    decreases_df = series.find_decreasing_totals(
        totals_df, make_dataset_df(spark, VACCINATIONS, [])
    )
    assert decreases_df.collect() == [
        ("A", "totalconfirmed", january_date(9), 8, january_date(1), 9)
    ]


def test_finds_reporting_gaps_and_duplicate_days(spark):
    cases_df = reported(
        spark,
        CASES,
        "dailyconfirmed",
        *[("A", 1, 5), ("a", 1, 5), ("A", 2, 0), ("A", 2, None), ("A", 5, None)],
    )
    reports = make_reports(spark) | {"cases": cases_df}
    assert series.find_reporting_gaps(reports).collect() == [
        ("cases", "A", january_date(3), january_date(4), 2)
    ]
    assert_same_rows(
        series.find_duplicate_days(reports).collect(),
        [("cases", "A", january_date(1), 2, 1), ("cases", "A", january_date(2), 2, 2)],
    )


def test_national_rates_are_population_weighted(spark):
    indicators_df = reported(
        spark,
        INDICATORS,
        "total_cases total_cases_per_million new_cases_per_million icu_patients_per_million",
        ("A", 1, 30, 10.0, 1.0, None),
        ("A", 1, 50, 50.0, -5.0, NAN),
        ("A", 1, 0, 0.0, 99.0, 4.0),
        ("A", 1, 7, NAN, 99.0, 8.0),
    )
    (row,) = national.compute_daily_rates(indicators_df).collect()
    assert row[2:] == (4, -0.5, 20.0, None, None, None, 6.0, None, None)


def test_milestones_use_national_coverage_not_district_maximum(spark):
    """Districts of 1,000, 8,000 and 1,000 people; the first reports twice, the last starts late."""
    vaccinations_df = reported(
        spark,
        VACCINATIONS,
        "people_vaccinated people_vaccinated_per_hundred"
        " daily_vaccinations daily_vaccinations_per_million",
        ("A", 1, None, None, None, None),
        *[("A", 2, 580, 58.0, None, None)] * 2,
        ("A", 2, 400, 5.0, None, None),
        ("A", 2, 0, 0.0, 1, 1000),
        ("A", 4, 600, 60.0, None, None),
        ("A", 4, 400, 5.0, None, None),
        ("A", 4, 0, 0.0, 1, 1000),
        ("B", 1, 15, 1.5, None, None),
        ("B", 1, 0, 0.0, None, None),
    )
    expected = [
        ("A", january_date(1), 1, january_date(2), 1),
        ("A", january_date(1), 10, january_date(4), 3),
    ]
    assert_same_rows(
        vaccinations.find_coverage_milestones(vaccinations_df).collect(), expected
    )


def test_hospital_occupancy_uses_national_rate_not_district_maximum(spark):
    """Districts of one and three million people, each with one bed per thousand people."""
    indicators_df = reported(
        spark,
        INDICATORS,
        "total_cases total_cases_per_million hosp_patients_per_million hospital_beds_per_thousand",
        *[("A", 1, 5, 5.0, 360.0, 1.0)] * 2,
        ("A", 1, 6, 2.0, 0.0, 1.0),
        ("A", 2, 5, 5.0, 300.0, 1.0),
        ("A", 2, 6, 2.0, 100.0, 1.0),
        ("A", 3, 6, 2.0, NAN, 1.0),
    )
    assert_same_rows(
        indicators.compute_hospital_occupancy(indicators_df).collect(),
        [("A", 2, 1, 0.15, january_date(2))],
    )


def test_positivity_aggregates_valid_reports_by_week(spark):
    records = ("A", 4, 900, 9), ("A", 10, 100, 31), ("A", 10, 50, -3)
    records += ("A", 11, 20, 1), ("A", 12, 0, 5)
    weekly_df = indicators.compute_weekly_positivity(
        reported(spark, INDICATORS, "new_tests new_cases", *records)
    )
    expected = [
        ("A", january_date(4), 1000, 40, 0.04, True),
        ("A", january_date(11), 20, 1, 0.05, False),
    ]
    assert_same_rows(weekly_df.collect(), expected)


def test_weekday_factors_are_relative_to_overall_mean(spark):
    records = ("A", 4, 10), ("A", 11, 20), ("A", 5, 60), ("A", 12, -7), ("A", 6, None)
    factors_df = cases.compute_weekday_factors(
        reported(spark, CASES, "dailyconfirmed", *records)
    )
    assert_same_rows(factors_df.collect(), [("A", 1, 2, 30, 0.5), ("A", 2, 1, 60, 2.0)])


def test_total_is_overstated_only_when_it_exceeds_latest_value(spark):
    records = ("A", 1, 90, 1), ("A", 2, 12, 2), ("A", 3, None, 2)
    cases_df = reported(spark, CASES, "totalconfirmed totaldeceased", *records)
    overstated_df = series.find_overstated_totals(
        cases_df, make_dataset_df(spark, VACCINATIONS, [])
    )
    assert overstated_df.collect() == [("A", "totalconfirmed", 90, january_date(2), 12)]


def test_dates_are_counted_by_format(spark):
    raw_dates = (
        "2021-01-05",
        "2021-01-09",
        "03/01/2021",
        "2021-02-30",
        " ",
        None,
        "2021-1-5",
    )
    reports = make_reports(
        spark, cases=[{"dateofrecord": raw_date} for raw_date in raw_dates]
    )
    assert_same_rows(
        series.profile_date_formats(reports).drop("dataset").collect(),
        [
            ("iso", 2, january_date(5), january_date(9)),
            ("day_first", 1, january_date(3), january_date(3)),
            ("impossible", 1, None, None),
            ("blank", 2, None, None),
            ("unrecognised", 1, None, None),
        ],
    )


def test_feed_activity_counts_duplicate_updates_once(spark):
    received_at = datetime(2021, 1, 20, 12)
    updates = rows(
        "update_id received_at withdrawn country_name dateofrecord",
        *[(1, received_at, False, "A", "2021-01-10")] * 3,
        (2, received_at, True, "A", "2021-01-19"),
        (3, received_at, False, "A", None),
    )
    activity_df = feed.summarize_feed_activity(make_updates_df(spark, updates))
    assert activity_df.collect() == [(january_date(20), 3, 2, 1, 1, 1, 5.5, 10)]
