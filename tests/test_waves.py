"""Tests for wave detection on synthetic curves with known waves."""

from datetime import date, timedelta
from itertools import pairwise

import numpy as np

from epimart.datasets import CASES
from epimart.queries.reports import epidemic_waves
from epimart.queries.statements import load_sql
from epimart.reports.waves import detect_waves
from tests.builders import make_dataset_df
from tests.comparison import connect

START_DATE = date(2020, 11, 20)
DAY_OFFSETS = np.arange(150)


def make_gaussian_curve(peak_offset, height):
    return height * np.exp(-(((DAY_OFFSETS - peak_offset) / 13) ** 2))


def detect_waves_by_country(spark, curves):
    rows = [
        {
            "country_name": name,
            "dateofrecord": str(START_DATE + timedelta(day)),
            "dailyconfirmed": count,
        }
        for name, counts in curves.items()
        for day, count in enumerate(counts.tolist())
        if day % 11 != 5
    ]
    waves = (
        detect_waves(make_dataset_df(spark, CASES, rows)).orderBy("wave_no").collect()
    )
    return {name: [wave for wave in waves if wave.country == name] for name in curves}


def test_detects_synthetic_waves_despite_noise_gaps_and_corrections(spark):
    poisson = np.random.default_rng(0).poisson
    weekday_factors = np.where(DAY_OFFSETS % 7 < 2, 0.6, 1.15)
    counts_with_correction = poisson(
        (20 + make_gaussian_curve(70, 900)) * weekday_factors
    )
    counts_with_correction[68] = -5000
    waves_by_country = detect_waves_by_country(
        spark,
        {
            "TWO": poisson(
                (20 + make_gaussian_curve(35, 800) + make_gaussian_curve(105, 300))
                * weekday_factors
            ),
            "ONE": counts_with_correction,
            "RISING": poisson(
                10 + make_gaussian_curve(30, 200) + make_gaussian_curve(160, 900)
            ),
            "FLAT": poisson(np.full(len(DAY_OFFSETS), 2)),
            "NONE": np.zeros(len(DAY_OFFSETS), dtype=int),
        },
    )
    n_waves = {name: len(waves) for name, waves in waves_by_country.items()}
    assert n_waves == {"TWO": 2, "ONE": 1, "RISING": 2, "FLAT": 1, "NONE": 0}
    for wave, expected_peak in zip(
        waves_by_country["TWO"] + waves_by_country["ONE"], (35, 105, 70), strict=True
    ):
        assert abs((wave.peak_day - START_DATE).days - expected_peak) <= 3
        assert wave.has_receded
    assert not waves_by_country["RISING"][1].has_receded


def test_waves_do_not_overlap_and_sum_to_country_totals(spark, medium_dir):
    with connect(medium_dir) as connection:
        reports_by_country = (
            connection.sql(load_sql("dated_cases")).df().groupby("country")
        )
    waves_by_country = (
        epidemic_waves(spark, medium_dir)
        .orderBy("wave_no")
        .toPandas()
        .groupby("country")
    )
    assert set(waves_by_country.groups) == {
        name for name, group in reports_by_country if (group.dailyconfirmed > 0).any()
    }
    for country, waves in waves_by_country:
        reports = reports_by_country.get_group(country)
        assert list(waves.wave_no) == list(range(1, len(waves) + 1))
        assert (
            (waves.start_day <= waves.peak_day) & (waves.peak_day <= waves.end_day)
        ).all()
        assert all(a.end_day < b.start_day for a, b in pairwise(waves.itertuples()))
        assert waves.confirmed.sum() == reports.dailyconfirmed.sum()
        assert waves.deceased.sum() == reports.dailydeceased.sum()
