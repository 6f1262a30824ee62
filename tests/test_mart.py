"""Tests for the mart and its variants, using data small enough to verify by hand."""

import pytest

from epimart.datasets import CASES, VACCINATIONS
from epimart.operators.aggregate import Measure
from epimart.plans.canonical import build_canonical_mart, resolve_canonical_names
from epimart.plans.legacy import build_legacy_mart, apply_legacy_types
from epimart.plans.mart import build_mart, filter_to_covered_countries, publish_mart
from epimart.plans.totals import (
    merge_totals,
    compute_dataset_totals,
    build_mart_from_totals,
    preview_changes,
)
from epimart.plans.variants import MartSource, build_custom_mart
from tests.builders import make_dataset_df, make_reports, rows, values
from tests.comparison import assert_same_rows


@pytest.fixture
def reports(spark):
    return make_reports(
        spark,
        vaccinations=rows(
            "country total_vaccinations daily_vaccinations total_vaccinations_per_hundred",
            ("India", 100, 10, 0.4),
            ("india", 300, None, 1.6),
            ("India", None, 30, 2.5),
            ("Cote d'Ivoire", 50, 5, 0.2),
            ("Peru", 70, 7, 1.0),
            ("Wales", 9, 9, 9.0),
        ),
        cases=rows(
            "country_name dailyconfirmed totalconfirmed",
            ("India", 1, 1),
            ("INDIA", 2, 3),
            ("Cote d'Ivoire", None, 8),
            ("Peru", 4, 4),
            ("Namibia", 6, 6),
        ),
        indicators=rows(
            "location new_deaths median_age population total_vaccinations_per_hundred",
            ("INDIA", 2, 28.25, 1000, 7.0),
            ("INDIA", None, 28.25, 1000, 9.0),
            ("COTE D'IVOIRE", 1, 0.125, 200, None),
            ("Peru", 5, 29.0, 300, 1.0),
            ("NAMIBIA", 3, 22.0, 400, None),
            (None, 4, None, None, None),
        ),
    )


def test_mart_matches_hand_computed_values(reports):
    mart = build_mart(reports)
    assert len(mart.columns) == len(set(mart.columns)) == 54
    expected = {
        "country": ["COTE D'IVOIRE", "INDIA", "PERU"],
        "total_vaccinations": [50, 300, 70],
        "daily_vaccinations": [5.0, 13.33, 7.0],
        "total_vaccinations_per_hundred": [0.2, 1.5, 1.0],
        "dailyconfirmed": [0.0, 1.5, 4.0],
        "totalconfirmed": [8, 3, 4],
        "new_deaths": [1, 2, 5],
        "median_age": [0.12, 56.5, 29.0],
        "population": [200, 1000, 300],
    }
    zeros = dict.fromkeys(mart.columns, [0, 0, 0])
    assert mart.orderBy("country").toArrow().to_pydict() == zeros | expected


def test_legacy_mart_drops_mixed_case_names_and_loses_precision(reports):
    mart = build_legacy_mart(reports).select(
        "country", "total_vaccinations_per_hundred"
    )
    assert dict(mart.collect()) == {"COTE D'IVOIRE": 0.0, "INDIA": 1.67}


def test_legacy_staging_truncates_clamps_and_rounds(spark):
    columns = "country total_vaccinations total_vaccinations_per_hundred"
    record = ("Bosnia and Herzegovina", 3 * 10**9, -2.5)
    source_df = make_dataset_df(spark, VACCINATIONS, rows(columns, record))
    legacy_df = apply_legacy_types(source_df, VACCINATIONS).select(columns.split())
    assert legacy_df.collect() == [("Bosnia and Herzegovi", 2**31 - 1, -3.0)]


def test_mart_is_empty_when_one_dataset_is_empty(reports):
    assert build_mart({**reports, "cases": reports["cases"].limit(0)}).collect() == []


def test_prefiltering_to_covered_countries_does_not_change_mart(reports):
    filtered_reports = {
        **reports,
        "vaccinations": filter_to_covered_countries(reports, VACCINATIONS),
        "cases": filter_to_covered_countries(reports, CASES).withColumnRenamed(
            "country", "country_name"
        ),
    }
    assert "WALES" not in values(filtered_reports["vaccinations"].select("country"))
    assert_same_rows(
        build_mart(filtered_reports).collect(), build_mart(reports).collect()
    )


def test_mart_from_running_totals_matches_full_build(reports):
    mart_from_totals = build_mart_from_totals(
        merge_totals(compute_dataset_totals(reports))
    )
    assert mart_from_totals.dtypes == build_mart(reports).dtypes
    assert_same_rows(mart_from_totals.collect(), build_mart(reports).collect())


def test_preview_lists_changed_measures_and_all_measures_for_new_countries(
    spark, reports
):
    new_reports = make_reports(
        spark,
        vaccinations=[{"country": "Namibia"}],
        cases=[{"country_name": "Peru", "dailyconfirmed": 6, "totalconfirmed": 2}],
    )
    changes = preview_changes(reports, new_reports)
    assert changes.where("country <> 'NAMIBIA'").collect() == [
        ("PERU", "dailyconfirmed", 4.0, 5.0)
    ]
    assert (
        values(changes.where("country = 'NAMIBIA'").select("old_value")) == [None] * 53
    )


def test_publish_fails_on_overflow_and_preserves_existing_mart(
    spark, reports, mart_table
):
    publish_mart(build_mart(reports), mart_table)
    overflow_df = make_dataset_df(
        spark, CASES, [{"country_name": "Peru", "totalconfirmed": 10**18}]
    )
    with pytest.raises(Exception, match="does not fit column totalconfirmed"):
        publish_mart(build_mart({**reports, "cases": overflow_df}), mart_table)
    assert mart_table.read().count() == 3


def test_custom_mart_aggregations_ignore_nulls(reports):
    doses = MartSource(
        "vaccinations", "country", [Measure("daily_vaccinations", "mean", "doses")]
    )
    cases = MartSource("cases", "country_name", [Measure("dailyconfirmed", "min")])
    assert_same_rows(
        build_custom_mart(reports, [doses, cases]).collect(),
        [("INDIA", 20.0, 1), ("COTE D'IVOIRE", 5.0, None), ("PERU", 7.0, 4)],
    )


@pytest.mark.parametrize(
    ("table", "key", "measures", "complaint"),
    [
        ("cases", "country_name", [("dailyconfirmed", "mode")], "unknown aggregate"),
        ("cases", "country_name", [("absent", "max")], "unknown or non-numeric"),
        ("cases", "country_name", [("country_code", "sum")], "unknown or non-numeric"),
        ("cases", "absent", [("dailyconfirmed", "max")], "unknown key"),
        ("absent", "country", [("dailyconfirmed", "max")], "unknown tables"),
        (
            "cases",
            "country_name",
            [("dailyconfirmed", "max"), ("dailyconfirmed", "min")],
            "alias",
        ),
    ],
)
def test_custom_mart_rejects_invalid_config(reports, table, key, measures, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_custom_mart(
            reports,
            [MartSource(table, key, [Measure(*measure) for measure in measures])],
        )


def test_canonical_names_merge_spelling_variants_but_not_miscoded_countries(spark):
    reports = make_reports(
        spark,
        vaccinations=rows("country iso_code", ("Peru", "PER"), ("Chile", "CHL")),
        cases=rows(
            "country_name country_code totalconfirmed",
            ("Perú", "per", 5),
            ("Chile", "CHL", 7),
            ("Chile", "PER", 9),
        ),
        indicators=rows(
            "location iso_code", ("Peru", "PER"), ("Chile", None), ("Atlantis", None)
        ),
    )
    names = dict(
        resolve_canonical_names(reports).select("country", "canonical").collect()
    )
    assert names == {
        "PERU": "PERU",
        "PERÚ": "PERU",
        "CHILE": "CHILE",
        "ATLANTIS": "ATLANTIS",
    }
    mart = build_canonical_mart(reports).select("country", "totalconfirmed")
    assert dict(mart.collect()) == {"PERU": 5, "CHILE": 9}


def test_canonical_names_merge_renamed_countries_but_not_majority_code_conflicts(spark):
    early, late = "2021-01-01", "2021-03-01"
    shared_code_rows = [("Peru", "PER", early)] * 4 + [("Chile", "PER", early)] * 3
    reports = make_reports(
        spark,
        vaccinations=rows(
            "country iso_code date", *shared_code_rows, ("Siam", "THA", early)
        ),
        cases=rows(
            "country_name country_code dateofrecord",
            *shared_code_rows,
            ("Thailand", "THA", late),
        ),
        indicators=rows(
            "location iso_code date_noted population",
            ("Peru", "PER", early, 33),
            ("Chile", "CHL", early, 19),
            ("Siam", "THA", early, 69),
            *[("Thailand", "THA", late, 70)] * 2,
        ),
    )
    assert_same_rows(
        resolve_canonical_names(reports)
        .select("country", "canonical", "conflicts_with")
        .collect(),
        [
            ("PERU", "PERU", None),
            ("CHILE", "CHILE", "PERU"),
            ("SIAM", "THAILAND", None),
            ("THAILAND", "THAILAND", None),
        ],
    )
    mart = build_canonical_mart(reports).select("country", "population")
    assert dict(mart.collect()) == {"PERU": 33, "CHILE": 19, "THAILAND": 70}
