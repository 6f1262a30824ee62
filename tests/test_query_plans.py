"""Tests for physical plan properties that determine how the queries scale."""

import re

import pytest

from epimart.queries import cleaning, ingest, mart, quality, reports
from epimart.queries.index import discover_queries

QUERIES = discover_queries()
READ_ONLY_MODULES = {
    module.__name__ for module in (cleaning, ingest, mart, quality, reports)
}


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a function that captures a query's physical plan.

    Automatic broadcast joins are disabled to simulate tables too large to broadcast.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(name):
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in READ_ONLY_MODULES],
)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    # The only forced broadcast is the lookup join's list of hot keys, which has a fixed limit.
    assert plan.count("BroadcastExchange") == plan.count(
        "TakeOrderedAndProject(limit=10000"
    )


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("country_mart", 3, 3),
        ("country_mart_compat", 3, 3),
        ("mart_by_month", 3, 3),
        ("mart_custom_spec", 3, 3),
        ("country_day_panel", 3, 1),
        ("countries_lost_in_join", 3, 1),
        ("null_profile", 3, 3),
        ("rolling_week_cases", 2, 3),
        ("carry_totals_forward", 1, 2),
        ("stringency_lag_correlation", 1, 2),
        ("epidemic_waves", 1, 2),
        ("validate_deliveries", 1, 1),
        ("scan_csv", 1, 0),
        ("scan_documents", 1, 0),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(plan_of, name, n_scans, n_shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (n_scans, n_shuffles)


def test_map_layer_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<location:string,population:bigint>" in plan_of(
        "world_map_layer"
    )


@pytest.mark.parametrize("name", ["scan_csv", "scan_documents", "mart_changes"])
def test_dataset_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: \[.*EqualTo\(dataset,", plan_of(name))


def test_top_countries_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("mart_top_countries"))


def test_null_profile_aggregates_before_unpivoting(plan_of):
    operators = re.findall("Generate|HashAggregate|FileScan", plan_of("null_profile"))
    assert operators == ["Generate", "HashAggregate", "HashAggregate", "FileScan"] * 3
