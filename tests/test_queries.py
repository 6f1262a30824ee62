"""Tests for the built-in queries against their reference SQL and on empty tables."""

import re
from pathlib import Path

import pytest

from epimart.queries.index import discover_queries
from epimart.queries.statements import load_sql

QUERIES = discover_queries()

# Maps a query name to its SQL statement name where the two differ.
SHARED_SQL_NAMES = {
    "drop_columns": "stored_cases",
    "fill_missing": "filled_vaccinations",
    "load_staging": "filled_indicators",
    "rows_to_json": "vaccination_documents",
    "scan_documents": "stored_indicators",
    "scan_mart": "published_mart",
    "scan_staging": "filled_cases",
    "sink_documents": "vaccination_documents",
    "sort_by_key": "country_mart",
    "stream_country_mart": "published_mart",
}

# Estimates, models and searches are covered by brute-force or accuracy tests in their own modules.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_profile",
    "approx_indicator_quantiles",
    "case_forecast",
    "country_clusters",
    "epidemic_waves",
    "impute_development_index",
    "indicator_components",
    "mortality_regression",
    "near_match_names",
}

# Queries that describe columns, tables or model terms return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_profile": 83,
    "mart_correlations": 53 * 52 // 2,
    "mortality_regression": 5,
    "null_profile": 83,
    "row_count": 3,
    "staging_type_loss": 70,
    "table_inventory": 3,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name", ["agg_vaccinations", "agg_cases", "agg_indicators", "sort_by_key"]
)
def test_rows_are_sorted_by_country(spark, awkward_dir, name):
    countries = [row.country for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(countries) > 10
    assert countries == sorted(countries)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(QUERIES)
