"""Tests for the full refresh: output, report, failure handling and restarts."""

import pytest
from epimart.plans.refresh import (
    IncompleteStagingError,
    audit_refresh,
    refresh,
    refresh_from_lines,
)
from epimart.plans.staging import StagingArea
from epimart.queries.statements import load_sql
from epimart.runtime import METHOD_LIMIT_SETTING
from epimart.sources.catalog import CatalogTable
from epimart.sources.csv_files import write_csv
from epimart.sources.database import inventory
from epimart.sources.documents import DocumentStore
from epimart.sources.tables import read_reports, read_table
from tests.builders import make_reports
from tests.comparison import assert_matches_sql, assert_same_rows, connect


@pytest.fixture
def staging(database):
    return StagingArea(database)


@pytest.fixture
def csv_paths(spark, small_dir, tmp_path):
    reports = read_reports(spark, small_dir)
    for name, df in reports.items():
        write_csv(df, str(tmp_path / name))
    return {name: str(tmp_path / name) for name in reports}


def assert_refreshed(staging, mart_table, data_dir):
    assert_matches_sql(
        inventory(staging.database), load_sql("table_inventory"), data_dir
    )
    assert_matches_sql(mart_table.read(), load_sql("published_mart"), data_dir)


def test_report_counts_missing_values_before_and_after_fill(
    spark, staging, mart_table, awkward_dir
):
    report = refresh(read_reports(spark, awkward_dir), staging, mart_table)
    with connect(awkward_dir) as connection:
        profile = connection.sql(load_sql("null_profile")).fetchall()
    for dataset, column, n_rows, n_missing, _, _ in profile:
        assert report[dataset].staged.n_rows == n_rows
        assert report[dataset].missing_before[column] == n_missing
        assert report[dataset].missing_after[column] == 0


def test_mart_is_not_published_when_staging_duplicates_rows(
    spark, database, mart_table, small_dir
):
    class DuplicatingStagingArea(StagingArea):
        def load(self, reports):
            load_result = super().load(reports)
            super().load({"cases": read_reports(spark, small_dir)["cases"]})
            return load_result

    with pytest.raises(IncompleteStagingError, match="cases"):
        refresh(
            read_reports(spark, small_dir), DuplicatingStagingArea(database), mart_table
        )
    assert not mart_table.exists()


def test_staging_sets_codegen_method_limit_unless_already_configured(
    spark, staging, configure, monkeypatch
):
    monkeypatch.setattr(
        CatalogTable, "append", lambda *_: spark.conf.get(METHOD_LIMIT_SETTING)
    )
    configure(METHOD_LIMIT_SETTING, "9000")
    assert set(staging.load(make_reports(spark)).values()) == {"9000"}
    spark.conf.unset(METHOD_LIMIT_SETTING)
    assert set(staging.load(make_reports(spark)).values()) == {"4000"}
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None


def test_audit_sums_one_daily_count_per_table(spark, staging, mart_table):
    reports = make_reports(
        spark,
        vaccinations=[{"country": "Peru"}],
        cases=[{"country_name": "Peru", "dailyconfirmed": 4}] * 2,
        indicators=[
            {"location": "Peru", "new_deaths": 1},
            {"location": "Chile", "new_deaths": 2},
        ],
    )
    refresh(reports, staging, mart_table)
    assert_same_rows(
        audit_refresh(staging, mart_table).collect(),
        [
            ("vaccinations", 1, 15, 0),
            ("cases", 2, 9, 8),
            ("indicators", 2, 59, 3),
            ("country_mart", 1, 54, 1),
        ],
    )


def test_invalid_records_are_quarantined(spark, staging, mart_table, awkward_dir):
    quarantine = mart_table.database.table("quarantine")
    refresh_from_lines(
        read_table(spark, awkward_dir, "csv_lines"), staging, mart_table, quarantine
    )
    assert_matches_sql(quarantine.read(), load_sql("quarantined_records"), awkward_dir)
