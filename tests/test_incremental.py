"""Tests for incremental loads, which process each file exactly once even if interrupted."""

import pytest

from epimart.datasets import CASES
from epimart.plans.incremental import IncrementalMart
from epimart.plans.staging import LOAD_NO, QUARANTINE, GrowingStagingArea
from epimart.queries.statements import load_sql
from epimart.runtime import create_small_df
from epimart.sources.tables import read_reports, read_table
from tests.builders import LINES_SCHEMA, make_csv_line, make_file_lines
from tests.comparison import assert_matches_sql


@pytest.fixture
def mart(spark, database, mart_table, awkward_dir):
    incremental_mart = IncrementalMart(GrowingStagingArea(database), mart_table)
    incremental_mart.start(read_reports(spark, awkward_dir))
    return incremental_mart


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "csv_lines")


def assert_all_delivered_once(mart, data_dir):
    assert_matches_sql(mart.table.read(), load_sql("append_deliveries"), data_dir)
    quarantined_df = mart.staging.read(QUARANTINE).drop(LOAD_NO)
    assert_matches_sql(quarantined_df, load_sql("quarantined_records"), data_dir)
    appended_df = mart.staging.read("cases", after_load=1).drop(LOAD_NO)
    assert_matches_sql(appended_df, load_sql("stream_load_staging"), data_dir)


def test_single_country_delivery_appends_only_affected_rows(spark, mart):
    country = mart.table.read().where("country RLIKE '^[A-Z]{4,}$'").first().country
    tables = [
        mart.table.database.table("country_mart_versions"),
        mart.staging.database.table("country_totals"),
    ]
    before = [
        (set(table.read().inputFiles()), table.read().count()) for table in tables
    ]
    new_lines = make_file_lines(
        "one.csv", CASES, [make_csv_line(CASES, country_name=country)]
    )
    mart.append(create_small_df(spark, new_lines, LINES_SCHEMA))
    for table, (files, n_rows) in zip(tables, before, strict=True):
        assert files < set(table.read().inputFiles())
        assert table.read().count() == n_rows + 1


def test_append_requires_completed_initial_load(database, mart_table, lines):
    staging = GrowingStagingArea(database)
    staging.reset()
    with pytest.raises(RuntimeError, match="first load"):
        IncrementalMart(staging, mart_table).append(lines)
