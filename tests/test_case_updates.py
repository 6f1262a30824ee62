"""Tests for merging update feeds into the case table, the mart and the report history."""

from datetime import datetime

import pytest

from epimart.datasets import CASES
from epimart.plans.case_updates import CaseTable
from epimart.plans.corrections import CorrectedMart
from epimart.plans.history import ReportHistory
from epimart.sources.catalog import CatalogTable
from tests.builders import make_dataset_df, make_reports, make_updates_df, values
from tests.comparison import assert_same_rows


def report(country, confirmed=None, day="2021-04-01"):
    return {"country_name": country, "dateofrecord": day, "dailyconfirmed": confirmed}


def update(update_id, hour, report_fields, withdrawn=False):
    received_at = datetime(2021, 4, 9, hour)
    return {
        "update_id": update_id,
        "received_at": received_at,
        "withdrawn": withdrawn,
        **report_fields,
    }


def test_merge_handles_duplicate_and_out_of_order_feeds(spark, database):
    initial_reports = [
        report("Peru", 1),
        report("PERU", 2),
        report("Chile", 3),
        *[report(None, 4)] * 2,
    ]
    newer_feed = [
        update(1, 12, report("peru", 10)),
        update(2, 12, report("Peru")),
        update(3, 12, report("Chile"), withdrawn=True),
        update(4, 12, report(None, 99)),
    ]
    older_feed = [
        update(8, 6, report("Peru", 50)),
        update(9, 6, report("Chile", 60)),
        update(10, 6, report("Chile", 70, day="01/04/2021")),
        update(11, 6, report("Chile", 80, day="")),
    ]
    cases = CaseTable(database.table("cases"))
    cases.store(make_dataset_df(spark, CASES, initial_reports))
    for feed in (newer_feed * 2, older_feed, older_feed):
        cases.merge(make_updates_df(spark, feed))

    merged_df = cases.table.read().select("country_name", "dailyconfirmed", "update_id")
    expected = [("Peru", None, 2), ("Chile", 70, 10), (None, 4, None), (None, 4, None)]
    assert_same_rows(merged_df.collect(), expected)
    assert sorted(values(cases.keyless.read().select("update_id"))) == [4, 11]


def test_recorded_updates_are_visible_immediately_and_applied_by_next_merge(
    spark, database
):
    cases = CaseTable(database.table("cases"))
    cases.store(make_dataset_df(spark, CASES, [report("Peru", 1)]))
    assert values(cases.current().select("dailyconfirmed")) == [1]

    cases.record(make_updates_df(spark, [update(1, 12, report("Peru", 2))]))
    assert values(cases.current().select("dailyconfirmed")) == [2]
    assert values(cases.table.read().select("dailyconfirmed")) == [1]

    cases.merge(make_updates_df(spark, []))
    assert values(cases.table.read().select("dailyconfirmed")) == [2]


def test_merge_rewrites_only_changed_week_partitions(spark, database):
    days = ["2021-03-01", "2021-03-08", "2021-04-01", "unusable"]
    cases = CaseTable(database.table("cases"))
    cases.store(make_dataset_df(spark, CASES, [report("Peru", 1, day) for day in days]))
    feed = [
        update(1, 9, report("Peru", 2)),
        update(2, 9, report("Peru", day=days[0]), True),
    ]

    def get_file_paths():
        return set(values(cases.reports.editions.read().select("_metadata.file_path")))

    paths_before = get_file_paths()
    cases.merge(make_updates_df(spark, feed))
    paths_after = get_file_paths()
    assert {path.split("/")[-3] for path in paths_before & paths_after} == {
        "week=20210308",
        "week=0",
    }
    assert sorted(values(cases.table.read().select("dailyconfirmed"))) == [1, 1, 2]
    cases.merge(make_updates_df(spark, feed))
    assert get_file_paths() == paths_after


@pytest.mark.parametrize(
    ("step", "n_passing"),
    [("record", 2), ("define_view", 0), ("drop_partitions", 0)],
    ids=["before the commit", "after the commit", "before the cleanup"],
)
def test_interrupted_merge_is_atomic_and_retryable(
    spark, database, stopped_at, step, n_passing
):
    cases = CaseTable(database.table("cases"))
    cases.store(
        make_dataset_df(
            spark, CASES, [report("Peru", 1), report("Chile", 2, "2021-01-01")]
        )
    )
    feed = [
        update(1, 9, report("Peru", 10)),
        update(2, 9, report("Chile", 20, "2021-01-01")),
    ]
    with stopped_at(CatalogTable, step, n_passing):
        cases.merge(make_updates_df(spark, feed))
    assert sorted(values(cases.table.read().select("dailyconfirmed"))) in (
        [1, 2],
        [10, 20],
    )
    cases.merge(make_updates_df(spark, feed))
    assert sorted(values(cases.table.read().select("dailyconfirmed"))) == [10, 20]
    assert cases.reports.editions.read().count() == 2


def test_corrections_update_insert_and_delete_countries_after_interruption(
    spark, database, mart_table, stopped_at
):
    countries = ["Lowered", "Added", "Removed", "Untouched"]
    mart = CorrectedMart(database, mart_table)
    feed = [
        update(1, 9, report("Lowered") | {"totalconfirmed": 4}),
        update(2, 9, report("Added")),
        update(3, 9, report("Removed"), withdrawn=True),
        update(4, 9, report("")),
    ]
    with pytest.raises(RuntimeError, match="first mart"):
        mart.apply(make_updates_df(spark, feed))
    mart.start(
        make_reports(
            spark,
            vaccinations=[{"country": country} for country in countries],
            cases=[
                report(country) | {"totalconfirmed": 9}
                for country in countries
                if country != "Added"
            ],
            indicators=[{"location": country} for country in countries],
        )
    )
    with stopped_at(CorrectedMart, "_publish"):
        mart.apply(make_updates_df(spark, feed))
    for _ in range(2):
        mart.apply(make_updates_df(spark, feed))
    totals = dict(mart_table.read().select("country", "totalconfirmed").collect())
    assert totals == {"LOWERED": 4, "ADDED": 0, "UNTOUCHED": 9}
    assert mart_table.database.table("country_mart_versions").read().count() == 6
    assert values(mart.cases.keyless.read().select("update_id")) == [4]


def test_late_arriving_update_is_inserted_chronologically_in_history(spark, database):
    history = ReportHistory(database.table("history"))
    history.start(
        make_dataset_df(
            spark, CASES, [report("Peru", 1), report("PERU", 1), report("")]
        )
    )
    first_feed = [
        update(1, 6, report("Peru", 2)),
        update(2, 12, report("Peru"), withdrawn=True),
    ]
    late_feed = [update(3, 9, report("peru", 3))] * 2
    for feed in (first_feed, late_feed + first_feed, late_feed):
        history.add(make_updates_df(spark, feed))

    versions_df = history.table.read().selectExpr(
        "version_no", "update_id", "hour(valid_from)", "hour(valid_to)", "is_current"
    )
    expected_updates = [
        (1, 1, 6, 9, False),
        (2, 3, 9, 12, False),
        (3, 2, 12, None, False),
    ]
    assert_same_rows(
        versions_df.collect(), [(0, None, None, 6, False)] * 2 + expected_updates
    )
    for hour, expected in {5: [1, 1], 9: [3], 12: []}.items():
        snapshot_df = history.as_of(datetime(2021, 4, 9, hour))
        assert values(snapshot_df.select("dailyconfirmed")) == expected
