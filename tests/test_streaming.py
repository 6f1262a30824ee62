"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from epimart.plans.staging import LOAD_NO, QUARANTINE, GrowingStagingArea
from epimart.queries.index import discover_queries
from epimart.queries.statements import load_sql
from epimart.runtime import create_small_df
from epimart.sources.catalog import CatalogTable
from epimart.sources.keyed_table import KeyedTable
from epimart.sources.tables import stream_table
from epimart.streaming import cases
from epimart.streaming.staging import stage_lines
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def replay(awkward_dir, tmp_path, monkeypatch):
    """Replay tables in three randomly ordered batches, restarting the stream for each.

    The second batch fails just after ``method_name`` has written it, so it is processed twice.
    """

    def run(tables, start_query, target_class, method_name):
        original_write = getattr(target_class, method_name)

        def write_and_crash(*args):
            original_write(*args)
            raise InterruptedError

        def process_available():
            start_query(str(tmp_path), str(tmp_path / "checkpoint")).awaitTermination()

        for part in range(3):
            for name in tables:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                indices = random.Random(1).sample(range(len(table)), len(table))
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    table.take(indices[part::3]), tmp_path / f"{name}.parquet/{part}"
                )
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(target_class, method_name, write_and_crash)
                    process_available()
            process_available()

    return run


@pytest.mark.parametrize(
    ("owner", "step"),
    [(CatalogTable, "write_partition"), (GrowingStagingArea, "record")],
    ids=["crash before the commit", "crash after the commit"],
)
def test_each_line_is_staged_exactly_once(
    spark, database, replay, awkward_dir, owner, step
):
    staging = GrowingStagingArea(database)

    def start_query(data_dir, checkpoint):
        return stage_lines(
            stream_table(spark, data_dir, "csv_lines"), staging, checkpoint
        )

    replay(["csv_lines"], start_query, owner, step)
    assert staging.last_load() == 3
    for table, sql_name in [
        ("cases", "stream_load_staging"),
        (QUARANTINE, "quarantined_records"),
    ]:
        assert_matches_sql(
            staging.read(table).drop(LOAD_NO), load_sql(sql_name), awkward_dir
        )
    for table in ("vaccinations", "indicators"):
        lineage_sql = (
            f"SELECT file_name, line_no FROM ({load_sql(f'delivered_{table}')})"
        )
        assert_matches_sql(
            staging.read(table).select("file_name", "line_no"), lineage_sql, awkward_dir
        )


def test_late_reports_are_aggregated_by_event_time_week(
    spark, database, replay, awkward_dir
):
    table = database.table("weekly")

    def start_query(data_dir, checkpoint):
        return cases.maintain_weekly_totals(
            stream_table(spark, data_dir, "cases"), table, checkpoint
        )

    replay(["cases"], start_query, KeyedTable, "write_batch")
    totals_df = cases.weekly_totals_table(table).read()
    assert_matches_sql(totals_df, load_sql("stream_weekly_cases"), awkward_dir)


def test_older_update_does_not_overwrite_newer_version(
    spark, database, replay, awkward_dir
):
    table = database.table("versions")

    def start_query(data_dir, checkpoint):
        updates_df = stream_table(spark, data_dir, "case_updates")
        return cases.maintain_current_versions(updates_df, table, checkpoint)

    replay(["case_updates"], start_query, KeyedTable, "write_batch")
    versions_df = cases.current_versions_table(table).read()
    assert_matches_sql(versions_df, load_sql("stream_case_updates"), awkward_dir)
    assert_same_rows(
        spark.table(f"{database.name}.versions_current").collect(),
        versions_df.collect(),
    )


def test_update_stream_keeps_one_state_row_per_report(
    spark, database, small_dir, tmp_path
):
    table = database.table("versions")
    updates_df = stream_table(spark, small_dir, "case_updates")
    query = cases.maintain_current_versions(updates_df, table, str(tmp_path))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == cases.current_versions_table(table).read().count()


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, database, awkward_dir, tmp_path
):
    table = database.table("weekly")
    original_conf = spark.conf.getAll
    cases_df = stream_table(spark, awkward_dir, "cases", bytes_per_batch=1)
    query = cases.maintain_weekly_totals(
        cases_df, table, str(tmp_path), interval="1 second"
    )
    try:
        query.processAllAvailable()
        batches = [batch for batch in query.recentProgress if batch.numInputRows]
    finally:
        query.stop()
    assert len(batches) == 2
    assert "rocksdbPutCount" in batches[0].stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
    totals_df = cases.weekly_totals_table(table).read()
    assert_matches_sql(totals_df, load_sql("stream_weekly_cases"), awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("stream_")]
)
def test_tables_exist_before_the_first_file_arrives(spark, tmp_path, name):
    assert discover_queries()[name](spark, str(tmp_path)).collect() == []


def test_compaction_removes_superseded_rows_and_is_idempotent(spark, database):
    keyed_table = KeyedTable(database.table("t"), ["k"], compact_every=2)
    batches = {0: [("a", 9), ("b", 9)], 1: [("a", 5)], 2: [("a", None), ("c", 1)]}
    for batch_id in (0, 1, 1, 2, 2):
        keyed_table.write_batch(
            create_small_df(spark, batches[batch_id], "k string, n int"), batch_id
        )
    assert_same_rows(keyed_table.read().collect(), [("a", None), ("b", 9), ("c", 1)])
    assert keyed_table.table.read().count() == 3
