"""Tables maintained from streams of case reports and case updates.

Corrections can arrive months late and must still be applied, so neither stream has a watermark.
Both transformations also work on a static DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, struct
from pyspark.sql.streaming import StreamingQuery

from epimart.datasets import CASES
from epimart.functions.aggregates import sum_or_zero
from epimart.functions.dates import week_start
from epimart.plans.case_updates import (
    METRIC_COLUMNS,
    RECENCY_COLUMNS,
    REPORT_KEY,
    has_key,
    with_key,
)
from epimart.sources.catalog import CatalogTable
from epimart.sources.keyed_table import KeyedTable
from epimart.streaming.runner import start_stream

WEEK_KEY = ("country", "week_start")


def aggregate_weekly_totals(cases: DataFrame) -> DataFrame:
    """Aggregate case totals by country and week (Monday to Sunday) of the report date."""
    daily_cases = CASES.country_days(cases).withColumn(
        "week_start", week_start(col("report_day"))
    )
    return daily_cases.groupBy(*WEEK_KEY).agg(
        count("*").alias("n_reports"),
        sum_or_zero("dailyconfirmed").alias("confirmed"),
        sum_or_zero("dailydeceased").alias("deceased"),
        sum_or_zero("dailyrecovered").alias("recovered"),
        F.max("totalconfirmed").alias("totalconfirmed"),
    )


def get_current_versions(updates: DataFrame) -> DataFrame:
    """Return each report's latest update, including withdrawals, and its distinct update count.

    State is one row per report. Partial aggregation deduplicates resent updates before the shuffle.
    """
    version = struct(*RECENCY_COLUMNS, "withdrawn", *METRIC_COLUMNS)
    n_updates = size(collect_set("update_id")).cast("bigint")
    return (
        with_key(updates.where(has_key()))
        .groupBy(*REPORT_KEY)
        .agg(n_updates.alias("n_updates"), F.max(version).alias("newest"))
        .select(*REPORT_KEY, "n_updates", "newest.*")
        .select(
            *REPORT_KEY,
            "n_updates",
            "update_id",
            "received_at",
            "withdrawn",
            *METRIC_COLUMNS,
        )
    )


def weekly_totals_table(table: CatalogTable) -> KeyedTable:
    """Wrap ``table`` as the keyed table that ``maintain_weekly_totals`` writes to."""
    return KeyedTable(table, WEEK_KEY, _get_current_view(table))


def current_versions_table(table: CatalogTable) -> KeyedTable:
    """Wrap ``table`` as the keyed table that ``maintain_current_versions`` writes to."""
    return KeyedTable(table, REPORT_KEY, _get_current_view(table))


def maintain_weekly_totals(
    cases: DataFrame, table: CatalogTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts weekly totals into the table as they change."""
    return _start_upsert_stream(
        aggregate_weekly_totals(cases), weekly_totals_table(table), checkpoint, interval
    )


def maintain_current_versions(
    updates: DataFrame,
    table: CatalogTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each report's current version as updates arrive."""
    return _start_upsert_stream(
        get_current_versions(updates),
        current_versions_table(table),
        checkpoint,
        interval,
    )


def _get_current_view(table: CatalogTable) -> CatalogTable:
    return table.database.table(f"{table.name}_current")


def _start_upsert_stream(
    changes: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    table.ensure(changes.schema)
    return start_stream(changes, table.write_batch, checkpoint, interval)
