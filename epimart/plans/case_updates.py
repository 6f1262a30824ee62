"""Merge a change feed of new, corrected and withdrawn reports into a stored case table.

Reports are keyed by upper-cased country name and raw date string.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epimart.datasets import CASES
from epimart.functions.missing import is_text
from epimart.functions.names import country_key
from epimart.operators.aggregate import latest_per_key
from epimart.operators.joins import union_by_name
from epimart.runtime import checkpoint, run_concurrently
from epimart.sources.catalog import CatalogTable
from epimart.sources.keyed_table import KeyedTable
from epimart.sources.tables import SCHEMAS
from epimart.sources.weekly_table import WeeklyTable

REPORT_KEY = ("country", CASES.date_column)
RECENCY_COLUMNS = ("received_at", "update_id")
METRIC_COLUMNS = tuple(field.name for field in CASES.schema if not is_text(field))

_RECORDED = "recorded_feed"
_MERGED = "merged_feed"


def has_key() -> Column:
    """Return a predicate that is true if both the country name and date are non-empty."""
    is_populated = (col(CASES.name_column) != "") & (col(CASES.date_column) != "")
    return is_populated.eqNullSafe(True)


def with_key(df: DataFrame) -> DataFrame:
    """Add the ``country`` key column to case reports or updates."""
    return df.withColumn("country", country_key(col(CASES.name_column)))


def apply_updates(cases_df: DataFrame, latest_updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update per key, replacing all matching rows, or delete them if withdrawn.

    The join key includes the date, so even the largest country is spread across many tasks.
    """
    unchanged_df = with_key(cases_df).join(
        latest_updates_df.select(*REPORT_KEY), list(REPORT_KEY), "left_anti"
    )
    upserts_df = latest_updates_df.where(~col("withdrawn"))
    return unchanged_df.select(cases_df.columns).unionByName(
        upserts_df.select(cases_df.columns)
    )


class CaseTable:
    """Stored case reports, each with the ``update_id`` that last modified it.

    A merge rewrites only the affected weeks. ``winners`` stores the latest update per key,
    including withdrawals, so a stale update in a later feed is ignored. ``keyless`` quarantines
    updates with a missing key.
    """

    def __init__(self, table: CatalogTable) -> None:
        self.table = table
        self.reports = WeeklyTable(table, CASES.date_column)
        self.winners = KeyedTable(
            table.database.table(f"{table.name}_winning_updates"), REPORT_KEY
        )
        self.keyless = table.database.table(f"{table.name}_keyless_updates")

    def store(self, cases_df: DataFrame) -> None:
        """Overwrite the stored reports and clear all recorded updates."""
        # This table holds the feed counter. Recreate it last so an interrupted reset rejects feeds.
        self.keyless.drop()
        self.winners.table.drop()
        self.reports.rewrite(cases_df.withColumn("update_id", lit(None).cast("bigint")))
        self.winners.ensure(
            StructType([*SCHEMAS["case_updates"]]).add("country", "string")
        )
        self.keyless.create(SCHEMAS["case_updates"])

    def last_feed(self) -> int:
        """Return the last recorded feed number, or 0 if there is none."""
        return self.keyless.mark(_RECORDED) or 0

    def record(self, feed_df: DataFrame) -> None:
        """Ingest a feed without touching the stored reports, which may be far larger.

        Feeds may overlap, repeat or arrive out of order. Only new updates are written.
        """
        feed_no = self.last_feed() + 1
        self.keyless.record({_RECORDED: feed_no})
        self.winners.table.recover()

        keyed_df = with_key(feed_df.where(has_key()))
        existing_df = self.winners.read(keyed_df.select(*REPORT_KEY).distinct())
        candidates_df = union_by_name(
            [keyed_df, existing_df.withColumn("is_known", lit(True))]
        )
        latest_df = latest_per_key(
            candidates_df, REPORT_KEY, [*RECENCY_COLUMNS, "is_known"]
        )
        changes_df = latest_df.where(col("is_known").isNull()).drop("is_known")
        new_keyless_df = (
            feed_df.where(~has_key())
            .distinct()
            .join(self.keyless.read(), "update_id", "anti")
        )
        write_changes = partial(self.winners.write_batch, changes_df, feed_no)
        run_concurrently(
            feed_df.sparkSession,
            [write_changes, partial(self.keyless.append, new_keyless_df)],
        )

    def current(self) -> DataFrame:
        """Return the stored reports with all recorded updates applied."""
        return apply_updates(self.reports.read(), self._unmerged())

    def merge(self, feed_df: DataFrame) -> None:
        """Record a feed and rewrite the weeks that have pending updates."""
        self.record(feed_df)
        pending_df = checkpoint(self._unmerged())
        if weeks := self.reports.weeks_of(pending_df):
            self.reports.rewrite(
                apply_updates(self.reports.read(weeks), pending_df), weeks
            )
        self.keyless.record({_MERGED: self.last_feed()})

    def _unmerged(self) -> DataFrame:
        return self.winners.read(after_batch=self.keyless.mark(_MERGED) or 0)
