"""Case report version history with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number

from epimart.datasets import CASES
from epimart.operators.joins import union_by_name
from epimart.plans.case_updates import METRIC_COLUMNS, REPORT_KEY, has_key, with_key
from epimart.runtime import checkpoint
from epimart.sources.catalog import CatalogTable
from epimart.sources.weekly_table import WeeklyTable

_UPDATE_COLUMNS = (*REPORT_KEY, "update_id", "valid_from", "withdrawn", *METRIC_COLUMNS)


class ReportHistory:
    """A history table with one row per original report (version 0) and one per update.

    A version is valid from the time it is received until the next version is received. Each feed
    atomically rewrites only the weeks affected by its new updates.
    """

    def __init__(self, table: CatalogTable) -> None:
        self.table = table
        self._versions = WeeklyTable(table, CASES.date_column)

    def start(self, cases_df: DataFrame) -> None:
        """Reinitialize the history from the reports that have a country name and a date."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        initial_version_cols = {
            "version_no": lit(0).cast("bigint"),
            "update_id": lit(None).cast("bigint"),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "withdrawn": lit(False),
        }
        self._versions.rewrite(
            _select_history_columns(
                with_key(cases_df.where(has_key())).withColumns(initial_version_cols)
            )
        )

    def add(self, feed_df: DataFrame) -> None:
        """Insert new updates into the history in ``received_at`` order, including late arrivals."""
        keyed_df = with_key(feed_df.where(has_key())).withColumnRenamed(
            "received_at", "valid_from"
        )
        existing_updates_df = self._versions.read(
            self._versions.weeks_of(keyed_df)
        ).where("version_no > 0")
        new_updates_df = checkpoint(
            keyed_df.select(*_UPDATE_COLUMNS)
            .distinct()
            .join(existing_updates_df, "update_id", "left_anti")
        )
        if not (weeks := self._versions.weeks_of(new_updates_df)):
            self._versions.settle()
            return
        history_df = self._versions.read(weeks)
        updates_df = (
            history_df.where("version_no > 0")
            .select(*_UPDATE_COLUMNS)
            .unionByName(new_updates_df)
        )
        version_window = Window.partitionBy(*REPORT_KEY).orderBy(
            "valid_from", "update_id"
        )
        versioned_df = updates_df.withColumns(
            {
                "version_no": row_number().over(version_window),
                "valid_to": lead("valid_from").over(version_window),
            }
        )
        # A key can have many original reports, so they are excluded from the window.
        end_times_df = updates_df.groupBy(*REPORT_KEY).agg(
            F.min("valid_from").alias("valid_to")
        )
        originals_df = history_df.where("version_no = 0").drop("valid_to")
        end_dated_df = originals_df.join(end_times_df, list(REPORT_KEY), "left")
        self._versions.rewrite(
            _select_history_columns(union_by_name([end_dated_df, versioned_df])), weeks
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the report versions valid at a UTC timestamp, excluding withdrawn reports."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
        is_unexpired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
        return self._versions.read().where(
            has_started & is_unexpired & ~col("withdrawn")
        )


def _select_history_columns(versions_df: DataFrame) -> DataFrame:
    is_current = (col("valid_to").isNull() & ~col("withdrawn")).alias("is_current")
    version_cols = "version_no", "update_id", "valid_from", "valid_to", "withdrawn"
    return versions_df.select(*REPORT_KEY, *version_cols, is_current, *METRIC_COLUMNS)
