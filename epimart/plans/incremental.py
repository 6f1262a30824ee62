"""Incrementally update the published mart from incoming files, without a full reload."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from epimart.datasets import DATASETS, Reports
from epimart.operators.conform import cast_by_name
from epimart.operators.joins import union_by_name
from epimart.plans.measures import KEY, PUBLISHED_SCHEMA
from epimart.plans.staging import LOAD_NO, GrowingStagingArea
from epimart.plans.totals import merge_totals, build_mart_from_totals, to_report_totals
from epimart.runtime import checkpoint
from epimart.sources.catalog import CatalogTable
from epimart.sources.keyed_table import KeyedTable

_PUBLISHED_LOAD_KEY = "published_load"


@dataclass(frozen=True)
class IncrementalMart:
    """A mart table updated incrementally as loads are appended to the staging area.

    An intermediate table stores running totals. An update reads only the new loads and those
    totals, and writes only the affected countries; readers see ``table`` as a view of each
    country's latest row. Each step starts from the previous step's committed output, so an
    interrupted run is safe to retry.
    """

    staging: GrowingStagingArea
    table: CatalogTable

    def start(self, reports: Reports) -> None:
        """Reset the staging area, stage the reports and publish the initial mart."""
        self.staging.reset()
        self.staging.add_reports(reports)
        self.catch_up()

    def append(self, lines_df: DataFrame) -> None:
        """Stage any files not yet loaded and update the affected countries."""
        if self.staging.last_load() == 0:
            raise RuntimeError(
                "the staging area holds no complete first load to append to"
            )
        self.staging.add_files(lines_df)
        self.catch_up()

    def catch_up(self) -> None:
        """Update the mart through the staging area's last committed load."""
        last_published_load = self.staging.mark(_PUBLISHED_LOAD_KEY) or 0
        last_load = self.staging.last_load()
        if last_published_load == last_load:
            return
        totals_table = KeyedTable(self.staging.database.table("country_totals"), [KEY])
        load_totals_df = union_by_name(
            merge_totals(
                to_report_totals(
                    self.staging.read(d.name, last_published_load), d, LOAD_NO
                ),
                LOAD_NO,
            )
            for d in DATASETS
        )
        batch_no = last_load if last_published_load else 0
        totals_table.write_batch(
            merge_totals(
                _union_with_stored_totals(load_totals_df, totals_table)
                if last_published_load
                else load_totals_df
            ),
            batch_no,
        )
        changed_df = build_mart_from_totals(totals_table.read(after_batch=batch_no - 1))
        mart_table = KeyedTable.behind(self.table, [KEY])
        mart_table.write_batch(cast_by_name(changed_df, PUBLISHED_SCHEMA), batch_no)
        self.staging.record({_PUBLISHED_LOAD_KEY: last_load})


def _union_with_stored_totals(
    load_totals_df: DataFrame, totals_table: KeyedTable
) -> DataFrame:
    """Union the affected countries' stored totals with the totals of loads not yet applied.

    A stored row's ``load_no`` is its high-water mark, which prevents double counting on retry.
    """
    totals_table.table.recover()
    load_totals_df = checkpoint(load_totals_df)
    stored_df = totals_table.read(load_totals_df.select(KEY)).withColumn(
        "included", col(LOAD_NO)
    )
    high_water_mark = coalesce(F.max("included").over(Window.partitionBy(KEY)), lit(0))
    is_needed = col("included").isNotNull() | (col(LOAD_NO) > high_water_mark)
    combined_df = union_by_name([load_totals_df, stored_df]).withColumn(
        "is_needed", is_needed
    )
    return combined_df.where("is_needed").drop("included", "is_needed")
