"""Propagate case report corrections and withdrawals to the published mart."""

from pyspark.sql import DataFrame

from epimart.datasets import CASES, INDICATORS, VACCINATIONS, Reports
from epimart.operators.cleaning import fill_missing
from epimart.operators.conform import cast_by_name
from epimart.operators.joins import union_by_name
from epimart.plans.case_updates import CaseTable, has_key
from epimart.plans.measures import KEY, PUBLISHED_SCHEMA
from epimart.plans.staging import StagingArea
from epimart.plans.totals import merge_totals, build_mart_from_totals, to_report_totals
from epimart.runtime import checkpoint
from epimart.sources.catalog import CatalogDatabase, CatalogTable
from epimart.sources.keyed_table import KeyedTable

_PUBLISHED_FEED_KEY = "published_feed"


class CorrectedMart:
    """A mart kept in sync with a feed of case updates. It owns its staging database.

    A correction can lower a maximum, so each affected country's case measures are recomputed from
    its staged reports. The two wider datasets are never rescanned because their totals are stored.
    """

    def __init__(self, staging: CatalogDatabase, table: CatalogTable) -> None:
        self.table = table
        self.cases = CaseTable(staging.table(CASES.name))
        self._staging = staging
        self._other_totals = staging.table("other_totals")
        self._mart = KeyedTable.behind(table, [KEY])

    def start(self, reports: Reports) -> None:
        """Reset the staging database, stage the reports and publish the initial mart."""
        other_datasets = VACCINATIONS, INDICATORS
        StagingArea(self._staging).reload(
            {d.name: reports[d.name] for d in other_datasets}
        )
        self.cases.store(fill_missing(reports[CASES.name]))
        self._other_totals.replace(
            union_by_name(
                merge_totals(to_report_totals(self._staging.table(d.name).read(), d))
                for d in other_datasets
            )
        )
        self._publish(self._totals(), feed_no=0)

    def apply(self, feed_df: DataFrame) -> None:
        """Merge a feed into the staged cases, then upsert or delete the affected mart rows.

        Also completes any work left by an interrupted run.
        """
        last_published_feed = (
            self._other_totals.mark(_PUBLISHED_FEED_KEY)
            if self._other_totals.exists()
            else None
        )
        if last_published_feed is None:
            raise RuntimeError("there is no complete first mart to correct")
        filled_df = fill_missing(feed_df.where(has_key()), CASES.schema.names)
        self.cases.merge(filled_df.unionByName(feed_df.where(~has_key())))
        affected_keys_df = checkpoint(
            self.cases.winners.read(after_batch=last_published_feed)
            .select(KEY)
            .distinct()
        )
        if not affected_keys_df.isEmpty():
            totals_df = self._totals().join(affected_keys_df, KEY, "left_semi")
            self._publish(totals_df, self.cases.last_feed(), affected_keys_df)

    def _totals(self) -> DataFrame:
        case_totals_df = merge_totals(
            to_report_totals(self.cases.reports.read(), CASES)
        )
        return union_by_name([case_totals_df, self._other_totals.read()])

    def _publish(
        self,
        totals_df: DataFrame,
        feed_no: int,
        affected_keys_df: DataFrame | None = None,
    ) -> None:
        mart_df = cast_by_name(
            build_mart_from_totals(merge_totals(totals_df)), PUBLISHED_SCHEMA
        )
        self._mart.write_batch(mart_df, feed_no, affected_keys_df)
        self._other_totals.record({_PUBLISHED_FEED_KEY: feed_no})
