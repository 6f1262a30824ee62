"""Incremental updates to the published mart from report streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epimart.datasets import DATASETS, Reports
from epimart.operators.conform import cast_by_name
from epimart.operators.joins import union_by_name
from epimart.plans.measures import KEY, PUBLISHED_SCHEMA
from epimart.plans.totals import merge_totals, build_mart_from_totals, to_report_totals
from epimart.sources.catalog import CatalogTable
from epimart.sources.keyed_table import KeyedTable
from epimart.streaming.runner import start_stream


def maintain_mart(
    streams: Reports, table: CatalogTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Update the mart table as reports arrive. A country appears once it is in all three datasets.

    The three streams are unioned into one aggregation, which avoids stream-stream joins and keeps
    one row of state per country. Each micro-batch upserts only the countries that changed, and
    ``table`` is exposed as a view of the latest row per country.
    """
    mart = KeyedTable.behind(table, [KEY])

    def publish_batch(changed_totals: DataFrame, batch_no: int) -> None:
        mart.write_batch(
            cast_by_name(build_mart_from_totals(changed_totals), PUBLISHED_SCHEMA),
            batch_no,
        )

    mart.ensure(PUBLISHED_SCHEMA)
    totals = merge_totals(
        union_by_name(to_report_totals(streams[d.name], d) for d in DATASETS)
    )
    return start_stream(totals, publish_batch, checkpoint, interval)
