"""Streaming ingestion of raw CSV lines into the staging area."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epimart.plans.staging import GrowingStagingArea
from epimart.streaming.runner import start_stream


def stage_lines(
    lines: DataFrame,
    staging: GrowingStagingArea,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each incoming line exactly once, loading valid records and quarantining the rest.

    Each micro-batch is one load. The batch number is committed together with the load, so a batch
    replayed after a restart is detected and skipped.
    """
    staging.create()

    def stage_batch(batch_df: DataFrame, batch_no: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch.{query_id}"
        if staging.mark(last_batch_key) != batch_no:
            staging.add_lines(batch_df, {last_batch_key: batch_no})

    return start_stream(lines, stage_batch, checkpoint, interval)
