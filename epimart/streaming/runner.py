"""Helpers for starting streaming queries that write to tables with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Late reports are always accepted, so state is never evicted. RocksDB keeps it off the JVM heap.
_ROCKSDB_SETTINGS = {
    _PROVIDER_SETTING: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or changed rows to ``write_batch``, resuming from ``checkpoint``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent. With a
    trigger ``interval`` such as '5 minutes', the query runs until stopped; without one, it
    processes all available data and terminates.
    """
    spark = df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    on_heap = (
        spark.conf.get(_PROVIDER_SETTING)
        == f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider"
    )
    with _override_settings(spark, _ROCKSDB_SETTINGS if on_heap else {}):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query copies the session's settings at startup, so restoring them afterwards is safe.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
