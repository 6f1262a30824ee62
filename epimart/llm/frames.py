"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from epimart.operators.joins import lookup_join
from epimart.runtime import scratch_folder

IN_MEMORY_SETTING = "spark.epimart.llm.inMemoryRows"
_DEFAULT_IN_MEMORY_ROWS = 500_000
_FILES_PER_CORE = 4


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash, to distinguish documents sharing an id.

    The key is a struct, so joins also match on null ids.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch folder and read it back.

    The result is computed once, survives executor loss and allows column pruning downstream.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compacted(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce and ``materialize`` a table much smaller than the corpus, to avoid small files."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(rows.coalesce(_FILES_PER_CORE * n_cores), label)


def fits_in_memory(spark: SparkSession, n_rows: int) -> bool:
    """Check whether ``n_rows`` narrow rows are within the ``IN_MEMORY_SETTING`` limit."""
    return n_rows <= int(
        spark.conf.get(IN_MEMORY_SETTING, str(_DEFAULT_IN_MEMORY_ROWS))
    )


class Lookup:
    """A narrow lookup table with one row per key, materialized and counted in a single pass.

    For variable-size rows, ``weight`` gives each row's size as a number of narrow rows. Additional
    aggregates are observed in the same pass and stored in ``totals``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        weight: Column | int = 1,
        **totals: Column,
    ) -> None:
        observation = Observation()
        size = coalesce(F.sum(lit(weight)), lit(0))
        aggregates = [
            expr.alias(name) for name, expr in {"size": size, **totals}.items()
        ]
        self.keys = list(keys)
        self.rows = materialize_compacted(
            rows.observe(observation, *aggregates), "lookup"
        )
        self.totals = observation.get

    def join(
        self, rows: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join ``rows``, as the left side, to the lookup table filtered by ``where``.

        Uses a broadcast join if the table ``fits_in_memory``, and otherwise a shuffle join that
        splits hot keys.
        """
        lookup = self.rows.where(where)
        if fits_in_memory(rows.sparkSession, self.totals["size"]):
            return rows.join(broadcast(lookup), self.keys, how)
        return lookup_join(rows, lookup, self.keys, how)


def pack_rows(documents: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and pack all columns into a ``row`` struct to avoid name collisions."""
    return documents.select(*keys, struct("*").alias("row"))
