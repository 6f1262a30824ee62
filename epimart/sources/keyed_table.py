"""Large tables with one row per key, where each batch upserts only a few keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epimart.functions.names import quoted
from epimart.operators.aggregate import latest_per_key
from epimart.sources.catalog import CatalogTable

BATCH_NO = "batch_no"
_IS_PRESENT = "is_present"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the latest row per key, written by a single job or stream.

    Parquet files can't be updated in place, and a full rewrite for every batch would be expensive.
    Instead, each batch appends only its changed rows, tagged with the batch number. ``read`` and
    the SQL ``view`` return the latest version of each key. Every ``compact_every`` batches,
    compaction removes the superseded versions.
    """

    table: CatalogTable
    keys: Sequence[str]
    view: CatalogTable | None = None
    compact_every: int = 20

    @classmethod
    def behind(cls, view: CatalogTable, keys: Sequence[str]) -> "KeyedTable":
        """Return a keyed table stored in ``<view>_versions`` and exposed through ``view``."""
        return cls(view.database.table(f"{view.name}_versions"), keys, view)

    def ensure(self, schema: StructType) -> None:
        """Create the empty table and its view if they don't exist."""
        self.table.ensure(
            StructType([*schema]).add(_IS_PRESENT, "boolean").add(BATCH_NO, "long")
        )
        if self.view and not self.view.exists():
            self._define_view()

    def write_batch(
        self, changes: DataFrame, batch_no: int, affected_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``changes`` and delete any ``affected_keys`` that have no row in ``changes``.

        Batch 0 overwrites the table. Replaying a batch is idempotent from a reader's perspective.
        """
        df = changes.withColumn(_IS_PRESENT, lit(True))
        if affected_keys is not None:
            df = affected_keys.join(df, list(self.keys), "left")
        versions = df.withColumn(BATCH_NO, lit(batch_no).cast("bigint"))
        if batch_no == 0:
            self.table.replace(versions)
            if self.view:
                self._define_view()
            return
        self.table.recover()
        self.table.append(versions)
        if batch_no % self.compact_every == 0:
            self.table.replace(latest_per_key(self.table.read(), self.keys, [BATCH_NO]))

    def read(self, keys: DataFrame | None = None, after_batch: int = -1) -> DataFrame:
        """Return current rows, optionally filtered to ``keys`` or changes after ``after_batch``."""
        versions = self.table.read().where(col(BATCH_NO) > after_batch)
        if keys is not None:
            versions = versions.join(keys, list(self.keys), "left_semi")
        latest = latest_per_key(versions, self.keys, [BATCH_NO])
        return latest.where(_IS_PRESENT).drop(BATCH_NO, _IS_PRESENT)

    def _define_view(self) -> None:
        window_spec = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {BATCH_NO} DESC"
        )
        self.view.define_view(f"""
            SELECT * EXCEPT ({BATCH_NO}, {_IS_PRESENT}, age)
            FROM (SELECT *, row_number() OVER ({window_spec}) AS age FROM {self.table.identifier})
            WHERE age = 1 AND {_IS_PRESENT}
        """)
