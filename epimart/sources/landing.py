"""The landing area, which holds a raw copy of each source dataset."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, regexp_replace

from epimart.functions.json_text import parse_json
from epimart.functions.names import quoted
from epimart.operators.joins import union_by_name
from epimart.operators.profile import RowCounter
from epimart.runtime import run_concurrently, create_small_df, tuned_for_wide_rows
from epimart.sources.compression import compression_options
from epimart.sources.csv_files import read_csv_text, read_header, write_csv
from epimart.sources.paths import has_data, overlaps

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ManifestEntry:
    """A dataset to ingest: 'csv' with a header, 'jsonl', or 'json' with one document per file.

    Set ``multiline`` if CSV fields may span lines. Each element of a JSON document's ``array_name``
    array is a record; a document without that array is treated as a single record.
    """

    dataset: str
    path: str
    format: str
    multiline: bool = False
    array_name: str = "features"

    def __post_init__(self) -> None:
        # Prevent path traversal: the name is used as a directory that gets overwritten.
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.dataset):
            raise ValueError(f"{self.dataset!r} is not a plain dataset name")
        if self.format not in ("csv", "jsonl", "json"):
            raise ValueError(f"unknown format {self.format!r} for {self.dataset}")


class Status(StrEnum):
    """Ingestion status of a manifest entry."""

    LANDED = "landed"
    MISSING = "missing"
    NOT_TRIED = "not_tried"


@dataclass(frozen=True)
class LandingReport:
    """Ingestion status of each dataset, with record counts for those that landed."""

    status: dict[str, Status]
    n_rows: dict[str, int]

    @property
    def succeeded(self) -> bool:
        """Whether every dataset in the manifest has landed."""
        return all(status is Status.LANDED for status in self.status.values())


@dataclass(frozen=True)
class LandingArea:
    """A directory on any Hadoop-compatible file system, with one subdirectory per dataset.

    ``compression`` is the codec for new copies, regardless of how the source is compressed.
    """

    spark: SparkSession
    folder: str
    compression: str | None = None

    def path(self, dataset: str) -> str:
        """Return the dataset's path in the landing area."""
        return f"{self.folder}/{dataset}"

    def land(self, manifest: Sequence[ManifestEntry]) -> LandingReport:
        """Copy the datasets, overwriting existing copies and preserving field values verbatim.

        Only the entries before the first missing source are copied; rerun once that source is
        available. A CSV record whose field count differs from the header's can't be copied
        losslessly, so it raises an error and leaves the dataset's existing copy intact.
        """
        status = {entry.dataset: Status.NOT_TRIED for entry in manifest}
        if len(status) < len(manifest):
            raise ValueError("the manifest lists a dataset twice")
        present = list(
            takewhile(lambda entry: has_data(self.spark, entry.path), manifest)
        )
        if len(present) < len(manifest):
            missing = manifest[len(present)].dataset
            log.error("landing stops: the source of %s is missing", missing)
            status[missing] = Status.MISSING
        targets = [self.path(entry.dataset) for entry in present]
        for entry in present:
            if overlaps(self.spark, entry.path, targets):
                raise ValueError(
                    f"landing would overwrite the source of {entry.dataset}"
                )

        with tuned_for_wide_rows(self.spark):
            counts = run_concurrently(
                self.spark, [partial(self._copy, entry) for entry in present]
            )
        n_rows = {
            entry.dataset: count for entry, count in zip(present, counts, strict=True)
        }
        log.info("landed records: %s", n_rows)
        return LandingReport(status | dict.fromkeys(n_rows, Status.LANDED), n_rows)

    def read(self, entry: ManifestEntry) -> DataFrame | None:
        """Return the landed records as strings, or None if the dataset has not landed."""
        path = self.path(entry.dataset)
        return self._records(entry, path) if has_data(self.spark, path) else None

    def inventory(self, manifest: Sequence[ManifestEntry]) -> DataFrame:
        """Return each entry's ``dataset``, ``entry_no`` and ``n_rows`` (null if not landed).

        Records are counted by reading back the landed copies.
        """
        entry_dfs = []
        for entry_no, entry in enumerate(manifest, 1):
            if (records := self.read(entry)) is None:
                count_df = create_small_df(self.spark, [(None,)], "n_rows bigint")
            else:
                count_df = records.agg(F.count("*").alias("n_rows"))
            labels = lit(entry.dataset).alias("dataset"), lit(entry_no).alias(
                "entry_no"
            )
            entry_dfs.append(count_df.select(*labels, "n_rows"))
        return union_by_name(entry_dfs)

    def _records(self, entry: ManifestEntry, path: str) -> DataFrame:
        if entry.format == "csv":
            return read_csv_text(self.spark, path, multiline=entry.multiline)
        if entry.format == "jsonl":
            return self.spark.read.text(path)
        documents = self.spark.read.text(path, wholetext=True)
        return documents.select(explode(_extract_json_records(entry)).alias("value"))

    def _copy(self, entry: ManifestEntry) -> int:
        target = self.path(entry.dataset)
        options = compression_options(self.compression)
        if entry.format == "jsonl":
            counter = RowCounter(self._records(entry, entry.path))
            counter.rows.write.mode("overwrite").options(**options).text(target)
        elif entry.format == "json" or entry.multiline:
            # These files aren't splittable, so copy each one whole, preserving line endings.
            counter = RowCounter(self._records(entry, entry.path))
            _validate_readable(counter.rows)
            files = self.spark.read.text(entry.path, wholetext=True)
            contents = files.select(regexp_replace("value", r"\n\z", ""))
            writer = contents.write.mode("overwrite").options(**options)
            writer.option("maxRecordsPerFile", 1).text(target)
        else:
            header = read_header(self.spark, entry.path)
            records = read_csv_text(
                self.spark, entry.path, [f"_{i}" for i in range(len(header))]
            )
            if has_data(self.spark, target):
                _validate_readable(records)
            counter = RowCounter(records)
            write_csv(counter.rows.toDF(*header), target, "overwrite", self.compression)
        return counter.result()


def _extract_json_records(entry: ManifestEntry) -> Column:
    parsed = parse_json(col("value"), f"{quoted(entry.array_name)} array<string>")
    return coalesce(parsed[entry.array_name], array("value"))


def _validate_readable(records: DataFrame) -> None:
    """Force a full read so a malformed source fails before an overwrite deletes the old copy."""
    records.write.format("noop").mode("append").save()
