"""Delivered CSV files, stored as raw lines so invalid records can be traced to a file and line.

The lines have the columns ``file_name``, ``line_no``, ``dataset`` and ``line``. A *record* is a
non-empty line after the header. It is *valid* if its field count matches its dataset's schema, and
each numeric field is a missing-value marker or a number that fits its type.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, lit, size, when

from epimart.datasets import DATASETS, Dataset
from epimart.functions.csv_text import (
    MISSING_MARKERS,
    has_invalid_number,
    is_plain_record,
    split_fields,
    nullify_markers,
)
from epimart.operators.conform import parse_fields
from epimart.sources.csv_files import infer_field_types

WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"


class Delivery:
    """Parses and validates the records in a DataFrame of raw CSV lines."""

    def __init__(
        self, lines: DataFrame, markers: Sequence[str] = MISSING_MARKERS
    ) -> None:
        line = col("line")
        self._markers = markers
        self._lines = lines.where(
            col("dataset").isin([dataset.name for dataset in DATASETS])
        )
        self._is_record = (col("line_no") > 1) & (line != "")
        self._fields = split_fields(line)

    def text_records(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's records, valid or not, as string columns with ``n_fields``."""
        return (
            self._records(dataset)
            .withColumn("fields", nullify_markers(self._fields, self._markers))
            .select(
                "file_name",
                "line_no",
                size("fields").alias("n_fields"),
                *(
                    get("fields", i).alias(name)
                    for i, name in enumerate(dataset.schema.names)
                ),
            )
        )

    def sound_records(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's valid records as ``file_name``, ``line_no`` and typed columns."""
        valid_df = self._records(dataset).where(
            _is_plain_line(dataset) | self._fault.isNull()
        )
        fields_df = valid_df.select(
            "file_name", "line_no", self._fields.alias("fields")
        )
        return parse_fields(fields_df, dataset.schema, self._markers)

    def reports(self) -> dict[str, DataFrame]:
        """Return valid records by dataset name, without ``file_name`` and ``line_no``."""
        return {
            d.name: self.sound_records(d).drop("file_name", "line_no") for d in DATASETS
        }

    def unsound_records(self) -> DataFrame:
        """Return invalid records, each with a ``reason`` of 'wrong_width' or 'bad_number'."""
        return (
            self._lines.where(self._is_record)
            .select(
                "file_name", "line_no", "dataset", self._reason.alias("reason"), "line"
            )
            .where(col("reason").isNotNull())
        )

    def validation_report(self) -> DataFrame:
        """Count each file's valid records, and its invalid records by failure reason."""
        reason = col("reason")
        return (
            self._lines.withColumn("reason", when(self._is_record, self._reason))
            .groupBy("file_name", "dataset")
            .agg(
                count_if((col("line_no") > 1) & ~self._is_record).alias("n_empty"),
                count_if(self._is_record).alias("n_records"),
                count_if(reason == WRONG_WIDTH).alias("n_wrong_width"),
                count_if(reason == BAD_NUMBER).alias("n_bad_number"),
                count_if(self._is_record & reason.isNull()).alias("n_sound"),
                F.min(when(reason.isNotNull(), col("line_no"))).alias("first_bad_line"),
            )
        )

    def field_types(self) -> DataFrame:
        """Infer each dataset's field types from all records with the expected field count."""
        expected_n_fields = _by_dataset(lambda dataset: lit(len(dataset.schema)))
        records = self._lines.where(self._is_record).select(
            "dataset", self._fields.alias("fields")
        )
        return infer_field_types(
            records.where(size("fields") == expected_n_fields), self._markers
        )

    def _records(self, dataset: Dataset) -> DataFrame:
        return self._lines.where(self._is_record & (col("dataset") == dataset.name))

    @cached_property
    def _reason(self) -> Column:
        """Same as ``_fault``, with a fast path that skips splitting trivially valid records."""
        return when(~_by_dataset(_is_plain_line), self._fault)

    @cached_property
    def _fault(self) -> Column:
        """The validation failure reason, or null if the record is valid."""
        types = _by_dataset(_type_names)
        return when(size(self._fields) != size(types), WRONG_WIDTH).when(
            has_invalid_number(nullify_markers(self._fields, self._markers), types),
            BAD_NUMBER,
        )


def _is_plain_line(dataset: Dataset) -> Column:
    return is_plain_record(col("line"), dataset.schema)


def _type_names(dataset: Dataset) -> Column:
    return lit([field.dataType.simpleString() for field in dataset.schema])


def _by_dataset(build_expr: Callable[[Dataset], Column]) -> Column:
    """Return a column that selects the ``build_expr`` result for each line's dataset."""
    return coalesce(*(when(col("dataset") == d.name, build_expr(d)) for d in DATASETS))
