"""Reproduce the mart of a legacy system with narrow staging types, for migration validation.

The legacy system differs from this library in two ways: its staging columns truncate, round and
clamp values, and it joins indicator reports on the raw country name without upper-casing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring,
)
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StructField,
    StructType,
    VarcharType,
)

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS, Dataset, Reports
from epimart.functions.missing import is_float, is_text, null_if_missing_or_empty
from epimart.functions.numbers import clamp
from epimart.operators.aggregate import summarize
from epimart.operators.cleaning import fill_missing
from epimart.operators.columns import rename_key
from epimart.operators.profile import profile_by_column
from epimart.plans.mart import assemble_mart, summarize_dataset
from epimart.plans.measures import KEY, MART_MEASURES, MEASURES
from epimart.plans.per_dataset import union_per_dataset
from epimart.plans.staging import StagingArea

VARCHAR, INT, FLOAT = "varchar20", "int", "float"

# The string columns that legacy staging stores as VARCHAR, and the counts that it keeps as BIGINT.
_VARCHAR_COLUMNS = {
    VACCINATIONS.name: ("country", "iso_code", "vaccines", "source_name")
}
_BIGINT_COLUMNS = {INDICATORS.name: ("total_cases", "new_cases", "population")}

_VARCHAR_LENGTH = 20
_SQL_TYPES = {
    VARCHAR: VarcharType(_VARCHAR_LENGTH),
    INT: IntegerType(),
    FLOAT: FloatType(),
}
_INT_RANGE = (-(2**31), 2**31 - 1)
# Smaller errors are negligible once values are rounded to two decimal places.
_ERROR_TOLERANCE = 0.005


def get_narrow_columns(dataset: Dataset) -> list[tuple[StructField, str]]:
    """Return a (field, legacy type) pair for each column with a narrow legacy type."""
    varchar_cols = _VARCHAR_COLUMNS.get(dataset.name, ())
    bigint_cols = _BIGINT_COLUMNS.get(dataset.name, ())
    return [
        (field, _get_legacy_type(field, dataset))
        for field in dataset.schema
        if (
            field.name in varchar_cols
            if is_text(field)
            else field.name not in bigint_cols
        )
    ]


def apply_legacy_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Fill missing values and apply the legacy narrowing, keeping the current column types."""
    return fill_missing(df).withColumns(
        {
            f.name: _to_legacy_value(col(f.name), f, legacy_type)
            for f, legacy_type in get_narrow_columns(dataset)
        }
    )


def build_legacy_mart(reports: Reports) -> DataFrame:
    """Build the mart from narrowed values. Indicator country names match only if upper case."""
    return _build_mart_from_staging(
        {d.name: apply_legacy_types(reports[d.name], d) for d in DATASETS}
    )


class LegacyStagingArea(StagingArea):
    """A staging area that uses the narrow legacy types and builds the legacy mart."""

    def schema(self, dataset: Dataset) -> StructType:
        narrow_types = {
            field.name: _SQL_TYPES[legacy_type]
            for field, legacy_type in get_narrow_columns(dataset)
        }
        return StructType(
            [
                StructField(f.name, narrow_types.get(f.name, f.dataType))
                for f in dataset.schema
            ]
        )

    def load(self, reports: Reports) -> dict[str, int]:
        input_datasets = [dataset for dataset in DATASETS if dataset.name in reports]
        return super().load(
            {d.name: apply_legacy_types(reports[d.name], d) for d in input_datasets}
        )

    def mart(self) -> DataFrame:
        staged_reports = self.read()
        return _build_mart_from_staging(
            {d.name: staged_reports[d.name].to(d.schema) for d in DATASETS}
        )


def diff_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the measure values that differ between two marts, with null for a missing country."""

    def pack_measures(mart_df: DataFrame, name: str) -> DataFrame:
        return mart_df.select(
            KEY, array(*MART_MEASURES).cast("array<double>").alias(name)
        )

    joined_df = pack_measures(old_df, "old_value").join(
        pack_measures(new_df, "new_value"), KEY, "full_outer"
    )
    value_pairs = arrays_zip(
        lit(list(MART_MEASURES)).alias("measure"),
        *(coalesce(name, array()).alias(name) for name in ("old_value", "new_value")),
    )
    return joined_df.select(KEY, inline(value_pairs)).where(
        "old_value IS DISTINCT FROM new_value"
    )


def _build_mart_from_staging(staged_reports: Reports) -> DataFrame:
    summaries = [
        summarize_dataset(staged_reports[d.name], d) for d in (VACCINATIONS, CASES)
    ]
    indicators_df = rename_key(
        staged_reports[INDICATORS.name], INDICATORS.name_column, KEY
    )
    return assemble_mart(
        [*summaries, summarize(indicators_df, [KEY], MEASURES[INDICATORS.name])]
    )


def profile_type_loss(reports: Reports) -> DataFrame:
    """Count the values in each narrow column, and how many its legacy type cannot represent."""

    def profile_dataset(df: DataFrame, dataset: Dataset) -> DataFrame:
        return profile_by_column(
            df.select([field.name for field, _ in get_narrow_columns(dataset)]),
            lambda unpivoted_df, fields: unpivoted_df.groupBy("position").agg(
                *(
                    _count_lossy_values(field, _get_legacy_type(field, dataset))
                    for field in fields
                )
            ),
        )

    return union_per_dataset(reports, profile_dataset)


def _count_lossy_values(field: StructField, legacy_type: str) -> Column:
    value = null_if_missing_or_empty(field)
    legacy_value = _to_legacy_value(value, field, legacy_type)
    is_lossy = legacy_value != value
    if legacy_type == FLOAT:
        is_lossy &= F.abs(legacy_value - value) > _ERROR_TOLERANCE
    return struct(
        lit(legacy_type).alias("declared_type"),
        count(value).alias("n_values"),
        count_if(is_lossy).alias("n_damaged"),
    ).alias(field.name)


def _get_legacy_type(field: StructField, dataset: Dataset) -> str:
    if is_text(field):
        return VARCHAR
    return FLOAT if is_float(field) and dataset is INDICATORS else INT


def _to_legacy_value(value: Column, field: StructField, legacy_type: str) -> Column:
    if legacy_type == VARCHAR:
        return substring(value, 1, _VARCHAR_LENGTH)
    if legacy_type == FLOAT:
        return value.cast("float").cast("double")
    clamped = clamp(value, *_INT_RANGE)
    return F.round(clamped) if is_float(field) else clamped
