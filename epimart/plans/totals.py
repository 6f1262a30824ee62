"""Mergeable partial aggregates for updating the mart without rereading old reports.

A *totals* row holds one country's report count per dataset and the maximum or sum of each
measure. A single report can be expressed in the same form, so ``merge_totals`` handles the
initial build, incremental loads and streaming state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    first,
    inline,
    lit,
    when,
)

from epimart.datasets import DATASETS, Dataset, Reports
from epimart.operators.columns import round_floats
from epimart.operators.joins import union_by_name
from epimart.plans.mart import select_mart_columns, prepare_reports
from epimart.plans.measures import KEY, MART_MEASURES, get_mart_measures

_MEASURE_COUNT_PAIRS = [
    (measure, f"n_{d.name}") for d in DATASETS for measure in get_mart_measures(d.name)
]
_COUNT_COLUMNS = [f"n_{dataset.name}" for dataset in DATASETS]


def to_report_totals(
    df: DataFrame, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Convert each of a dataset's reports to a totals row, keeping ``passthrough_cols``."""
    measure_exprs = (
        f"double({m.column}) AS {m.name}" if m.aggregate == "mean" else m.column
        for m in get_mart_measures(dataset.name)
    )
    keyed_df = prepare_reports(df, dataset)
    return keyed_df.selectExpr(
        KEY, *passthrough_cols, f"1L AS n_{dataset.name}", *measure_exprs
    )


def compute_dataset_totals(reports: Reports, *passthrough_cols: str) -> DataFrame:
    """Return one totals row per country and dataset.

    Each dataset is aggregated before the union, to avoid padding every report to the mart's width.
    """
    return union_by_name(
        merge_totals(to_report_totals(reports[d.name], d, *passthrough_cols))
        for d in DATASETS
    )


def merge_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate totals by country and ``extra_keys``. Passthrough columns keep their maximum."""
    sum_cols = {
        *_COUNT_COLUMNS,
        *(m.name for m, _ in _MEASURE_COUNT_PAIRS if m.aggregate in ("sum", "mean")),
    }
    value_cols = [name for name in totals.columns if name not in (KEY, *extra_keys)]
    return totals.groupBy(KEY, *extra_keys).agg(
        *(
            (F.sum if name in sum_cols else F.max)(name).alias(name)
            for name in value_cols
        )
    )


def build_mart_from_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Build the mart from merged totals, keeping countries present in all three datasets."""
    means = {
        m.name: col(m.name) / col(n)
        for m, n in _MEASURE_COUNT_PAIRS
        if m.aggregate == "mean"
    }
    complete_df = totals.dropna(subset=_COUNT_COLUMNS).withColumns(means)
    return round_floats(select_mart_columns(complete_df, [KEY, *extra_keys]))


def preview_changes(reports: Reports, new_reports: Reports) -> DataFrame:
    """Return ``old_value`` and ``new_value`` for the mart measures ``new_reports`` would change.

    Both versions derive from the same pass over the existing reports, so floating-point
    summation order can't cause spurious differences in unaffected values.
    """
    version_flag = explode(array(lit(False), lit(True)))
    baseline_totals = compute_dataset_totals(reports).withColumn("is_new", version_flag)
    new_totals = compute_dataset_totals(new_reports).withColumn("is_new", lit(True))
    # With only a few rows per country, one shuffle by country serves both aggregations below.
    combined_totals = baseline_totals.unionByName(new_totals).repartition(KEY)
    mart_versions = build_mart_from_totals(
        merge_totals(combined_totals, "is_new"), "is_new"
    )

    def get_measure_values(is_new: bool) -> Column:
        version_values = when(col("is_new") == is_new, array(*MART_MEASURES))
        return coalesce(first(version_values, ignorenulls=True), array())

    comparison_df = mart_versions.groupBy(KEY).agg(
        lit(list(MART_MEASURES)).alias("measure"),
        get_measure_values(is_new=False).alias("old_value"),
        get_measure_values(is_new=True).alias("new_value"),
    )
    return comparison_df.select(
        KEY, inline(arrays_zip("measure", "old_value", "new_value"))
    ).where(~col("old_value").eqNullSafe(col("new_value")))
