"""End-to-end jobs whose paths and tables come from the deployment settings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from epimart.datasets import DATASETS, INDICATORS, TEXT, Dataset, Reports
from epimart.deployment import Deployment
from epimart.functions.aggregates import sum_or_zero
from epimart.operators.joins import union_by_name
from epimart.plans.legacy import diff_marts
from epimart.plans.refresh import (
    CONTROL_COLUMNS,
    RefreshReport,
    read_csv_reports,
    refresh_through_store,
)
from epimart.runtime import (
    run_concurrently,
    scratch_folder,
    create_small_df,
    tuned_for_wide_rows,
)
from epimart.sources.csv_files import read_csv
from epimart.sources.database import compute_table_size


class MissingSourceError(RuntimeError):
    """Raised when a source dataset listed in the manifest is missing."""


def read_landed_reports(deployment: Deployment) -> Reports:
    """Read the landed CSV files into typed report DataFrames."""
    paths = deployment.landed_paths()
    return read_csv_reports(deployment.spark, paths, deployment.multiline_datasets())


def refresh_landed(
    deployment: Deployment, legacy: bool = False, reports: Reports | None = None
) -> RefreshReport:
    """Run a full refresh from the landed files, via the document store if one is configured.

    A ``legacy`` refresh uses its own narrow-typed staging area and mart, and skips the document
    store. Pass ``reports`` to reuse landed files that have already been parsed.
    """
    return refresh_through_store(
        reports or read_landed_reports(deployment),
        deployment.staging_area(legacy),
        deployment.mart(legacy),
        None if legacy else deployment.document_store(),
    )


def land_and_refresh(deployment: Deployment) -> RefreshReport:
    """Land the manifest's datasets, and refresh only if all of them have landed."""
    report = deployment.landing_area().land(deployment.manifest())
    if not report.succeeded:
        statuses = ", ".join(
            f"{dataset} {status}" for dataset, status in report.status.items()
        )
        raise MissingSourceError(f"landing stopped at a missing source: {statuses}")
    return refresh_landed(deployment)


def reconcile_stages(deployment: Deployment) -> DataFrame:
    """Read back every stage and return each dataset's size, null count and ``control_total``."""
    stages = {
        "landing": {d.name: _read_landed_records(deployment, d) for d in DATASETS}
    }
    if store := deployment.document_store():
        stages["documents"] = {d.name: store.read(d.name, d.schema) for d in DATASETS}
    stages["staging"] = deployment.staging_area().read()
    stages["mart"] = {deployment.mart_name(): deployment.mart().read()}

    def summarize(stage: str, name: str, df: DataFrame) -> DataFrame:
        # A single sum over all columns would generate a method too large for the JVM to compile.
        n_missing = expr(
            " + ".join(f"(count(*) - count({column}))" for column in df.columns)
        )
        control_col = CONTROL_COLUMNS[INDICATORS.name if stage == "mart" else name]
        aggs = n_missing.alias("n_missing"), sum_or_zero(control_col).alias(
            "control_total"
        )
        return compute_table_size(name, df, *aggs).select(
            lit(stage).alias("stage"), "*"
        )

    summary_dfs = (
        summarize(stage, *table) for stage in stages for table in stages[stage].items()
    )
    with tuned_for_wide_rows(deployment.spark):
        metrics_df = union_by_name(summary_dfs).withColumnRenamed(
            "table_name", "dataset"
        )
        return create_small_df(
            deployment.spark, metrics_df.collect(), metrics_df.schema.toDDL()
        )


def _read_landed_records(deployment: Deployment, dataset: Dataset) -> DataFrame:
    """Read landed records with missing markers as null. Only the control column must be numeric."""
    name = dataset.name
    control_col = CONTROL_COLUMNS[dataset.name]
    fields = [
        f if f.name == control_col else StructField(f.name, TEXT)
        for f in dataset.schema
    ]
    path = deployment.landed_paths()[name]
    multiline = name in deployment.multiline_datasets()
    return read_csv(deployment.spark, path, StructType(fields), multiline=multiline)


def check_migration(deployment: Deployment) -> DataFrame:
    """Refresh with the legacy (narrow) and current (wide) staging types, then diff the marts."""
    reports = _materialize_landed_reports(deployment)
    for legacy in (True, False):
        refresh_landed(deployment, legacy, reports)
    return diff_marts(deployment.mart(legacy=True).read(), deployment.mart().read())


def _materialize_landed_reports(deployment: Deployment) -> Reports:
    """Materialize the parsed reports as Parquet in shared scratch storage for cheap rereads."""
    spark = deployment.spark
    reports = read_landed_reports(deployment)
    scratch_dir = scratch_folder(spark, "parsed")

    def materialize_report(name: str) -> tuple[str, DataFrame]:
        reports[name].write.parquet(f"{scratch_dir}/{name}")
        return name, spark.read.schema(reports[name].schema).parquet(
            f"{scratch_dir}/{name}"
        )

    with tuned_for_wide_rows(spark):
        return dict(
            run_concurrently(
                spark, [partial(materialize_report, name) for name in reports]
            )
        )
