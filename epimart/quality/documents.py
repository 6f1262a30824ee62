"""Reconciliation of the document store against its source reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from epimart.datasets import Dataset, Reports
from epimart.functions.hashing import row_fingerprint
from epimart.operators.cleaning import fill_missing, nan_to_null
from epimart.plans.per_dataset import union_per_dataset


def reconcile(reports: Reports, stored_reports: Reports) -> DataFrame:
    """Count one-to-one matches, source-only rows and store-only rows per dataset and date.

    Rows match if all columns are equal, treating NaN as null. Rows are shuffled only as 128-bit
    fingerprints, with duplicates pre-aggregated to a count in each task. A missing date is '0'.
    """

    def compute_fingerprints(df: DataFrame, dataset: Dataset) -> DataFrame:
        report_date = col(dataset.date_column).alias("report_date")
        return nan_to_null(df).select(
            report_date, *row_fingerprint(dataset.schema.names)
        )

    source_df, stored_df = (
        union_per_dataset(side, compute_fingerprints)
        for side in (reports, stored_reports)
    )
    combined_df = source_df.withColumn("is_stored", lit(False)).union(
        stored_df.select("*", lit(True))
    )
    fingerprint_counts = combined_df.groupBy(source_df.columns).agg(
        count_if(~col("is_stored")).alias("n_source"),
        count_if("is_stored").alias("n_stored"),
    )
    n_matched = least("n_source", "n_stored")
    return (
        fill_missing(fingerprint_counts, ["report_date"])
        .groupBy("dataset", "report_date")
        .agg(
            F.sum(n_matched).alias("n_matched"),
            F.sum(col("n_source") - n_matched).alias("n_only_source"),
            F.sum(col("n_stored") - n_matched).alias("n_only_stored"),
        )
    )
