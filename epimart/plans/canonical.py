"""Canonicalize country names so that spelling variants and renames don't split or drop reports.

Each dataset votes for a name's most frequent country code, and the most frequent name for a code
becomes its canonical name. A publisher may consistently mislabel a country with its neighbour's
code, so names are not merged if one dataset gives them different codes over overlapping dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, trim, when

from epimart.datasets import Dataset, Reports
from epimart.functions.aggregates import top_by
from epimart.functions.dates import parse_iso_date
from epimart.functions.names import trimmed_key
from epimart.operators.joins import lookup_join
from epimart.plans.mart import drop_unnamed_reports
from epimart.plans.measures import KEY
from epimart.plans.per_dataset import union_per_dataset
from epimart.plans.totals import (
    merge_totals,
    compute_dataset_totals,
    build_mart_from_totals,
)
from epimart.runtime import checkpoint


def resolve_canonical_names(reports: Reports) -> DataFrame:
    """Return each ``country`` with its ``code``, ``n_rows`` and ``canonical`` name.

    Tied votes go to the code with more reports; other ties go to the code or name that sorts
    first. A name maps to itself if it has no code, or if it ``conflicts_with`` a more frequent
    name for the same code. Blank names are excluded.
    """
    usage_df = checkpoint(_summarize_name_usage(reports))
    votes_df = usage_df.groupBy(KEY, col("own_code").alias("code")).agg(
        count("own_code").alias("n_votes"), F.sum("n_uses").alias("n_uses")
    )
    top_code = min_by("code", struct(-col("n_votes"), -col("n_uses"), "code"))
    names_df = checkpoint(
        votes_df.groupBy(KEY).agg(
            top_code.alias("code"), F.sum("n_uses").alias("n_rows")
        )
    )
    top_names_df = names_df.groupBy("code").agg(
        top_by(col(KEY), col("n_rows")).alias("leader")
    )
    candidates_df = lookup_join(names_df, top_names_df, ["code"], "left")
    canonical_name = coalesce(when(col("conflicts_with").isNull(), col("leader")), KEY)
    return candidates_df.join(
        _find_name_conflicts(usage_df.join(names_df, KEY)), KEY, "left"
    ).select(KEY, "code", "n_rows", canonical_name.alias("canonical"), "conflicts_with")


def _summarize_name_usage(reports: Reports) -> DataFrame:
    """Return the most frequent code, report count and date range per dataset and name."""

    def select_name_usage(df: DataFrame, dataset: Dataset) -> DataFrame:
        code = trimmed_key(col(dataset.code_column)).alias("code")
        day = parse_iso_date(col(dataset.date_column)).alias("day")
        return dataset.named(df).where(trim(KEY) != "").select(KEY, code, day)

    return (
        union_per_dataset(reports, select_name_usage)
        .groupBy("dataset", KEY, "code")
        .agg(
            count("*").alias("n"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .groupBy("dataset", KEY)
        .agg(
            top_by(col("code"), col("n")).alias("own_code"),
            F.sum("n").alias("n_uses"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
    )


def _find_name_conflicts(usage_df: DataFrame) -> DataFrame:
    """Find names that conflict with the most frequent name for their resolved code in a dataset.

    Two names conflict if the dataset gives them different codes over overlapping date ranges.
    """
    with_code_df = usage_df.where(col("own_code").isNotNull())
    ranked_usage = struct(-col("n_rows"), KEY, "own_code", "first_day", "last_day")
    top_names_df = with_code_df.groupBy("dataset", "code").agg(
        F.min(ranked_usage).alias("main")
    )
    return (
        lookup_join(with_code_df, top_names_df, ["dataset", "code"], "inner")
        .where("own_code != main.own_code")
        .where("first_day <= main.last_day AND main.first_day <= last_day")
        .groupBy(KEY)
        .agg(F.min(col("main")[KEY]).alias("conflicts_with"))
    )


def build_canonical_mart(reports: Reports) -> DataFrame:
    """Build the mart with reports grouped by canonical country name.

    Reports are pre-aggregated by original name, so only the totals are joined to the name mapping.
    """
    name_mapping_df = resolve_canonical_names(reports).select(KEY, "canonical")
    totals_df = compute_dataset_totals(drop_unnamed_reports(reports)).join(
        name_mapping_df, KEY
    )
    return build_mart_from_totals(
        merge_totals(totals_df.drop(KEY).withColumnRenamed("canonical", KEY))
    )
