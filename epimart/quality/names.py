"""Country name checks: spelling variants, unmatched join keys and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, when

from epimart.datasets import DATASETS, INDICATORS, Dataset, Reports
from epimart.functions.names import country_key, trimmed_key
from epimart.operators.cleaning import fill_missing
from epimart.operators.components import connected_components
from epimart.operators.joins import lookup_join
from epimart.operators.near_match import find_nearest_names
from epimart.plans.per_dataset import union_per_dataset
from epimart.runtime import checkpoint


def _select_spellings(reports: Reports) -> DataFrame:
    """Select each report's country name and join key. As in the mart, a missing name is '0'."""
    spellings = union_per_dataset(
        reports, lambda df, d: df.select(d.name_column).toDF("spelling")
    )
    return fill_missing(spellings).withColumn("country", country_key(col("spelling")))


def count_spellings(reports: Reports) -> DataFrame:
    """Return each dataset's distinct spellings with their join key and report count."""
    counts = (
        _select_spellings(reports)
        .groupBy("dataset", "spelling")
        .agg(count("*").alias("n_rows"))
    )
    join_key = country_key(col("spelling")).alias("country")
    return counts.select("dataset", "spelling", join_key, "n_rows")


def find_unmatched_countries(reports: Reports) -> DataFrame:
    """Find countries missing from at least one dataset, and count the reports the mart drops."""
    dataset_names = [dataset.name for dataset in DATASETS]
    counts = (
        _select_spellings(reports)
        .groupBy("country")
        .agg(
            *(
                count_if(col("dataset") == name).alias(f"n_{name}")
                for name in dataset_names
            )
        )
    )
    absent_from = concat_ws(
        ",", *(when(col(f"n_{name}") == 0, name) for name in dataset_names)
    )
    return counts.withColumn("absent_from", absent_from).where(col("absent_from") != "")


def suggest_matches(reports: Reports) -> DataFrame:
    """For each country not in the indicators, suggest one that is, if within edit distance 2."""
    countries = checkpoint(
        union_per_dataset(reports, lambda df, d: d.named(df).select("country"))
        .groupBy(col("country").alias("name"))
        .agg(bool_or(col("dataset") == INDICATORS.name).alias("is_known"))
    )
    unmatched_df = countries.where(~col("is_known")).select("name")
    nearest_matches = find_nearest_names(
        unmatched_df, countries.where("is_known").select("name")
    )
    return unmatched_df.join(nearest_matches, "name", "left").withColumnRenamed(
        "name", "country"
    )


def build_identity_groups(reports: Reports) -> DataFrame:
    """Group country names into connected components linked by shared country codes.

    Each group is labelled with its lexicographically smallest name.
    """

    def select_names_and_codes(df: DataFrame, dataset: Dataset) -> DataFrame:
        return df.select(
            trimmed_key(col(dataset.name_column)).alias("country"),
            trimmed_key(col(dataset.code_column)).alias("code"),
        )

    pairs = (
        union_per_dataset(reports, select_names_and_codes)
        .drop("dataset")
        .dropna(subset="country")
    )
    pairs = checkpoint(pairs.distinct())

    # Linking each name to its code's smallest name connects them all with one edge per name.
    pairs_with_code = pairs.dropna(subset="code")
    anchors = pairs_with_code.groupBy("code").agg(F.min("country").alias("anchor"))
    edges = lookup_join(pairs_with_code, anchors, ["code"], "inner").select(
        "country", "anchor"
    )
    component_labels = connected_components(edges).toDF("country", "group_name")

    self_labels = pairs.select("country", col("country").alias("group_name"))
    members = checkpoint(
        self_labels.union(component_labels)
        .groupBy("country")
        .agg(F.min("group_name").alias("group_name"))
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("n_names"))
    return lookup_join(members, group_sizes, ["group_name"], "inner")
