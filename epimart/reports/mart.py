"""Cross-country reports on a built or published mart.

A mart may have many countries, so no report moves all of a measure's values to one partition.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from epimart.functions.aggregates import sum_or_zero
from epimart.functions.names import country_key
from epimart.functions.numbers import ratio
from epimart.operators.cleaning import ZERO_TEXT, nan_to_null
from epimart.operators.joins import lookup_join
from epimart.operators.ranking import mean_rank, median, compute_value_distribution
from epimart.plans.mart import unpivot_mart
from epimart.plans.measures import KEY, MART_MEASURES
from epimart.runtime import checkpoint, create_small_df
from epimart.sources.world_map import flatten_features

HEADLINE_MEASURES = (
    "total_vaccinations",
    "totalconfirmed",
    "totaldeceased",
    "population",
)
# A geometry can be tens of kilobytes, so skewed join keys are worth splitting at a low row count.
_OUTLINES_PER_SLICE = 200


def _drop_unnamed_country(mart: DataFrame) -> DataFrame:
    """Drop the placeholder row that aggregates reports with no country name."""
    return mart.where(col(KEY) != ZERO_TEXT)


def describe_measures(mart: DataFrame) -> DataFrame:
    """Compute each measure's zero count, minimum, exact median, mean and maximum."""
    value = col("value")
    frequency = col("n_equal")
    return (
        compute_value_distribution(unpivot_mart(mart), "measure", "value")
        .groupBy("measure")
        .agg(
            F.sum(frequency).alias("n_countries"),
            sum_or_zero(when(value == 0, frequency)).alias("n_zero"),
            F.min(value).alias("min_value"),
            median("value").alias("median_value"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
            F.max(value).alias("max_value"),
        )
    )


def get_top_countries(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` countries for each measure, breaking ties by ascending name."""
    # Spark also applies a small rank limit before the shuffle, so each task sends only its top N.
    window = Window.partitionBy("measure").orderBy(desc("value"), KEY)
    return (
        unpivot_mart(_drop_unnamed_country(mart))
        .withColumn("place", row_number().over(window))
        .where(col("place") <= top_n)
        .select("measure", "place", KEY, col("value").alias("measure_value"))
    )


def compute_correlations(mart: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations; null if either measure is constant."""
    # Checkpoint because the values are join keys, and recomputed floating-point sums could differ.
    values = unpivot_mart(checkpoint(_drop_unnamed_country(mart)))
    ranks = compute_value_distribution(values, "measure", "value").select(
        "measure", "value", mean_rank().alias("rank")
    )
    entries = sort_array(collect_list(struct("measure", "value", "rank")))
    vectors = checkpoint(
        lookup_join(values, ranks, ["measure", "value"], "inner")
        .groupBy(KEY)
        .agg(entries.alias("entries"))
        .select(
            array_to_vector(concat("entries.value", "entries.rank")).alias("vector")
        )
    )

    # Spearman correlation is the Pearson correlation of the ranks, so one matrix holds both.
    names = sorted(MART_MEASURES)
    n_measures = len(MART_MEASURES)
    matrix = np.full((2 * n_measures, 2 * n_measures), np.nan)
    if len(vectors.take(2)) == 2:
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray().clip(-1, 1)
    pairs = [
        (names[i], names[j], matrix[i, j], matrix[n_measures + i, n_measures + j])
        for i, j in combinations(range(n_measures), 2)
    ]
    schema = "measure_a string, measure_b string, pearson double, spearman double"
    return nan_to_null(create_small_df(mart.sparkSession, pairs, schema))


def build_map_layer(features: DataFrame, mart: DataFrame) -> DataFrame:
    """Left join map features to the mart's headline measures on normalized country name."""
    measures = mart.select(KEY, lit(True).alias("in_mart"), *HEADLINE_MEASURES)
    keyed_features = flatten_features(features).withColumn(
        KEY, country_key(col("name"))
    )
    per_million = ratio(col("totalconfirmed"), col("population"), per=1_000_000)
    return (
        lookup_join(
            keyed_features, measures, [KEY], "left", rows_per_slice=_OUTLINES_PER_SLICE
        )
        .drop(KEY)
        .fillna(False, "in_mart")
        .withColumn("confirmed_per_million", per_million)
    )
