"""Approximate distinct counts and percentiles using mergeable sketches.

With few groups, Spark would shuffle every task's sketch for a group to a single reducer, which is
a lot of data on a large table. Sketches are merged with a two-stage salted aggregation instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from epimart.functions.missing import null_if_missing_or_empty
from epimart.operators.profile import profile_by_column

_NUM_SALT_BUCKETS = 256
# 2^14 registers give a standard error of about 0.8%, and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's count and approximate distinct count, skipping missing or empty values."""

    def hash_column(field: StructField) -> Column:
        has_value = null_if_missing_or_empty(field).isNotNull()
        return when(has_value, xxhash64(field.name)).alias(field.name)

    def build_sketch(name: str) -> Column:
        hll_sketch = hll_sketch_agg(name, _SKETCH_BITS)
        return struct(count(name).alias("count"), hll_sketch.alias("sketch")).alias(
            name
        )

    def estimate_counts(name: str) -> Column:
        return struct(
            F.sum(f"{name}.count").alias("n_values"),
            hll_sketch_estimate(hll_union_agg(f"{name}.sketch")).alias("n_distinct"),
        ).alias(name)

    def summarize(unpivoted_df: DataFrame, fields: list[StructField]) -> DataFrame:
        names = [field.name for field in fields]
        hashed_df = unpivoted_df.select("position", *map(hash_column, fields))
        sketches_df = _group_with_salt(hashed_df, ["position"]).agg(
            *map(build_sketch, names)
        )
        return sketches_df.groupBy("position").agg(*map(estimate_counts, names))

    return profile_by_column(df, summarize)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.006,
) -> DataFrame:
    """Return one row per group and ``percentile``, with ``n_values`` and an ``estimate``.

    The estimate is an actual value from the group, and its rank is off by at most ``rank_error``
    times the group size. Null and NaN values are ignored.
    """
    # Reduce each salt bucket to evenly spaced quantiles, each representing an equal share of rows.
    # Half the error budget goes to approximating the quantiles, and half to their spacing.
    n_quantiles = math.ceil(1 / rank_error)
    probabilities = expr(
        f"array({', '.join(f'{i + 0.5}D / {n_quantiles}' for i in range(n_quantiles))})"
    )
    bucket_quantiles_df = _group_with_salt(df.dropna(subset=value_col), keys).agg(
        count("*").alias("weight"),
        percentile_approx(value_col, probabilities, accuracy=2 * n_quantiles).alias(
            "marks"
        ),
    )
    group_window = Window.partitionBy(*keys)
    return (
        bucket_quantiles_df.select(*keys, "weight", explode("marks").alias("mark"))
        .withColumn("so_far", F.sum("weight").over(group_window.orderBy("mark")))
        .withColumn("in_all", F.sum("weight").over(group_window))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(100 * col("so_far") >= col("percentile") * col("in_all"))
        .groupBy(
            *keys, "percentile", expr(f"in_all div {n_quantiles}").alias("n_values")
        )
        .agg(F.min("mark").alias("estimate"))
    )


def _group_with_salt(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and a salt bucket derived from the Spark partition ID."""
    salt = pmod(spark_partition_id(), lit(_NUM_SALT_BUCKETS))
    return df.withColumn("_part", salt).groupBy(*keys, "_part")
