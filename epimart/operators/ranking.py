"""Exact ranks and medians for groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, when

from epimart.runtime import checkpoint


def compute_value_distribution(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the frequency and cumulative count of each distinct value per group.

    ``n_equal`` counts the group's rows with that value, ``n_below`` counts those with a smaller
    value, and ``n_total`` is the group size. Null values are excluded.

    Rows are aggregated by value first, then range-partitioned. Each partition is ranked
    independently and offset by the group's row count in the preceding partitions.
    """
    counts_df = (
        df.where(col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses.
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(group_col, value_col).select(
            group_col,
            value_col,
            col("count").alias("n_equal"),
            spark_partition_id().alias("range_no"),
        )
    )
    group_window = Window.partitionBy(group_col)
    range_size = F.sum("n_equal")
    offsets_df = partitioned_df.groupBy(group_col, "range_no").agg(
        (F.sum(range_size).over(group_window.orderBy("range_no")) - range_size).alias(
            "offset"
        ),
        F.sum(range_size).over(group_window).alias("n_total"),
    )
    running_count = F.sum("n_equal").over(
        Window.partitionBy(group_col, "range_no").orderBy(value_col)
    )
    n_below = col("offset") + running_count - col("n_equal")
    return partitioned_df.join(offsets_df, [group_col, "range_no"]).select(
        group_col, value_col, "n_equal", n_below.alias("n_below"), "n_total"
    )


def mean_rank() -> Column:
    """Return the 1-based average rank of a value in ``compute_value_distribution`` output."""
    return col("n_below") + (col("n_equal") + 1) / 2


def median(value_col: str) -> Column:
    """Aggregate a group of ``compute_value_distribution`` output to its exact median."""
    n_below = col("n_below")
    n_equal = col("n_equal")
    n_total = col("n_total")
    is_middle_value = (2 * n_below <= n_total) & (2 * (n_below + n_equal) >= n_total)
    return avg(when(is_middle_value, col(value_col)))
