"""Tests for summary joins and the salted lookup join on skewed data."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from epimart.operators import joins
from epimart.operators.aggregate import latest_per_key
from epimart.runtime import create_small_df
from tests.builders import values
from tests.comparison import assert_same_rows


@pytest.fixture
def summaries(spark):
    left = [("A", 1.0), ("B", 2.0), ("C", float("nan"))]
    right = [("A", 5), ("A ", 6), ("C", 7)]
    return {
        "left": create_small_df(spark, left, "k string, x double"),
        "right": create_small_df(spark, right, "k string, x double"),
    }


def test_outer_join_keeps_all_keys_and_suffixes_duplicate_column_names(summaries):
    joined_df = joins.outer_join_summaries(summaries, ["k"])
    assert joined_df.columns == ["k", "x", "x_right"]
    assert sorted(values(joined_df.select("k"))) == ["A", "A ", "B", "C"]


def test_inner_join_matches_outer_join_after_dropna(summaries):
    expected = joins.outer_join_summaries(summaries, ["k"]).dropna().collect()
    assert (
        joins.inner_join_summaries(summaries, ["k"]).collect()
        == expected
        == [("A", 1.0, 5.0)]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    return spark.range(0, 3000, numPartitions=30).select(
        key.alias("k"), when(bucket != 0, col("id")).alias("payload")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1500, 2).select(
        col("id").alias("k"), (col("id") + 1).alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.lookup_join(skewed, lookup, ["k"], how, rows_per_slice=50)
    assert_same_rows(salted_df.collect(), skewed.join(lookup, "k", how).collect())


def test_lookup_join_preserves_rows_when_hot_keys_exceed_limit(
    skewed, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    salted_df = joins.lookup_join(skewed, lookup, ["k"], "left", rows_per_slice=50)
    assert_same_rows(salted_df.collect(), skewed.join(lookup, "k", "left").collect())


def test_lookup_join_distributes_hot_keys_across_partitions(skewed, lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")

    def max_partition_rows(df):
        return max(values(df.groupBy(spark_partition_id()).count().select("count")))

    assert max_partition_rows(skewed.join(lookup, "k", "left")) >= 1000
    assert (
        max_partition_rows(
            joins.lookup_join(skewed, lookup, ["k"], "left", rows_per_slice=50)
        )
        < 400
    )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full_outer"):
        joins.lookup_join(skewed, lookup, ["k"], "full_outer")


def test_lookup_join_rejects_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="same key types"):
        joins.lookup_join(
            skewed, lookup.withColumn("k", col("k").cast("int")), ["k"], "inner"
        )


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [
        ("old", "a", 1),
        (None, "a", 2),
        ("undated", "a", None),
        ("only", "b", None),
    ]
    latest_df = latest_per_key(
        create_small_df(spark, rows, "note string, k string, n int"), ["k"], ["n"]
    )
    assert_same_rows(latest_df.collect(), [(None, "a", 2), ("only", "b", None)])
