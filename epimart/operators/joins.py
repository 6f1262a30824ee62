"""Joins between summaries, and between detail rows and a summary."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from epimart.functions.names import column
from epimart.operators.cleaning import drop_incomplete_rows

ROWS_PER_SLICE = 5_000
MAX_HOT_KEYS = 10_000
# Using more salt values than shuffle partitions adds no parallelism.
_MAX_SLICES = 200_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def align(summaries: Iterable[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join summaries that have one row per key, preserving duplicate column names."""
    return reduce(lambda a, b: a.join(b, list(keys), how), summaries)


def outer_join_summaries(
    summaries: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Combine named summaries with a full outer join on ``keys``.

    A column whose name collides with an earlier one is suffixed with its summary's name.
    """
    return align(_disambiguate_columns(summaries, keys), keys, "full_outer")


def inner_join_summaries(
    summaries: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``outer_join_summaries`` with no missing values, using an inner join."""
    return drop_incomplete_rows(
        align(_disambiguate_columns(summaries, keys), keys, "inner")
    )


def _disambiguate_columns(
    dfs: Mapping[str, DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    seen_names: set[str] = set()
    renamed = []
    for suffix, df in dfs.items():
        names = [
            f"{name}_{suffix}" if name in seen_names else name for name in df.columns
        ]
        seen_names.update(name for name in names if name not in keys)
        renamed.append(df.toDF(*names))
    return renamed


def intersect_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the keys present in every DataFrame, deduplicating each input before the join."""
    return align((df.select(*keys).distinct() for df in dfs), keys, "inner")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join detail rows to a lookup table with one row per key, salting hot keys to handle skew.

    Keys with more than ``rows_per_slice`` rows are salted across tasks, and only their lookup rows
    are replicated per salt value. Neither side has to be small. Detecting hot keys takes an extra
    scan of the key columns, so ``rows`` should be materialised or cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join must be inner, left, left_semi or left_anti, not {how!r}"
        )
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            "both sides must have the same key types, or their hashes would differ"
        )
    key_hash = xxhash64(*keys)
    n_salts_expr = least(ceil(col("count") / rows_per_slice), lit(_MAX_SLICES))

    # The limit caps the broadcast at MAX_HOT_KEYS keys of 16 bytes each. It doesn't affect results:
    # any remaining key is joined unsalted and holds less than 1 / MAX_HOT_KEYS of the rows.
    hot_keys = broadcast(
        rows.groupBy(key_hash.alias("_hot_key"))
        .count()
        .where(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", n_salts_expr.alias("_slices"))
    )
    is_hot = key_hash == col("_hot_key")
    n_salts = col("_slices")

    # The partition ID spreads even duplicate rows across salts and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *map(column, rows.columns))
    row_salt = when(n_salts.isNotNull(), pmod(row_hash, n_salts)).otherwise(0)
    salts = explode(sequence(lit(0), coalesce(n_salts - 1, lit(0))))

    salted = rows.join(hot_keys, is_hot, "left").withColumn("_slice", row_salt)
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *map(column, lookup.columns), salts
    )
    # Re-alias the columns to avoid self-join ambiguity when the lookup is derived from ``rows``.
    joined = salted.join(
        replicated.toDF(*lookup.columns, "_slice"), [*keys, "_slice"], how
    )
    lookup_cols = [
        name for name in lookup.columns if name not in keys and how in ("inner", "left")
    ]
    return joined.select(*map(column, [*rows.columns, *lookup_cols]))
