"""Exact nearest-name search within edit distance 2, implemented as an equi-join on signatures.

Two names within two edits of each other become equal after at most two deletions from each, so
these deletion variants serve as signatures (symmetric delete). Only similar names share one,
which keeps buckets small even when thousands of names start with 'REPUBLIC OF'.

Buckets can still be large, e.g. for 'DISTRICT 100' to 'DISTRICT 999'. However, candidates that
produce a variant by deleting the same positions differ only there, so the same edits lead to any
of them. Only the smallest can be the best match, and the rest are pruned before the join.

The number of variants is quadratic in name length, so very long names use cheaper segment
signatures first: two edits leave one of a name's three segments intact, shifted by at most two
positions. They fall back to deletion variants only when many candidates share a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from epimart.operators.joins import lookup_join

MAX_EDITS = 2
_LONG_NAME_LENGTH = 64
_LARGE_BUCKET_SIZE = 100


def find_nearest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest candidate for each ``name`` as ``suggestion``, with its edit ``distance``.

    Both inputs must be a single column of distinct names. Ties resolve to the smallest candidate
    by code point. Names with no candidate within two edits are omitted.
    """
    return (
        generate_candidate_pairs(names, candidates)
        .distinct()
        .withColumn("distance", levenshtein("name", "suggestion"))
        .groupBy("name")
        .agg(F.min(struct("distance", "suggestion")).alias("nearest"))
        .select("name", "nearest.suggestion", "nearest.distance")
        .where(col("distance") <= MAX_EDITS)
    )


def generate_candidate_pairs(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Generate ``name`` and ``suggestion`` pairs that include each name's best match, if any."""
    names = names.toDF("name")
    candidates = candidates.toDF("name")
    length = F.length("name")
    short_names = names.where(length <= _LONG_NAME_LENGTH + MAX_EDITS)
    short_candidates = candidates.where(length <= _LONG_NAME_LENGTH)
    candidate_sigs = _segment_signatures(
        candidates.where(length > _LONG_NAME_LENGTH), slack=0
    )
    if candidate_sigs.isEmpty():
        return _pairs_by_deletion(short_names, short_candidates)

    query_sigs = _segment_signatures(
        names.where(length > _LONG_NAME_LENGTH - MAX_EDITS), slack=MAX_EDITS
    )
    hot_sigs = (
        candidate_sigs.groupBy("signature")
        .count()
        .where(col("count") > _LARGE_BUCKET_SIZE)
    )

    def get_fallback_names(sigs: DataFrame) -> DataFrame:
        return (
            lookup_join(sigs, hot_sigs, ["signature"], "left_semi")
            .select("name")
            .distinct()
        )

    return _pairs_by_deletion(
        short_names.union(get_fallback_names(query_sigs)),
        short_candidates.union(get_fallback_names(candidate_sigs)),
    ).union(
        _join_on_signature(
            query_sigs,
            lookup_join(candidate_sigs, hot_sigs, ["signature"], "left_anti"),
        )
    )


def _pairs_by_deletion(names: DataFrame, candidates: DataFrame) -> DataFrame:
    query_sigs = _deletion_signatures(names).select("signature", "name").distinct()
    candidate_groups = _deletion_signatures(candidates).groupBy(
        "signature", "first", "second"
    )
    return _join_on_signature(
        query_sigs, candidate_groups.agg(F.min("name").alias("name"))
    )


def _join_on_signature(query_sigs: DataFrame, candidate_sigs: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore fan-out and would wrongly broadcast.
    suggestions = candidate_sigs.select(
        "signature", col("name").alias("suggestion")
    ).hint("merge")
    return query_sigs.join(suggestions, "signature").select("name", "suggestion")


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Generate each name's deletion signatures with the deleted positions (0 means no deletion).

    The result is partitioned by signature so that deduplication and the join share one shuffle.
    """
    first_pos = col("first")
    second_pos = col("second")
    # Each name explodes into hundreds of signatures, so the input size in bytes understates the work.
    n_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        names.repartition(n_partitions, "name")
        .withColumn("first", _explode_range(0, F.length("name")))
        .withColumn("shorter", _delete_char_at(col("name"), first_pos))
        .withColumn("second", _explode_range(0, greatest(first_pos - 1, lit(0))))
        .withColumn("signature", xxhash64(_delete_char_at(col("shorter"), second_pos)))
        .repartition("signature")
    )


def _segment_signatures(names: DataFrame, slack: int) -> DataFrame:
    """Hash each name's three segments for every length and offset within ``slack`` edits."""
    length = col("length")
    segment_index = col("third")
    start, end = (
        floor(length * i / 3).cast("int") for i in (segment_index, segment_index + 1)
    )
    segment = substring("name", start + col("shift") + 1, end - start)
    return (
        names.withColumn(
            "length", _explode_range(F.length("name") - slack, F.length("name") + slack)
        )
        .withColumn("third", _explode_range(0, 2))
        .withColumn("shift", _explode_range(-slack, slack))
        .select("name", xxhash64(length, segment_index, segment).alias("signature"))
    )


def _explode_range(start: Column | int, end: Column | int) -> Column:
    return explode(sequence(lit(start), lit(end)))


def _delete_char_at(text: Column, position: Column) -> Column:
    return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))
