"""Deterministic k-means clustering, independent of input partitioning.

MLlib initialises a single run from a sample of each partition, so it can converge to a poor local
optimum and its result depends on partitioning. This module initialises multiple runs with
k-means++, using hashes of each point's key as random draws. Each initialisation step and Lloyd
iteration is a single aggregation over all runs, and only centroids are collected to the driver.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

MAX_ITERATIONS = 200

_N_INITIALIZATIONS = 32
# After this many iterations, each further iteration prunes the worse half of the runs.
_TRIAL_ITERATIONS = 4
# A run has converged when at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

Centroids = list[list[float]]
DistanceFunction = Callable[[str], Column]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


class _ClusteringState(NamedTuple):
    """The centroids used to assign points and the means of the resulting clusters."""

    centres: Centroids
    means: Centroids


def kmeans(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each point's zero-based ``cluster_no`` and its ``distance`` to that cluster's mean.

    ``key`` identifies a point. Features should be standardised, and ``df`` materialised because it
    is scanned repeatedly. Produces all ``k`` clusters given at least ``k`` distinct points.
    """
    points = df.withColumn("_point", array(*features))
    distance_fn = partial(_squared_distances, k=k, n_features=len(features))
    runs = [
        _ClusteringState([], seeds)
        for seeds in _init_centroids(points, key, k, distance_fn)
    ]
    if not runs:
        return _assign_clusters(points, _ClusteringState([], []), distance_fn)
    for iteration in range(iterations):
        ranked = _lloyd_step(points, features, runs, distance_fn)
        best_state, _, converged = ranked[0]
        if iteration >= _TRIAL_ITERATIONS:
            if converged:
                return _assign_clusters(points, best_state, distance_fn)
            ranked = ranked[: (len(ranked) + 1) // 2]
        runs = [next_state for _, next_state, _ in ranked]
    raise ConvergenceError(
        f"the clusters were still moving after {iterations} iterations"
    )


def _init_centroids(
    points: DataFrame, key: str, k: int, distance_fn: DistanceFunction
) -> list[Centroids]:
    """Sample each run's initial centroids with k-means++.

    Points are weighted by squared distance to the nearest chosen centroid. Each point draws from
    an exponential distribution with its weight as the rate, and the smallest draw is selected.
    """
    seeds: list[Centroids] = [[] for _ in range(_N_INITIALIZATIONS)]
    for step in range(k):
        weight = coalesce(array_min(distance_fn("_centres")), lit(1.0))
        uniform = (
            shiftrightunsigned(xxhash64(key, "_attempt", lit(step)), 11) + 1
        ) / 2.0**53
        sampled = (
            points.select(
                "*", posexplode(_array_literal(seeds, 3)).alias("_attempt", "_centres")
            )
            .groupBy("_attempt")
            .agg(min_by("_point", try_divide(-log(uniform), weight)))
        )
        for run_id, point in sampled.collect():
            if point is not None:
                seeds[run_id].append(point)
    return [centroids for centroids in seeds if centroids]


def _lloyd_step(
    points: DataFrame,
    features: Sequence[str],
    runs: Sequence[_ClusteringState],
    distance_fn: DistanceFunction,
) -> list[tuple[_ClusteringState, _ClusteringState, bool]]:
    """Perform one Lloyd iteration and return ``(state, next_state, converged)`` for each run.

    Results are sorted by descending cluster count, then by ascending sum of squared distances.
    """
    old_distances = distance_fn("_centres[0]")
    new_distances = distance_fn("_centres[1]")
    cluster_stats = (
        points.select(
            "*", posexplode(_array_literal(runs, 4)).alias("_attempt", "_centres")
        )
        .withColumns({"_before": old_distances, "_after": new_distances})
        .groupBy("_attempt", _argmin(col("_after")).alias("cluster_no"))
        .agg(
            array(*map(avg, features)).alias("mean"),
            count("*").alias("size"),
            count_if(_argmin(col("_before")) != _argmin(col("_after"))).alias("moved"),
            F.sum(array_min("_after")).alias("cost"),
        )
    )
    results = {}
    for run_id, run_stats in groupby(
        sorted(cluster_stats.collect()), key=lambda row: row[0]
    ):
        _, _, means, sizes, reassignments, costs = zip(*run_stats, strict=True)
        state = runs[run_id]
        has_all_clusters = len(state.centres) == len(means)
        converged = has_all_clusters and sum(
            reassignments
        ) <= _CONVERGENCE_TOLERANCE * sum(sizes)
        # Round the cost so that floating-point summation order doesn't break ties.
        sort_key = -len(means), float(f"{sum(costs) + 1:.9e}"), run_id
        results[sort_key] = state, _ClusteringState(state.means, list(means)), converged
    return [results[sort_key] for sort_key in sorted(results)]


def _assign_clusters(
    points: DataFrame, state: _ClusteringState, distance_fn: DistanceFunction
) -> DataFrame:
    return (
        points.withColumn("_centres", _array_literal(state, 3))
        .withColumn("cluster_no", _argmin(distance_fn("_centres[0]")))
        .withColumn("distance", sqrt(get(distance_fn("_centres[1]"), "cluster_no")))
        .drop("_point", "_centres")
    )


def _array_literal(values: Sequence, depth: int) -> Column:
    """Encode nested lists as a single literal so every iteration reuses the same generated code."""
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)


def _squared_distances(centres: str, k: int, n_features: int) -> Column:
    """Return the point's squared distance to each of ``k`` centroids, with null for missing ones.

    The sums are unrolled because Spark's higher-order array functions don't support codegen.
    """

    def build_distance_sql(index: int) -> str:
        centroid = f"get({centres}, {index})"
        return " + ".join(
            f"pow(_point[{i}] - {centroid}[{i}], 2)" for i in range(n_features)
        )

    return expr(f"array({', '.join(map(build_distance_sql, range(k)))})")


def _argmin(values: Column) -> Column:
    """Return the zero-based index of the first minimum value."""
    return (array_position(values, array_min(values)) - 1).cast("int")
