"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations grows
with the logarithm of a component's size rather than with its diameter.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from epimart.operators.joins import ROWS_PER_SLICE, lookup_join
from epimart.runtime import checkpoint

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(
    edges: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Roots have no row in the output.
    Joins are salted to handle skew when a node's degree exceeds ``rows_per_slice``.
    """
    a, b = (col(name) for name in edges.columns)
    # Invariant: every edge is directed from the larger node to the smaller.
    directed_edges = (
        edges.where(a != b).select(greatest(a, b), least(a, b)).toDF("node", "root")
    )
    while True:
        directed_edges = checkpoint(directed_edges.distinct())
        n_unconverged, max_degree = _convergence_stats(directed_edges)
        if n_unconverged == 0:
            return directed_edges
        is_skewed = max_degree > rows_per_slice
        join = (
            partial(lookup_join, rows_per_slice=rows_per_slice)
            if is_skewed
            else _plain_join
        )
        directed_edges = _small_star(_large_star(directed_edges, join), join)


def _plain_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(lookup, keys, how)


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its destination node."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its other out-neighbours to its smallest neighbour."""
    joined = join(edges, _smallest_neighbours(edges), ["node"], "inner")
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("smallest").alias("root"))


def _convergence_stats(edges: DataFrame) -> tuple[int, int | None]:
    """Return the number of nodes with an outgoing edge and degree > 1, and the maximum degree."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        bool_or(col("end") == 0).alias("has_pointer"), count("*").alias("degree")
    )
    is_unconverged = col("has_pointer") & (col("degree") > 1)
    return degrees.agg(count_if(is_unconverged), F.max("degree")).first()
