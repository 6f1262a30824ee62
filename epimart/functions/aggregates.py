"""Aggregate functions with well-defined results for empty groups, ties and constant values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, struct, when

from epimart.functions.numbers import clamp, ratio


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def top_by(value: Column, score: Column) -> Column:
    """Return the highest-scoring value (smallest on ties), ignoring null values and scores."""
    candidate = struct((-score).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull() & score.isNotNull(), candidate))["value"]


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, clamp(correlation, -1.0, 1.0))
