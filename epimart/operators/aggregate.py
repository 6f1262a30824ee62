"""Aggregation driven by a list of measures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, struct
from pyspark.sql.types import NumericType

from epimart.functions.names import column

AGGREGATES = {"max": F.max, "min": F.min, "mean": avg, "sum": F.sum}


@dataclass(frozen=True)
class Measure:
    """An aggregation of a single column, with an optional alias for the output."""

    column: str
    aggregate: str
    alias: str | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"unknown aggregate {self.aggregate!r}; use one of {list(AGGREGATES)}"
            )

    @property
    def name(self) -> str:
        """The output column name: the alias if set, otherwise the input column name."""
        return self.alias or self.column


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Group by ``keys`` and compute the given measures.

    Partial aggregation runs before the shuffle, so skewed keys add no extra cost.
    """
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    invalid_cols = [
        measure.column for measure in measures if measure.column not in numeric_cols
    ]
    if invalid_cols:
        raise ValueError(f"unknown or non-numeric columns: {invalid_cols}")
    return df.groupBy(*keys).agg(
        *(AGGREGATES[m.aggregate](column(m.column)).alias(m.name) for m in measures)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by`` with nulls lowest.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead
    of a window means each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)
