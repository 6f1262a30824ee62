"""Single-pass table and column profiling."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructField

from epimart.functions.missing import null_if_missing
from epimart.functions.names import quoted
from epimart.operators.joins import union_by_name

CellSummary = Callable[[DataFrame, list[StructField]], DataFrame]


def profile_by_column(rows: DataFrame, summarize: CellSummary) -> DataFrame:
    """Return one row of statistics per ``column_name``, even if the input is empty.

    Separate aggregates for dozens of columns compile poorly, so the table is unpivoted by data
    type instead: ``position`` n holds the nth string column, the nth bigint column, and so on.

    ``summarize`` receives the unpivoted data and its value fields, one per type. It must return
    one row per position, with a struct of statistics under each field's name. Rows where
    ``is_real`` is false are null placeholders that ensure an empty table still produces output.
    """
    columns_by_type = defaultdict(list)
    for field in rows.schema:
        columns_by_type[field.dataType].append(field.name)
    column_groups = {
        StructField(f"value_{i}", dtype): columns_by_type[dtype]
        for i, dtype in enumerate(columns_by_type)
    }

    array_exprs = [
        f"array({', '.join(map(quoted, column_groups[value_field]))}) AS {value_field.name}"
        for value_field in column_groups
    ]
    zipped = arrays_zip(*(value_field.name for value_field in column_groups))
    unpivoted_df = (
        rows.selectExpr(*array_exprs)
        .select(posexplode(zipped).alias("position", "cells"))
        .select("position", "cells.*", lit(True).alias("is_real"))
    )
    positions_df = rows.sparkSession.range(
        0, max(map(len, column_groups.values())), numPartitions=1
    )
    placeholders_df = positions_df.selectExpr("int(id) AS position", "false AS is_real")

    column_stats = [
        struct(
            get(lit(names), "position").alias("name"),
            col(value_field.name).alias("found"),
        )
        for value_field, names in column_groups.items()
    ]
    return (
        summarize(union_by_name([unpivoted_df, placeholders_df]), list(column_groups))
        .select(inline(array(*column_stats)))
        .where(col("name").isNotNull())
        .select(col("name").alias("column_name"), "found.*")
    )


class RowCounter:
    """Counts rows during an action on ``rows``, without an extra scan."""

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, count("*").alias("n_rows"))

    def result(self) -> int:
        """Return the row count. Call only after an action on ``rows`` has succeeded."""
        return self._observation.get["n_rows"]


class MissingCellCounter:
    """Counts null and NaN values per column during an action on ``rows``.

    Read the counts only after an action on ``rows`` has succeeded.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        non_missing_counts = array(
            *(count(null_if_missing(field)) for field in rows.schema)
        )
        self.rows = rows.observe(
            self._observation,
            count("*").alias("n_rows"),
            non_missing_counts.alias("n_known"),
        )

    def n_rows(self) -> int:
        """Return the row count."""
        return self._observation.get["n_rows"]

    def result(self) -> dict[str, int]:
        """Return the number of missing values in each column."""
        n_rows, non_missing_counts = self._observation.get.values()
        return {
            name: n_rows - n
            for name, n in zip(self.rows.columns, non_missing_counts, strict=True)
        }
