"""Deduplication of calendar dates per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
)

_BLOCK_DAYS = 64


def distinct_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return distinct key and date combinations, partitioned by ``keys`` for a downstream window.

    Dates are packed into one bitmap per 64 days to reduce the number of shuffled rows.
    """
    epoch_day = unix_date(date_col)
    bit = col("bit")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, _BLOCK_DAYS)
    )
    return (
        df.groupBy(*keys, floor(epoch_day / _BLOCK_DAYS).cast("int").alias("block"))
        .agg(bit_or(bitmask).alias("bits"))
        .repartition(*keys)
        .withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .where(bit_get("bits", bit) == 1)
        .select(
            *keys, date_from_unix_date(col("block") * _BLOCK_DAYS + bit).alias(date_col)
        )
    )
