"""Compact hash fingerprints for wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, struct, xxhash64

from epimart.functions.names import column


def row_fingerprint(column_names: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the given columns as two bigint columns.

    Spark's hash functions skip nulls, so the null mask is hashed too; otherwise (1, null) would
    collide with (null, 1).
    """
    values = [column(name) for name in column_names]
    # Spark generates separate methods to hash a struct, which keeps a wide stage compilable.
    structs = struct(*values), struct(*map(isnull, values))
    return [
        xxhash64(lit(seed), *structs).alias(f"fingerprint_{seed}") for seed in (1, 2)
    ]
