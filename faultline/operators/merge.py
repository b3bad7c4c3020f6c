"""Compare incoming rows with existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline import limits
from faultline.operators.sizing import reduce_by_key

# Memory used per hash in a broadcast table.
_HASH_BYTES = 32


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, n_incoming: int | None = None
) -> DataFrame:
    """Return the distinct incoming rows not in ``existing``, using null-safe equality on the incoming columns.

    Both sides are unioned and aggregated, with parallelism scaled to the row count. If ``incoming`` is small,
    its hashes are broadcast to prefilter ``existing``, so most existing rows are never shuffled. ``incoming``
    is scanned twice, so it should be materialized. It is counted first unless ``n_incoming`` is given.
    """
    columns = incoming.columns
    hashes = incoming.select(F.xxhash64(*columns).alias("_hash"))
    n_incoming = incoming.count() if n_incoming is None else n_incoming
    if n_incoming * _HASH_BYTES <= limits.BROADCAST_BYTES.of(incoming.sparkSession):
        existing = existing.withColumn("_hash", F.xxhash64(*columns)).join(
            F.broadcast(hashes), "_hash", "left_semi"
        )
        n_rows = n_incoming
    else:
        n_rows = n_incoming + existing.count()
    combined = incoming.withColumn("_stored", F.lit(False)).union(
        existing.select(*columns, F.lit(True))
    )
    return (
        reduce_by_key(combined, columns, n_rows, _stored=F.max)
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def count_by_key_per_table(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each named table, with 0 where a key is absent. Null keys are included."""
    tagged = (
        df.select(*keys, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return reduce(lambda acc, df: acc.union(df), tagged).groupBy(*keys).agg(*counts)
