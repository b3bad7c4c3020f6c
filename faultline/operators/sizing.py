"""Size measurement and partitioning helpers for cases where Spark's own estimates are unreliable."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from faultline import limits
from faultline.functions.names import column
from faultline.workspace import materialize_if_needed

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 24

# Target bytes per file-processing task. Opening a file is costed the same as reading half a megabyte.
_FILE_TASK_BYTES = 128 << 20
_FILE_OPEN_BYTES = 512 << 10

# Adjacent rows are similar, so distributing them in contiguous batches improves compression.
_ROUND_ROBIN_BATCH_ROWS = 32

# Expected size of a bucket with no hot keys, as a fraction of the skew threshold.
_BUCKET_FILL_FRACTION = 0.125


class PartitionSize(NamedTuple):
    """Row count and byte size for one key value, identified by its hash and string representation."""

    key_hash: int
    key: str | None
    n_rows: int
    n_bytes: int


def measure_bytes(df: DataFrame) -> int:
    """Measure the memory ``df`` would use in a hash table by scanning the data instead of relying on estimates."""
    return sum(n_bytes or 0 for n_bytes in df.agg(*_bytes_by_column(df)).first())


def fits_broadcast(df: DataFrame) -> bool:
    return measure_bytes(df) <= limits.BROADCAST_BYTES.of(df.sparkSession)


def size_aggregates(df: DataFrame) -> list[Column]:
    """Return ``n_rows`` and ``n_bytes`` aggregates for groups of ``df``. Bytes are counted as in ``measure_bytes``."""
    n_bytes = F.aggregate(
        F.array(*_bytes_by_column(df)), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return [F.count("*").alias("n_rows"), n_bytes.alias("n_bytes")]


def collect_sizes(sizes_df: DataFrame, key: str) -> list[PartitionSize]:
    """Collect ``size_aggregates`` results, one row per value of a low-cardinality ``key``, to the driver."""
    rows = sizes_df.select(
        F.xxhash64(key), F.col(key).cast("string"), "n_rows", "n_bytes"
    ).collect()
    return sorted(map(PartitionSize._make, rows), key=lambda size: size.key_hash)


def measure_partition_sizes(df: DataFrame, key: Column) -> list[PartitionSize]:
    """Measure the row count and byte size per value of a low-cardinality ``key`` in a single scan."""
    return collect_sizes(
        df.groupBy(key.alias("_key")).agg(*size_aggregates(df)), "_key"
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def file_task_count(files: DataFrame) -> int:
    """Return the task count for processing ``files`` based on their ``n_bytes``, with at least one task per core."""
    cost_bytes = files.agg(F.sum(F.col("n_bytes") + _FILE_OPEN_BYTES)).first()[0] or 0
    return max(
        cost_bytes // _FILE_TASK_BYTES,
        files.sparkSession.sparkContext.defaultParallelism,
    )


def hash_bucket(*keys: str, n_rows: int, crowded: int) -> Column:
    """Hash the keys of ``n_rows`` rows into enough buckets that only those with a hot key reach ``crowded`` rows.

    Counting rows per bucket then detects every hot key without maintaining a count per key.
    """
    return F.pmod(
        F.xxhash64(*keys),
        F.lit(int(n_rows / max(_BUCKET_FILL_FRACTION * crowded, 1)) + 1),
    )


def repartition_for_parallelism(
    df: DataFrame, *keys: str, n_rows: int = 0
) -> DataFrame:
    """Repartition compute-heavy data that adaptive query execution (AQE) would coalesce into too few tasks.

    If ``n_rows`` is given, there are also enough partitions to keep each at about ``limits.TASK_ROWS`` rows or fewer.
    """
    spark = df.sparkSession
    return df.repartition(
        max(task_count(spark), _partition_count_for_rows(spark, n_rows)), *keys
    )


def repartition_by_row_count(df: DataFrame, *keys: str, n_rows: int) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys``, targeting at most ``limits.TASK_ROWS`` rows per task.

    AQE sizes partitions by compressed bytes, but a chain of sorts and aggregations needs roughly 40 times
    that much memory. AQE also never creates more tasks than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    if (n_tasks := _partition_count_for_rows(spark, n_rows)) <= 1:
        return df.repartition(*keys)
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    /,
    **reducers: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``n_rows`` materialized rows by ``keys``, targeting at most ``limits.TASK_ROWS`` rows per task.

    Each reducer aggregates the column it is named after and must be able to merge partial results, like sum or max.
    Rows are pre-aggregated in evenly sized partitions, so no single task receives all the rows of a hot key.
    """
    agg_exprs = [reducer(name).alias(name) for name, reducer in reducers.items()]
    if (n_tasks := _partition_count_for_rows(df.sparkSession, n_rows)) > 1:
        repartitioned = df.withColumn(
            "_task", _round_robin_index(F.lit(n_tasks)).cast("int")
        ).repartitionById(n_tasks, "_task")
        df = repartition_by_row_count(
            repartitioned.groupBy(*keys, "_task").agg(*agg_exprs), *keys, n_rows=n_rows
        )
    return df.groupBy(*keys).agg(*agg_exprs)


def repartition_for_write(
    df: DataFrame,
    key: str,
    sizes: Sequence[PartitionSize] | None = None,
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` by a low-cardinality ``key``, targeting at most ``limits.WRITE_BYTES`` per task.

    Rows with the same key are colocated unless they exceed that limit. The data is measured first, because AQE
    uses compressed size, which is a poor predictor of the memory needed for sorting. Pass ``sizes`` (exact or
    upper bounds) to skip that scan. If ``unique_by`` also names a unique key, its hash splits oversized
    partitions evenly regardless of row order, so ``df`` does not need to be materialized.
    """
    spark = df.sparkSession
    if sizes is None or not unique_by:
        df = materialize_if_needed(df)
    if sizes is None:
        sizes = measure_partition_sizes(df, F.col(key))
    bytes_by_key = {size.key_hash: size.n_bytes for size in sizes}
    total_bytes = sum(bytes_by_key.values())
    max_task_bytes = limits.WRITE_BYTES.of(spark)
    if total_bytes <= max_task_bytes:
        return df.hint("rebalance", key)

    max_packed_bytes = min(
        max_task_bytes, total_bytes / spark.sparkContext.defaultParallelism
    )
    first_task_ids, task_counts = zip(
        *_assign_task_ranges(bytes_by_key.values(), max_task_bytes, max_packed_bytes)
    )
    task_ranges = spark.createDataFrame(
        pa.table(
            {
                "_key_hash": list(bytes_by_key),
                "_first_task": first_task_ids,
                "_n_tasks": task_counts,
            }
        )
    )
    # Sizes only affect task assignment. Rows whose key is missing from them go to the first task.
    with_ranges = df.withColumn("_key_hash", F.xxhash64(key)).join(
        F.broadcast(task_ranges), "_key_hash", "left"
    )
    task_offset = (
        F.pmod(F.xxhash64(*unique_by), F.col("_n_tasks"))
        if unique_by
        else _round_robin_index(F.col("_n_tasks"))
    )
    task_id = F.zeroifnull(F.col("_first_task") + task_offset)
    with_task_id = with_ranges.withColumn("_task", task_id.cast("int"))
    return with_task_id.repartitionById(
        first_task_ids[-1] + task_counts[-1], "_task"
    ).select(*map(column, df.columns))


def _round_robin_index(n_tasks: Column) -> Column:
    # The row ID distinguishes duplicate rows and is stable across task retries for materialized input.
    batch_index = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(_ROUND_ROBIN_BATCH_ROWS)
    )
    return F.pmod(batch_index + F.hash(F.spark_partition_id()), n_tasks)


def _assign_task_ranges(
    sizes: Iterable[int], max_task_bytes: int, max_packed_bytes: float
) -> Iterator[tuple[int, int]]:
    """Yield the first task ID and task count for each size. Small sizes are bin-packed up to ``max_packed_bytes``."""
    total_tasks, remaining_bytes = 0, 0
    for size in sizes:
        n_tasks = math.ceil(size / max_task_bytes)
        if size > remaining_bytes:
            total_tasks = total_tasks + n_tasks
            remaining_bytes = max_packed_bytes
        remaining_bytes -= size
        yield total_tasks - n_tasks, n_tasks


def _partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    return math.ceil(n_rows / limits.TASK_ROWS.of(spark))


def _bytes_by_column(df: DataFrame) -> list[Column]:
    return [
        F.count("*") * _ROW_OVERHEAD_BYTES,
        *(F.sum(_value_bytes(field)) for field in df.schema),
    ]


def _value_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(_SLOT_BYTES)
    return F.zeroifnull(F.octet_length(value)) + _SLOT_BYTES
