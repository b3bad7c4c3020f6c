"""Distributed prefix sums over groups of any size.

A plain window would process each group in a single task. Instead, each group is split into ordered buckets, with one
window within each bucket and another over the bucket totals. The number of buckets scales with the cluster and does
not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.operators.sizing import task_count
from faultline.workspace import materialize

_BUCKETS_PER_TASK = 4


def bucket_bits(spark: SparkSession) -> int:
    """Return the number of leading key bits needed to give each task a few buckets."""
    return (_BUCKETS_PER_TASK * task_count(spark)).bit_length()


def with_hashed_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    key_bits: int = 64,
) -> DataFrame:
    """Apply ``with_offset`` when the first ``order_by`` column is uniformly distributed over ``key_bits`` bits."""
    bucket = F.shiftright(order_by[0], max(key_bits - bucket_bits(df.sparkSession), 0))
    return with_offset(df, output_col, weight, group_by, order_by, bucket)


def with_sorted_offset(
    df: DataFrame, output_col: str, weight: Column, order_by: Sequence[str | Column]
) -> DataFrame:
    """Apply ``with_offset`` across all rows for an arbitrary ``order_by``, at the cost of range partitioning first."""
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_by)
    bucketed = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    return with_offset(
        bucketed, output_col, weight, [], order_by, F.col("_range")
    ).drop("_range")


def with_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    lane: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows with the same ``group_by`` keys (null-safe).

    ``lane`` is the bucket number and must be non-decreasing along ``order_by``. The input is scanned twice.
    """
    bucketed = df.withColumn("_lane", F.struct(*group_by, lane.alias("_number")))
    bucket_totals = bucketed.groupBy("_lane").agg(F.sum(weight).alias("_weight"))
    totals_window = Window.partitionBy(
        *(F.col("_lane")[key] for key in group_by)
    ).orderBy("_lane._number")
    bucket_offsets = bucket_totals.select(
        "_lane", exclusive_prefix_sum(F.col("_weight"), totals_window).alias("_start")
    )
    offset = F.col("_start") + exclusive_prefix_sum(
        weight, Window.partitionBy("_lane").orderBy(*order_by)
    )
    return (
        bucketed.join(bucket_offsets, "_lane")
        .withColumn(output_col, offset)
        .drop("_lane", "_start")
    )


def exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
