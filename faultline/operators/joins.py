"""Equi-joins for skewed keys.

Three cases need different strategies: a lookup table that may or may not fit in memory (``join_lookup``),
two large tables with a hot key (``skew_join``), and keys with many rows on both sides, whose output is
much larger than their input (``many_to_many_join``). ``how`` is one of inner, left, left_semi and left_anti.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import limits
from faultline.operators.sizing import (
    fits_broadcast,
    hash_bucket,
    repartition_for_parallelism,
    task_count,
)
from faultline.workspace import materialize

# Number of rows sampled to detect hot keys.
_SAMPLE_SIZE = 20_000

# Target size of a salt bucket, as a fraction of the rows per task.
_SALT_BUCKET_FRACTION = 0.25

# Keys with at most this many sampled rows are never salted, which caps the number of salted keys at 1,000.
_COLD_KEY_ROWS = 20


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to a much larger fact table, avoiding a shuffle of the facts when it is safe to.

    The lookup is measured first and broadcast if it fits within ``limits.BROADCAST_BYTES``.
    Otherwise this falls back to ``salted_join``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def make_lookup_joiner(
    lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_lookup`` function, so the lookup is measured only once for multiple fact tables."""
    if fits_broadcast(lookup):
        return lambda facts: facts.join(F.broadcast(lookup), list(on), how)
    return lambda facts: salted_join(facts, lookup, on, how)


def join_lookup_in_portions(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but each task sorts at most about ``limits.TASK_ROWS`` rows, wherever hot keys occur.

    The trade-off is that both sides are materialized and counted first if the lookup is too large to broadcast.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    facts = materialize(facts)
    lookup = materialize(lookup)
    n_rows = facts.count() + lookup.count()
    rows_per_salt = math.ceil(
        _SALT_BUCKET_FRACTION * limits.TASK_ROWS.of(facts.sparkSession)
    )
    bucket = hash_bucket(*on, n_rows=n_rows, crowded=rows_per_salt)
    salt_counts = facts.groupBy(bucket.alias("_bucket")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_n_lanes")
    )
    hot_buckets = materialize(salt_counts.filter(F.col("_n_lanes") > 1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_bucket", bucket)
            .join(F.broadcast(hot_buckets), "_bucket", "left")
            .drop("_bucket")
        )

    # The row ID distinguishes duplicate rows and is stable across task retries for materialized input.
    salted = _add_salt(
        with_salt_count(facts), "_n_lanes", salt=F.monotonically_increasing_id()
    )
    replicated = _replicate_for_salts(with_salt_count(lookup), "_n_lanes")
    salted, replicated = (
        repartition_for_parallelism(side, *on, "_lane", n_rows=n_rows)
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*on, "_lane"], how).drop("_lane")


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that spreads the fact rows of each hot key, including null, across salt buckets.

    The key's lookup rows are replicated to each of its buckets. Skew is detected by row count, whereas adaptive
    query execution (AQE) uses compressed size and so underestimates large volumes of near-identical lines. The
    sample only determines the salting; all rows are joined.
    """
    hot_keys = find_hot_keys(facts, on)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hot_key", F.xxhash64(*on))
        return hashed.join(F.broadcast(hot_keys), "_hot_key", "left").drop("_hot_key")

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted = _add_salt(with_salt_count(facts), "_n_lanes", salt=F.spark_partition_id())
    replicated = _replicate_for_salts(with_salt_count(lookup), "_n_lanes")
    return salted.join(replicated.hint("merge"), [*on, "_lane"], how).drop("_lane")


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash (``_hot_key``) and salt bucket count (``_n_lanes``) of each key that would overload a task.

    Only the first rows are sampled, so the join remains the only full scan. Spark reads the largest files first,
    and those are where bursts of log lines end up. Keys that are hot only outside the sample are left to AQE.
    """
    spark = facts.sparkSession
    n_tasks = task_count(facts.sparkSession)
    key_counts = Counter(
        key for (key,) in facts.select(F.xxhash64(*on)).take(_SAMPLE_SIZE)
    )
    rows_per_salt = _SALT_BUCKET_FRACTION * key_counts.total() / n_tasks
    salt_counts = {
        key: min(math.ceil(n / rows_per_salt), n_tasks)
        for key, n in key_counts.items()
        if n > max(rows_per_salt, _COLD_KEY_ROWS)
    }
    columns = {
        "_hot_key": pa.array(salt_counts.keys(), pa.int64()),
        "_n_lanes": pa.array(salt_counts.values(), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables so that AQE can split a hot key, including null, across multiple tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same key just before or after
    the join silently disables this. Adding the key's hash to the join keys gives the join its own
    partitioning, so both conditions always hold. Neither side is scanned in advance.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*on)) for side in (left, right)
    )
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without collecting a group into one task.

    The keys must not be null.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(df, aggregated, keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join tables of distinct rows on keys that may be hot on both sides.

    Such keys have a small input size, so AQE does not detect the skew. This counts the matches per key
    first and salts any key with more than ``limits.PAIRS_PER_TASK`` of them,
    as in ``salted_join``. Both sides are scanned twice.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    n_salts = F.least(
        n_left, F.ceil(n_left / limits.PAIRS_PER_TASK.of(left.sparkSession) * n_right)
    )
    hot_keys = materialize(
        tagged_keys.groupBy(*on)
        .agg(n_salts.alias("_n_pair_lanes"))
        .filter(F.col("_n_pair_lanes") > 1)
    )
    if hot_keys.isEmpty():
        return skew_join(left, right, on)
    salted = _add_salt(
        join_lookup(left, hot_keys, on, "left"),
        "_n_pair_lanes",
        salt=F.xxhash64(*left.columns),
    )
    replicated = _replicate_for_salts(
        join_lookup(right, hot_keys, on, "left"), "_n_pair_lanes"
    )
    return (
        repartition_for_parallelism(salted, *on, "_lane")
        .join(repartition_for_parallelism(replicated, *on, "_lane"), [*on, "_lane"])
        .drop("_lane")
    )


def _add_salt(df: DataFrame, salt_count_col: str, salt: Column) -> DataFrame:
    return df.withColumn(
        "_lane", F.pmod(salt, F.coalesce(salt_count_col, F.lit(1)))
    ).drop(salt_count_col)


def _replicate_for_salts(df: DataFrame, salt_count_col: str) -> DataFrame:
    return df.withColumn(
        "_lane",
        F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1)),
    ).drop(salt_count_col)
