"""Skew-aware group operations that choose the cheapest safe strategy for each machine or sensor.

Most keys have few rows, and the cheapest plan for them is one shuffle by key followed by standard
windows and aggregations. A noisy sensor can account for a third of all rows and needs multi-pass
methods that never collect a group into one task. ``apply_per_group`` counts the rows per key and
runs a transform, written once against ``GroupOps``, with the appropriate strategy.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline import limits
from faultline.functions.clock import DAY, period_index
from faultline.operators.joins import (
    join_lookup,
    many_to_many_join,
    with_group_aggregates,
)
from faultline.operators.percentiles import (
    compute_exact_percentiles,
    percentile_of_sorted,
)
from faultline.operators.sizing import (
    hash_bucket,
    repartition_by_row_count,
    repartition_for_parallelism,
)
from faultline.operators.windows import OrderedWindow, SlicedWindow
from faultline.workspace import materialize


class GroupOps(ABC):
    """Operations on rows grouped by ``keys``, which must not be null."""

    @abstractmethod
    def arranged(
        self, df: DataFrame, keys: Sequence[str], fan_out: int = 1
    ) -> DataFrame:
        """Partition ``df`` for windows over ``keys``. The caller must ensure that group sizes are bounded.

        ``fan_out`` is the number of rows in ``df`` per input row of the transform.
        """

    @abstractmethod
    def per_subgroup(
        self,
        df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame, GroupOps], DataFrame],
    ) -> DataFrame:
        """Like ``apply_per_group``, for steps with finer-grained ``keys``. Most subgroups of a large group are small."""

    @abstractmethod
    def with_totals(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def with_median(
        self, df: DataFrame, keys: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Add the exact per-group median of ``value`` as ``output_col``."""

    @abstractmethod
    def with_partners(
        self, df: DataFrame, keys: Sequence[str], partner: Column
    ) -> DataFrame:
        """Self-join each group, adding the matched row's ``partner`` value as a column of the same name."""

    @abstractmethod
    def percentiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        quantiles: Mapping[str, float],
        **aggregates: Column,
    ) -> DataFrame:
        """Return one row per group with the ``aggregates`` and an exact percentile for each of ``quantiles``."""

    @abstractmethod
    def window(
        self, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
    ) -> OrderedWindow:
        """Return an ordered window per group. ``slice_by`` defines how to split large groups (see ``SlicedWindow``)."""

    def timeline(
        self,
        keys: Sequence[str],
        time_col: str = "event_timestamp",
        tiebreakers: Sequence[str] = (),
    ) -> OrderedWindow:
        """Return a time-ordered window per group, sliced by day if necessary.

        Log timestamps have one-second resolution, so even a noisy sensor has at most 86,400 distinct values per day.
        """
        return self.window(keys, [time_col, *tiebreakers], period_index(time_col, DAY))


class SmallGroupOps(GroupOps):
    """Operations for groups known to be small. No shuffle is needed once the input is partitioned by key."""

    def arranged(self, df, keys, fan_out=1):
        return df

    def per_subgroup(self, df, keys, transform):
        return transform(df, self)

    def with_totals(self, df, keys, **aggregates):
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    def with_median(self, df, keys, value, output_col):
        return self.with_totals(df, keys, **{output_col: F.median(value)})

    def with_partners(self, df, keys, partner):
        return self.with_totals(df, keys, partner=F.collect_list(partner)).withColumn(
            "partner", F.explode("partner")
        )

    def percentiles(self, df, keys, value_col, quantiles, **aggregates):
        agg_exprs = aggregates | {"_sorted": F.sort_array(F.collect_list(value_col))}
        aggregated = df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        percentile_cols = {
            name: percentile_of_sorted(F.col("_sorted"), quantile)
            for name, quantile in quantiles.items()
        }
        return aggregated.withColumns(percentile_cols).drop("_sorted")

    def window(self, keys, order_by, slice_by):
        return OrderedWindow(keys, order_by)


class LargeGroupOps(GroupOps):
    """Operations for groups of any size, with ``n_rows`` rows in total. No step collects a group into one task."""

    def __init__(self, n_rows: int = 0):
        self._n_rows = n_rows

    def arranged(self, df, keys, fan_out=1):
        return repartition_for_parallelism(df, *keys, n_rows=self._n_rows * fan_out)

    def per_subgroup(self, df, keys, transform):
        max_group_rows = limits.GROUP_ROWS.of(df.sparkSession)
        bucketed = df.withColumn(
            "_bucket", hash_bucket(*keys, n_rows=self._n_rows, crowded=max_group_rows)
        )
        return _route_by_size(
            bucketed,
            ["_bucket"],
            _compute_key_sizes(bucketed, ["_bucket"], limits.GROUP_ROWS),
            small=lambda subset, n_rows: transform(
                repartition_by_row_count(subset.drop("_bucket"), *keys, n_rows=n_rows),
                SmallGroupOps(),
            ),
            large=lambda subset, n_rows: transform(
                subset.drop("_bucket"), LargeGroupOps(n_rows)
            ),
        )

    def with_totals(self, df, keys, **aggregates):
        return with_group_aggregates(df, keys, **aggregates)

    def with_median(self, df, keys, value, output_col):
        df = materialize(df)
        medians = compute_exact_percentiles(
            df.withColumn("_value", value), keys, "_value", {output_col: 0.5}
        )
        return join_lookup(df, materialize(medians), keys)

    def with_partners(self, df, keys, partner):
        df = materialize(df)
        return many_to_many_join(df, df.select(*keys, partner.alias("partner")), keys)

    def percentiles(self, df, keys, value_col, quantiles, **aggregates):
        return compute_exact_percentiles(
            materialize(df), keys, value_col, quantiles, **aggregates
        )

    def window(self, keys, order_by, slice_by):
        return SlicedWindow(keys, order_by, slice_by)


def apply_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame | None = None,
    limit: limits.Limit = limits.GROUP_ROWS,
) -> DataFrame:
    """Apply ``small`` to keys with at most ``limit`` rows and ``large`` to the rest, then union the results.

    If given, ``sized_by`` supplies the row counts. It should be cheaper to scan than ``df``
    and must have at least as many rows for every key.
    """
    key_sizes = _compute_key_sizes(df if sized_by is None else sized_by, keys, limit)
    return _route_by_size(
        df,
        keys,
        key_sizes,
        small=lambda subset, _: small(subset),
        large=lambda subset, _: large(subset),
    )


def _compute_key_sizes(
    df: DataFrame, keys: Sequence[str], limit: limits.Limit
) -> DataFrame:
    n_rows = F.count("*")
    return df.groupBy(*keys).agg(
        n_rows.alias("_n_rows"), (n_rows > limit.of(df.sparkSession)).alias("_is_large")
    )


def _route_by_size(
    df: DataFrame,
    keys: Sequence[str],
    key_sizes: DataFrame,
    small: Callable[[DataFrame, int], DataFrame],
    large: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Call each handler with its rows and row count. ``key_sizes`` has ``_n_rows`` and ``_is_large`` per key."""
    is_large = F.col("_is_large")
    n_rows = F.col("_n_rows")
    # Keep only the large keys. Small keys are nulled out so that they aggregate into a single row.
    masked_keys = (F.when(is_large, F.col(key)).alias(key) for key in keys)
    size_summary = materialize(
        key_sizes.groupBy(is_large, *masked_keys).agg(F.sum(n_rows).alias("_n_rows"))
    )
    n_small_rows, n_large_rows = size_summary.agg(
        *(
            F.zeroifnull(F.sum(F.when(condition, n_rows)))
            for condition in (~is_large, is_large)
        )
    ).first()
    if not n_large_rows:
        return small(df, n_small_rows)
    large_keys = size_summary.filter(is_large).select(*keys)
    small_df, large_df = (
        join_lookup(df, large_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return small(small_df, n_small_rows).unionByName(large(large_df, n_large_rows))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a transform that processes each group independently. All of its groupings must include ``keys``."""
    return _run_group_analysis(
        df,
        keys,
        _compute_key_sizes(
            df if sized_by is None else sized_by, keys, limits.GROUP_ROWS
        ),
        transform,
    )


def _run_group_analysis(
    df: DataFrame,
    keys: Sequence[str],
    key_sizes: DataFrame,
    transform: Callable[[DataFrame, GroupOps], DataFrame],
) -> DataFrame:
    return _route_by_size(
        df,
        keys,
        key_sizes,
        small=lambda subset, n_rows: transform(
            repartition_by_row_count(subset, *keys, n_rows=n_rows), SmallGroupOps()
        ),
        large=lambda subset, n_rows: transform(subset, LargeGroupOps(n_rows)),
    )


def apply_pairwise_per_group(
    df: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
) -> DataFrame:
    """Like ``apply_per_group``, for a transform that self-joins on ``join_keys``.

    Pair counts grow quadratically, so a key is large if it exceeds either the row limit or the pair limit.
    """
    spark = df.sparkSession
    n_rows = F.col("count").cast("double")
    max_rows = limits.GROUP_ROWS.of(spark)
    max_pairs = limits.PAIRS_PER_TASK.of(spark)
    is_large = (F.sum(n_rows) > max_rows) | (F.sum(n_rows * n_rows) > max_pairs)
    join_key_counts = df.groupBy(*join_keys).count()
    key_sizes = join_key_counts.groupBy(*keys).agg(
        F.sum("count").alias("_n_rows"), is_large.alias("_is_large")
    )
    return _run_group_analysis(df, keys, key_sizes, transform)
