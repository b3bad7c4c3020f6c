"""Exact percentiles.

The percentile for quantile p is interpolated at position p * (n - 1) of a group's n sorted non-null values,
and is null if there are none. Values must be finite.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.joins import join_lookup
from faultline.workspace import materialize


def percentile_of_sorted(values: Column, quantile: float) -> Column:
    """Return the interpolated percentile of a sorted array."""
    return _interpolate_percentile(
        lambda rank: F.get(values, rank.cast("int")), F.size(values), quantile
    )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group, of any size, with the extra ``aggregates`` and a column for each of ``quantiles``.

    Spark's built-in exact percentile holds all values of a group in one task. This first uses a quantile sketch
    to find guaranteed lower and upper bounds for each percentile. Values outside the bounds are only
    counted, so n rows need O(sqrt(n)) memory. The input is scanned three times,
    and the keys must not be null.
    """
    value = F.col(value_col)
    agg_exprs = {"_n": F.count(value)}
    for name in quantiles:
        low = F.col(f"_{name}_low")
        high = F.col(f"_{name}_high")
        agg_exprs |= {
            f"_{name}_low": F.min(low),
            f"_{name}_high": F.min(high),
            f"_{name}_n_low": F.count_if(value <= low),
            f"_{name}_between": F.sort_array(
                F.collect_list(F.when((value > low) & (value < high), value))
            ),
        }
    with_bounds = join_lookup(
        df,
        materialize(_compute_percentile_bounds(df, keys, value_col, quantiles)),
        keys,
    )
    aggregated = with_bounds.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (agg_exprs | aggregates).items())
    )
    percentile_cols = (
        _interpolate_percentile(_make_rank_lookup(name), F.col("_n"), quantile).alias(
            name
        )
        for name, quantile in quantiles.items()
    )
    return aggregated.select(*keys, *aggregates, *percentile_cols)


def _compute_percentile_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute inclusive lower and upper bounds for each percentile in each group."""
    # The sketch's relative rank error is at most 1 / accuracy. The margin allows twice that, plus the same
    # again for the two ranks used in interpolation. In groups with fewer values than the accuracy, those two
    # ranks need a wider margin, so such groups are left unbounded.
    accuracy = 4 * math.isqrt(df.count() + 1)
    margin = 4 / accuracy
    bounds = {
        f"_{name}_low": (max(quantile - margin, 0.0), -math.inf)
        for name, quantile in quantiles.items()
    }
    bounds |= {
        f"_{name}_high": (min(quantile + margin, 1.0), math.inf)
        for name, quantile in quantiles.items()
    }
    sketch = F.percentile_approx(
        value_col, [quantile for quantile, _ in bounds.values()], accuracy
    )
    return df.groupBy(*keys).agg(
        *(
            F.when(F.count(value_col) > accuracy, sketch[index])
            .otherwise(unbounded)
            .alias(name)
            for index, (name, (_, unbounded)) in enumerate(bounds.items())
        )
    )


def _make_rank_lookup(name: str) -> Callable[[Column], Column]:
    def get_value_at_rank(rank: Column) -> Column:
        index = rank - F.col(f"_{name}_n_low")
        candidates = F.col(f"_{name}_between")
        return (
            F.when(index < 0, F.col(f"_{name}_low"))
            .when(index < F.size(candidates), F.get(candidates, index.cast("int")))
            .otherwise(F.col(f"_{name}_high"))
        )

    return get_value_at_rank


def _interpolate_percentile(
    get_value_at_rank: Callable[[Column], Column], n_values: Column, quantile: float
) -> Column:
    position = (n_values - 1) * quantile
    fraction = position - F.floor(position)
    lower = get_value_at_rank(F.floor(position))
    upper = get_value_at_rank(F.ceil(position))
    interpolated = F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return F.when(n_values > 0, interpolated)
