"""As-of (point-in-time) join against versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.groups import GroupOps, apply_per_group
from faultline.operators.joins import skew_join


def join_as_of(
    probe_df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    version_id: str,
) -> DataFrame:
    """Add to each row of ``probe_df`` the ``version_id`` in effect for its join keys at time ``at``, or null.

    Selects the version with the latest ``since`` at or before ``at``, breaking ties by highest id. The inputs
    are unioned and sorted, so the cost scales with the sum of their sizes rather than the product. Both are
    read more than once.
    """

    def forward_fill_versions(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        deduplicated_df = df.groupBy(*keys, at).agg(F.max(version_id).alias(version_id))
        with_previous_df = group_ops.timeline(keys, at).with_neighbours(
            deduplicated_df, F.col(version_id), before="_earlier"
        )
        return with_previous_df.select(
            *keys, at, F.coalesce(version_id, "_earlier").alias(version_id)
        )

    version_changes = versions.select(*keys, F.col(since).alias(at), version_id)
    events = version_changes.unionByName(
        probe_df.select(*keys, at), allowMissingColumns=True
    ).dropna(subset=[*keys, at])
    return skew_join(
        probe_df,
        apply_per_group(events, keys, forward_fill_versions),
        [*keys, at],
        "left",
    )
