"""Graph analyses of machines: shared sensors, co-occurring failures and failure cascades.

To avoid a self-join over a whole group, failures are assigned to short time buckets. Each failure is
joined to one summary row per machine that failed in the same or an adjacent bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import (
    distinct_failures,
    failure_counts,
    group_memberships,
)
from faultline.analytics.machines import expected_sensors
from faultline.functions.clock import (
    DAY,
    elapsed_micros,
    to_micros,
    period_index,
    shift_timestamp,
)
from faultline.operators.graph import (
    connected_components_by_link,
    connected_components,
    find_forest_roots,
)
from faultline.operators.joins import (
    join_lookup,
    many_to_many_join,
    skew_join,
    with_group_aggregates,
)
from faultline.operators.pagerank import compute_pagerank
from faultline.schemas import FAILURE_KEY
from faultline.workspace import materialize

CO_FAILURE_WINDOW = timedelta(seconds=60)
CASCADE_WINDOW = timedelta(seconds=120)


def shared_sensor_clusters(sensor_map: DataFrame) -> DataFrame:
    """Return each mapped machine's connected component in the shared-sensor graph, with the component's size."""
    pairs = materialize(expected_sensors(sensor_map))
    clusters = connected_components_by_link(
        pairs, "equipment_id", "sensor_id"
    ).withColumnRenamed("component", "cluster_id")
    owners = pairs.groupBy("sensor_id").agg(F.min("equipment_id").alias("equipment_id"))
    machines = materialize(
        clusters.join(owners.groupBy("equipment_id").count(), "equipment_id", "left")
    )
    with_sizes = with_group_aggregates(
        machines, ["cluster_id"], n_equipment=F.count("*"), n_sensors=F.sum("count")
    )
    return with_sizes.select("equipment_id", "cluster_id", "n_equipment", "n_sensors")


def co_failing_equipment(
    log: DataFrame, equipment: DataFrame, max_gap: timedelta = CO_FAILURE_WINDOW
) -> DataFrame:
    """Return pairs of machines in the same group that fail within ``max_gap`` of each other.

    ``strength`` is the fraction of the pair's failures that co-occur with a failure of the other machine.
    """
    failures = materialize(distinct_failures(log))
    pairs = _co_failure_pairs(failures, equipment, max_gap)
    for side in "ab":
        totals = failure_counts(failures).toDF(f"equipment_{side}", f"n_all_{side}")
        pairs = skew_join(pairs, totals, [f"equipment_{side}"])
    strength = (F.col("n_close_a") + F.col("n_close_b")) / (
        F.col("n_all_a") + F.col("n_all_b")
    )
    return pairs.select(
        "equipment_a",
        "equipment_b",
        "n_close_a",
        "n_close_b",
        strength.alias("strength"),
    )


def co_failure_clusters(
    log: DataFrame,
    equipment: DataFrame,
    max_gap: timedelta = CO_FAILURE_WINDOW,
    min_co_failures: int = 3,
) -> DataFrame:
    """Find connected components of machines linked by at least ``min_co_failures`` co-failures in each direction."""
    pairs = _co_failure_pairs(distinct_failures(log), equipment, max_gap)
    edges = materialize(
        pairs.filter(F.least("n_close_a", "n_close_b") >= min_co_failures)
        .select("equipment_a", "equipment_b")
        .toDF("a", "b")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = with_group_aggregates(
        connected_components(edges), ["component"], n_equipment=F.count("*")
    )
    return members.join(degrees, "node").select(
        F.col("node").alias("equipment_id"),
        F.col("component").alias("cluster_id"),
        "n_equipment",
        F.col("count").alias("n_links"),
    )


def failure_source_scores(
    log: DataFrame,
    equipment: DataFrame,
    max_gap: timedelta = CASCADE_WINDOW,
    damping: float = 0.85,
) -> DataFrame:
    """Score machines as likely failure sources using PageRank.

    Edges point from a machine to the machines in its groups that failed up to ``max_gap`` before it.
    """
    failures = materialize(distinct_failures(log))
    follows = (F.col("first_in_cell") < F.col("event_timestamp")) | (
        elapsed_micros("last_before", "event_timestamp") <= to_micros(max_gap)
    )
    edges = materialize(
        _count_co_occurrences(failures, equipment, max_gap, follows).toDF(
            "source", "target", "weight"
        )
    )
    # Groups that share machines form connected components. No edge crosses them, so each can be ranked independently.
    groups = materialize(group_memberships(equipment))
    components = skew_join(
        groups,
        connected_components_by_link(groups, "group_name", "equipment_id"),
        ["group_name"],
    )
    blocks = components.groupBy(F.col("equipment_id").alias("source")).agg(
        F.min("component").alias("block")
    )
    scores = compute_pagerank(
        skew_join(edges, blocks, ["source"]), damping
    ).withColumnRenamed("node", "equipment_id")
    in_degrees = edges.groupBy(F.col("target").alias("equipment_id")).agg(
        F.count("*").alias("n_followers")
    )
    return (
        failures.select("equipment_id")
        .distinct()
        .join(in_degrees, "equipment_id", "left")
        .join(scores, "equipment_id", "left")
        .fillna({"n_followers": 0, "score": 1 - damping})
    )


def failure_cascades(
    log: DataFrame, equipment: DataFrame, max_gap: timedelta = CASCADE_WINDOW
) -> DataFrame:
    """Trace each failure back to the root failure of its cascade.

    A failure's parent is the latest strictly earlier failure, within ``max_gap``, of another machine in
    one of its groups. Ties are broken by the lowest ``equipment_id``.
    """
    failures = materialize(distinct_failures(log))
    edges = materialize(_parent_edges(failures, equipment, max_gap))
    ancestry = find_forest_roots(edges).select("node.*", "parent", "root", "depth")
    return failures.join(ancestry, list(FAILURE_KEY), "left").select(
        *FAILURE_KEY,
        F.col("parent.equipment_id").alias("parent_equipment_id"),
        F.coalesce("root.equipment_id", "equipment_id").alias("root_equipment_id"),
        F.coalesce("root.event_timestamp", "event_timestamp").alias("root_timestamp"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _join_groups(failures: DataFrame, equipment: DataFrame) -> DataFrame:
    return join_lookup(failures, group_memberships(equipment), ["equipment_id"])


def _co_failure_pairs(
    failures: DataFrame, equipment: DataFrame, max_gap: timedelta
) -> DataFrame:
    is_co_failure = (
        F.isnotnull("first_in_cell")
        | (elapsed_micros("last_before", "event_timestamp") <= to_micros(max_gap))
        | (elapsed_micros("event_timestamp", "first_after") <= to_micros(max_gap))
    )
    is_side_a = F.col("equipment_id") < F.col("other")
    return (
        _count_co_occurrences(failures, equipment, max_gap, is_co_failure)
        .groupBy(F.least("equipment_id", "other"), F.greatest("equipment_id", "other"))
        .agg(
            F.max(F.when(is_side_a, F.col("n"))), F.max(F.when(~is_side_a, F.col("n")))
        )
        .toDF("equipment_a", "equipment_b", "n_close_a", "n_close_b")
    )


def _count_co_occurrences(
    failures: DataFrame, equipment: DataFrame, bucket_size: timedelta, condition: Column
) -> DataFrame:
    """Count the failures (``n``) of each ``equipment_id`` that match a failure of an ``other`` machine in its group.

    ``condition`` defines a match using the failure's ``event_timestamp`` and three timestamps of the other machine:
    ``first_in_cell`` (same bucket), ``last_before`` (previous bucket) and ``first_after`` (next bucket).
    """
    event_bucket = period_index("event_timestamp", bucket_size)
    event_time = F.col("event_timestamp")
    bucketed = materialize(
        _join_groups(failures, equipment).withColumn("cell", event_bucket)
    )
    summaries = (
        bucketed.withColumn(
            "cell", F.explode(F.sequence(event_bucket - 1, event_bucket + 1))
        )
        .groupBy("group_name", "cell", F.col("equipment_id").alias("other"))
        .agg(
            F.min(F.when(event_bucket == F.col("cell"), event_time)).alias(
                "first_in_cell"
            ),
            F.max(F.when(event_bucket < F.col("cell"), event_time)).alias(
                "last_before"
            ),
            F.min(F.when(event_bucket > F.col("cell"), event_time)).alias(
                "first_after"
            ),
        )
    )
    matches = many_to_many_join(bucketed, summaries, ["group_name", "cell"]).filter(
        (F.col("equipment_id") != F.col("other")) & condition
    )
    # Two machines that share several groups have the same count in each of them.
    group_counts = matches.groupBy("equipment_id", "other", "group_name").count()
    return group_counts.groupBy("equipment_id", "other").agg(F.max("count").alias("n"))


def _parent_edges(
    failures: DataFrame, equipment: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return a (``node``, ``parent``) pair of failure keys for each failure that has a parent.

    Only the two lowest equipment IDs per group and timestamp can be parents. With these candidates sorted by
    time and then by descending ID, a failure's parent is the last candidate before it. If that candidate is
    from the same machine, the parent is the one just before that machine's consecutive run. A single window
    therefore finds all parents without a pairwise comparison.
    """
    group_failures = _join_groups(failures, equipment)
    rank = F.row_number().over(
        Window.partitionBy("group_name", "event_timestamp").orderBy("equipment_id")
    )
    candidates = group_failures.withColumn("rank", rank).filter(F.col("rank") <= 2)

    # Partition the window by group and day, replicating the end of the previous day into each partition.
    slice_length = max(DAY, max_gap)
    event_slice = period_index("event_timestamp", slice_length)
    slices = F.sequence(
        event_slice,
        period_index(shift_timestamp("event_timestamp", max_gap), slice_length),
    )
    window = Window.partitionBy("group_name", "slice").orderBy(
        "event_timestamp", F.desc("equipment_id")
    )
    best_if_other_machine = F.when(
        F.col("best.equipment_id") != F.col("equipment_id"), F.col("best")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    best_candidates = (
        candidates.withColumn("slice", F.explode(slices))
        .withColumn("best", F.lag(F.struct(*FAILURE_KEY)).over(window))
        .withColumn(
            "best_of_another",
            F.last(best_if_other_machine, ignorenulls=True).over(preceding_window),
        )
        .filter(
            (F.col("slice") == event_slice)
            & (F.col("best.event_timestamp") < F.col("event_timestamp"))
        )
        .select("group_name", "event_timestamp", "best", "best_of_another")
    )
    delay = elapsed_micros("parent.event_timestamp", "event_timestamp")
    return (
        skew_join(group_failures, best_candidates, ["group_name", "event_timestamp"])
        .withColumn("parent", F.coalesce(best_if_other_machine, "best_of_another"))
        .filter(delay <= to_micros(max_gap))
        .groupBy(F.struct(*FAILURE_KEY).alias("node"))
        .agg(F.min_by("parent", F.struct(delay, "parent.equipment_id")).alias("parent"))
    )
