"""Unsupervised learning on failure signatures, the median temperature and vibration of each failure."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.analytics.failures import failure_signatures
from faultline.functions.clock import timestamp_literal
from faultline.operators.joins import skew_join
from faultline.schemas import FAILURE_KEY, MEASURES
from faultline.workspace import materialize

Centroid = tuple[float, float]

# A centroid has converged once it is this close to its cluster's mean, relative to the overall standard deviation.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100

# Above this correlation the two measures are effectively collinear and the Mahalanobis distance is meaningless.
_MAX_CORRELATION = 0.999


def assign_failure_modes(
    log_df: DataFrame, n_modes: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each failure that has both measures to the nearest of ``n_modes`` k-means centroids."""
    signatures = materialize(failure_signatures(log_df).dropna())
    centroids = [
        tuple(row) for row in signatures.select(*MEASURES).distinct().take(n_modes + 1)
    ]
    if len(centroids) > n_modes:
        centroids = _fit_centroids(signatures, n_modes, seed)
    return signatures.withColumn(
        "nearest", _nearest(sorted(centroids) or [(0.0, 0.0)])
    ).select(
        *FAILURE_KEY,
        *MEASURES,
        "nearest.cluster_id",
        "nearest.centre_temperature",
        "nearest.centre_vibration",
    )


def _fit_centroids(signatures: DataFrame, n_modes: int, seed: int) -> list[Centroid]:
    """Run k-means, then iterate until no cluster is empty and all centroids converge, which MLlib does not guarantee."""
    tolerance = (
        _CONVERGENCE_TOLERANCE
        * signatures.agg(
            F.sqrt(F.var_pop("temperature") + F.var_pop("vibration"))
        ).first()[0]
    )
    features_df = signatures.select(
        array_to_vector(F.array(*MEASURES)).alias("features")
    )
    model = KMeans(k=n_modes, seed=seed, tol=tolerance, maxIter=_MAX_ITERATIONS).fit(
        features_df
    )
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            signatures.withColumn("nearest", _nearest(centroids))
            .groupBy("nearest.cluster_id")
            .agg(
                F.array(*map(F.mean, MEASURES)).alias("mean"),
                F.max(F.array("nearest.distance", *MEASURES)).alias("farthest"),
            )
            .collect()
        )
        if len(clusters) == n_modes and all(
            math.dist(c.mean, centroids[c.cluster_id]) <= tolerance for c in clusters
        ):
            return centroids
        centroids = sorted(tuple(cluster.mean) for cluster in clusters)
        if len(centroids) < n_modes:
            centroids.append(tuple(max(cluster.farthest for cluster in clusters)[1:]))
    raise ArithmeticError("The failure modes did not settle")


def _nearest(centroids: list[Centroid]) -> Column:
    candidates = (
        F.struct(
            F.hypot(
                F.col("temperature") - temperature, F.col("vibration") - vibration
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(temperature).alias("centre_temperature"),
            F.lit(vibration).alias("centre_vibration"),
        )
        for cluster_id, (temperature, vibration) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def compute_anomaly_scores(
    log_df: DataFrame, cutoff: datetime, min_samples: int = 10
) -> DataFrame:
    """Score each failure at or after ``cutoff`` by its squared Mahalanobis distance from its machine's earlier ones.

    The score is null if the earlier failures are too few, constant or too strongly correlated to form a baseline.
    """
    signatures = materialize(failure_signatures(log_df).dropna())
    is_training = F.col("event_timestamp") < timestamp_literal(cutoff)
    baseline_stats = (
        signatures.filter(is_training)
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("n_trained"),
            *(F.mean(name).alias(f"{name}_mean") for name in MEASURES),
            *(
                F.when(F.min(name) < F.max(name), F.stddev(name)).alias(f"{name}_std")
                for name in MEASURES
            ),
            F.covar_samp(*MEASURES).alias("covariance"),
        )
    )
    temperature_z, vibration_z = (
        F.try_divide(F.col(name) - F.col(f"{name}_mean"), f"{name}_std")
        for name in MEASURES
    )
    correlation = F.try_divide(
        "covariance", F.col("temperature_std") * F.col("vibration_std")
    )
    squared_distance = temperature_z**2 + F.try_divide(
        (vibration_z - correlation * temperature_z) ** 2, 1 - correlation**2
    )
    has_baseline = (F.col("n_trained") >= min_samples) & (
        F.abs(correlation) <= _MAX_CORRELATION
    )
    return skew_join(
        signatures.filter(~is_training), baseline_stats, ["equipment_id"], "left"
    ).select(
        *FAILURE_KEY,
        *MEASURES,
        F.zeroifnull("n_trained").alias("n_trained"),
        F.when(has_baseline, squared_distance).alias("score"),
    )
