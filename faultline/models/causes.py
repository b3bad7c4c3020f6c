"""Failure cause classification from sensor readings, trained on technicians' labels of earlier failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.analytics.failures import failure_signatures
from faultline.functions.clock import timestamp_literal
from faultline.schemas import FAILURE_KEY, MEASURES
from faultline.workspace import materialize

_EXAMPLES_PER_TASK = 250_000
_MIN_PARTITIONS = 8
_RANDOM_FOREST_PARAMS = {
    "numTrees": 15,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "all",
    "impurity": "entropy",
}

# Imputed for missing measures. It is far from real values, so trees can split those failures off.
_MISSING_VALUE_SENTINEL = -1e9


def get_latest_cause_labels(labels: DataFrame) -> DataFrame:
    """Return the latest cause label for each failure."""
    return (
        labels.dropna()
        .groupBy("equipment_id", F.col("failed_at").alias("event_timestamp"))
        .agg(F.max_by("cause", "label_id").alias("labelled_cause"))
    )


def classify_causes(
    log_df: DataFrame, labels: DataFrame, cutoff: datetime, seed: int = 0
) -> DataFrame:
    """Return each failure at or after ``cutoff`` with the cause predicted by a random forest and its confidence.

    Trees trained on each failure's median readings are robust to spikes and to a few wrong labels.
    """
    features = array_to_vector(
        F.array(
            *(F.coalesce(name, F.lit(_MISSING_VALUE_SENTINEL)) for name in MEASURES)
        )
    )
    failures = materialize(
        failure_signatures(log_df).join(
            get_latest_cause_labels(labels), list(FAILURE_KEY), "left"
        )
    )
    failures = failures.select(
        *FAILURE_KEY, "labelled_cause", features.alias("features")
    )
    is_training = F.col("event_timestamp") < timestamp_literal(cutoff)
    train_df = failures.filter(is_training).dropna(subset="labelled_cause")
    test_df = failures.filter(~is_training)

    class_counts = dict(
        sorted(
            train_df.groupBy("labelled_cause").count().collect(),
            key=lambda row: (-row[1], row[0]),
        )
    )
    cause = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if class_counts:
        class_names = F.lit(list(class_counts))
        label = F.array_position(class_names, F.col("labelled_cause")) - 1
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
        train_df = train_df.select(
            "*", label.cast("double").alias("label", metadata=label_metadata)
        )
        # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
        n_partitions = max(
            sum(class_counts.values()) // _EXAMPLES_PER_TASK, _MIN_PARTITIONS
        )
        train_df = train_df.repartition(
            n_partitions, *FAILURE_KEY
        ).sortWithinPartitions(*FAILURE_KEY)
        # Scale depth and bins with the number of classes so the trees can separate all causes.
        tree_params = {
            "maxDepth": len(class_counts).bit_length() + 3,
            "maxBins": max(4 * len(class_counts), 32),
        }
        test_df = (
            RandomForestClassifier(seed=seed, **_RANDOM_FOREST_PARAMS, **tree_params)
            .fit(train_df)
            .transform(test_df)
        )
        cause = F.get(class_names, F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return test_df.select(
        *FAILURE_KEY,
        "labelled_cause",
        cause.alias("predicted_cause"),
        confidence.alias("confidence"),
    )
