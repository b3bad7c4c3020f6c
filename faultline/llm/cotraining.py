"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses metadata features. In each round, both score
the whole corpus and each is refitted with the other's high-confidence pseudo-labels. A holdout set is used to
calibrate the models and fit their blend weights. The final fit also includes the holdout set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.names import column
from faultline.llm.corpus import bounded_sample, exclude_documents
from faultline.llm.learning import IndicatorMatrix, BlockMatrix, fit_logistic, sigmoid
from faultline.llm.tasks import list_offsets, with_struct_fields
from faultline.llm.views import VIEWS, document_views
from faultline.operators.expand import pickle_by_value
from faultline.workspace import materialize

# Feature selection threshold on the G-test statistic against the labels (p-value of about 1e-4).
_MIN_FEATURE_SCORE = 15.0

_WEIGHT_PENALTY = 0.1
_CALIBRATION_PENALTY = 4.0
_HOLDOUT_INTERVAL = 4

# To avoid copying the whole sample, fitting reads examples in blocks and counts features one partition at a time.
_EXAMPLES_PER_BLOCK = 500
_N_FEATURE_PARTITIONS = 16


@dataclass(frozen=True)
class CoTraining:
    """Co-training settings. Models are fitted on the driver from bounded samples.

    Training uses at most ``max_labelled`` labelled documents, plus up to ``max_pseudo_labelled`` more in each of
    ``exchanges`` rounds. A view emits a pseudo-label when its calibrated probability is at least ``confidence``.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    max_pseudo_labelled: int = 1_000
    exchanges: int = 3
    confidence: float = 0.98


@dataclass(frozen=True)
class ViewModel:
    """Logistic regression over one view's sorted ``features``. ``calibration`` is a (slope, offset) pair."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(cls, examples: pa.Table, view: str) -> ViewModel:
        blocks = [
            batch[view] for batch in examples.to_batches(_EXAMPLES_PER_BLOCK)
        ] or [examples[view].combine_chunks()]
        labels = _labels(examples)
        features = _select_features(blocks, labels)
        matrix = BlockMatrix([_indicator_matrix(block, features) for block in blocks])
        coefficients = fit_logistic(
            matrix, labels, np.zeros(len(features) + 1), _WEIGHT_PENALTY
        )
        return cls(features, coefficients[:-1], float(coefficients[-1]))

    def calibrated(self, holdout: pa.Table, view: str) -> ViewModel:
        """Return a Platt-scaled copy. Regularization keeps it close to this model when there are few labels."""
        scores = self._scores(holdout[view].combine_chunks())[:, None]
        slope, offset = fit_logistic(
            scores, _labels(holdout), np.array([1.0, 0.0]), _CALIBRATION_PENALTY
        )
        return replace(self, calibration=(float(slope), float(offset)))

    def refitted(self, examples: pa.Table, view: str) -> ViewModel:
        """Fit a new model on ``examples``, keeping the current calibration."""
        return replace(self.fit(examples, view), calibration=self.calibration)

    def log_odds(self, feature_sets: pa.Array) -> np.ndarray:
        slope, offset = self.calibration
        return slope * self._scores(feature_sets) + offset

    def _scores(self, feature_sets: pa.Array) -> np.ndarray:
        return (
            _indicator_matrix(feature_sets, self.features) @ self.weights
            + self.intercept
        )


@dataclass(frozen=True)
class CoTrainedModel:
    """Calibrated per-view models, their blend weights, and the number of pseudo-labels each was trained on."""

    views: dict[str, ViewModel]
    blend: np.ndarray
    n_pseudo_labels: dict[str, int]

    def probabilities(self, features: pa.StructArray) -> np.ndarray:
        log_odds = [self.views[view].log_odds(features.field(view)) for view in VIEWS]
        return sigmoid(np.column_stack(log_odds) @ self.blend[:-1] + self.blend[-1])


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTraining = CoTraining(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``kept`` and a ``<criterion>_score`` probability per criterion for each row of ``docs``.

    ``labels`` has ``doc_id`` and one boolean column per criterion, where true means acceptable. A document is kept
    if it contains a word and all its scores are at least ``threshold``, so null and empty texts are rejected.

    Null labels and labels with no matching document are ignored. Multiple labels for one id are resolved by
    majority vote, and ties are dropped. With no labels, all scores are 0.5. Null metadata is treated as a regular
    value, duplicate rows get the same result, extra columns are ignored, and empty input gives empty output.
    """
    return _train_and_classify(docs, labels, settings, threshold).drop("key")


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTraining = CoTraining(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_documents`` keeps, unchanged."""
    rejected_keys = (
        _train_and_classify(docs, labels, settings, threshold)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return exclude_documents(docs, materialize(rejected_keys))


def co_train(
    doc_views: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> CoTrainedModel:
    """Fit a model to the ``document_views`` of a corpus and ``labels`` (``doc_id``, ``label``)."""
    labelled = _labelled_sample(doc_views, labels, settings.max_labelled)
    unlabelled = doc_views.join(
        F.broadcast(labelled.select("text_hash")), "text_hash", "left_anti"
    )
    holdout, seed_set = _split_holdout_and_seed(labelled)
    train_sets = {view: seed_set.select(["text_hash", view, "label"]) for view in VIEWS}

    def fit_views() -> dict[str, ViewModel]:
        return {
            view: ViewModel.fit(train_sets[view], view).calibrated(holdout, view)
            for view in VIEWS
        }

    models = fit_views()
    min_log_odds = math.log(settings.confidence / (1 - settings.confidence))
    for iteration in range(settings.exchanges):
        confident = _confident_sample(
            _with_odds(unlabelled, models),
            min_log_odds,
            settings.max_pseudo_labelled,
            iteration,
        )
        augmented_sets = {
            student: _with_pseudo_labels(
                train_sets[student], confident, teacher, min_log_odds
            )
            for teacher, student in zip(VIEWS, reversed(VIEWS))
        }
        if all(len(augmented_sets[view]) == len(train_sets[view]) for view in VIEWS):
            break
        train_sets = augmented_sets
        models = fit_views()

    # For conditionally independent views, sum the log odds and subtract the base rate, which is counted twice.
    base_log_odds = math.log(
        (_labels(seed_set).sum() + 1) / (len(seed_set) - _labels(seed_set).sum() + 1)
    )
    scores = np.column_stack(
        [models[view].log_odds(holdout[view].combine_chunks()) for view in VIEWS]
    )
    blend = fit_logistic(
        scores,
        _labels(holdout),
        np.array([1.0, 1.0, -base_log_odds]),
        _CALIBRATION_PENALTY,
    )
    for view, train_set in train_sets.items():
        models[view] = models[view].refitted(
            pa.concat_tables([train_set, holdout.select(train_set.column_names)]), view
        )
    return CoTrainedModel(
        models, blend, {view: len(train_sets[view]) - len(seed_set) for view in VIEWS}
    )


def with_scores(doc_views: DataFrame, **models: CoTrainedModel) -> DataFrame:
    """Add each model's positive-class probability as a column to the output of ``document_views``."""
    return _with_view_outputs(
        doc_views, {name: model.probabilities for name, model in models.items()}
    )


def _train_and_classify(
    docs: DataFrame, labels: DataFrame, settings: CoTraining, threshold: float
) -> DataFrame:
    doc_views = materialize(document_views(docs, settings.metadata))
    models = {}
    for criterion in labels.drop("doc_id").columns:
        criterion_labels = labels.select("doc_id", column(criterion).alias("label"))
        models[f"{criterion}_score"] = co_train(doc_views, criterion_labels, settings)
        # Release the sample's memory, which Arrow would otherwise retain until the application exits.
        pa.default_memory_pool().release_unused()
    is_kept = reduce(
        and_,
        (column(score_col) >= threshold for score_col in models),
        F.col("has_words"),
    )
    return with_scores(doc_views, **models).select(
        "key.doc_id", is_kept.alias("kept"), *map(column, models), "key"
    )


def _labelled_sample(
    doc_views: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, deduplicated by text to prevent leakage into the holdout set."""
    documents = doc_views.filter("has_words").withColumn("doc_id", F.col("key.doc_id"))
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("share"))
        .filter(F.col("share") != 0.5)
    )
    matched_votes = materialize(
        votes.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    examples = documents.join(
        F.broadcast(bounded_sample(matched_votes, F.col("doc_id"), max_rows)), "doc_id"
    )
    example = F.struct("doc_id", *VIEWS, (F.col("share") > 0.5).alias("label"))
    deduplicated = (
        examples.groupBy("text_hash")
        .agg(F.min(example).alias("example"))
        .select("text_hash", "example.*")
    )
    return materialize(deduplicated.orderBy("text_hash").limit(max_rows))


def _split_holdout_and_seed(labelled: DataFrame) -> tuple[pa.Table, pa.Table]:
    """Return a stratified (holdout, seed) split. Spark sorts and splits, so the driver holds only one copy."""
    rank = F.row_number().over(Window.partitionBy("label").orderBy("text_hash"))
    ranked = labelled.coalesce(1).withColumn(
        "is_held_out", rank % _HOLDOUT_INTERVAL == 0
    )
    return (
        ranked.filter("is_held_out").toArrow(),
        ranked.filter("NOT is_held_out").toArrow(),
    )


def _confident_sample(
    scored: DataFrame, min_log_odds: float, max_rows: int, seed: int
) -> pa.Table:
    """Sample documents that either view predicts confidently, unless the other confidently disagrees."""
    log_odds = list(map(_odds, VIEWS))
    confident = scored.filter(
        (F.greatest(*log_odds) >= min_log_odds) != (F.least(*log_odds) <= -min_log_odds)
    )
    return bounded_sample(
        confident.select("text_hash", *log_odds, *VIEWS),
        F.col("text_hash"),
        max_rows,
        seed,
    ).toArrow()


def _with_pseudo_labels(
    train_set: pa.Table, confident: pa.Table, teacher: str, min_log_odds: float
) -> pa.Table:
    log_odds = confident[f"{teacher}_odds"].to_numpy()
    is_new = ~np.isin(
        confident["text_hash"].to_numpy(), train_set["text_hash"].to_numpy()
    )
    pseudo_labelled = confident.append_column("label", pa.array(log_odds > 0)).filter(
        is_new & (np.abs(log_odds) >= min_log_odds)
    )
    return pa.concat_tables(
        [
            train_set,
            pseudo_labelled.select(train_set.column_names).cast(train_set.schema),
        ]
    )


def _with_odds(doc_views: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    def make_scorer(view: str) -> Callable[[pa.StructArray], np.ndarray]:
        return lambda features: models[view].log_odds(features.field(view))

    return _with_view_outputs(
        doc_views, {f"{view}_odds": make_scorer(view) for view in VIEWS}
    )


def _with_view_outputs(
    doc_views: DataFrame, scorers: Mapping[str, Callable[[pa.StructArray], np.ndarray]]
) -> DataFrame:
    """Add a column per scorer, computed from both views. Use one UDF, since each needs a Python worker per task."""

    def compute_scores(features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [scorer(features) for scorer in scorers.values()], list(scorers)
        )

    schema = ", ".join(f"`{name}` double" for name in scorers)
    return with_struct_fields(
        doc_views,
        F.arrow_udf(pickle_by_value(compute_scores), schema)(F.struct(*VIEWS)),
    )


def _odds(view: str) -> Column:
    return F.col(f"{view}_odds")


def _labels(examples: pa.Table) -> np.ndarray:
    return examples["label"].to_numpy().astype(float)


def _indicator_matrix(feature_sets: pa.Array, features: np.ndarray) -> IndicatorMatrix:
    feature_indices = (
        pc.index_in(feature_sets.flatten(), pa.array(features, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    match_positions = np.flatnonzero(feature_indices >= 0)
    rows = (
        np.searchsorted(list_offsets(feature_sets), match_positions, side="right") - 1
    )
    return IndicatorMatrix(
        rows,
        feature_indices[match_positions].astype(np.intp),
        (len(feature_sets), len(features)),
    )


def _select_features(blocks: Sequence[pa.Array], labels: np.ndarray) -> np.ndarray:
    n, n_true = len(labels), labels.sum()
    flat_blocks = [block.flatten().to_numpy() for block in blocks]
    is_true = np.repeat(
        labels > 0, np.concatenate([np.diff(list_offsets(block)) for block in blocks])
    )

    def select_in_partition(partition: int) -> np.ndarray:
        masks = [
            block.astype(np.uint8) & (_N_FEATURE_PARTITIONS - 1) == partition
            for block in flat_blocks
        ]
        occurrences = np.concatenate(
            [block[mask] for block, mask in zip(flat_blocks, masks)]
        )
        features, feature_indices, counts = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        true_counts = np.bincount(
            feature_indices, is_true[np.concatenate(masks)], len(features)
        )
        split_log_likelihood = _log_likelihood(true_counts, counts) + _log_likelihood(
            n_true - true_counts, n - counts
        )
        return features[
            2 * (split_log_likelihood - _log_likelihood(n_true, n)) > _MIN_FEATURE_SCORE
        ]

    return np.sort(
        np.concatenate(
            [
                select_in_partition(partition)
                for partition in range(_N_FEATURE_PARTITIONS)
            ]
        )
    )


def _log_likelihood(n_true: np.ndarray, n: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n, 1))
        for count in (n_true, n - n_true)
    )
