"""Learner adapters for Spark ML estimators, including gradient-boosted trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.literals import literal
from tabfold.functions.numeric import is_finite
from tabfold.learning.cross_validation import Learner
from tabfold.learning.examples import ALL_MODELS, Examples
from tabfold.session import MAX_CONCURRENT_ACTIONS, concurrently
from tabfold.sources.storage import read_json, write_json

# Spark trees do not support missing values. A sentinel far below all real values lets them be split off when useful.
MISSING_VALUE_SENTINEL = -1e300

# Boosting rounds budgeted for the initial fit, in addition to the early-stopping patience.
_INITIAL_ROUNDS = 14

# When patience is large, first run a pilot fit with this fraction of its rounds to estimate the best round.
_PILOT_FRACTION = 1 / 8

# Spark ML caches a copy of the training data per fit. Fold concurrency is capped to keep the total within this limit.
_MAX_CACHED_VALUES = 300_000_000

T = TypeVar("T")


def _with_feature_vector(rows: DataFrame, missing: float) -> DataFrame:
    """Convert ``features`` to an ML vector, replacing null and non-finite values with ``missing``.

    Spark interprets lambdas per element, so codegen-enabled array functions first check if a row needs imputation.
    """
    imputed = f"transform(features, x -> IF({is_finite('x')}, x, {literal(missing)}))"
    # array_contains returns null instead of false if the array contains nulls, so this also detects nulls.
    no_missing = "array_contains(features, double('nan')) <=> FALSE"
    all_finite = f"{no_missing} AND {is_finite('array_min(features)')} AND {is_finite('array_max(features)')}"
    return rows.withColumn(
        "features", array_to_vector(F.expr(f"IF({all_finite}, features, {imputed})"))
    )


def max_parallel_folds(examples: Examples, width: int) -> int:
    """Return how many folds can be fitted concurrently if each caches the equivalent of ``width`` doubles per row."""
    return min(
        max(_MAX_CACHED_VALUES // max(examples.size * width, 1), 1),
        MAX_CONCURRENT_ACTIONS,
    )


def _fit_each_fold(
    examples: Examples,
    missing: float,
    fit: Callable[[DataFrame], T],
    width: int | None = None,
) -> list[T]:
    """Call ``fit`` on each model's vectorised rows, with its validation fold flagged as ``held_out``.

    Small fits run concurrently and large ones sequentially. ``width`` is the cached size per row in doubles, and
    defaults to the number of features.
    """
    vector_df = _with_feature_vector(
        examples.labelled.drop(examples.key), missing
    ).persist()

    def fit_fold(fold: int) -> T:
        return fit(
            vector_df.where(f"model_no IN ({ALL_MODELS}, {fold})").selectExpr(
                "*", f"fold = {fold} AS held_out"
            )
        )

    try:
        fit_fns = [partial(fit_fold, fold) for fold in range(examples.folds.count)]
        return concurrently(
            vector_df.sparkSession,
            fit_fns,
            max_parallel_folds(examples, width or len(examples.names)),
        )
    finally:
        vector_df.unpersist()


@dataclass(frozen=True)
class SparkModels:
    """Fitted Spark ML models, one per fold. A classifier's prediction is the probability of label 1.

    For newly trained boosted trees, ``curves`` holds each fold's validation error after every boosting round.
    """

    models: list[Transformer]
    missing: float
    curves: Sequence[Sequence[float]] = ()

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``fold_predictions`` column."""
        passthrough_cols = [name for name in rows.columns if name != "features"]
        scored_df = _with_feature_vector(rows, self.missing)
        prediction_cols = []
        for fold, model in enumerate(self.models):
            pred_df = model.transform(scored_df)
            prediction = (
                vector_to_array("probability")[1]
                if "probability" in pred_df.columns
                else F.col("prediction")
            )
            if "only_fold" in passthrough_cols:
                prediction = F.when(
                    F.expr(f"coalesce(only_fold = {fold}, TRUE)"), prediction
                )
            scored_df = pred_df.withColumn(f"_fold_{fold}", prediction).selectExpr(
                *scored_df.columns, f"_fold_{fold}"
            )
            prediction_cols.append(f"_fold_{fold}")
        return scored_df.selectExpr(
            *passthrough_cols,
            f"array({', '.join(prediction_cols)}) AS fold_predictions",
        )

    def importances(self) -> list[list[float]]:
        """Return per-fold feature importances, or an empty list if the models are not tree-based."""
        tree_models = [
            model for model in self.models if hasattr(type(model), "featureImportances")
        ]
        return [model.featureImportances.toArray().tolist() for model in tree_models]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each model in Spark ML's native format."""
        write_json(
            spark,
            f"{folder}/models.json",
            {"folds": len(self.models), "missing": self.missing},
        )
        pipelines = [PipelineModel([model]) for model in self.models]
        concurrently(
            spark,
            [
                partial(model.save, f"{folder}/fold_{fold}")
                for fold, model in enumerate(pipelines)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SparkModels:
        """Load models written by ``save``."""
        metadata = read_json(spark, f"{folder}/models.json")
        load_fns = [
            partial(PipelineModel.load, f"{folder}/fold_{fold}")
            for fold in range(metadata["folds"])
        ]
        return cls(
            [pipeline.stages[0] for pipeline in concurrently(spark, load_fns)],
            metadata["missing"],
        )


@dataclass(frozen=True)
class SparkLearner:
    """Adapter for a Spark ML estimator or pipeline that reads ``features``, ``label`` and optionally ``weight``.

    If ``validationIndicatorCol`` is set, the estimator also receives the validation fold, flagged in that column, for
    early stopping. Non-finite values are replaced with ``missing``. Folds are fitted concurrently unless they are
    large; set ``width`` to the final vector size if the pipeline increases the number of features.
    """

    estimator: Estimator
    name: str
    missing: float = 0.0
    width: int | None = None

    @property
    def settings(self) -> dict[str, object]:
        """The parameters explicitly set on the estimator."""
        param_map = self.estimator.extractParamMap()
        return {
            param.name: param_map[param]
            for param in self.estimator.params
            if self.estimator.isSet(param)
        }

    def fit(self, examples: Examples) -> SparkModels:
        """Fit one model per fold."""
        indicator_col = self.settings.get("validationIndicatorCol")

        def fit_fold(rows: DataFrame) -> Transformer:
            fit_df = (
                rows.withColumnRenamed("held_out", indicator_col)
                if indicator_col
                else rows.where("NOT held_out")
            )
            return self.estimator.copy().fit(fit_df)

        return SparkModels(
            _fit_each_fold(examples, self.missing, fit_fold, self.width), self.missing
        )


def as_learner(learner: Learner | Estimator) -> Learner:
    """Wrap a Spark ML estimator in a ``SparkLearner``, or return an existing learner unchanged."""
    return (
        SparkLearner(learner, type(learner).__name__.lower())
        if isinstance(learner, Estimator)
        else learner
    )


def rounds_run(errors: Sequence[float], patience: int) -> int | None:
    """Return the early-stopping round, after ``patience`` rounds without improvement, or None if not yet reached."""
    best_index = 0
    for index, error in enumerate(errors):
        best_index = index if error < errors[best_index] else best_index
        if index - best_index >= patience:
            return index + 1
    return None


def _next_num_rounds(errors: Sequence[float], patience: int) -> int:
    """Return the round budget for the next fit, allowing for ``patience`` plus twice the best round so far."""
    if errors:
        return patience + max(2 * (errors.index(min(errors)) + 1), _INITIAL_ROUNDS)
    pilot_rounds = int(patience * _PILOT_FRACTION)
    return (
        pilot_rounds if pilot_rounds > _INITIAL_ROUNDS else patience + _INITIAL_ROUNDS
    )


def _first_trees(model: Transformer, count: int) -> Transformer:
    """Return a copy of the boosted model truncated to its first ``count`` trees."""
    java_model = model._java_obj
    java_class = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
    truncated = java_class(
        java_model.uid(),
        java_model.trees()[:count],
        java_model.treeWeights()[:count],
        java_model.numFeatures(),
    )
    return model._copyValues(type(model)(truncated))


@dataclass(frozen=True)
class BoostedTrees:
    """Spark gradient-boosted trees with early stopping after ``patience`` rounds without validation improvement.

    Each model is truncated to its best round. Spark cannot resume training, so a fit with too few rounds is rerun with
    a budget estimated from its validation errors; the fixed seed reproduces the earlier trees. With ``patience=0``,
    Spark's built-in early stopping ends a single fit at the first tree whose relative improvement is below
    ``min_gain``, and no validation curve is recorded.

    Spark does not apply the learning rate to the first tree, so deep trees overfit even at very low learning rates.
    """

    name: str = "gbt"
    max_depth: int = 7
    min_leaf_rows: int = 80
    max_trees: int = 10_000
    patience: int = 500
    min_gain: float = 1e-6
    learning_rate: float = 0.0061
    row_share: float = 0.9
    column_share: float = 0.5
    bins: int = 32
    classify: bool = False
    seed: int = 538

    @property
    def settings(self) -> dict[str, object]:
        """All settings except ``name``."""
        return {
            setting: value
            for setting, value in asdict(self).items()
            if setting != "name"
        }

    def fit(self, examples: Examples) -> SparkModels:
        """Fit one model per fold."""
        # Spark's squared-error gradient is twice the residual, so halve the step size for regression.
        gbt_class, step_size = (
            (GBTClassifier, self.learning_rate)
            if self.classify
            else (GBTRegressor, self.learning_rate / 2)
        )
        estimator = gbt_class(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=step_size,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(
                max(1, round(self.column_share * len(examples.names)))
            ),
            maxBins=self.bins,
            seed=self.seed,
            weightCol="weight",
        )
        # Tree training caches bin indices, which use half the memory of the original doubles.
        width = math.ceil(len(examples.names) / 2)
        models, curves = zip(
            *_fit_each_fold(
                examples,
                MISSING_VALUE_SENTINEL,
                partial(self._fit_fold, estimator),
                width,
            )
        )
        return SparkModels(list(models), MISSING_VALUE_SENTINEL, curves)

    def _fit_fold(
        self, estimator: Estimator, rows: DataFrame
    ) -> tuple[Transformer, list[float]]:
        """Fit one fold and return its model and per-round validation RMSE or log loss (empty if ``patience`` is 0)."""
        if not self.patience:
            stopping_params = {
                estimator.validationIndicatorCol: "held_out",
                estimator.validationTol: self.min_gain,
            }
            return (
                estimator.fit(
                    rows, {estimator.maxIter: self.max_trees, **stopping_params}
                ),
                [],
            )
        train_df = rows.where("NOT held_out")
        validation_df = rows.where("held_out")
        errors = []
        while True:
            num_rounds = _next_num_rounds(errors, self.patience)
            model = estimator.fit(
                train_df, {estimator.maxIter: min(num_rounds, self.max_trees)}
            )
            if self.classify:
                errors = list(model.evaluateEachIteration(validation_df))
            else:
                errors = list(
                    map(
                        math.sqrt, model.evaluateEachIteration(validation_df, "squared")
                    )
                )
            if (
                stop_round := rounds_run(errors, self.patience)
            ) or num_rounds >= self.max_trees:
                return (
                    _first_trees(model, int(np.argmin(errors[:stop_round])) + 1),
                    errors[:stop_round],
                )
