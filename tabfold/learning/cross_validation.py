"""Out-of-fold prediction and cross-validation metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal
from tabfold.learning.examples import Examples
from tabfold.operators.metrics import rmse, roc_auc
from tabfold.operators.reshape import agg_exprs
from tabfold.sources.storage import reliable_checkpoint

MEAN_PREDICTION_EXPR = "aggregate(fold_predictions, 0D, (total, prediction) -> total + prediction) / size(fold_predictions)"
SPLIT_EXPR = "IF(fold IS NULL, 'test', 'train') AS split"


class FoldModels(Protocol):
    """A collection of fitted models, one per fold."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``fold_predictions``, an array of each model's prediction for ``features`` in fold order.

        If the optional ``only_fold`` column is non-null, predictions for the other folds may be null.
        """

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models to a new directory."""


class Learner(Protocol):
    """Interface for fitting one model per fold. ``name`` and ``settings`` identify the learner in paths and logs."""

    name: str

    @property
    def settings(self) -> dict[str, object]:
        """The hyperparameters to log."""

    def fit(self, examples: Examples) -> FoldModels:
        """Fit one model per fold, holding out fold k when training model k."""


@dataclass(frozen=True)
class CrossValidation:
    """A cross-validation result: a learner's per-fold models and their predictions."""

    examples: Examples
    learner: Learner
    models: FoldModels

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``key, fold, label, prediction``, using the out-of-fold model or, without a fold, the models' mean."""
        prediction_expr = f"IF(fold IS NULL, {MEAN_PREDICTION_EXPR}, fold_predictions[fold]) AS prediction"
        scored_df = self.models.score(df.selectExpr("*", "fold AS only_fold"))
        return scored_df.selectExpr(self.examples.key, "fold", "label", prediction_expr)

    @cached_property
    def predictions(self) -> DataFrame:
        """The predictions for all examples, computed once and checkpointed."""
        return reliable_checkpoint(self.predict(self.examples.to_predict))

    def report(
        self,
        score: float | None,
        prediction_col: str = "prediction",
        score_col: str = "cv_score",
    ) -> DataFrame:
        """Return ``split, key, fold`` plus the prediction and score, aliased to the given column names."""
        output_exprs = (
            f"prediction AS {prediction_col}",
            f"double({literal(score)}) AS {score_col}",
        )
        return self.predictions.selectExpr(
            SPLIT_EXPR, self.examples.key, "fold", *output_exprs
        )


Metric = Callable[[CrossValidation], float | None]


def cross_validate(examples: Examples, learner: Learner) -> CrossValidation:
    """Fit one model per fold."""
    return CrossValidation(examples, learner, learner.fit(examples))


def fold_rmses(predictions: DataFrame) -> dict[int, float]:
    """Return the validation RMSE for each non-empty fold."""
    validation_df = predictions.where("fold IS NOT NULL")
    return dict(
        sorted(
            agg_exprs(
                validation_df.groupBy("fold"), {"rmse": rmse("prediction", "label")}
            ).collect()
        )
    )


def mean_fold_rmse(result: CrossValidation) -> float | None:
    """Return the unweighted mean of the per-fold RMSEs."""
    scores = fold_rmses(result.predictions).values()
    return sum(scores) / len(scores) if scores else None


def pooled_rmse(result: CrossValidation) -> float | None:
    """Return the RMSE over all out-of-fold predictions."""
    return (
        agg_exprs(result.predictions, {"rmse": rmse("prediction", "label")})
        .first()
        .rmse
    )


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the mean ROC AUC of ``predictions`` across folds that contain both classes."""
    fold_auc_df = roc_auc(
        predictions.where("fold IS NOT NULL"), ["fold"], "prediction", "label = 1"
    )
    return agg_exprs(fold_auc_df, {"auc": "avg(auc)"}).first().auc


def mean_fold_auc(result: CrossValidation) -> float | None:
    """Return the mean ROC AUC across folds that contain both classes."""
    return held_out_auc(result.predictions)
