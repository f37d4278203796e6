"""Neural networks for out-of-fold prediction and denoising autoencoder features."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tabfold.learning.epochs import Training, train_networks
from tabfold.learning.examples import ALL_MODELS, Examples, repartition_for_training
from tabfold.learning.layers import Network, Weights, sigmoid
from tabfold.operators.matrices import map_rows
from tabfold.operators.reshape import with_columns
from tabfold.sources.storage import read_json, write_json

# Small enough for a batch's hidden activations to fit in the CPU cache.
_SCORING_BATCH_SIZE = 1024


def make_holdout_split(df: DataFrame, key: str, num_features: int) -> DataFrame:
    """Materialize rows with ``features``, ``label`` and a ``held_out`` flag for training a single network (model 0)."""
    split_columns = {
        "fold": "IF(held_out, 0, 1)",
        "weight": "1D",
        "model_no": str(ALL_MODELS),
    }
    return with_columns(
        repartition_for_training(df, [key], df.count(), num_features), split_columns
    )


def encode_features(array_expr: str, network: Network, weights: Weights) -> Column:
    """Encode noise-free rows as concatenated hidden activations; shared networks use only each feature's last layer."""

    def encode(x: np.ndarray) -> np.ndarray:
        hidden = network.activations(weights, x)[1:-1]
        return (
            hidden[-1].reshape(len(x), len(weights[-2]))
            if network.shared
            else np.hstack(hidden)
        )

    return map_rows(array_expr, encode, "float")


@dataclass(frozen=True)
class NetworkModels:
    """Fitted networks, with one set of weights per fold. Classifiers predict the probability of label 1."""

    network: Network
    weights: list[Weights]
    classify: bool

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``fold_predictions`` column. Rows with ``only_fold`` set are scored only by that fold's network."""
        network = self.network
        fold_weights = self.weights
        classify = self.classify

        def predict(x: np.ndarray, only_fold: np.ndarray) -> np.ndarray:
            outputs = np.full(
                (len(x), len(fold_weights)),
                np.nan,
                np.result_type(x, fold_weights[0][-1]),
            )
            for fold, weights in enumerate(fold_weights):
                row_indices = np.flatnonzero(np.isnan(only_fold) | (only_fold == fold))
                for batch in np.split(
                    row_indices,
                    range(_SCORING_BATCH_SIZE, len(row_indices), _SCORING_BATCH_SIZE),
                ):
                    outputs[batch, fold] = network.activations(weights, x[batch])[-1][
                        :, 0
                    ]
            return sigmoid(outputs) if classify else outputs

        only_fold = f"double({'only_fold' if 'only_fold' in df.columns else 'NULL'})"
        return df.withColumn(
            "fold_predictions", map_rows("features", predict, beside=[only_fold])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the architecture and weights as JSON."""
        weights = [[param.tolist() for param in fold] for fold in self.weights]
        payload = {
            "network": asdict(self.network),
            "weights": weights,
            "classify": self.classify,
        }
        write_json(spark, f"{folder}/models.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NetworkModels:
        """Load models written by ``save``."""
        payload = read_json(spark, f"{folder}/models.json")
        weights = [
            [np.array(param, np.float32) for param in fold]
            for fold in payload["weights"]
        ]
        return cls(Network(**payload["network"]), weights, payload["classify"])


@dataclass(frozen=True)
class NetworkLearner:
    """Trains one network per fold, keeping the weights from the epoch with the best held-out loss or AUC.

    If ``folder`` is set, every epoch is checkpointed there and an interrupted fit resumes from the latest checkpoint.
    """

    network: Network
    training: Training
    name: str = "nn"
    folder: str | None = None

    @property
    def settings(self) -> dict[str, object]:
        """The architecture and training hyperparameters."""
        return {**asdict(self.network), **asdict(self.training)}

    def _best_weights(self, examples: Examples, training: Training) -> list[Weights]:
        num_features = len(examples.names)
        num_models = examples.folds.count
        # Training uses float32, and casting first halves the shuffle size of rows that still need repartitioning.
        downcast = replace(
            examples,
            rows=with_columns(
                examples.rows, {"features": "CAST(features AS array<float>)"}
            ),
        )
        histories = train_networks(
            downcast.labelled,
            num_features,
            num_models,
            self.network,
            training,
            self.folder,
        )
        return [history.weights for history in histories]

    def fit(self, examples: Examples) -> NetworkModels:
        """Train all folds together. The features must be finite and should be scaled."""
        return NetworkModels(
            self.network,
            self._best_weights(examples, self.training),
            self.training.loss == "bce",
        )


@dataclass(frozen=True)
class RankingNetworks(NetworkLearner):
    """Classifiers trained with any loss and selected by held-out AUC. Scores are unbounded and higher for label 1."""

    def fit(self, examples: Examples) -> NetworkModels:
        """Train all folds together. If training diverges, keep the best weights found so far."""
        best = self._best_weights(
            examples, replace(self.training, best_by="auc", may_diverge=True)
        )
        signed = [
            [
                *weights[:-2],
                *(self.training.score_sign * param for param in weights[-2:]),
            ]
            for weights in best
        ]
        return NetworkModels(self.network, signed, classify=False)
