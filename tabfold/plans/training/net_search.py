"""Hyperparameter search over the neural classifier's loss, optimiser and learning rate."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabfold.learning.cross_validation import cross_validate, held_out_auc
from tabfold.learning.epochs import Training
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.learning.networks import RankingNetworks
from tabfold.learning.search import Dimension, Settings, log_uniform, search
from tabfold.operators.skew import Lookup
from tabfold.plans.preparation.wide_matrices import (
    load_or_build_network_inputs,
    wide_job_folder,
)
from tabfold.plans.registry import job
from tabfold.plans.training.wide_models import CLASSIFIER_NETWORKS
from tabfold.session import create_local_df
from tabfold.sources.storage import (
    find_completed_output,
    load_or_build_table,
    write_csv,
    write_report,
)
from tabfold.sources.tables import measurement_columns

# Search space for the ``Training`` hyperparameters.
NETWORK_SPACE = {
    "loss": ["mse", "mae", "bce", "hinge"],
    "optimizer": ["adam", "sgd"],
    "learning_rate": log_uniform(0.001, 0.1),
}


def _folder_name(content: object) -> str:
    return hashlib.sha256(repr(content).encode()).hexdigest()[:16]


@job
def net_loss_optimiser_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 500,
    max_epochs: int = 1000,
    patience: int = 30,
    space: Mapping[str, Dimension] = NETWORK_SPACE,
) -> DataFrame:
    """Tune the dense classifier on mean AUC over two folds and write a submission from the best trial.

    Returns the out-of-fold ``score`` for each trial and train row. Predictions are persisted after each trial, so the
    best trial needs no retraining and an interrupted search can resume. A fit that diverges keeps its best prior epoch.
    """
    if trials < 1:
        raise ValueError("a search needs at least one trial")
    root = wide_job_folder(spark, data_dir, output_dir)
    folder = f"{root}/tuning/network_{max_epochs}_epochs_patience_{patience}"
    inputs_df = load_or_build_network_inputs(spark, data_dir, root)
    examples = make_examples(
        inputs_df,
        "id_code",
        measurement_columns(inputs_df),
        "target",
        FoldConfig(2, method="hashed"),
    )

    def build_training_config(params: Settings) -> Training:
        return Training(
            **{"loss": "bce", **params}, max_epochs=max_epochs, patience=patience
        )

    def get_predictions(params: Settings) -> DataFrame:
        def fit_and_predict() -> DataFrame:
            cv_result = cross_validate(
                examples,
                RankingNetworks(
                    CLASSIFIER_NETWORKS["dense"], build_training_config(params)
                ),
            )
            return cv_result.predict(examples.to_predict).selectExpr(
                f"'{_folder_name(params)}' AS fit", "*"
            )

        return load_or_build_table(
            spark, f"{folder}/scores_{_folder_name(params)}", fit_and_predict
        )

    results = search(
        spark,
        space,
        lambda params: held_out_auc(get_predictions(params)),
        folder,
        trials,
        maximise=True,
    )
    fits = [
        (trial, _folder_name(trial.settings), build_training_config(trial.settings))
        for trial in results
    ]
    trials_df = create_local_df(
        spark,
        [
            (
                fit_id,
                t.number,
                cfg.loss,
                cfg.optimizer,
                cfg.learning_rate,
                t.score,
                t.is_best,
            )
            for t, fit_id, cfg in fits
        ],
        """fit string, trial int, loss_name string, optimiser string, learning_rate double,
           cv_auc double, is_best boolean""",
    )
    results_dir = f"{folder}/search_{_folder_name(results)}"
    write_report(trials_df.drop("fit"), f"{results_dir}/trials")
    best_df = get_predictions(
        next(trial.settings for trial in results if trial.is_best)
    )
    write_csv(
        best_df.where("fold IS NULL").selectExpr("id_code", "prediction AS target"),
        f"{results_dir}/submission",
    )

    predictions_df = spark.read.parquet(
        *{
            find_completed_output(spark, f"{folder}/scores_{fit_id}")
            for _, fit_id, _ in fits
        }
    )
    oof_df = Lookup.of(trials_df).attach_to(
        predictions_df.where("fold IS NOT NULL"), ["fit"], "inner"
    )
    param_cols = ("loss_name", "optimiser", "learning_rate")
    return oof_df.selectExpr(
        "trial",
        "id_code",
        "fold",
        *param_cols,
        "prediction AS score",
        "cv_auc",
        "is_best",
    )
