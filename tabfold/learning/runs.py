"""Save cross-validation results as runs and reuse completed runs."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabfold.learning.cross_validation import (
    CrossValidation,
    Learner,
    cross_validate,
    mean_fold_rmse,
)
from tabfold.learning.estimators import SparkModels
from tabfold.learning.examples import Examples, FoldConfig
from tabfold.learning.scorer import Scorer
from tabfold.learning.trees import TreeSums
from tabfold.session import concurrently, create_local_df
from tabfold.sources.runs import Run, RunStore, run_name
from tabfold.sources.storage import write_csv, write_report

logger = logging.getLogger(__name__)


def _fold_importances(result: CrossValidation) -> list[list[float]]:
    if isinstance(result.models, TreeSums):
        return result.models.split_shares(len(result.examples.names))
    return result.models.importances() if isinstance(result.models, SparkModels) else []


def importance_table(result: CrossValidation) -> DataFrame | None:
    """Return ``position, feature, mean_importance, fold_importances``, highest first, or None for non-tree models."""
    per_fold = _fold_importances(result)
    if not per_fold:
        return None
    features = [
        (name, sum(vals) / len(vals), vals)
        for name, vals in zip(result.examples.names, zip(*per_fold))
    ]
    ranked = sorted(features, key=lambda feature: (-feature[1], feature[0]))
    return create_local_df(
        result.examples.rows.sparkSession,
        [(rank, *feature) for rank, feature in enumerate(ranked, start=1)],
        "position int, feature string, mean_importance double, fold_importances array<double>",
    )


def write_importances(importances: DataFrame, path: str) -> str:
    """Write the mean feature importances, highest first."""
    return write_report(
        importances.selectExpr("feature", "mean_importance AS importance"), path
    )


def _run_metadata(learner: Learner, folds: FoldConfig) -> dict[str, object]:
    return {
        "clf": learner.name,
        "num_folds": folds.count,
        "stratified": folds.method == "stratified",
        "fold_random_state": folds.seed,
        "params": repr(learner.settings),
    }


def settings_key(learner: Learner, folds: FoldConfig) -> str:
    """Build a folder name from a hash of the settings, so cached results are not reused across configurations."""
    return (
        f"{learner.name}_{zlib.crc32(repr(_run_metadata(learner, folds)).encode()):08x}"
    )


def save_run(
    store: RunStore,
    result: CrossValidation,
    score: float | None,
    prefix: str = "",
    oof_extras: Sequence[str] = (),
    with_models: bool = True,
    log_duplicates: bool = True,
) -> Run:
    """Write a run's artifacts to a folder named by score and learner, then log it. Completed outputs are preserved.

    ``oof_extras`` are extra SQL select expressions for the out-of-fold file and may reference ``target``. If
    ``log_duplicates`` is false, a run already logged with identical settings is not logged again.
    """
    spark, key = store.spark, result.examples.key
    run = Run(run_name(score, result.learner.name, prefix), score)
    folder = store.folder(run.name)
    held_out_df = result.predictions.where("fold IS NOT NULL")
    oof_df = held_out_df.selectExpr(
        key, "prediction AS oof_preds", "fold", "label AS target"
    )
    submission_df = result.predictions.where("fold IS NULL").selectExpr(
        key, "prediction AS target"
    )
    writes = [
        partial(write_csv, oof_df.selectExpr("*", *oof_extras), f"{folder}/oof"),
        partial(write_csv, submission_df, f"{folder}/submission"),
    ]
    if with_models:
        writes.append(partial(Scorer.of(result).save, spark, f"{folder}/models"))
    if (importances := importance_table(result)) is not None:
        writes.append(
            partial(write_importances, importances, f"{folder}/feature_importance")
        )
    if isinstance(result.models, (SparkModels, TreeSums)) and any(result.models.curves):
        rounds = [
            (fold, *entry)
            for fold, curve in enumerate(result.models.curves)
            for entry in enumerate(curve, 1)
        ]
        curves_df = create_local_df(
            spark, rounds, "fold int, round int, held_out_error double"
        )
        writes.append(partial(write_report, curves_df, f"{folder}/rounds"))
    concurrently(spark, writes)
    metadata = {
        "datapath": run.name,
        **_run_metadata(result.learner, result.examples.folds),
    }
    if log_duplicates or not store.finished(prefix, metadata):
        store.log.add({"cv_score": score, **metadata})
    logger.info("saved run %s", folder)
    return run


class RunSpec(NamedTuple):
    """A learner, the prefix of its run folder, and an optional preprocessing step for the examples."""

    learner: Learner
    prefix: str = ""
    prepare: Callable[[Examples], Examples] | None = None


def get_or_train_runs(
    store: RunStore,
    specs: Mapping[str, RunSpec],
    folds: FoldConfig,
    load_examples: Callable[[], Examples],
) -> dict[str, Run]:
    """Return a run for each spec, reusing logged runs with identical settings and training the rest concurrently."""
    runs = {
        name: store.finished(spec.prefix, _run_metadata(spec.learner, folds))
        for name, spec in specs.items()
    }
    pending = [name for name, run in runs.items() if run is None]
    if not pending:
        return runs
    examples = load_examples()

    def train(spec: RunSpec) -> Run:
        result = cross_validate(
            spec.prepare(examples) if spec.prepare else examples, spec.learner
        )
        return save_run(store, result, mean_fold_rmse(result), spec.prefix)

    return runs | dict(
        zip(
            pending,
            concurrently(
                store.spark, [partial(train, specs[name]) for name in pending]
            ),
        )
    )
