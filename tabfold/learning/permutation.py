"""Model-agnostic permutation importance: the increase in held-out error when a feature is permuted."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from tabfold.functions.hashing import random_sort_key
from tabfold.functions.literals import literal_array
from tabfold.learning.cross_validation import CrossValidation
from tabfold.learning.examples import Examples
from tabfold.operators.metrics import rmse
from tabfold.operators.ranking import with_position
from tabfold.operators.reshape import with_columns, agg_exprs, disable_broadcast
from tabfold.session import shuffle_partitions, create_local_df

_UNSHUFFLED = -1


def with_permuted_features(examples: Examples, seed: int = 0) -> DataFrame:
    """Return ``fold, label, features`` for held-out rows, plus ``donated``: the features of another row in the fold.

    Rows in each fold are ordered by a hash of their key, and their features are circularly shifted by one. Each feature
    vector is therefore used exactly once, regardless of input order, and no task has to hold an entire fold.
    """
    key = examples.key
    folds = range(examples.folds.count)
    held_out_df = examples.to_predict.where("fold IS NOT NULL").select(
        key, "fold", "label", "features"
    )
    indexed_df, _ = with_position(
        held_out_df, ["fold", random_sort_key(seed, key), key]
    )
    counts_by_fold = dict(indexed_df.groupBy("fold").count().collect())
    sizes = [counts_by_fold.get(fold, 0) for fold in folds]
    start, size = (
        f"{literal_array(values, 'bigint')}[fold]"
        for values in (accumulate(sizes, initial=0), sizes)
    )
    shifted_df = indexed_df.selectExpr(
        f"{start} + pmod(position - {start} - 1, {size}) AS position",
        "features AS donated",
    )
    # Each row will be scored once per feature, so partitions must not be coalesced based on their current size.
    base_df = indexed_df.repartition(
        shuffle_partitions(held_out_df.sparkSession), "position"
    )
    return base_df.join(disable_broadcast(shifted_df), "position").select(
        "fold", "label", "features", "donated"
    )


def permutation_importances(result: CrossValidation, seed: int = 0) -> DataFrame:
    """Return ``fold, feature, base_rmse, shuffled_rmse, importance, mean_importance, position`` for non-empty folds.

    All features share one row permutation and one scoring pass. ``position`` is the feature's 1-based rank by
    descending mean importance, with ties broken by name.
    """
    names = result.examples.names
    variants_df = with_permuted_features(result.examples, seed).selectExpr(
        "*",
        "fold AS only_fold",
        f"explode(sequence({_UNSHUFFLED}, {len(names) - 1})) AS place",
    )
    permuted = f"slice(features, 1, place) || array(donated[place]) || slice(features, place + 2, {len(names)})"
    variants_df = with_columns(
        variants_df, {"features": f"IF(place = {_UNSHUFFLED}, features, {permuted})"}
    ).drop("donated")
    scored_df = result.models.score(variants_df).selectExpr(
        "fold", "place", "label", "fold_predictions[fold] AS prediction"
    )
    errors = agg_exprs(
        scored_df.groupBy("fold", "place"), {"rmse": rmse("prediction", "label")}
    ).collect()

    rmses = {(row.fold, row.place): row.rmse for row in errors}
    folds = sorted({row.fold for row in errors})
    importances = [
        [rmses[fold, idx] - rmses[fold, _UNSHUFFLED] for fold in folds]
        for idx in range(len(names))
    ]
    ranked = sorted(
        range(len(names)), key=lambda idx: (-sum(importances[idx]), names[idx])
    )
    return create_local_df(
        variants_df.sparkSession,
        [
            (
                fold,
                names[idx],
                rmses[fold, _UNSHUFFLED],
                rmses[fold, idx],
                delta,
                sum(deltas) / len(deltas),
                rank,
            )
            for rank, (idx, deltas) in enumerate(
                ((idx, importances[idx]) for idx in ranked), start=1
            )
            for fold, delta in zip(folds, deltas)
        ],
        """fold int, feature string, base_rmse double, shuffled_rmse double,
           importance double, mean_importance double, position int""",
    )
