"""The input dataset format shared by all learners."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.hashing import hash_fold, random_sort_key
from tabfold.functions.literals import literal_array
from tabfold.operators.columns import summarise_cells
from tabfold.operators.matrices import find_constant_indices
from tabfold.operators.reshape import with_columns, melt, pack_columns
from tabfold.operators.scaling import Scale, scale_array
from tabfold.operators.splits import assign_folds, with_class_weights
from tabfold.sources.storage import checkpoint_and_clean_shuffles

# Sentinel model_no for rows shared by all fold models.
ALL_MODELS = -1

# Config key for the number of training partitions. Tree subsampling and weight averaging depend on partitioning, so
# the count is independent of cluster size: unless set explicitly, it is derived from the data size alone.
TRAINING_TASKS_CONF_KEY = "spark.tabfold.trainingTasks"

# Training scans each partition many times, so a partition should fit in task memory.
_MAX_VALUES_PER_TASK = 16_000_000
_VALUES_PER_ROW_OVERHEAD = 16

# Below this size, task startup and shuffle overhead per tree level outweigh the scan. A few tasks are still cheap.
_MIN_VALUES_PER_TASK = 4_000_000
_BASE_TASK_COUNT = 4


@dataclass(frozen=True)
class FoldConfig:
    """Configuration for assigning labelled rows to folds.

    ``dealt`` creates equal-sized folds. ``stratified`` balances folds within each ``stratum``, an expression over the
    label. ``hashed`` creates approximately equal folds, with assignments that are stable as rows are added or removed.
    """

    count: int = 5
    seed: int = 42
    method: Literal["dealt", "stratified", "hashed"] = "dealt"
    stratum: str = "label"

    def assign(
        self, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Add a ``fold`` column, which is null for rows with a null ``label``.

        If ``num_partitions`` is set, the result is repartitioned by key in the same shuffle used to join the folds.
        """
        partitioned_df = df.repartition(num_partitions, key) if num_partitions else df
        if self.method == "hashed":
            return with_columns(
                partitioned_df,
                {
                    "fold": f"IF(label IS NULL, NULL, {hash_fold(key, self.count, self.seed)})"
                },
            )
        stratify = {"dealt": None, "stratified": self.stratum}[self.method]
        assigned_df = assign_folds(
            df.where("label IS NOT NULL").select(key, "label"),
            key,
            self.count,
            self.seed,
            stratify,
        )
        if not num_partitions:
            return df.join(assigned_df.drop("label").hint("shuffle_hash"), key, "left")
        # When both join inputs are bare shuffles, Spark raises their partition count to the session default.
        # Adding a projection after one of the shuffles prevents this.
        folds_df = (
            assigned_df.selectExpr(key, "fold AS _fold")
            .repartition(num_partitions, key)
            .withColumnRenamed("_fold", "fold")
        )
        return partitioned_df.join(
            folds_df.hint("shuffle_hash"), key, "left"
        ).repartition(num_partitions, key)


@dataclass(frozen=True)
class Examples:
    """A dataset with columns ``key, label, weight, fold, model_no, features``, plus its feature names.

    Model k is trained on rows outside fold k and validated on fold k. Rows without a fold are used only for inference.
    With per-model preprocessing, ``model_no`` identifies the model each row copy belongs to. ``size`` is an upper bound
    on the row count. ``scales`` holds the scaling applied to all rows, which must also be applied at inference time.

    If the rows are not yet partitioned for training, ``tasks`` is the partition count that ``labelled`` will use.
    """

    rows: DataFrame
    key: str
    names: list[str]
    folds: FoldConfig
    size: int
    scales: list[Scale] | None = None
    tasks: int | None = None

    @property
    def labelled(self) -> DataFrame:
        """The training rows, evenly partitioned and in a deterministic pseudo-random order."""
        df = self.labelled_in_any_order
        keys = (self.key, "model_no")
        return (
            _shuffle_within_partitions(df.repartition(self.tasks, *keys), *keys)
            if self.tasks
            else df
        )

    @property
    def labelled_in_any_order(self) -> DataFrame:
        """The training rows without repartitioning or sorting, which is sufficient for aggregations."""
        return self.rows.where("fold IS NOT NULL")

    @property
    def to_predict(self) -> DataFrame:
        """The rows to score, one per key. Labelled rows use the copy held out from their fold's model."""
        return self.rows.where(f"model_no IN ({ALL_MODELS}, fold)")

    def where(self, condition: str) -> Examples:
        """Filter rows by ``condition``, preserving fold assignments."""
        return replace(self, rows=self.rows.where(condition))

    def only(self, names: Sequence[str]) -> Examples:
        """Select the named features, preserving fold assignments."""
        if list(_require_features(names)) == self.names:
            return self
        indices = [self.names.index(name) for name in names]
        df = with_columns(
            self.rows,
            {
                "features": f"transform({literal_array(indices, 'int')}, place -> features[place])"
            },
        )
        return replace(
            self,
            rows=df,
            names=list(names),
            scales=self.scales and [self.scales[i] for i in indices],
        )

    def in_full_tasks(self) -> Examples:
        """Merge small training partitions for running many fits concurrently, preserving rows and folds.

        Has no effect if the task count is set in the session config. Trees subsample per partition, so merging changes
        which rows are sampled, but the result remains deterministic.
        """
        if int(self.rows.sparkSession.conf.get(TRAINING_TASKS_CONF_KEY, "0")):
            return self
        tasks_by_size = math.ceil(
            self.size
            * (len(self.names) + _VALUES_PER_ROW_OVERHEAD)
            / _MIN_VALUES_PER_TASK
        )
        num_tasks = max(tasks_by_size, _BASE_TASK_COUNT)
        # Repartition by key, because coalesce groups partitions by data locality, which is not deterministic.
        return (
            replace(self, tasks=num_tasks)
            if num_tasks < (self.tasks or self.rows.rdd.getNumPartitions())
            else self
        )

    def varying(self, also_unlabelled: bool = False) -> Examples:
        """Drop features that are constant in the labelled rows or, with ``also_unlabelled``, in the unlabelled rows."""
        splits = [self.labelled, *[self.rows.where("fold IS NULL")] * also_unlabelled]
        constant_indices = set().union(
            *(find_constant_indices(df, "features") for df in splits)
        )
        return self.only(
            [
                name
                for index, name in enumerate(self.names)
                if index not in constant_indices
            ]
        )

    def standardised(self) -> Examples:
        """Standardise features using the finite values in the labelled rows. Missing values become 0."""
        summaries = summarise_cells(melt(self.labelled, "features"))
        scales = [
            Scale.mean_filled(summaries[index,]) for index in range(len(self.names))
        ]
        return replace(
            self,
            rows=with_columns(self.rows, {"features": scale_array("features", scales)}),
            scales=scales,
        )

    def relabelled(self, label_expr: str) -> Examples:
        """Replace the label with a SQL expression, preserving rows and folds."""
        return replace(
            self, rows=with_columns(self.rows, {"label": f"double({label_expr})"})
        )

    def class_weighted(self) -> Examples:
        """Apply balanced class weights so that every class has the same total weight."""
        return replace(
            self, rows=with_class_weights(self.rows.drop("weight"), "label", "weight")
        )


def _require_features(names: Sequence[str]) -> Sequence[str]:
    if not names:
        raise ValueError("there is no usable feature to learn from")
    return names


def num_training_partitions(
    spark: SparkSession, num_rows: int, num_features: int
) -> int:
    """Return the training partition count. By default it scales with ``sqrt(num_rows)`` until limited by memory."""
    target_partitions = int(spark.conf.get(TRAINING_TASKS_CONF_KEY, "0")) or math.ceil(
        math.sqrt(num_rows) / 40
    )
    return max(
        target_partitions,
        math.ceil(
            num_rows * (num_features + _VALUES_PER_ROW_OVERHEAD) / _MAX_VALUES_PER_TASK
        ),
        1,
    )


def _shuffle_within_partitions(partitioned_df: DataFrame, *keys: str) -> DataFrame:
    return partitioned_df.sortWithinPartitions(F.expr(random_sort_key(0, *keys)))


def _shuffle_and_checkpoint(partitioned_df: DataFrame, *keys: str) -> DataFrame:
    return checkpoint_and_clean_shuffles(
        _shuffle_within_partitions(partitioned_df, *keys)
    )


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], num_rows: int, num_features: int
) -> DataFrame:
    """Evenly repartition uniquely keyed rows and checkpoint them in a deterministic pseudo-random order."""
    return _shuffle_and_checkpoint(
        df.repartition(
            num_training_partitions(df.sparkSession, num_rows, num_features), *keys
        ),
        *keys,
    )


def make_examples(
    df: DataFrame,
    key: str,
    names: Sequence[str],
    label: str,
    folds: FoldConfig = FoldConfig(),
    array: str | None = None,
) -> Examples:
    """Pack the feature columns of a uniquely keyed DataFrame and assign folds, for reuse across learners.

    If the features are already packed, ``array`` is the array column and ``names`` lists its feature names.
    """
    if not array:
        return _build_partitioned_examples(
            df, key, names, label, pack_columns(_require_features(names)), folds
        )
    # Cast to double only after the shuffle and checkpoint, since single-precision arrays use half the space.
    examples = _build_partitioned_examples(df, key, names, label, array, folds)
    return replace(
        examples,
        rows=with_columns(
            examples.rows, {"features": "CAST(features AS array<double>)"}
        ),
    )


def make_sparse_examples(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    label: str,
    folds: FoldConfig = FoldConfig(),
) -> Examples:
    """Assign folds to a uniquely keyed DataFrame whose ``features`` column holds sparse indicators for ``fields``."""
    return _build_partitioned_examples(df, key, fields, label, "features", folds)


def _build_partitioned_examples(
    df: DataFrame,
    key: str,
    names: Sequence[str],
    label: str,
    features: str,
    folds: FoldConfig,
) -> Examples:
    examples_df = df.selectExpr(
        key, f"double({label}) AS label", f"{features} AS features"
    )
    num_rows = df.count()
    checkpointed_df = _shuffle_and_checkpoint(
        folds.assign(
            examples_df,
            key,
            num_training_partitions(df.sparkSession, num_rows, len(names)),
        ),
        key,
    )
    return Examples(
        with_columns(checkpointed_df, {"weight": "1D", "model_no": str(ALL_MODELS)}),
        key,
        list(names),
        folds,
        num_rows,
    )
