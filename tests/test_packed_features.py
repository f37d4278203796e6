"""Tests that array features are stored compactly and passed to learners without loss, using synthetic data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tabfold.learning import estimators
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.sources.storage import shared_folder


def test_single_precision_features_are_stored_in_single_precision(spark):
    df = spark.range(200).selectExpr(
        "id", "transform(sequence(1, 1000), i -> float(hash(id, i) / 1e9)) AS values"
    )
    shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    examples = make_examples(
        df,
        "id",
        list(map(str, range(1000))),
        "id",
        FoldConfig(method="hashed"),
        array="values",
    )
    [new_checkpoint] = set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert (
        sum(file.stat().st_size for file in new_checkpoint.iterdir()) < 200 * 1000 * 5
    )
    assert dict(examples.rows.dtypes)["features"] == "array<double>"
    assert dict(examples.rows.select("id", "features").collect()) == dict(df.collect())


@pytest.mark.parametrize("odd", [None, float("nan"), float("inf"), float("-inf")])
def test_feature_vector_imputes_only_null_and_non_finite_values(spark, odd):
    features = [[1.0, -2.0], [odd, 3.0], [4.0, odd], [odd, odd], []]
    df = spark.createDataFrame(
        [(values,) for values in features], "features array<double>"
    )
    vectors = [
        list(row.features) for row in estimators._with_feature_vector(df, 9.0).collect()
    ]
    assert vectors == [[1, -2], [9, 3], [4, 9], [9, 9], []]
