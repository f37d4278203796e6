"""Resumed training matches uninterrupted training. Uses small synthetic datasets."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.learning.trees import (
    sum_tree_predictions,
    tree_expression,
    parse_spark_tree,
)
from tests.brute_force import read, rmse


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=list("abc")).assign(
        key=[f"k{i}" for i in range(400)]
    )
    pdf["y"] = (10 + 2 * pdf.a - pdf.b + rng.normal(0, 1, 400)).where(pdf.index < 360)
    pdf.loc[::7, "b"], pdf.loc[::11, "b"] = np.nan, np.inf
    return make_examples(
        spark.createDataFrame(pdf).replace(float("nan"), None),
        "key",
        list("abc"),
        "y",
        FoldConfig(2),
    )


def test_parsed_tree_matches_spark_predictions(examples):
    train_df = examples.standardised().labelled.withColumn(
        "vector", array_to_vector("features")
    )
    model = DecisionTreeRegressor(featuresCol="vector", maxDepth=6).fit(train_df)
    tree = parse_spark_tree(model, range(3), 0.5)
    scored = model.transform(train_df).selectExpr(
        "features", "prediction", f"{tree_expression(tree, 'features')} AS half"
    )
    scored = scored.toPandas()
    assert (
        list(scored.prediction)
        == list(2 * scored.half)
        == list(sum_tree_predictions([tree] * 2, np.stack(scored.features)))
    )
