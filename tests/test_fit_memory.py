"""Tests that concurrent Spark ML fits keep their cached data within executor memory, using synthetic data."""

from dataclasses import replace

from pyspark.ml.regression import LinearRegression

from tabfold.learning import estimators
from tabfold.learning.estimators import BoostedTrees, SparkLearner
from tabfold.learning.examples import FoldConfig, make_examples


def test_fit_concurrency_is_limited_by_feature_vector_size(spark, monkeypatch):
    df = spark.range(100).selectExpr("id", "id AS a", "id AS y")
    examples = make_examples(df, "id", ["a"], "y", FoldConfig(method="hashed"))
    concurrency = []
    monkeypatch.setattr(
        estimators,
        "concurrently",
        lambda spark, fits, most: concurrency.append(min(most, len(fits))),
    )
    for width in (None, 10**6, 10**8):
        SparkLearner(LinearRegression(), "linear", width=width).fit(examples)
    assert concurrency == [5, 3, 1]


def test_boosted_trees_concurrency_is_limited_by_binned_data_size(spark, monkeypatch):
    def record_concurrency(spark, fits, most):
        concurrency.append(min(most, len(fits)))
        return [(None, [])] * len(fits)

    df = spark.range(100).selectExpr("id", "id AS a", "id AS b", "id AS y")
    examples = make_examples(df, "id", ["a", "b"], "y", FoldConfig(method="hashed"))
    concurrency = []
    monkeypatch.setattr(estimators, "concurrently", record_concurrency)
    for size in (6 * 10**7, 10**8, 10**9):
        BoostedTrees().fit(replace(examples, size=size))
    assert concurrency == [5, 3, 1]
