"""Categorical encodings of the three card code columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.hashing import hash_fold
from tabfold.operators.encoding import target_encode, encode_offsets
from tabfold.operators.reshape import with_columns
from tabfold.plans.features.cards import CARD_CODE_COLUMNS, with_outlier_label
from tabfold.plans.registry import job
from tabfold.sources.tables import read_cards


@job
def oof_target_encoding(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Target-encode each card code as its outlier rate: out-of-fold for train cards, over all folds for test cards."""
    fold_expr = f"IF(split = 'train', {hash_fold('card_id', folds)}, NULL)"
    cards = with_columns(
        with_outlier_label(read_cards(spark, data_dir)), {"fold": fold_expr}
    )
    output_cols = {name: f"{name}_rate" for name in CARD_CODE_COLUMNS}
    return target_encode(cards, output_cols, "outliers", "fold").select(
        "split", "card_id", "fold", *output_cols.values()
    )


@job
def offset_index_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the card codes as embedding indices in one vocabulary shared by train and test, and include its size."""
    output_cols = {name: f"{name}_index" for name in CARD_CODE_COLUMNS}
    encoded, vocab_size = encode_offsets(read_cards(spark, data_dir), output_cols)
    return encoded.selectExpr(
        "split", "card_id", *output_cols.values(), f"{vocab_size}L AS input_size"
    )
