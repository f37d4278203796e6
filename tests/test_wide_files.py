"""Wide tables use Parquet dictionary encoding only for categorical columns. Uses synthetic data."""

import pyarrow.parquet as pq
import pytest

from tabfold.sources.storage import write_table
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(("width", "amounts_in_dictionary"), [(5, True), (120, False)])
def test_wide_table_skips_dictionary_encoding_for_continuous_columns(
    spark, tmp_path, width, amounts_in_dictionary
):
    amount_exprs = (f"(id + {i}) % 500 / 7 AS amount_{i}" for i in range(width))
    df = spark.range(0, 3000, 1, 1).selectExpr("id", "id % 12 AS code", *amount_exprs)
    stored_df = write_table(df, str(tmp_path / "table"))
    [file] = tmp_path.glob("table/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in (1, 2)] == [
        True,
        amounts_in_dictionary,
    ]
    assert_same_rows(
        stored_df.select("id", "code", "amount_0").collect(),
        df.select("id", "code", "amount_0").collect(),
    )
