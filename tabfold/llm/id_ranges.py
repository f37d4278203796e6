"""Range partitioning by document id, for sorting documents with a single pass over their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.functions.literals import literal_array
from tabfold.session import shuffle_partitions


def compute_id_ranges(docs: DataFrame) -> tuple[Column, int]:
    """Return a column with the range index of each integer ``doc_id``, and the total number of ranges.

    Ranges are numbered in ascending order from 0, with null ids in range 0. They hold roughly equal numbers of rows,
    and there is at most one per shuffle partition. Only the ids are read, whereas Spark's built-in range partitioning
    would compute every column while sampling.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    probabilities = F.expr(
        literal_array(i / num_partitions for i in range(1, num_partitions + 1))
    )
    quantiles = docs.agg(
        F.percentile_approx(
            F.col("doc_id").cast("long"), probabilities, 20 * num_partitions
        )
    ).first()[0]
    upper_bounds = sorted(set(quantiles or [0]))
    bounds = F.expr(literal_array([*upper_bounds[:-1], None], "bigint"))
    strides = F.array(
        *(
            F.lit(1 << power)
            for power in reversed(range(len(upper_bounds).bit_length()))
        )
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) < F.col("doc_id"), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), binary_search_step), len(upper_bounds)
