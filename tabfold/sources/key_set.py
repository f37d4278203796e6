"""Semi and anti joins against a persisted key set, optimized for batches in which most keys do not match.

Range pruning alone stops skipping files once a batch has more keys than there are files. A blocked Bloom filter
(Putze, Sanders and Singler, 2007) is applied first, so absent keys rarely cause a key file to be read. The filter is
a range-partitioned table of 64-bit words: no process loads it in full, and a small batch reads only a few of its files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import quoted
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.sources.ranged_table import (
    ROWS_PER_FILE,
    RangePartitionedTable,
    write_range_partitioned,
)
from tabfold.sources.storage import (
    reliable_checkpoint,
    read_json,
    write_json,
    write_once,
)

# These settings give a false positive rate of about 1 in 4,000.
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 8


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_cols = list(map(quoted, keys))
    return (
        df.selectExpr(*key_cols)
        .where(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
        .distinct()
    )


def _with_probe(df: DataFrame, num_words: int) -> DataFrame:
    """Add each key's Bloom filter word index (``_word``) and its bit mask within that word (``_mask``)."""
    cols = ", ".join(map(quoted, df.columns))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_draw, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    hashed_df = with_columns(
        df,
        {
            "_word": f"pmod(xxhash64(1, {cols}), {num_words}L)",
            "_draw": f"xxhash64(2, {cols})",
        },
    )
    return with_columns(hashed_df, {"_mask": " | ".join(bit_exprs)}).drop("_draw")


@dataclass(frozen=True)
class KeySet:
    """A table's distinct keys, with a Bloom filter of ``words`` 64-bit words to speed up lookups.

    Results are exact despite the filter. As in an equi-join, a key that contains a null never matches.
    """

    members: RangePartitionedTable
    filter: RangePartitionedTable
    words: int

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        build: Callable[[], DataFrame],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> KeySet:
        """Load the key set at ``path``, first creating it from ``build()`` if no complete copy exists."""

        def write(folder: str) -> None:
            members_df = reliable_checkpoint(_distinct_keys(build(), keys))
            num_words = members_df.count() // _KEYS_PER_WORD + 1
            filter_df = agg_exprs(
                _with_probe(members_df, num_words).groupBy("_word"),
                {"_bits": "bit_or(_mask)"},
            )
            write_range_partitioned(
                members_df, f"{folder}/members", keys, rows_per_file
            )
            write_range_partitioned(
                filter_df, f"{folder}/filter", ["_word"], rows_per_file
            )
            write_json(
                spark, f"{folder}/layout.json", {"keys": list(keys), "words": num_words}
            )

        folder = write_once(spark, path, write)
        layout = read_json(spark, f"{folder}/layout.json")
        if layout["keys"] != list(keys):
            raise ValueError(
                f"the set in {path} holds {layout['keys']}, not {list(keys)}"
            )
        members = RangePartitionedTable(spark, [f"{folder}/members"], list(keys))
        return cls(
            members,
            RangePartitionedTable(spark, [f"{folder}/filter"], ["_word"]),
            layout["words"],
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that pass the Bloom filter: all matches, plus rare false positives."""
        keys_df = _distinct_keys(df, self.members.keys)
        # Equal values of different types hash differently, which would cause false negatives.
        if keys_df.dtypes != (stored_dtypes := self.members.read().dtypes):
            raise TypeError(
                f"the keys are stored as {stored_dtypes}, not as {keys_df.dtypes}"
            )
        probes_df = reliable_checkpoint(_with_probe(keys_df, self.words))
        candidates_df = probes_df.join(self.filter.rows_of(probes_df), "_word").where(
            "(_bits & _mask) = _mask"
        )
        return candidates_df.select(*self.members.keys)

    def members_among(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that are in the set."""
        return self.members.rows_of(self.candidates(df))

    def known(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, including duplicates (left semi join)."""
        return (
            Lookup.of(self.members_among(df))
            .attach_to(df, self.members.keys, "left_semi")
            .select(df.columns)
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return (
            Lookup.of(self.members_among(df))
            .attach_to(df, self.members.keys, "left_anti")
            .select(df.columns)
        )
