"""Arrow UDF helpers that process each batch of a text column in small chunks, without splitting any text.

Task memory therefore depends on the chunk size or the longest text, not on the partition size.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabfold.llm.arrays import batch_by_weight
from tabfold.sources.storage import workspace, write_file

CHUNK_BYTES = 1 << 18

# Per-row overhead added to each text's size, so that empty texts also count toward the chunk limit.
_ROW_BYTES = 32


@cache
def _add_library_archive(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parent.parent
    if not package_dir.is_dir() or any(
        name.endswith("/tabfold.zip") for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{workspace(spark, None)}/tabfold.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def ship_library() -> None:
    """Distribute this library to the active session's Python workers once, so it need not be installed on them."""
    _add_library_archive(SparkSession.active())


def clean_text(text: Column | str) -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of about ``chunk_bytes`` bytes."""
    return batch_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks. It never receives nulls and must return one value per text."""
    ship_library()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type)
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return F.arrow_udf(apply, result_type)(clean_text(text))
