"""On-disk store of token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and random access into a large compressed block is slow. The dictionary
captures content common to the documents, so each can be stored as a small independent frame. Directory layout::

    dictionary.zdict   compression dictionary, trained on serialised token id arrays
    blocks/            Parquet sorted by doc_id; each row holds the frames of consecutive documents in ``payload``,
                       their offset index, the doc_id range, and the hash of the required dictionary
    manifest.json      dictionary and tokenizer hashes, the token id dtype, and each shard's starting token offset
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfold.llm.arrays import batch_by_weight, list_array, lengths_to_offsets
from tabfold.llm.id_ranges import compute_id_ranges
from tabfold.llm.tokens import CHUNK_BYTES, TokenEncoder
from tabfold.llm.udfs import map_texts, ship_library, to_utf8_bytes
from tabfold.sources.storage import (
    find_completed_output,
    read_file,
    read_json,
    write_file,
    write_json,
    write_once,
)

_BLOCK_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, ids_so_far bigint, dictionary_sha256 string, "
    "doc_ids array<bigint>, id_offsets array<bigint>, byte_offsets array<bigint>, payload binary"
)
_BLOCK_BYTES = 1 << 16
_BLOCKS_PER_BATCH = 16
# Frames are already compressed. Small row groups limit reader memory and the I/O needed for a lookup.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 1 << 23,
    "parquet.enable.dictionary#payload": False,
}

# The dictionary targets short documents, so it is trained only on those up to this many bytes.
_MAX_SAMPLE_TEXT_LENGTH = 8192


def _encode_to_bytes(encoder: TokenEncoder, texts: pa.Array) -> list[bytes]:
    return [
        ids.astype(encoder.id_type.newbyteorder("<")).tobytes()
        for ids in encoder.ids(to_utf8_bytes(texts))
    ]


def _train_dictionary(
    docs: DataFrame, encoder: TokenEncoder, size: int, sample_documents: int
) -> bytes:
    rank = F.xxhash64("doc_id")
    stride = math.ceil(docs.count() / sample_documents) or 1
    sampled = docs.where(
        (F.pmod(rank, stride) == 0)
        & (F.octet_length("text") <= _MAX_SAMPLE_TEXT_LENGTH)
    )
    ids = map_texts("text", partial(_encode_to_bytes, encoder), "binary").alias("ids")
    samples = [
        row.ids
        for row in sampled.select(rank.alias("rank"), ids)
        .orderBy("rank", "ids")
        .take(sample_documents)
    ]
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can hold any bytes.
        return b"".join(samples)[-size:].rjust(8, b"\0")


def _pack_blocks(
    schema: pa.Schema, dictionary_sha256: str, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Pack one shard's frames into blocks. The input must already be sorted."""
    total_tokens = 0
    for batch in batches:
        frame_sizes = pc.binary_length(batch["frame"]).to_numpy()
        for chunk in batch_by_weight(frame_sizes, _BLOCK_BYTES):
            id_offsets = total_tokens + lengths_to_offsets(
                batch["n_tokens"][chunk].to_numpy()
            )
            total_tokens = id_offsets[-1]
            id_range = pc.min_max(batch["doc_id"][chunk]).as_py()
            header = [
                batch["shard"][0].as_py(),
                id_range["min"],
                id_range["max"],
                total_tokens,
                dictionary_sha256,
            ]
            index = [
                batch["doc_id"][chunk].to_pylist(),
                id_offsets,
                lengths_to_offsets(frame_sizes[chunk]),
            ]
            payload = b"".join(batch["frame"][chunk].to_pylist())
            yield pa.record_batch(
                [[value] for value in (*header, *index, payload)], schema=schema
            )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    dictionary_bytes: int = 1 << 16,
    sample_documents: int = 1000,
    level: int = 3,
) -> None:
    """Tokenize documents (integer ``doc_id``, ``text``) and write their token ids in ascending ``doc_id`` order.

    The dictionary is trained on at most ``sample_documents`` short documents; this affects only the output size.
    Rows are never truncated. Null texts are treated as empty, null ids sort first, and duplicate ids are ordered by
    frame bytes. Other columns are dropped, and empty input produces an empty store. Texts are encoded before the
    shuffle, so only compressed frames are shuffled.

    Raises ``FileExistsError`` if ``path`` holds a completed store. An incomplete store is left untouched.
    """
    spark = docs.sparkSession
    if find_completed_output(spark, path):
        raise FileExistsError(f"{path} holds a token store already")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = _train_dictionary(docs, encoder, dictionary_bytes, sample_documents)
    dictionary_sha256 = hashlib.sha256(dictionary).hexdigest()

    def compress(texts: pa.Array) -> list[tuple[int, bytes]]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        return [
            (len(ids) // encoder.id_type.itemsize, compressor.compress(ids))
            for ids in _encode_to_bytes(encoder, texts)
        ]

    shard, num_shards = compute_id_ranges(docs)
    encoded = map_texts(
        "text", compress, "struct<n_tokens: bigint, frame: binary>", CHUNK_BYTES
    )
    frames = docs.select("doc_id", encoded.alias("encoded")).select(
        shard.alias("shard"), "doc_id", "encoded.*"
    )
    sorted_frames = frames.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "frame"
    )
    pack = partial(
        _pack_blocks,
        to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA)),
        dictionary_sha256,
    )

    def write(store_dir: str) -> None:
        write_file(spark, f"{store_dir}/dictionary.zdict", dictionary)
        sorted_frames.mapInArrow(pack, _BLOCK_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{store_dir}/blocks")
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_dir}/blocks")
        tokens_per_shard = dict(blocks.groupBy("shard").max("ids_so_far").collect())
        manifest = {
            "dictionary_sha256": dictionary_sha256,
            "tokenizer_sha256": encoder.sha256,
            "end_id": encoder.end_id,
            "id_type": encoder.id_type.newbyteorder("<").str,
            "shard_starts": list(
                accumulate(
                    (tokens_per_shard.get(i, 0) for i in range(num_shards)), initial=0
                )
            ),
        }
        write_json(spark, f"{store_dir}/manifest.json", manifest)

    write_once(spark, path, write)


def _read_documents(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None,
    columns_ddl: str,
    build_columns: Callable[[Sequence[np.ndarray]], dict],
) -> DataFrame:
    """Read documents as ``doc_id, start`` plus the columns that ``build_columns`` derives from their token ids."""
    ship_library()
    store_dir = find_completed_output(spark, path)
    if store_dir is None:
        raise FileNotFoundError(f"{path} holds no finished token store")
    manifest = read_json(spark, f"{store_dir}/manifest.json")
    dictionary = read_file(spark, f"{store_dir}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary of {store_dir} is not the one that its manifest names"
        )
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def decode_block(
        block: dict, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        if block["dictionary_sha256"] != manifest["dictionary_sha256"]:
            raise ValueError(
                f"a block of {store_dir} was written with another dictionary"
            )
        for i, doc_id in enumerate(block["doc_ids"]):
            if requested_ids is None or doc_id in requested_ids:
                frame = block["payload"][
                    block["byte_offsets"][i] : block["byte_offsets"][i + 1]
                ]
                start = (
                    manifest["shard_starts"][block["shard"]] + block["id_offsets"][i]
                )
                yield doc_id, start, np.frombuffer(
                    decompressor.decompress(frame), manifest["id_type"]
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.slice(offset, _BLOCKS_PER_BATCH).to_pylist()
                if rows := [
                    row for block in chunk for row in decode_block(block, decompressor)
                ]:
                    matched_ids, starts, token_arrays = zip(*rows)
                    base_columns = {
                        "doc_id": pa.array(matched_ids, pa.int64()),
                        "start": starts,
                    }
                    yield pa.record_batch(base_columns | build_columns(token_arrays))

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_dir}/blocks")
    if requested_ids is not None:
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        blocks = blocks.where(
            (last_id >= min(requested_ids, default=0))
            & (first_id <= max(requested_ids, default=0))
        )
        blocks = blocks.where(
            F.exists(
                F.lit(sorted(requested_ids)),
                lambda doc_id: doc_id.between(first_id, last_id),
            )
        )
    return blocks.mapInArrow(unpack, f"doc_id bigint, start bigint, {columns_ddl}")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, ids`` for all documents, or only ``doc_ids``. ``start`` is the global token offset.

    Lookups use each block's id range and offset index, so only the requested frames are decompressed. Reading fails
    if a frame is corrupt or the dictionary differs from the one used to write the blocks.
    """

    def build_ids_column(arrays: Sequence[np.ndarray]) -> dict:
        return {
            "ids": list_array(
                np.concatenate(arrays).astype(np.int32),
                lengths_to_offsets(list(map(len, arrays))),
            )
        }

    return _read_documents(spark, path, doc_ids, "ids array<int>", build_ids_column)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for every document. The CRC-32 is over little-endian 32-bit ids."""

    def compute_checksums(arrays: Sequence[np.ndarray]) -> dict:
        return {
            "n_tokens": list(map(len, arrays)),
            "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in arrays],
        }

    return _read_documents(
        spark, path, None, "n_tokens bigint, ids_crc32 bigint", compute_checksums
    )
