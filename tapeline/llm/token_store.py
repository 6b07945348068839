"""Compact token id storage: fixed-size chunks, split into planes and compressed with zstandard.

The high bits of token ids vary far less than the low bits, so each plane is compressed separately.
Parquet is only the container format, which lets Spark write and commit a store on any file system:

- ``chunks/`` has one row per chunk: its ``planes`` (least significant first, one zstandard frame
  each) and the ``documents`` that overlap it, with their start offsets in the shard.
- ``index/`` has one row per chunk: its global ``start``, its document id range and its ``file``.
  It is written last, so a store without an index is incomplete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    expr,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm.batches import Ragged
from tapeline.llm.corpus import document_id, compute_partition_offsets, sanitized_text
from tapeline.llm.tokens import broadcast_tokenizer

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "before": pa.int64(),
        "n_ids": pa.int32(),
        "stored_bytes": pa.int32(),
        "documents": pa.list_(_DOCUMENT_TYPE),
        "plane_bits": pa.int32(),
        "planes": pa.list_(pa.binary()),
    }
)
_INDEX_SCHEMA = (
    "shard int, before long, start long, n_ids int, stored_bytes int, first_doc_id long, "
    "last_doc_id long, file string"
)
_PARTS_SCHEMA = "doc_id long, start long, n_tokens long, before long, ids binary"


def compress_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Transpose little-endian ids into planes of 1 or 8 bits, and compress each with a checksum."""
    planes = ids.view(np.uint8).reshape(len(ids), ids.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(
    planes: Iterable[bytes], plane_bits: int, n_ids: int
) -> np.ndarray:
    """Invert :func:`compress_planes`, returning the ids as little-endian 32-bit integers."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, frame in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=n_ids)
        ids |= plane.astype("<u4") << (plane_index * plane_bits)
    return ids


def _split_into_blocks(
    documents: Iterable[tuple[int | None, np.ndarray]], block_size: int
) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Split documents into blocks of ``block_size`` ids, each with its document metadata."""
    parts, entries, offset = [], [], 0
    for doc_id, ids in documents:
        entry = {"doc_id": doc_id, "start": offset, "n_tokens": len(ids)}
        while len(ids):
            remaining_capacity = block_size - offset % block_size
            part = ids[:remaining_capacity]
            ids = ids[remaining_capacity:]
            parts.append(part)
            entries.append(entry)
            offset += len(part)
            if len(part) == remaining_capacity:
                yield np.concatenate(parts), entries
                parts, entries = [], []
    if parts:
        yield np.concatenate(parts), entries


def _decompress_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (chunk,) = batch.slice(row_index, 1).to_pylist()
            yield chunk, decompress_planes(
                chunk["planes"], chunk["plane_bits"], chunk["n_ids"]
            )


class TokenStore:
    """The token ids of a corpus, stored under ``path`` in ascending ``doc_id`` order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _chunks(self, files: Iterable[str] = ("",)) -> DataFrame:
        paths = [f"{self.path}/chunks/{name}" for name in files]
        return self.spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(*paths)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int = 1,
        chunk_size: int = 1 << 17,
        plane_bits: int = 8,
        level: int = 1,
    ) -> None:
        """Tokenize and store ``documents``. An existing store is never overwritten.

        Each range partition becomes a shard, in which only the last chunk can be partial.
        Duplicate rows are kept. Null document ids sort first, and ties are broken by text hash.
        Null or empty text encodes to just ``end_id``, and long texts span multiple chunks.
        """
        if plane_bits not in (1, 8) or chunk_size < 1:
            raise ValueError("plane_bits must be 1 or 8, and chunk_size positive.")
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)

        def encode_shard(batches):
            encoded = (
                document
                for batch, ids in tokenizer.encode_batches(batches, end_id)
                for document in zip(batch["doc_id"].tolist(), ids.rows())
            )
            for chunk_index, (ids, entries) in enumerate(
                _split_into_blocks(encoded, chunk_size)
            ):
                planes = compress_planes(ids, plane_bits, level)
                chunk = {
                    "shard": TaskContext.get().partitionId(),
                    "before": chunk_index * chunk_size,
                    "n_ids": len(ids),
                    "stored_bytes": sum(map(len, planes)),
                    "documents": entries,
                    "plane_bits": plane_bits,
                    "planes": planes,
                }
                yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)

        sort_keys = ["doc_id", xxhash64("text")]
        texts = documents.select(document_id(), sanitized_text())
        shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        chunks = shards.mapInArrow(encode_shard, from_arrow_schema(_CHUNK_SCHEMA))
        # Rows are large and already compressed; small row groups limit reader memory usage.
        write_options = {
            "parquet.block.size": 32 << 20,
            "parquet.page.size.row.check.min": 4,
        }
        chunks.write.options(**write_options).parquet(
            f"{self.path}/chunks", compression="none"
        )
        self._write_index()

    def _write_index(self) -> None:
        chunks = self._chunks().withColumn("file", col("_metadata.file_name"))
        shard_offsets = list(
            compute_partition_offsets(chunks, "shard", "n_ids").items()
        )
        shards = self.spark.createDataFrame(
            shard_offsets, "shard int, shard_start long"
        )
        index = chunks.join(shards, "shard").select(
            "shard",
            "before",
            (col("shard_start") + col("before")).alias("start"),
            "n_ids",
            "stored_bytes",
            array_min("documents.doc_id").alias("first_doc_id"),
            array_max("documents.doc_id").alias("last_doc_id"),
            "file",
        )
        index.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Read the index, one row per chunk. ``before`` is its token offset within the shard."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, global ``start``, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian 32-bit integers. Only documents that cross a chunk boundary
        are shuffled. A corrupt chunk fails the query with a checksum error.
        """
        shard_offsets = dict(
            self.index().where("before = 0").select("shard", "start").collect()
        )

        def read_parts(batches):
            for chunk, ids in _decompress_chunks(batches):
                entries = pa.array(chunk["documents"], _DOCUMENT_TYPE)
                doc_starts = entries.field("start").to_numpy()
                part_offsets = np.append(
                    np.maximum(doc_starts - chunk["before"], 0), len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": entries.field("doc_id"),
                        "start": doc_starts + shard_offsets[chunk["shard"]],
                        "n_tokens": entries.field("n_tokens"),
                        "before": np.full(len(entries), chunk["before"], np.int64),
                        "ids": Ragged(ids, part_offsets).to_binary(),
                    }
                )

        parts = self._chunks().mapInArrow(read_parts, _PARTS_SCHEMA)
        is_complete = octet_length("ids") == 4 * col("n_tokens")
        concat_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY before)").alias("ids")
        merged = (
            parts.where(~is_complete)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(concat_ids)
        )
        return parts.where(is_complete).drop("before").unionByName(merged)

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read the global token range ``[start, end)``, returning ``start`` and ``ids`` per chunk.

        Files are pruned using the index, and only chunks that overlap the range are decompressed.
        """
        overlaps_range = (col("start") < end) & (col("start") + col("n_ids") > start)
        index = self.index().where(overlaps_range)
        files = [row.file for row in index.select("file").distinct().collect()]

        def read_ids(batches):
            for chunk, ids in _decompress_chunks(batches):
                slice_start = max(start, chunk["start"])
                ids = ids[slice_start - chunk["start"] : end - chunk["start"]]
                yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

        chunk_offsets = index.select("shard", "before", "start")
        chunks = self._chunks(files).join(chunk_offsets, ["shard", "before"])
        return chunks.mapInArrow(read_ids, "start long, ids binary")
