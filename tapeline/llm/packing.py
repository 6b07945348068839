"""Pack documents into fixed-length training sequences by concatenating and chunking token ids."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
)

from tapeline.llm.batches import (
    Ragged,
    bounded_batches,
    sizes_to_offsets,
    expand_counts,
)
from tapeline.llm.corpus import document_id, compute_partition_offsets, sanitized_text
from tapeline.llm.tokens import broadcast_tokenizer
from tapeline.sources.scratch import materialize

_ENCODED_SCHEMA = "doc_id long, part long, before long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds its token ids as little-endian
    32-bit integers. Only the final sequence can be shorter than ``sequence_length``.

    Neither text nor token ids are shuffled. The first pass materializes each document's token ids
    and its offset within its partition. The second adds the token count of all earlier partitions
    and splits the documents. Input order is preserved, and materialization keeps it stable across
    task retries.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text
    yields only ``end_id``, and a long text spans as many sequences as needed.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_partition(batches):
        token_offset = 0
        for batch, token_ids in tokenizer.encode_batches(batches, end_id):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int64
                    ),
                    "before": token_offset + token_ids.offsets[:-1],
                    "doc_tokens": token_ids.sizes,
                    "ids": token_ids.to_binary(),
                }
            )
            token_offset += len(token_ids.values)

    texts = documents.select(document_id(), sanitized_text())
    encoded = materialize(texts.mapInArrow(encode_partition, _ENCODED_SCHEMA))
    partition_offsets = compute_partition_offsets(encoded, "part", "doc_tokens")

    def split_documents(batches):
        for batch in bounded_batches(batches, "ids"):
            doc_starts = batch["before"].to_numpy() + [
                partition_offsets[part] for part in batch["part"].tolist()
            ]
            token_ids = Ragged.of(batch["ids"], tokenizer.dtype)
            yield _split_into_pieces(
                batch["doc_id"], token_ids, doc_starts, sequence_length
            )

    return encoded.mapInArrow(split_documents, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, doc_starts: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, given their global token offsets ``doc_starts``."""
    doc_ends = doc_starts + token_ids.sizes
    doc_idx, piece_idx = expand_counts(
        (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_starts = doc_starts[doc_idx]
    doc_ends = doc_ends[doc_idx]
    sequence_ids = doc_starts // sequence_length + piece_idx
    piece_starts = np.maximum(doc_starts, sequence_ids * sequence_length)
    lengths = np.minimum(doc_ends, (sequence_ids + 1) * sequence_length) - piece_starts
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_starts - doc_starts,
            "length": lengths,
            "doc_tokens": doc_ends - doc_starts,
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": Ragged(
                token_ids.values.astype("<u4"), sizes_to_offsets(lengths)
            ).to_binary(),
        }
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    ``ids`` is padded to ``sequence_length``, ``n_tokens`` excludes the padding, and ``boundaries``
    lists the pieces in order for building attention masks.
    """
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(token_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.boundary").alias("boundaries"),
        padded.alias("ids"),
    )
