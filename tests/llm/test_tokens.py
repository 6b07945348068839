"""Encoding, packing and storage must each preserve the tokenizer's exact token ids."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tapeline.llm.batches import WordCache
from tapeline.llm.corpus import read_documents, vocabulary_path
from tapeline.llm.packing import assemble_sequences, pack_documents
from tapeline.llm.reports import (
    STORAGE_TOKENIZER,
    TRAINING_TOKENIZER,
    packed_pieces,
    stored_token_checksums,
)
from tapeline.llm.token_store import TokenStore, compress_planes, decompress_planes
from tapeline.llm.tokens import CachingEncoder
from tests.llm.naive import (
    as_bytes,
    checksum,
    documents,
    generate_text,
    token_ids,
    with_clashing_columns,
)
from tests.support import explain_plan, values

EDGE_CASE_IDS = [None, -5, 2, 2, 3, 4, 1 << 60]
EDGE_CASE_TEXTS = [
    "no id",
    None,
    "twice",
    "twice",
    "",
    generate_text(1, 30_000),
    "日本語 😀 <|endoftext|>",
]


def make_edge_case_table(spark):
    return with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS), "ids start part shard"
    )


@pytest.mark.parametrize("file_name", [TRAINING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_tokenizer(file_name):
    rng = random.Random(1)
    whitespace = [
        *"    \n\n\t\r",
        *map(chr, [0x1C, 0x85, 0xA0, 0x1680, 0x2003, 0x3000]),
    ]
    fragments = [
        *whitespace,
        *"aZ.,'1éΣİ日—",
        chr(0x301),
        "'s",
        "the",
        "...",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = CachingEncoder(
        Path(vocabulary_path(file_name)).read_text(encoding="utf-8"), "<u2"
    )
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()]
    assert actual == [token_ids(file_name, text) for text in texts]


def test_encoder_falls_back_to_full_text_for_cross_word_merges():
    tokenizer = Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 70_000}, [("f", " ")]))
    assert CachingEncoder(tokenizer.to_str(), "<u4").encode(
        pa.array(["f f"])
    ).values.tolist() == [70_000, 0]


def test_word_cache_stays_correct_after_eviction():
    cache = WordCache(pc.binary_length, max_bytes=300)
    rng = random.Random(2)
    for _ in range(30):
        words = [b"w" * rng.randrange(40) for _ in range(20)]
        assert cache(pa.array(words)).tolist() == list(map(len, words))


def test_packed_pieces_cover_sequences_and_documents_contiguously(spark, sample_dir):
    texts = values(read_documents(spark, sample_dir), "doc_id", "text")
    ids_by_doc = {
        doc_id: [*token_ids(TRAINING_TOKENIZER, text), 1] for doc_id, text in texts
    }
    position = 0
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    for piece in (
        packed_pieces(spark, sample_dir).sort("sequence_id", "offset").collect()
    ):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_packing_edge_cases_preserves_order_and_pads_only_last_sequence(spark):
    pieces_df = pack_documents(
        make_edge_case_table(spark), vocabulary_path(TRAINING_TOKENIZER), 100, end_id=7
    )
    assert "Exchange" not in explain_plan(pieces_df)
    stream = [
        token_id
        for text in EDGE_CASE_TEXTS
        for token_id in [*token_ids(TRAINING_TOKENIZER, text), 7]
    ]
    sequences = (
        assemble_sequences(pieces_df, 100, pad_id=9).sort("sequence_id").collect()
    )
    assert b"".join(row.ids for row in sequences) == as_bytes(
        stream + [9] * (-len(stream) % 100)
    )
    assert sum(row.n_tokens for row in sequences) == len(stream)
    assert [piece.doc_id for piece in sequences[0].boundaries] == EDGE_CASE_IDS[:6]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_plane_compression_round_trips_and_detects_corruption(dtype, plane_bits):
    ids = np.random.default_rng(3).integers(
        0, np.iinfo(dtype).max, 1003, dtype, endpoint=True
    )
    planes = compress_planes(ids, plane_bits, level=1)
    assert len(planes) == 8 * ids.itemsize // plane_bits
    assert decompress_planes(planes, plane_bits, len(ids)).tolist() == ids.tolist()

    # Flip one bit to deliberately corrupt the first plane.
    planes[0] = planes[0][:40] + bytes([planes[0][40] ^ 1]) + planes[0][41:]
    with pytest.raises(zstandard.ZstdError):
        decompress_planes(planes, plane_bits, len(ids))


def test_sample_corpus_round_trips_through_token_store(spark, sample_dir):
    texts = values(read_documents(spark, sample_dir), "doc_id", "text")
    encoded_docs = [[*token_ids(STORAGE_TOKENIZER, text), 1] for _, text in texts]
    assert values(stored_token_checksums(spark, sample_dir)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), ids, start in zip(
            texts, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_store_reads_edge_cases_by_document_and_range(
    spark, tmp_path, plane_bits
):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = vocabulary_path(STORAGE_TOKENIZER)
    store.write(
        make_edge_case_table(spark).sort("text"),
        tokenizer_path,
        chunk_size=999,
        plane_bits=plane_bits,
    )
    encoded_docs = [
        [*token_ids(STORAGE_TOKENIZER, text), 1] for text in EDGE_CASE_TEXTS
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = zip(
        EDGE_CASE_IDS, offsets, map(len, encoded_docs), map(as_bytes, encoded_docs)
    )
    assert values(store.documents()) == list(expected)

    stream = [token_id for ids in encoded_docs for token_id in ids]
    for start, end in [(3, 2500), (len(stream) - 1, len(stream) + 5), (10**9, 10**10)]:
        chunks = values(store.read_range(start, end))
        assert b"".join(chunk for _, chunk in chunks) == as_bytes(stream[start:end])
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_edge_case_table(spark), tokenizer_path)


def test_empty_tables(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = vocabulary_path(TRAINING_TOKENIZER)
    assert values(assemble_sequences(pack_documents(empty_df, tokenizer_path))) == []
    store = TokenStore(spark, str(tmp_path))
    store.write(empty_df, tokenizer_path)
    assert values(store.documents()) == values(store.index()) == []
