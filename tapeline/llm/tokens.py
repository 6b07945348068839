"""Text tokenization using the ``tokenizers`` library."""

import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapeline.llm.batches import (
    Ragged,
    WordCache,
    bounded_batches,
    build_byte_mask,
    sizes_to_offsets,
)
from tapeline.llm.corpus import cache_per_worker

_LETTER = build_byte_mask(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)
_TERMINATOR = build_byte_mask(b".,\n")
# In UTF-8, every whitespace character starts with a control byte, a space or one of these 4 bytes.
_VISIBLE = ~build_byte_mask([*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's one of the  best, they said.\n\n\tIn 2024 the café's, ... 3.5 km.\nOf the end. "


def _word_starts(texts: Ragged) -> np.ndarray:
    """Return split offsets: before a word's leading space and before its trailing terminator."""
    current_bytes = texts.values[:-1]
    next_bytes = texts.values[1:]
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & _VISIBLE[next_bytes]
    is_boundary[1:-1] |= _LETTER[current_bytes] & _TERMINATOR[next_bytes]
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """A tokenizer wrapper that produces the same ids but only tokenizes uncached words.

    Falls back to encoding whole texts if splitting a probe text into words changes its ids.
    Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # The post-processor would add special tokens and trim the offsets used to separate words.
        self._tokenizer.post_processor = None
        self._dtype = dtype
        self._memo = WordCache(self._new_words)
        probe = pa.array([_PROBE_TEXT])
        self._keeps_words_apart = (
            self._by_word(probe).to_binary() == self._whole(probe).to_binary()
        )

    def _whole(self, texts: pa.Array) -> Ragged:
        encodings = (self._tokenizer.encode(text.as_py()) for text in texts)
        ids = [np.array(encoding.ids, self._dtype).tobytes() for encoding in encodings]
        return Ragged.of(pa.array(ids, pa.binary()), self._dtype)

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching space-prefixed words because tokenizer calls are expensive."""
        data, offsets = Ragged.of(words)
        second_byte = np.append(data, np.uint8(0))[offsets[:-1] + 1]
        can_batch = (
            (data[offsets[:-1]] == ord(" "))
            & (np.diff(offsets) > 1)
            & _VISIBLE[second_byte]
        )
        can_batch[::_WORDS_PER_CALL] = False
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = array("I"), array("q")
        for start, end in pairwise(
            [*np.flatnonzero(~can_batch).tolist(), len(strings)]
        ):
            encoding = self._tokenizer.encode("".join(strings[start:end]))
            spans, char_offsets = encoding.offsets, accumulate(
                map(len, strings[start : end - 1])
            )
            id_offsets.append(len(ids))
            id_offsets.extend(
                [len(ids) + bisect_left(spans, (offset,)) for offset in char_offsets]
            )
            ids.extend(encoding.ids)
        return Ragged(
            np.array(ids, self._dtype), np.append(id_offsets, len(ids))
        ).to_binary()

    def _by_word(self, strings: pa.Array) -> Ragged:
        texts = Ragged.of(strings)
        starts = _word_starts(texts)
        ids = Ragged.of(
            self._memo(Ragged(texts.values, starts).to_binary()), self._dtype
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._keeps_words_apart:
            return self._by_word(texts)
        return self._whole(texts)


class SharedTokenizer(NamedTuple):
    """A tokenizer for use in Spark tasks. ``dtype`` is the narrowest type that holds its ids."""

    dtype: str
    encoder: Callable[[], CachingEncoder]

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch], end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield size-bounded batches with the ids of each ``text``, appending ``end_id`` if set."""
        for batch in bounded_batches(batches, max_bytes=8 << 20):
            ids = self.encoder().encode(batch["text"])
            if end_id is not None:
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                ids = Ragged(terminated_ids, sizes_to_offsets(ids.sizes + 1))
            yield batch, ids


def broadcast_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Broadcast a tokenizer's JSON file so that executors do not need a local copy."""
    json_text = Path(path).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(Tokenizer.from_str(json_text).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    return SharedTokenizer(
        dtype, cache_per_worker(spark, CachingEncoder, json_text, dtype)
    )


def tokenizer_version(path: str) -> str:
    """Return a version string built from the tokenizer file's name and content hash."""
    return f"{Path(path).stem}@{sha256(Path(path).read_bytes()).hexdigest()[:12]}"
