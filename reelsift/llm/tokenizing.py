"""Cached tokenization that produces the same ids as the ``tokenizers`` library at a fraction of the cost per byte.

Texts are split into chunks, typically a word and its leading whitespace. Each worker keeps a bounded cache and only
tokenizes the chunks that miss it. Cache hits are copied using vectorized array operations.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelsift.llm.ragged import RaggedArray, chunk_boundaries
from reelsift.llm.words import to_bytes, to_strings

CACHE_BYTES = 24 * 1024 * 1024

_ENCODE_BATCH_BYTES = 4 * 1024
_SEPARATOR = " ~"
_JOINABLE_PATTERN = r"^[ \n][^~]*[!-}\x{C0}-\x{7FF}]$"
_PROBE_TEXT = "It's one  line.\nA second,\r\n\n\tcafé au lait: 1 234 (x) \n of the end, e.g. example.com. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so that executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def id_type(as_bytes: bool) -> str:
    return "binary" if as_bytes else "array<int>"


def id_column(ids: RaggedArray, as_bytes: bool) -> pa.Array:
    """Convert rows of ids to Arrow lists, or to little-endian uint32 bytes that a loader can view without parsing."""
    return (
        pa.array([row.astype("<u4").tobytes() for row in ids], pa.binary())
        if as_bytes
        else ids.to_arrow()
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts into chunks and return the distinct chunks and each text's indices into them.

    Splits before ASCII whitespace that follows a known non-whitespace character (printable ASCII, or U+00C0 to
    U+07FF), and before a comma or period that follows a-z. Texts are not split anywhere else.
    """
    raw = to_bytes(texts)
    data = raw.values
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_whitespace[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[raw.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = to_strings(RaggedArray(data, bounds)).dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(bounds, raw.offsets)
    )


class ChunkCache:
    """Cache of the integer lists that ``compute`` returns for each chunk, bounded by ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], RaggedArray], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._rows = pa.array([], pa.list_(pa.int32()))

    def lookup(self, chunks: pa.Array) -> pa.ListArray:
        """Return the row for each chunk, computing and caching any misses. ``chunks`` must be distinct."""
        # Evict the newer half when the cache is full, since frequent chunks tend to be cached early.
        while self._chunks.nbytes + self._rows.nbytes > self._max_bytes:
            half = len(self._chunks) // 2
            self._chunks, self._rows = self._chunks[:half], self._rows[:half]
        query_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        slots = np.full(len(chunks), -1)
        slots[query_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = chunks.take(misses)
            new_rows = self._compute(new_chunks).to_arrow().cast(self._rows.type)
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._rows = pa.concat_arrays([self._rows, new_rows])
        return self._rows.take(slots)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each text without added special tokens, truncation or padding, then appends ``end_id``."""

    definition: Broadcast
    end_id: int
    vocabulary_size: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        max_id = max(end_id, *Tokenizer.from_file(path).get_vocab().values())
        return cls(broadcast_tokenizer(spark, path), end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null or empty text encodes to just ``end_id``."""
        ids = _get_worker_tokenizer(self.definition.value).encode(texts)
        return RaggedArray.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


class CachingTokenizer:
    """Batch tokenizer that caches token ids per chunk, built from a JSON ``definition``."""

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._divider_ids = self._encode_each([_SEPARATOR]).values
        self._cache = ChunkCache(self._encode_unseen)
        # If tokens span chunk boundaries, this check fails and we fall back to encoding whole texts.
        self._chunks_are_independent = len(self._divider_ids) > 0 and np.array_equal(
            self._encode_by_chunks(pa.array([_PROBE_TEXT])).values,
            self._encode_each([_PROBE_TEXT]).values,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._chunks_are_independent:
            return self._encode_by_chunks(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_by_chunks(self, texts: pa.Array) -> RaggedArray:
        chunks, codes = split_chunks(texts)
        ids = RaggedArray.from_arrow(self._cache.lookup(chunks).take(codes.values))
        return RaggedArray(ids.values, ids.offsets[codes.offsets])

    def _encode_unseen(self, chunks: pa.Array) -> RaggedArray:
        is_joinable = pc.match_substring_regex(chunks, _JOINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        bounds = chunk_boundaries(
            to_bytes(chunks).lengths[is_joinable], _ENCODE_BATCH_BYTES
        )
        parts = [
            self._encode_joined(batch.tolist())
            for batch in RaggedArray(strings[is_joinable], np.array(bounds))
        ]
        parts.append(self._encode_each(strings[~is_joinable].tolist()))
        return RaggedArray.stack(parts).take(
            np.argsort(np.argsort(~is_joinable, stable=True), stable=True)
        )

    def _encode_joined(self, chunks: list[str]) -> RaggedArray:
        """Encode chunks as one string with a separator after each, which halves the library's cost per chunk."""
        ids = self._encode_each([_SEPARATOR.join(chunks) + _SEPARATOR]).values
        separator_len = len(self._divider_ids)
        stops = np.flatnonzero(ids == self._divider_ids[-1]) + 1
        if len(stops) != len(chunks):
            return self._encode_each(chunks)
        segments = RaggedArray(ids, np.append(0, stops))
        return segments.heads(segments.lengths - separator_len)

    def _encode_each(self, strings: list[str]) -> RaggedArray:
        rows = [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return RaggedArray.from_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32), [len(row) for row in rows]
        )


@functools.lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> CachingTokenizer:
    """Return one tokenizer per Python worker so that its cache is reused across tasks."""
    return CachingTokenizer(definition)
