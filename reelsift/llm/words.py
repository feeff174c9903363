"""Vectorized 64-bit hashing of words, shingles and character n-grams for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.llm.ragged import RaggedArray, index_in, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CACHE_BLOCK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, using the constants of the SplitMix64 finalizer."""
    mixed = np.empty_like(values)
    for start in range(0, len(values), _CACHE_BLOCK_SIZE):
        src = values[start : start + _CACHE_BLOCK_SIZE]
        dst = mixed[start : start + _CACHE_BLOCK_SIZE]
        np.bitwise_xor(src, src >> 30, out=dst)
        dst *= 0xBF58476D1CE4E5B9
        dst ^= dst >> 27
        dst *= 0x94D049BB133111EB
        dst ^= dst >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes well-mixed hashes like a separate hash function."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def to_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_strings(texts: RaggedArray) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array. The inverse of ``to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``folded[starts[i]:stops[i]]``, and text ``j`` has the words ``offsets[j]:offsets[j + 1]``."""

    folded: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str = string.whitespace) -> Words:
        """Split on ASCII ``separators`` and lowercase A-Z, preserving the byte offsets of ``texts``."""
        raw = to_bytes(texts)
        from_chars = string.ascii_uppercase + separators
        to_chars = string.ascii_lowercase + " " * len(separators)
        translation_table = bytes.maketrans(from_chars.encode(), to_chars.encode())
        folded = np.frombuffer(
            raw.values.tobytes().translate(translation_table), np.uint8
        )
        in_word = folded != _SPACE
        continues_word = np.zeros(len(folded) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[raw.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(folded, starts, stops, np.searchsorted(starts, raw.offsets))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Apply Unicode lowercasing, then split on ASCII whitespace and punctuation."""
        return cls.split(pc.utf8_lower(texts), string.whitespace + string.punctuation)

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            _hash_spans(self.folded, self.starts, self.stops), self.offsets
        )

    def distinct(self) -> tuple[pa.Array, RaggedArray]:
        """Dictionary-encode the batch, returning the distinct words and each text's indices into them."""
        word_bytes = RaggedArray.from_lengths(
            self.folded[self.folded != _SPACE], self.stops - self.starts
        )
        encoded = to_strings(word_bytes).dictionary_encode()
        return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), self.offsets)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    combined = np.zeros_like(hashes)
    for offset, multiplier in enumerate(odd_multipliers(width)[: len(hashes)]):
        combined[: len(hashes) - offset] += hashes[offset:] * multiplier
    return mix64(combined)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles, in order. Texts with fewer words produce no shingles."""
    return words.with_values(rolling_hashes(words.values, width)).heads(
        words.lengths - width + 1
    )


def first_occurrences(hashes: RaggedArray) -> np.ndarray:
    """For each hash, return the index into ``values`` of its first occurrence in the same row."""
    keys = hashes.values + mix64(np.arange(len(hashes), dtype=np.uint64)).repeat(
        hashes.lengths
    )
    sorted_keys = np.sort(keys)
    first_indices = np.arange(len(keys))
    duplicate_indices = np.flatnonzero(
        index_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]) >= 0
    )
    first_indices[duplicate_indices] = duplicate_indices[
        index_in(keys[duplicate_indices], keys[duplicate_indices])
    ]
    return first_indices


def hash_whole_words(words: pa.Array) -> RaggedArray:
    """Return one hash per word, distinct from the hash of an n-gram with the same characters."""
    raw = to_bytes(words)
    hashes = ~_hash_spans(raw.values, raw.offsets[:-1], raw.offsets[1:])
    return RaggedArray(hashes.view(np.int64), np.arange(len(words) + 1))


def hash_char_ngrams(words: pa.Array, size: int) -> RaggedArray:
    """Hash each word's character n-grams of length ``size``, after padding the word with a space on each side."""
    raw = to_bytes(words)
    word_bounds = np.concatenate([raw.offsets[:-1], raw.offsets[1:]])
    padded = RaggedArray.from_lengths(
        np.insert(raw.values, word_bounds, _SPACE), raw.lengths + 2
    )
    char_bounds = np.flatnonzero(np.append(padded.values & 0xC0 != 0x80, True))
    word_starts = np.searchsorted(char_bounds, padded.offsets)
    counts = np.maximum(np.diff(word_starts) - size + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], counts)
    hashes = _hash_spans(
        padded.values, char_bounds[ngram_starts], char_bounds[ngram_starts + size]
    )
    return RaggedArray.from_lengths(hashes.view(np.int64), counts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. Most need a single load, and longer ranges are also vectorized."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def load(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(limits - positions, 8)]
        )

    lengths = stops - starts
    hashes = mix64(load(starts, stops)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_loads = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_loads)
    offsets = 8 * concat_ranges(1, n_loads)
    tail_hashes = mix64(
        load(starts[span_indices] + offsets, stops[span_indices])
        ^ mix64(offsets.astype(np.uint64))
    )
    hashes[long_spans] += RaggedArray.from_lengths(tail_hashes, n_loads).sums()
    return mix64(hashes)
