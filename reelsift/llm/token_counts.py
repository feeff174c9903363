"""Token counting for byte-level BPE using vectorized merges.

The pre-tokens of a batch are stored in one ragged array of symbols. Each iteration applies the lowest-ranked merge of
every pre-token at once. A pre-token is removed when no merge applies to it, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelsift.llm.corpus import Columns, map_text_features, select_texts
from reelsift.llm.ragged import RaggedArray
from reelsift.llm.tokenizing import ChunkCache, broadcast_tokenizer, split_chunks
from reelsift.llm.words import to_bytes


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, in one pass without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in the text
    counts as one token. Null and empty texts count as 0, and long texts are not truncated. Duplicate rows and null ids
    are counted like any other row, extra columns are ignored, and empty input returns an empty result.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _require_plain_byte_bpe(json.loads(definition.value))

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": to_bytes(texts).lengths,
            "n_tokens": _get_worker_counter(definition.value).count(texts),
        }

    return map_text_features(
        select_texts(docs), count_batch, "n_bytes bigint, n_tokens bigint"
    )


class MergeTable:
    """Lookup table of BPE merges, built from ``(left id, right id, merged id)`` tuples in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_merge = len(merges)

    def surviving_symbols(self, symbols: RaggedArray) -> np.ndarray:
        """Count the symbols left in each row after applying all merges. Rows must be non-empty."""
        counts = np.zeros(len(symbols), np.int64)
        active_rows = np.arange(len(symbols))
        symbols = symbols.with_values(symbols.values.astype(np.int64))
        ranks = self._ranks(symbols.values, np.arange(len(symbols.values)))
        while len(active_rows):
            ranks[symbols.offsets[1:] - 1] = self._no_merge
            lengths = symbols.lengths
            min_ranks = np.minimum.reduceat(ranks, symbols.offsets[:-1])
            counts[active_rows] = lengths
            has_merge = min_ranks < self._no_merge
            keep_mask = np.repeat(has_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols.values[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            ranks[positions] = ranks[positions - 1] = -1

            symbols = symbols.where(keep_mask)
            ranks = ranks[keep_mask]
            active_rows = active_rows[has_merge]
            symbols = RaggedArray.from_lengths(
                symbols.values, symbols.lengths[has_merge]
            )
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols.values, stale_positions)
        return counts

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, self._no_merge, ranks)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class TokenCounter:
    """Batch token counter for a byte-level BPE tokenizer, built from its JSON ``definition``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        alphabet = {
            ord(token): token_id for token, token_id in vocab.items() if len(token) == 1
        }
        self._id_of_character = np.zeros(max(alphabet) + 1, np.int64)
        self._id_of_character[list(alphabet)] = list(alphabet.values())
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Use the library's pre-tokenizer so that the letter and digit classes match its Unicode version.
        self._pre_tokenize = Tokenizer.from_str(
            definition
        ).pre_tokenizer.pre_tokenize_str
        self._cache = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, codes = split_chunks(texts)
        return codes.with_values(
            self._cache.lookup(chunks).flatten().to_numpy()[codes.values]
        ).sums()

    def _count_chunks(self, chunks: pa.Array) -> RaggedArray:
        pre_tokens, offsets, n_special = [], [0], []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            text_parts = self._special.split(chunk)
            pre_tokens += [
                token for part in text_parts for token, _ in self._pre_tokenize(part)
            ]
            offsets.append(len(pre_tokens))
            n_special.append(len(text_parts) - 1)
        codepoints = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = RaggedArray.from_lengths(
            self._id_of_character[codepoints],
            np.fromiter(map(len, pre_tokens), np.int64),
        )
        counts = (
            RaggedArray(
                self._merges.surviving_symbols(symbols), np.array(offsets)
            ).sums()
            + n_special
        )
        return RaggedArray(counts, np.arange(len(counts) + 1))


@functools.lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _require_plain_byte_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError("token counting needs a plain byte-level BPE tokenizer")
