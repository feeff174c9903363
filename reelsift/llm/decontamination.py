"""Benchmark decontamination with spaced seeds, which finds test items even where some words were replaced.

A seed hashes two blocks of words and ignores those between them: ``######``, ``###---###``, ``###------###`` and so on.
A span of ``s + 2`` blocks with at most ``s`` substitutions has two intact blocks, so one of ``s + 1`` masks is
guaranteed to match. Documents and items are joined on seed, and each candidate match is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import (
    Columns,
    map_partitions,
    slice_batches,
    text_key,
    select_texts,
    join_results,
)
from reelsift.llm.ragged import RaggedArray
from reelsift.llm.words import Words, odd_multipliers, rolling_hashes
from reelsift.session import materialize

# Only the Bloom filter of benchmark seeds is broadcast. If a very large benchmark saturates it, more false positives
# reach the join, but the result is unchanged.
MAX_FILTER_WORDS = 1 << 21

_SEEDS_SCHEMA = "seed bigint, doc_id bigint, text_key bigint, position int, n_words int, context array<int>"
_BLOOM_SHIFTS = (0, 6, 12)
_SEEDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Decontaminator:
    """Detect and drop documents that overlap benchmark items.

    A document overlaps an item if ``window`` aligned words of both differ in at most ``substitutions`` positions.
    Case and ASCII punctuation are ignored, and positions past the end of a text count as mismatches, so by default 13
    consecutive matching words suffice. An item shorter than the window must match over its full length, with the
    allowed substitutions scaled proportionally and capped to leave two blocks intact. Items shorter than two blocks
    never match.

    Null and empty texts never match, and long texts are not truncated. Each row is evaluated on its own text, even if
    its id is null or duplicated. Other columns are ignored. An empty benchmark flags no documents.
    """

    window: int = 16
    substitutions: int = 3

    def __post_init__(self) -> None:
        if not self.substitutions + 2 <= self.window <= 32:
            raise ValueError(
                "the window needs two more words than substitutions, and at most 32"
            )

    @property
    def block(self) -> int:
        return self.window // (self.substitutions + 2)

    @property
    def _lead(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - 2 * self.block

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per overlapping document and benchmark item, with the overlap's word range ``start:stop``.

        ``benchmark`` must have the columns ``item_id`` and ``text``.
        """
        items = select_texts(
            benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct(),
            text_key(),
        )
        item_seeds = materialize(
            map_partitions(items, self._seeds, _SEEDS_SCHEMA).selectExpr(
                "seed",
                "doc_id AS item_id",
                "n_words AS item_words",
                "context AS item_context",
            )
        )
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )
        seeds = map_partitions(
            select_texts(docs, text_key()),
            lambda batches: self._seeds(batches, bloom.value),
            _SEEDS_SCHEMA,
        )
        # The matches feed a partial aggregation, so adaptive execution can split partitions skewed by a frequent seed.
        matches = self._verified(seeds.join(item_seeds, "seed"))
        span_bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
        return matches.groupBy("doc_id", "text_key", "item_id").agg(*span_bounds)

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(doc_id, contaminated, n_items, overlaps)`` for every row of ``docs``."""
        overlaps = F.coalesce("overlaps", F.array())
        return self._marked(docs, benchmark).select(
            "doc.doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.size(overlaps).alias("n_items"),
            overlaps.alias("overlaps"),
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows of ``docs`` that overlap any benchmark item."""
        return self._marked(docs, benchmark).where("overlaps IS NULL").select("doc.*")

    def _marked(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        overlap_list = F.sort_array(
            F.collect_list(F.struct("item_id", "start", "stop"))
        ).alias("overlaps")
        overlaps_by_doc = (
            self.overlaps(docs, benchmark)
            .groupBy("doc_id", "text_key")
            .agg(overlap_list)
        )
        return join_results(docs, materialize(overlaps_by_doc))

    def _seeds(
        self, batches: Iterator[pa.RecordBatch], bloom: np.ndarray | None = None
    ) -> Iterator[Columns]:
        """Yield the seed and surrounding word hashes for every mask and position, filtered by ``bloom`` if given."""
        context_offsets = np.arange(-self._lead, self.window)
        for batch in slice_batches(batches):
            words = Words.normalized(batch["text"]).hashes()
            block_hashes = rolling_hashes(words.values, self.block)
            # Force hashes to be odd, reserving 0 as padding for positions outside the text.
            short_hashes = words.values.astype(np.int32) | 1
            for mask, multiplier in enumerate(
                odd_multipliers(self.substitutions + 1), 1
            ):
                distance = mask * self.block
                seeds = block_hashes[:-distance] * multiplier + block_hashes[distance:]
                candidates = (
                    np.arange(len(seeds))
                    if bloom is None
                    else _probe_bloom_filter(seeds, bloom)
                )
                for idx in np.array_split(
                    candidates, len(candidates) // _SEEDS_PER_BATCH + 1
                ):
                    row = np.searchsorted(words.offsets, idx, "right") - 1
                    fits_in_row = idx + distance + self.block <= words.offsets[row + 1]
                    idx, row = idx[fits_in_row], row[fits_in_row]
                    start = words.offsets[row]
                    stop = words.offsets[row + 1]
                    positions = idx[:, None] + context_offsets
                    in_bounds = (positions >= start[:, None]) & (
                        positions < stop[:, None]
                    )
                    context = short_hashes.take(positions, mode="clip") * in_bounds
                    yield {
                        name: batch[name].take(row) for name in ("doc_id", "text_key")
                    } | {
                        "seed": seeds[idx].view(np.int64),
                        "position": idx - start,
                        "n_words": stop - start,
                        "context": RaggedArray.from_lengths(
                            context.ravel(), np.full(len(idx), len(context_offsets))
                        ).to_arrow(),
                    }

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates using a bitmask of matching context words, keeping the windows with enough matches."""
        indices = range(self._lead + self.window)
        bitmask = " | ".join(
            f"if(context[{i}] = item_context[{i}] AND context[{i}] != 0, {1 << i}L, 0L)"
            for i in indices
        )
        n_words = f"least(item_words, {self.window})"
        max_mismatches = f"least({n_words} * {self.substitutions} div {self.window}, {n_words} div {self.block} - 2)"
        windows = (
            f"equal & {(1 << self.window) - 1 << shift}L"
            for shift in range(self._lead + 1)
        )
        matched_bits = " | ".join(
            f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
        )
        compared = candidates.withColumns(
            {
                "equal": F.expr(bitmask),
                "needed": F.expr(f"{n_words} - {max_mismatches}"),
            }
        )
        # explode() blocks predicate pushdown into the join, which would repeat the comparison for every window.
        return (
            compared.withColumn("matched", F.explode(F.array(F.expr(matched_bits))))
            .where("matched != 0")
            .withColumn(
                "start",
                F.expr(
                    f"position - {self._lead} + length(bin(matched & -matched)) - 1"
                ),
            )
            .withColumn(
                "stop", F.expr(f"position - {self._lead} + length(bin(matched))")
            )
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter with about one 64-bit word per seed.

    A seed's high 32 bits select the word, and its low bits select three bits to set.
    """
    n_words = min(1 << seeds.count().bit_length(), MAX_FILTER_WORDS)
    word_index = F.shiftrightunsigned("seed", 32) % n_words
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_SHIFTS
        )
    )
    nonzero_words = (
        seeds.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    seeds = seeds.view(np.int64)
    words = bloom[seeds >> 32 & len(bloom) - 1]
    all_set = 1
    for shift in _BLOOM_SHIFTS:
        all_set = all_set & words >> (seeds >> shift & 63)
    return np.flatnonzero(all_set)
