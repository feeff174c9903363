"""Substring deduplication: find exact and near duplicates of passages in documents with a smaller id.

1. For each of several hash functions, compute the min-hash of every long subsequence of shingles using compact windows.
2. Assign each min-hash an owner, the first document that contains it. A passage shared by millions of documents
   therefore costs one pre-aggregated minimum and one comparison per copy.
3. Use an interval join to find the subsequences whose windows point to the same source under enough hash functions.
4. Co-partition each candidate excerpt with its source and verify it by exact Jaccard similarity.
5. Min-hashes owned by other documents can mask the true source. To find every exact duplicate, compare a subsequence
   that owns none of its min-hashes with all their owners, and then with other such subsequences by content hash.
6. The source of a near duplicate can be masked too. Count the shingles around all shared min-hashes, then compare each
   region that may still contain duplicate words with the earlier documents containing its rarest shingles (its probes),
   until it is removed or no candidates remain. Skip sources that share too few shingles with unresolved regions, and
   keep only the first of any equivalent sources. Stream the rest against the regions in tiles of bounded size, and
   verify only those that could remove additional words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.llm.alignment import SourceIndex
from reelsift.llm.compact_windows import Windows, compact_windows
from reelsift.llm.corpus import (
    Columns,
    map_partitions,
    map_texts,
    split_batches_by_key,
    materialize_and_release_shuffles,
    slice_batches,
    text_key,
    select_texts,
    join_results,
)
from reelsift.llm.probes import (
    choose_probes,
    dense_layouts,
    min_required_matches,
    rows_to_probe,
)
from reelsift.llm.ragged import (
    RaggedArray,
    covered_intervals,
    list_lengths,
    concat_ranges,
)
from reelsift.llm.recurrences import (
    KeyStats,
    cluster_by_block,
    map_with_key_stats,
    find_recurring_keys,
    task_count,
    assign_blocks,
)
from reelsift.llm.screening import CandidateRegion, SourceFilter
from reelsift.llm.words import (
    Words,
    mix64,
    odd_multipliers,
    hash_shingles,
    to_bytes,
    to_strings,
)
from reelsift.operators.blocks import row_slices
from reelsift.operators.joins import broadcast_if_small, fits_broadcast
from reelsift.session import materialize

PASSAGES_SCHEMA = """doc_id bigint, text_key bigint, start int, stop int, source_id bigint, similarity double,
    runs array<struct<start: int, stop: int>>"""

_CANDIDATES_SCHEMA = """doc_id bigint, text_key bigint, block int, text string,
    leads array<struct<start: int, stop: int, source_id: bigint>>, foreign array<struct<start: int, stop: int>>,
    shared array<struct<start: int, stop: int>>, follows boolean"""
# The arrays in each entry of `leads` describe the shingles that also occur in an earlier document.
_PENDING_SCHEMA = """doc_id bigint, text_key bigint, text string, cut array<struct<start: int, stop: int>>,
    leads array<struct<start: int, stop: int, fewest: int, leaders: array<bigint>, place: array<int>,
    key: array<bigint>, n_holders: array<bigint>, first_id: array<bigint>, is_probe: array<boolean>>>"""
_TEXT_KEY_COLUMNS = ["doc_id", "text_key"]
_CLEANED_TEXTS_SCHEMA = "text string, n_words bigint, n_removed_words bigint"
# If a source's excerpts exceed this many words, verification is split across several tasks.
WORDS_PER_TASK = 20_000
# Approximate tile size: words of unresolved regions, and sources streamed against them in small batches.
WORDS_PER_TILE = 100_000
SOURCES_PER_TILE = 8192
_SOURCES_PER_BATCH = 256
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class PassageDeduplicator:
    """Deduplicate passages of at least ``min_words`` words with a shingle Jaccard similarity of at least ``similarity``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A passage begins and ends with a shingle from its
    source. Exact duplicates are always found. Near duplicates are searched for wherever one of ``n_hashes`` min-hashes
    collides, regardless of which other documents contain it. Sources that own ``min_collisions`` of them are tried first.

    An unmatched phrase within a passage (seven or more words by default) lowers its similarity but is not removed.
    Only the runs on either side of it are removed, however short they are.

    Null, empty and short texts yield no passages, and long texts are searched in full. Among identical passages, the one
    in the document with the smallest id is the source. Duplicates within one ``doc_id`` (including duplicate rows), rows
    with a null id and extra columns are ignored. Empty input produces empty output.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 6
    min_collisions: int = 3

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate passage, with its word range ``start:stop``, source id and similarity.

        ``runs`` lists the word ranges to remove: the whole passage except its unmatched phrases.
        """
        candidates = self._suspects(select_texts(docs).where("doc_id IS NOT NULL"))
        excerpts = self._excerpts(
            candidates.where(F.size("leads") > 0), "source_id", "bigint"
        )
        verified = materialize_and_release_shuffles(
            self._verified(
                excerpts,
                self._sources(candidates.select(F.inline("leads")), candidates),
            )
        )
        similar, verbatim = (
            verified.where(F.col("verbatim") == flag).drop("verbatim")
            for flag in (False, True)
        )
        exact = verbatim.union(self._exact_rest(candidates, verbatim)).alias("exact")
        near = similar.alias("near")
        same_text = F.expr(
            "exact.doc_id = near.doc_id AND exact.text_key = near.text_key"
        )
        within_run = F.expr(
            "exists(near.runs, run -> run.start <= exact.start AND exact.stop <= run.stop)"
        )
        uncovered_exact = exact.join(near, same_text & within_run, "anti")
        return self._with_near_rest(
            candidates,
            materialize_and_release_shuffles(similar.union(uncovered_exact).distinct()),
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, passages, text, n_words, n_removed_words)`` per row, with duplicates removed from the text.

        ``passages`` lists each removed run, with the source and similarity of the passage it belongs to.
        """
        annotated = self._marked(select_texts(docs)).select("doc.*", "passages")

        def clean_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "passages": batch["passages"],
            } | _remove_passages(batch)

        return map_texts(
            annotated,
            clean_batch,
            StructType(
                [
                    *annotated.drop("text").schema,
                    *StructType.fromDDL(_CLEANED_TEXTS_SCHEMA),
                ]
            ),
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with duplicate passages removed from ``text``, dropping documents that lose all their words.

        If an ``n_chars`` column exists, it is updated to the new length of each modified text.
        """
        doc = F.col("doc")
        doc_without_text = doc.withField("text", F.lit("")).alias("doc")
        annotated = self._marked(docs).select(
            doc_without_text, doc["text"].cast("string").alias("text"), "passages"
        )

        def clean_batch(batch: pa.RecordBatch) -> Columns:
            return {"doc": batch["doc"]} | _remove_passages(batch)

        cleaned = map_texts(
            annotated,
            clean_batch,
            StructType(
                [annotated.schema["doc"], *StructType.fromDDL(_CLEANED_TEXTS_SCHEMA)]
            ),
        )
        updated = doc.withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            new_length = F.when(F.col("n_removed_words") > 0, F.length("text"))
            updated = updated.withField(
                "n_chars", F.coalesce(new_length, doc["n_chars"])
            )
        return (
            cleaned.where("n_removed_words < greatest(n_words, 1)")
            .select(updated.alias("doc"))
            .select("doc.*")
        )

    def _marked(self, docs: DataFrame) -> DataFrame:
        passages = F.sort_array(
            F.collect_set(F.struct("start", "stop", "source_id", "similarity"))
        ).alias("passages")
        runs = self.find(docs).select(
            "doc_id", "text_key", F.inline("runs"), "source_id", "similarity"
        )
        passages_by_text = materialize(runs.groupBy("doc_id", "text_key").agg(passages))
        return join_results(docs, passages_by_text).withColumn(
            "passages", F.coalesce("passages", F.array())
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(Words.split(texts).hashes(), self.shingle_words)

    def _windows(self, texts: pa.Array) -> Windows:
        return compact_windows(
            self._shingles(texts), self.width, odd_multipliers(self.n_hashes)
        )

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return the texts that share a min-hash with another document, along with their candidate intervals.

        ``leads`` lists intervals of start positions that point to a source, and ``foreign`` lists those whose min-hashes
        are all owned by earlier documents. ``shared`` covers the shingles around min-hashes found in any other document.
        ``follows`` is true if an earlier document contains one of those min-hashes.
        """

        def list_min_hashes(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, bool]:
            windows = self._windows(batch["text"])
            return mix64(windows.min_hash), windows.row, True

        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        texts = assign_blocks(texts.select("*", text_key()), n_bytes)
        n_windows = 2 * self.n_hashes * n_bytes // (_BYTES_PER_WORD * (self.width + 1))
        # Recomputing the windows is cheaper than storing them.
        owners = find_recurring_keys(
            cluster_by_block(texts), list_min_hashes, n_windows
        )
        return map_with_key_stats(
            texts, owners, self._join_intervals, _CANDIDATES_SCHEMA
        )

    def _join_intervals(self, batch: pa.RecordBatch, owners: KeyStats) -> Columns:
        windows = self._windows(batch["text"])
        doc_freqs, source_ids = owners.look_up(
            mix64(windows.min_hash), "n_holders", "first_id"
        )
        columns = windows.row, *windows.starts(self.width), source_ids
        row, starts, stops, source_ids = (column[doc_freqs > 0] for column in columns)
        shared_row, shared_start, shared_stop = covered_intervals(
            row, np.maximum(starts - self.width, 0), stops + 2 * self.width
        )
        is_foreign = source_ids < batch["doc_id"].to_numpy()[row]
        row, starts, stops, source_ids = (
            column[is_foreign] for column in (row, starts, stops, source_ids)
        )
        has_earlier_match = np.bincount(row, minlength=len(batch)) > 0

        foreign_row, foreign_start, foreign_stop = covered_intervals(
            row, starts, stops, self.n_hashes
        )
        n_started = np.searchsorted(
            foreign_row << 32 | foreign_start, row << 32 | stops
        )
        n_ended = np.searchsorted(
            foreign_row << 32 | foreign_stop, row << 32 | starts, "right"
        )
        weights = np.where(n_started > n_ended, self.min_collisions, 1)

        sources, source_idx = np.unique(source_ids, return_inverse=True)
        pairs, pair_idx = np.unique(row << 32 | source_idx, return_inverse=True)
        pair_idx, start, stop = covered_intervals(
            *(np.repeat(column, weights) for column in (pair_idx, starts, stops)),
            self.min_collisions,
        )
        # Pad the intervals so verification can reach a passage's true boundaries and span gaps with too few collisions.
        pair_idx, start, stop = covered_intervals(
            pair_idx, np.maximum(start - self.width, 0), stop + self.width
        )
        row, source_id = pairs[pair_idx] >> 32, sources[pairs[pair_idx] & 0xFFFFFFFF]
        candidate_columns = {
            "leads": _unflatten(
                len(batch), row, start=start, stop=stop, source_id=source_id
            ),
            "foreign": _unflatten(
                len(batch), foreign_row, start=foreign_start, stop=foreign_stop
            ),
            "shared": _unflatten(
                len(batch), shared_row, start=shared_start, stop=shared_stop
            ),
            "follows": has_earlier_match,
        }
        candidate_rows = np.unique(shared_row)
        return {
            name: column.take(candidate_rows)
            for name, column in [
                *zip(batch.column_names, batch.columns),
                *candidate_columns.items(),
            ]
        }

    def _excerpts(
        self, texts: DataFrame, field_name: str, field_type: str
    ) -> DataFrame:
        """Extract the text of each interval in ``leads``, passing through the field named by ``field_name``."""

        def extract_excerpts(batch: pa.RecordBatch) -> Columns:
            words = Words.split(batch["text"])
            row, start, stop = _flatten(batch["leads"], "start", "stop")
            first = words.offsets[row] + start
            last = (
                np.minimum(
                    words.offsets[row] + stop + self.min_words - 1,
                    words.offsets[row + 1],
                )
                - 1
            )
            values = batch["leads"].flatten().field(field_name).filter(first <= last)
            row, start, first, last = (
                column[first <= last] for column in (row, start, first, last)
            )
            sizes = words.stops[last] - words.starts[first]
            excerpts = to_strings(
                RaggedArray.from_lengths(
                    words.folded[concat_ranges(words.starts[first], sizes)], sizes
                )
            )
            keys = {name: batch[name].take(row) for name in ("doc_id", "text_key")}
            return keys | {field_name: values, "start": start, "text": excerpts}

        schema = f"doc_id bigint, text_key bigint, {field_name} {field_type}, start int, text string"
        return map_texts(
            texts.select(*_TEXT_KEY_COLUMNS, "text", "leads"), extract_excerpts, schema
        )

    def _sources(self, leads: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the source texts referenced by ``leads``, with the number of salts (tasks) each one needs."""
        n_words = F.sum(F.col("stop") - F.col("start") + self.min_words)
        salt_counts = (
            leads.groupBy("source_id")
            .agg(F.ceil(n_words / WORDS_PER_TASK))
            .toDF("doc_id", "n_salts")
        )
        return candidates.select("doc_id", "text").join(
            broadcast_if_small(materialize(salt_counts)), "doc_id"
        )

    def _verified(self, excerpts: DataFrame, source_texts: DataFrame) -> DataFrame:
        sources = source_texts.where("n_salts > 0").select(
            F.col("doc_id").alias("source_id"), "n_salts", "text"
        )
        skewed_sources = materialize(
            sources.where("n_salts > 1").drop("text").distinct()
        )
        excerpt_salt = F.pmod(
            F.xxhash64("doc_id", "start"), F.coalesce("n_salts", F.lit(1))
        )
        salted_excerpts = excerpts.join(
            broadcast_if_small(skewed_sources), "source_id", "left"
        ).withColumn("salt", excerpt_salt)
        sources = sources.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        )
        partitioned = (
            salted_excerpts.unionByName(sources, allowMissingColumns=True)
            .drop("n_salts")
            .repartition("source_id", "salt")
        )
        ordered = partitioned.sortWithinPartitions("source_id", "salt", "doc_id")
        return map_partitions(
            ordered, self._verify, f"{PASSAGES_SCHEMA}, verbatim boolean"
        )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Verify excerpts against their source. Each source's texts (null ``doc_id``) must precede its excerpts."""
        source_id, source_indexes = None, {}
        for batch in slice_batches(batches):
            matches, hashes = [], self._shingles(batch["text"])
            for row, *hash_arrays in zip(
                batch.drop_columns("text").to_pylist(), hashes, self._contents(hashes)
            ):
                if row["source_id"] != source_id:
                    source_id, source_indexes = row["source_id"], {}
                if row["doc_id"] is None:
                    source_indexes[hash_arrays[0].tobytes()] = SourceIndex(*hash_arrays)
                    continue
                for source in source_indexes.values():
                    matches += [
                        row | passage
                        for passage in self._passages(
                            source, *hash_arrays, row["start"]
                        )
                    ]
            if matches:
                yield {
                    name: [passage[name] for passage in matches] for name in matches[0]
                }

    def _passages(
        self, source: SourceIndex, hashes: np.ndarray, contents: np.ndarray, offset: int
    ) -> Iterator[Columns]:
        similar = [
            (*result, False)
            for result in source.similar_stretches(hashes, self.width, self.similarity)
        ]
        verbatim = [
            ([(start, stop + self.width - 1)], 1.0, True)
            for start, stop in source.verbatim_starts(contents)
        ]
        for matched_ranges, similarity, is_verbatim in similar + verbatim:
            runs = [
                {"start": offset + low, "stop": offset + high + self.shingle_words - 1}
                for low, high in matched_ranges
            ]
            span = {"start": runs[0]["start"], "stop": runs[-1]["stop"], "runs": runs}
            yield span | {"similarity": similarity, "verbatim": is_verbatim}

    def _contents(self, hashes: RaggedArray) -> RaggedArray:
        """Compute the content hash of every minimum-length passage as a rolling sum of shingle hashes."""
        prefix_sums = np.cumsum(np.pad(hashes.values, (1, self.width - 1)))
        return hashes.with_values(
            prefix_sums[self.width :] - prefix_sums[: -self.width]
        ).heads(hashes.lengths - self.width + 1)

    def _exact_rest(self, candidates: DataFrame, verbatim: DataFrame) -> DataFrame:
        """Find exact duplicates among ``foreign`` subsequences that none of their min-hash owners contains verbatim."""

        def list_unmatched_subsequences(batch: pa.RecordBatch) -> Columns:
            contents = self._contents(self._shingles(batch["text"]))
            is_unmatched = np.zeros(len(contents.values), bool)
            for name, flag in (("foreign", True), ("settled", False)):
                row, start, stop = _flatten(batch[name], "start", "stop")
                lengths = np.maximum(np.minimum(stop, contents.lengths[row]) - start, 0)
                is_unmatched[concat_ranges(contents.offsets[row] + start, lengths)] = (
                    flag
                )
            keys = {
                name: batch[name].take(contents.row_numbers()[is_unmatched])
                for name in ("doc_id", "text_key")
            }
            return keys | {
                "content": contents.values[is_unmatched].view(np.int64),
                "start": contents.positions()[is_unmatched],
            }

        start_ranges = F.collect_set(
            F.struct("start", (F.col("stop") - self.min_words + 1).alias("stop"))
        ).alias("settled")
        matched_ranges = broadcast_if_small(
            materialize(verbatim.groupBy("doc_id", "text_key").agg(start_ranges))
        )
        annotated = (
            candidates.where(F.size("foreign") > 0)
            .drop("leads")
            .join(matched_ranges, ["doc_id", "text_key"], "left")
        )
        schema = "content bigint, doc_id bigint, text_key bigint, start int"
        subsequences = materialize_and_release_shuffles(
            map_texts(annotated, list_unmatched_subsequences, schema)
        )

        id_bounds = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
        owners = materialize(
            subsequences.groupBy("content").agg(*id_bounds).where("source_id < last_id")
        )
        duplicates = subsequences.join(owners, "content").where("source_id < doc_id")
        by_pair = duplicates.groupBy("doc_id", "text_key", "source_id").agg(
            F.collect_set("start").alias("starts")
        )

        def merge_adjacent_starts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                starts = RaggedArray.from_arrow(batch["starts"])
                row, start, stop = covered_intervals(
                    starts.row_numbers(), starts.values, starts.values + 1
                )
                keys = {
                    name: batch[name].take(row)
                    for name in ("doc_id", "text_key", "source_id")
                }
                spans = {"start": start, "stop": stop + self.min_words - 1}
                runs = _unflatten(len(row), np.arange(len(row)), **spans)
                yield keys | spans | {"similarity": np.ones(len(row)), "runs": runs}

        return map_partitions(by_pair, merge_adjacent_starts, PASSAGES_SCHEMA)

    def _with_near_rest(self, candidates: DataFrame, matches: DataFrame) -> DataFrame:
        """Extend ``matches`` with the passages whose source does not own their min-hashes.

        Each unresolved region is first compared only with its ``leaders``, the earliest documents containing its probes.
        This resolves most regions. The rest are compared with the remaining candidate sources in ascending id order.
        """

        def join_removed_runs(
            texts: DataFrame, passages: DataFrame
        ) -> tuple[DataFrame, bool]:
            """Return the texts with their removed runs in ``cut``, and whether the join preserves row order."""
            removed_runs = materialize(
                passages.groupBy(*_TEXT_KEY_COLUMNS).agg(
                    F.flatten(F.collect_set("runs")).alias("cut")
                )
            )
            can_broadcast = fits_broadcast(removed_runs)
            return (
                texts.drop("cut").join(
                    F.broadcast(removed_runs) if can_broadcast else removed_runs,
                    _TEXT_KEY_COLUMNS,
                    "left",
                ),
                can_broadcast,
            )

        def append_new_passages(
            passages: DataFrame, verified: DataFrame, texts: DataFrame
        ) -> DataFrame:
            return materialize_and_release_shuffles(
                passages.union(
                    _drop_redundant_passages(
                        verified,
                        texts.select(*_TEXT_KEY_COLUMNS, "cut").dropDuplicates(
                            _TEXT_KEY_COLUMNS
                        ),
                    )
                )
            )

        annotated, is_in_order = join_removed_runs(
            candidates.select(*_TEXT_KEY_COLUMNS, "block", "text", "shared", "follows"),
            matches,
        )
        n_shingles = (
            candidates.select(F.inline("shared"))
            .agg(F.sum(F.col("stop") - F.col("start")))
            .first()[0]
            or 0
        )
        shingle_stats = find_recurring_keys(
            annotated if is_in_order else cluster_by_block(annotated),
            self._shared_shingles,
            n_shingles,
        )
        pending = map_with_key_stats(
            annotated.where("follows"),
            shingle_stats,
            self._first_probes,
            _PENDING_SCHEMA,
        ).coalesce(task_count(shingle_stats))
        if pending.isEmpty():
            return matches

        leads = pending.select(*_TEXT_KEY_COLUMNS, F.inline("leads"))
        pairs = leads.select(
            *_TEXT_KEY_COLUMNS, "start", "stop", F.explode("leaders").alias("source_id")
        ).distinct()
        excerpts = (
            self._excerpts(pending, "stop", "int")
            .distinct()
            .join(pairs, [*_TEXT_KEY_COLUMNS, "start", "stop"])
        )
        matches = append_new_passages(
            matches,
            self._verified(excerpts.drop("stop"), self._sources(pairs, candidates)),
            pending,
        )
        pending = materialize_and_release_shuffles(
            map_texts(
                join_removed_runs(pending, matches)[0],
                self._next_probes,
                _PENDING_SCHEMA,
            )
        )
        if pending.isEmpty():
            return matches

        tiles = self._tiles(
            pending,
            self._distinct_holders(pending, shingle_stats, candidates),
            candidates,
        )
        return append_new_passages(
            matches, map_partitions(tiles, self._search_tiles, PASSAGES_SCHEMA), pending
        )

    def _distinct_holders(
        self, pending: DataFrame, shingle_stats: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return ``(doc_id, leaders)``: the earliest document for each layout around a probe, and those probes' leaders."""
        stat_columns = "key", "n_holders", "first_id"
        leads = pending.select(F.inline("leads")).select(
            "fewest", F.inline(F.arrays_zip(*stat_columns, "is_probe"))
        )
        min_matches = F.coalesce(
            F.min(F.when(F.col("is_probe"), F.col("fewest"))), F.lit(0)
        )
        pending_keys = leads.groupBy("key").agg(
            *(F.min(name).alias(name) for name in stat_columns[1:]),
            min_matches.alias("fewest"),
        )
        block_keys = shingle_stats.select("block", F.explode("key").alias("key")).join(
            pending_keys.hint("merge"), "key"
        )
        block_keys = block_keys.groupBy("block").agg(
            F.collect_list(F.struct(*pending_keys.columns)).alias("seen")
        )
        block_stats = materialize_and_release_shuffles(
            block_keys.select(
                "block", *(f"seen.{name}" for name in pending_keys.columns)
            )
        )

        def list_layouts(batch: pa.RecordBatch, key_stats: KeyStats) -> Columns:
            hashes = self._shingles(batch["text"])
            doc_freqs, first_ids, n_required = key_stats.look_up(
                hashes.values, "n_holders", "first_id", "fewest"
            )
            positions, layouts = dense_layouts(
                hashes, doc_freqs, n_required, self.similarity
            )
            columns = np.stack(
                [
                    batch["doc_id"].to_numpy()[hashes.row_numbers()[positions]],
                    first_ids[positions],
                    layouts,
                ]
            )
            is_new = np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))[
                : len(positions)
            ]
            return dict(zip(("doc_id", "leader", "layout"), columns[:, is_new]))

        texts = candidates.select("doc_id", "block", "text")
        doc_layouts = map_with_key_stats(
            texts,
            block_stats,
            list_layouts,
            "doc_id bigint, leader bigint, layout bigint",
        )
        earliest = doc_layouts.groupBy("leader", "layout").agg(
            F.min("doc_id").alias("doc_id")
        )
        return materialize_and_release_shuffles(
            earliest.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
        )

    def _tiles(
        self, pending: DataFrame, source_leaders: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Partition unresolved regions and sources into tiles whose rows all share one ``leader``.

        A leader's regions and sources are hash-bucketed separately, and each pair of buckets forms a ``tile``. Within a
        tile, regions come first, followed by sources in ascending id order.
        """
        leader = F.explode("leaders").alias("leader")
        keys = [*_TEXT_KEY_COLUMNS, "start", "stop"]
        leads = pending.select(*_TEXT_KEY_COLUMNS, "cut", F.inline("leads")).select(
            *keys, "cut", "leaders", "place", "is_probe"
        )
        n_words = F.sum(F.col("stop") - F.col("start") + self.min_words)
        region_aggs = F.ceil(n_words / WORDS_PER_TILE).alias("n_down"), F.max(
            "doc_id"
        ).alias("last_id")
        source_bucket_counts = (
            source_leaders.select(leader)
            .groupBy("leader")
            .agg(F.ceil(F.count("*") / SOURCES_PER_TILE).alias("n_across"))
        )
        grids = (
            leads.select("doc_id", "start", "stop", leader)
            .groupBy("leader")
            .agg(*region_aggs)
            .join(source_bucket_counts, "leader")
        )
        grids = broadcast_if_small(materialize(grids))

        def assign_bucket(n_buckets_col: str) -> Column:
            return F.pmod(F.xxhash64("doc_id"), F.col(n_buckets_col))

        def explode_buckets(n_buckets_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n_buckets_col) - 1))

        def assign_tiles(
            df: DataFrame, grid_row: Column, grid_column: Column
        ) -> DataFrame:
            bucketed = (
                df.select("*", leader).join(grids, "leader").where("doc_id <= last_id")
            )
            bucketed = bucketed.select(
                *df.columns,
                "leader",
                grid_row.alias("down"),
                grid_column.alias("across"),
            )
            return bucketed.select(
                F.xxhash64("leader", "down", "across").alias("tile"),
                "leader",
                *df.columns,
            )

        regions = (
            self._excerpts(pending, "stop", "int")
            .dropDuplicates(keys)
            .join(leads.dropDuplicates(keys), keys)
        )
        sources = candidates.select("doc_id", "text").join(
            broadcast_if_small(source_leaders), "doc_id"
        )
        sides = assign_tiles(
            regions, assign_bucket("n_down"), explode_buckets("n_across")
        ), assign_tiles(sources, explode_buckets("n_down"), assign_bucket("n_across"))
        partitioned = (
            sides[0]
            .unionByName(sides[1], allowMissingColumns=True)
            .repartition(task_count(pending), "tile")
        )
        return partitioned.sortWithinPartitions(
            "tile", F.col("start").isNull(), "doc_id", F.xxhash64("text")
        )

    def _search_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tile_batches in groupby(
            split_batches_by_key(slice_batches(batches), "tile"), itemgetter(0)
        ):
            regions = {}
            for _, batch in tile_batches:
                if n_regions := len(batch) - batch["start"].null_count:
                    regions |= self._open_stretches(batch[:n_regions])
                for source_slice in row_slices(
                    len(batch) - n_regions, _SOURCES_PER_BATCH
                ):
                    if regions and (
                        matches := self._meet(regions, batch[n_regions:][source_slice])
                    ):
                        yield {
                            name: [passage[name] for passage in matches]
                            for name in matches[0]
                        }

    def _open_stretches(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[CandidateRegion, Columns]]:
        hashes = self._shingles(batch["text"])
        rows = batch.drop_columns(["text", "place", "is_probe"]).to_pylist()
        positions = RaggedArray.from_arrow(batch["place"])
        probe_masks = positions.with_values(batch["is_probe"].flatten().to_numpy(False))
        for row, row_hashes, contents, row_positions, is_probe in zip(
            rows, hashes, self._contents(hashes), positions, probe_masks
        ):
            shared_positions = row_positions - row["start"]
            region = CandidateRegion(
                row_hashes,
                shared_positions,
                shared_positions[is_probe],
                self.width,
                self.shingle_words,
                self.similarity,
            )
            region.cut(_to_relative_runs(row.pop("cut") or [], row["start"]))
            yield region, row | {"contents": contents}

    def _meet(
        self, regions: dict[CandidateRegion, Columns], sources: pa.RecordBatch
    ) -> list[Columns]:
        """Return the matches against ``sources`` that remove additional words, and delete resolved ``regions`` in place.

        A region and a source that share several leaders are compared only under the smallest one.
        """
        hashes = self._shingles(sources["text"])
        source_ids = sources["doc_id"].to_numpy()
        matches = []
        source_filter = SourceFilter(hashes, list(regions))
        contents = self._contents(hashes)
        leaders = RaggedArray.from_arrow(sources["leaders"])
        get_source_index = cache(
            lambda source_row: SourceIndex(hashes[source_row], contents[source_row])
        )
        lacks_leader = cache(
            lambda leader: leaders.with_values(leaders.values == leader).sums() == 0
        )
        for region, row in list(regions.items()):
            uncompared_masks = [
                lacks_leader(leader)
                for leader in row["leaders"]
                if leader < row["leader"]
            ]
            keys = {name: row[name] for name in _TEXT_KEY_COLUMNS}
            n_matches_before = len(matches)
            for source_row in source_filter.promising(
                region,
                np.logical_and.reduce([source_ids < row["doc_id"], *uncompared_masks]),
            ):
                passages = self._passages(
                    get_source_index(source_row),
                    region.hashes,
                    row["contents"],
                    row["start"],
                )
                for passage in [
                    candidate
                    for candidate in passages
                    if region.has_left(
                        _to_relative_runs(candidate["runs"], row["start"])
                    )
                ]:
                    region.cut(_to_relative_runs(passage["runs"], row["start"]))
                    matches.append(
                        keys | passage | {"source_id": source_ids[source_row]}
                    )
            if len(matches) > n_matches_before and region.is_settled():
                del regions[region]
        return matches

    def _shared_shingles(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``shared`` shingles, their row numbers, and whether each row has ``follows`` set and words remaining."""
        hashes = self._shingles(batch["text"])
        needs_stats = batch["follows"].to_numpy(False) & (
            self._open_shingles(hashes, batch["cut"]).sums() > 0
        )
        shared = hashes.where(_in_intervals(hashes, batch["shared"]))
        row = shared.row_numbers()
        return shared.values, row, needs_stats[row]

    def _open_shingles(
        self, hashes: RaggedArray, removed_runs: pa.Array
    ) -> RaggedArray:
        """Return a mask of unresolved shingles, which have at least one word that has not been removed."""
        row, start, stop = covered_intervals(*_flatten(removed_runs, "start", "stop"))
        is_unresolved = np.ones(len(hashes.values), bool)
        is_unresolved[
            concat_ranges(
                hashes.offsets[row] + start, stop - start - self.shingle_words + 1
            )
        ] = False
        return hashes.with_values(is_unresolved)

    def _first_probes(self, batch: pa.RecordBatch, shingle_stats: KeyStats) -> Columns:
        hashes = self._shingles(batch["text"])
        doc_freqs, first_ids = shingle_stats.look_up(
            hashes.values, "n_holders", "first_id"
        )
        in_earlier_doc = first_ids < batch["doc_id"].to_numpy().repeat(hashes.lengths)
        return self._probe(
            batch,
            hashes,
            doc_freqs * (in_earlier_doc & _in_intervals(hashes, batch["shared"])),
            first_ids,
        )

    def _next_probes(self, batch: pa.RecordBatch) -> Columns:
        hashes = self._shingles(batch["text"])
        leads = batch["leads"].flatten()
        (row,), positions = _flatten(batch["leads"]), RaggedArray.from_arrow(
            leads.field("place")
        )
        flat_positions = (
            hashes.offsets[row].repeat(positions.lengths) + positions.values
        )
        fields = np.zeros((2, len(hashes.values)), int)
        fields[:, flat_positions] = [
            leads.field(name).flatten().to_numpy() for name in ("n_holders", "first_id")
        ]
        return self._probe(batch, hashes, *fields)

    def _probe(
        self,
        batch: pa.RecordBatch,
        hashes: RaggedArray,
        doc_freqs: np.ndarray,
        first_ids: np.ndarray,
    ) -> Columns:
        """Return the texts that may contain more duplicate words, with their candidate start intervals and probes."""
        is_unresolved = self._open_shingles(hashes, batch["cut"])
        rows = []
        leads = []
        fields = [
            hashes.with_values(values)
            for values in (hashes.values.view(np.int64), doc_freqs, first_ids)
        ]
        for row in rows_to_probe(
            hashes, doc_freqs > 0, is_unresolved.values, self.width, self.similarity
        ).tolist():
            (row_hashes, row_freqs, row_first_ids), row_leads = (
                field[row] for field in fields
            ), []
            for start, stop, probe_positions in choose_probes(
                row_hashes, row_freqs, is_unresolved[row], self.width, self.similarity
            ):
                shared_positions = start + np.flatnonzero(row_freqs[start:stop])
                bounds = (
                    start,
                    stop - self.width + 1,
                    min_required_matches(
                        row_hashes[start:stop], self.width, self.similarity
                    ),
                )
                shingle_fields = (
                    row_hashes[shared_positions],
                    row_freqs[shared_positions],
                    row_first_ids[shared_positions],
                    np.bincount(probe_positions, minlength=stop)[shared_positions] > 0,
                )
                row_leads.append(
                    (
                        *bounds,
                        np.unique(row_first_ids[probe_positions]),
                        shared_positions.astype(np.int32),
                        *shingle_fields,
                    )
                )
            if row_leads:
                rows.append(row)
                leads.append(row_leads)
        pending = batch.select([*_TEXT_KEY_COLUMNS, "text", "cut"]).take(
            pa.array(rows, pa.int64())
        )
        return dict(zip(pending.column_names, pending.columns)) | {"leads": leads}


def _to_relative_runs(runs: list[Columns], offset: int) -> list[tuple[int, int]]:
    return [(run["start"] - offset, run["stop"] - offset) for run in runs]


def _drop_redundant_passages(verified: DataFrame, removed_runs: DataFrame) -> DataFrame:
    """Drop passages whose words are already fully covered by ``cut`` or by passages with an earlier source."""

    def select_new_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            new_passages = []
            for row in batch.to_pylist():
                is_removed = np.zeros(
                    max(passage["stop"] for passage in row["passages"]), bool
                )
                for run in row["cut"] or ():
                    is_removed[run["start"] : run["stop"]] = True
                for passage in sorted(
                    row["passages"],
                    key=lambda p: (p["source_id"], p["start"] - p["stop"]),
                ):
                    word_positions = np.concatenate(
                        [
                            np.arange(run["start"], run["stop"])
                            for run in passage["runs"]
                        ]
                    )
                    if not is_removed[word_positions].all():
                        is_removed[word_positions] = True
                        new_passages.append(
                            {name: row[name] for name in _TEXT_KEY_COLUMNS} | passage
                        )
            if new_passages:
                yield {
                    name: [passage[name] for passage in new_passages]
                    for name in new_passages[0]
                }

    earliest = F.min(
        F.struct("source_id", "start", "stop", "similarity", "runs")
    ).alias("passage")
    deduplicated = verified.groupBy(*_TEXT_KEY_COLUMNS, "runs").agg(earliest)
    by_text = deduplicated.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )
    return map_partitions(
        by_text.join(removed_runs, _TEXT_KEY_COLUMNS),
        select_new_passages,
        PASSAGES_SCHEMA,
    )


def _flatten(lists: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """Return the row number and the requested fields of every struct in a list column."""
    structs = lists.flatten()
    row = np.repeat(np.arange(len(lists)), list_lengths(lists))
    return row, *(structs.field(name).to_numpy().astype(np.int64) for name in fields)


def _in_intervals(hashes: RaggedArray, intervals: pa.Array) -> np.ndarray:
    """Return a mask of the shingles that fall within one of their row's ``intervals``."""
    row, start, stop = _flatten(intervals, "start", "stop")
    mask = np.zeros(len(hashes.values), bool)
    mask[
        concat_ranges(
            hashes.offsets[row] + start,
            np.maximum(np.minimum(stop, hashes.lengths[row]) - start, 0),
        )
    ] = True
    return mask


def _unflatten(n_rows: int, row: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list-of-structs column, the inverse of ``_flatten``. Row numbers must be in ascending order."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(n_rows + 1)), structs
    )


def _remove_passages(batch: pa.RecordBatch) -> Columns:
    """Remove each passage and its trailing whitespace from the text, leaving all other bytes unchanged."""
    raw = to_bytes(batch["text"])
    words = Words.split(batch["text"])
    row, start, stop = covered_intervals(*_flatten(batch["passages"], "start", "stop"))
    next_word_start = np.append(words.starts, len(raw.values))[
        words.offsets[row] + stop
    ]
    keep_mask = np.ones(len(raw.values), bool)
    for low, high in zip(
        words.starts[words.offsets[row] + start],
        np.minimum(next_word_start, raw.offsets[row + 1]),
    ):
        keep_mask[low:high] = False
    cleaned_bytes = RaggedArray.from_lengths(
        raw.values[keep_mask], raw.with_values(keep_mask).sums()
    )
    texts = to_strings(cleaned_bytes).take(
        pa.array(
            np.arange(len(cleaned_bytes)), mask=batch["text"].is_null().to_numpy(False)
        )
    )
    n_removed = np.bincount(row, stop - start, len(cleaned_bytes)).astype(np.int64)
    return {
        "text": texts,
        "n_words": np.diff(words.offsets),
        "n_removed_words": n_removed,
    }
