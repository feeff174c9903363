"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Sketch each document as its k smallest shingle hashes. Documents with identical shingle sets share a representative.
2. Build an inverted index on sketch values and apply prefix filtering. Similar documents share many values, so each is
   indexed only under its rarest ones, which keeps boilerplate from generating candidates.
3. Pick the member of each posting list with the most sketch overlap as its leader. Lists with the same leader form a
   neighbourhood of candidates.
4. Split each neighbourhood into bounded-size tiles, each including the leader. Within a tile, estimate similarity from
   the union of two sketches, verify it with exact Jaccard on the full sets, and emit only edges that merge components.
5. In multi-tile neighbourhoods, compare members not yet connected to the leader against every tile, so tiling loses no
   matches. A duplicate cluster of any size takes linear work; only these unmatched members cost more.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.components import connected_components
from reelsift.llm.corpus import (
    Columns,
    map_text_features,
    materialize_and_release_shuffles,
    select_texts,
)
from reelsift.llm.ragged import RaggedArray
from reelsift.llm.words import Words, hash_shingles
from reelsift.operators.joins import broadcast_if_small
from reelsift.session import materialize


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    ``miss_chance`` bounds the false negative probability at the threshold; it is far lower for more similar pairs.
    A tile holds about ``tile_documents`` documents or ``tile_shingles`` shingles. Tile size does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7
    tile_documents: int = 512
    tile_shingles: int = 500_000

    def cluster(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, kept)`` per row. A component's id is its smallest ``doc_id``.

        Null, empty and blank texts have no shingles and never match. Long texts are not truncated, and the threshold
        is inclusive. Rows with the same id share a component. Rows with a null id never match, have a null component
        and are kept. Extra columns are ignored, and empty input gives empty output.
        """
        sketch_schema = "n_shingles bigint, digest binary, sketch array<bigint>"
        sketches = materialize(
            map_text_features(select_texts(docs), self._sketch, sketch_schema)
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = materialize_and_release_shuffles(
            valid_sketches.groupBy("digest", "n_shingles", "sketch").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
            )
        )
        duplicates = representatives.where("n_rows > 1").select(
            "digest", F.col("doc_id").alias("root")
        )
        exact_edges = valid_sketches.join(
            broadcast_if_small(duplicates), "digest"
        ).select(F.col("doc_id").alias("node"), "root")

        near_edges = self._links(
            select_texts(docs), self._neighbourhoods(representatives)
        )
        roots = connected_components(exact_edges.union(near_edges)).toDF(
            "doc_id", "root"
        )
        component = F.coalesce("root", "doc_id")
        return sketches.join(broadcast_if_small(roots), "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per component, even with duplicate ids. Rows with a null id are all kept."""
        id_counts = (
            self.cluster(docs)
            .where("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicates = materialize(id_counts.where("NOT kept OR count > 1"))
        keyed_docs = docs.select(
            F.col("doc_id").cast("bigint"), F.struct("*").alias("doc")
        )
        unique_docs = keyed_docs.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
        )
        repeated_ids = duplicates.where("kept").select("doc_id")
        if repeated_ids.isEmpty():
            return unique_docs.select("doc.*")
        repeated_docs = keyed_docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "semi"
        )
        deduplicated = repeated_docs.groupBy("doc_id").agg(
            F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
        )
        return unique_docs.union(deduplicated).select("doc.*")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order, so that its sketch is a prefix of its set."""
        words = Words.split(texts).hashes()
        width = self.shingle_words
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(width - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        hashes = hash_shingles(
            RaggedArray.from_lengths(padded, words.lengths + pad_lengths), width
        )
        return hashes.with_values(hashes.values.view(np.int64)).as_sets()

    @cached_property
    def least_shared(self) -> np.ndarray:
        """Minimum overlap required of a candidate pair, indexed by union sketch size.

        A true match falls below this overlap with probability at most ``miss_chance``.
        """
        threshold = self.percent / 100

        def lower_quantile(n: int) -> int:
            binomial_pmf = [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
            return np.searchsorted(np.cumsum(binomial_pmf), self.miss_chance, "right")

        return np.maximum(
            [lower_quantile(n) for n in range(2 * self.sketch_size + 1)], 1
        )

    def _sketch(self, texts: pa.Array) -> Columns:
        sets = self.shingle_sets(texts)
        digests = [xxhash.xxh3_128_digest(row) for row in sets]
        return {
            "n_shingles": sets.lengths,
            "digest": digests,
            "sketch": sets.heads(self.sketch_size).to_arrow(),
        }

    def _neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Return ``(leader, doc_id, tile, n_tiles)`` rows such that any two matching documents share a leader.

        Posting lists are only counted and reduced to a leader, both with partial aggregation. The aggregates are
        materialized before being joined back, so adaptive query execution can split skewed partitions.
        """
        postings = sketches.select(
            "doc_id", "n_shingles", F.explode("sketch").alias("value")
        )
        doc_frequencies = materialize_and_release_shuffles(
            postings.groupBy("value").count().where("count > 1")
        )
        overlaps = (
            postings.join(doc_frequencies, "value")
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
                    "shared"
                ),
                F.sum("count").alias("ties"),
            )
        )
        # Prefix filter: a matching pair shares at least `min_overlap` values, so the rarest of those cannot be among
        # either document's `min_overlap - 1` most frequent values.
        full_set_overlap = F.ceil(F.col("n_shingles") * self.percent / 100)
        min_overlap = F.least(
            full_set_overlap, F.lit(int(self.least_shared[self.sketch_size]))
        )
        prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast(
            "int"
        )
        prefix_values = F.explode(F.slice("shared.value", 1, prefix_length)).alias(
            "value"
        )
        prefixes = materialize_and_release_shuffles(
            overlaps.select("doc_id", "n_shingles", "ties", prefix_values)
        )

        leader_id = F.min_by("doc_id", F.struct(-F.col("ties"), "doc_id")).alias(
            "leader"
        )
        leaders = materialize(
            prefixes.groupBy("value")
            .agg(leader_id, F.count("*").alias("size"))
            .where("size > 1")
        )
        members = materialize(
            prefixes.join(leaders, "value")
            .select("leader", "doc_id", "n_shingles")
            .distinct()
        )
        load = F.greatest(
            F.col("n_shingles") / self.tile_shingles, F.lit(1 / self.tile_documents)
        )
        tile_counts = materialize(
            members.groupBy("leader")
            .agg(F.ceil(F.sum(load)).alias("n_tiles"))
            .where("n_tiles > 1")
        )
        tiled = members.join(broadcast_if_small(tile_counts), "leader", "left").fillna(
            1, "n_tiles"
        )
        return tiled.select(
            "leader",
            "doc_id",
            F.pmod(F.xxhash64("doc_id"), "n_tiles").alias("tile"),
            "n_tiles",
        )

    def _links(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return enough verified edges between ``members`` to span their connected components."""
        member_texts = texts.join(
            broadcast_if_small(members.select("doc_id")), "doc_id", "semi"
        )
        sets = map_text_features(
            member_texts,
            lambda batch: {"set": self.shingle_sets(batch).to_arrow()},
            "set array<bigint>",
        )
        sets = materialize_and_release_shuffles(sets.distinct())
        all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)

        def assign_to_grid(
            df: DataFrame,
            row: Column,
            column: Column,
            is_query: bool,
            is_candidate: bool,
        ) -> DataFrame:
            roles = F.lit(is_query).alias("asks"), F.lit(is_candidate).alias("answers")
            return df.select(
                "leader",
                row.alias("row"),
                column.alias("column"),
                "doc_id",
                "group",
                *roles,
            )

        def find_edges(assignments: DataFrame) -> DataFrame:
            tiles = assignments.join(sets, "doc_id").groupBy("leader", "row", "column")
            return tiles.applyInArrow(
                lambda tile: self._join_groups(tile), "node bigint, root bigint"
            )

        doc_tiles = F.when(F.col("doc_id") == F.col("leader"), all_tiles).otherwise(
            F.array("tile")
        )
        singletons = members.withColumn("group", F.col("doc_id"))
        roots = connected_components(
            find_edges(
                assign_to_grid(singletons, F.explode(doc_tiles), F.lit(0), True, True)
            )
        )

        multi_tile = members.where("n_tiles > 1")
        root_lookup = broadcast_if_small(roots)
        multi_tile = multi_tile.join(
            root_lookup.toDF("doc_id", "root"), "doc_id", "left"
        )
        multi_tile = multi_tile.join(
            root_lookup.toDF("leader", "leader_root"), "leader", "left"
        )
        multi_tile = materialize(
            multi_tile.withColumn("group", F.coalesce("root", "doc_id"))
        )
        unmatched = multi_tile.where(
            F.col("group") != F.coalesce("leader_root", "leader")
        )
        if unmatched.isEmpty():
            return roots
        # Rehash unmatched members into as few grid rows as will hold them, since every member is replicated to each row.
        sizes = sets.select("doc_id", F.size("set").alias("n_shingles"))
        load = F.greatest(
            F.col("n_shingles") / self.tile_shingles, F.lit(1 / self.tile_documents)
        )
        row_counts = (
            unmatched.join(sizes, "doc_id")
            .groupBy("leader")
            .agg(F.ceil(F.sum(load)).alias("n_rows"))
        )
        row_counts = broadcast_if_small(materialize(row_counts))
        doc_row = F.pmod(F.xxhash64("doc_id"), "n_rows")
        all_rows = F.sequence(F.lit(0), F.col("n_rows") - 1)
        queries = assign_to_grid(
            unmatched.join(row_counts, "leader"),
            doc_row,
            F.explode(all_tiles),
            True,
            False,
        )
        candidates = assign_to_grid(
            multi_tile.join(row_counts, "leader"),
            F.explode(all_rows),
            F.col("tile"),
            False,
            True,
        )
        return roots.union(find_edges(queries.union(candidates)))

    def _join_groups(self, tile: pa.Table) -> pa.Table:
        """Compare queries (``asks``) with candidates (``answers``) in other groups; return one edge per merged group."""
        sets = RaggedArray.from_arrow(tile["set"].combine_chunks())
        values, ranks = np.unique(sets.values, return_inverse=True)
        sets, sizes, sentinel = sets.with_values(ranks), sets.lengths, len(values)
        sketches = np.full((len(sets), self.sketch_size), sentinel)
        sketches[np.arange(self.sketch_size) < sizes[:, None]] = sets.heads(
            self.sketch_size
        ).values

        old_groups = tile["group"].to_numpy()
        groups = old_groups.copy()
        is_candidate = tile["answers"].to_numpy().copy()
        in_query = np.zeros(sentinel + 1, bool)
        for query in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[query] = False
            candidates = np.flatnonzero(is_candidate & (groups != groups[query]))
            if not len(candidates):
                continue
            in_query[sets[query]] = True
            # Both sketches are complete up to the smaller of their maxima, giving a sample of the union of the two sets.
            cutoff = np.minimum(
                sketches[candidates, -1], min(sketches[query, -1], sentinel - 1)
            )[:, None]
            overlap = in_query[sketches[candidates]].sum(axis=1)
            sample_size = (
                (sketches[candidates] <= cutoff).sum(axis=1)
                + (sketches[query] <= cutoff).sum(axis=1)
                - overlap
            )
            candidates = candidates[overlap >= self.least_shared[sample_size]]

            candidate_sets = sets.take(candidates)
            intersection = candidate_sets.with_values(
                in_query[candidate_sets.values]
            ).sums()
            matches = candidates[
                100 * intersection
                >= self.percent * (sizes[query] + sizes[candidates] - intersection)
            ]
            groups[np.isin(groups, groups[matches])] = groups[query]
            in_query[sets[query]] = False
        node, root = np.unique(
            np.stack([old_groups, groups])[:, old_groups != groups], axis=1
        )
        return pa.table({"node": node, "root": root})
