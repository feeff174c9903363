"""Cost-balanced packing of tokenized documents into training sequences.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many short
documents, and the most expensive sequence bottlenecks a training step. Documents are therefore assigned greedily,
longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import Columns, map_partitions, slice_batches, select_texts
from reelsift.llm.ragged import RaggedArray
from reelsift.llm.tokenizing import DocumentEncoder, id_column, id_type

_PIECES_TYPE = "array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"

Document = tuple[int | None, np.ndarray]


class Piece(NamedTuple):
    document: int
    start: int
    length: int


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of at most ``capacity`` tokens, balancing cost within pools of ``pool_sequences`` sequences.

    ``attention_parity`` is the length at which attention costs as much as the layers that scale linearly with length;
    for a transformer it is about six times the hidden size.
    """

    capacity: int = 2048
    attention_parity: float = 6 * 1024
    pool_sequences: int = 1024

    def cost(self, length: int) -> float:
        return length + length * length / self.attention_parity

    def pack(
        self, docs: DataFrame, encoder: DocumentEncoder, as_bytes: bool = False
    ) -> DataFrame:
        """Return one row per sequence, with its unpadded ``ids``, its ``cost`` and the document ``pieces`` it contains.

        Every token belongs to exactly one piece, and each pool needs less than one sequence of padding. Pools are built
        within partitions, so there is no token shuffle or key skew. Each partition is sorted to make task retries
        deterministic. Sequence ids are unique but not consecutive.

        A null or empty text encodes to just the end token, and a long text spans as many sequences as needed. Duplicate
        rows and rows with a null id are each packed as a document. Length ties are broken by the smaller id.
        Extra columns are ignored, and empty input gives empty output.
        """

        def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            next_id = TaskContext.get().partitionId() << 32
            encoded = (
                zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
                for batch in slice_batches(batches)
            )
            for pool in self._pools(
                document for batch in encoded for document in batch
            ):
                columns = self._sequences(pool, next_id)
                next_id += len(columns["cost"])
                yield columns | {"ids": id_column(columns["ids"], as_bytes)}

        schema = f"sequence_id bigint, n_tokens bigint, cost double, pieces {_PIECES_TYPE}, ids {id_type(as_bytes)}"
        sequences = map_partitions(
            select_texts(docs).sortWithinPartitions("doc_id", "text"),
            pack_partition,
            schema,
        )
        return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))

    def assign(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Assign documents to the minimum number of sequences, breaking ties by document or sequence index.

        A document that fits in no sequence is split to fill the one with the most free space, and the remainder is
        requeued by length.
        """
        sequences = [[] for _ in range(-(-sum(lengths) // self.capacity))]
        doc_heap = sorted(
            (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
        )
        # Lengths are non-increasing, so a sequence with enough space stays eligible until it is assigned another piece.
        space_heap = [
            (-self.capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))
        ]
        cost_heap = []
        while doc_heap:
            negated_length, doc_idx, start = heapq.heappop(doc_heap)
            length = -negated_length
            while space_heap and (-space_heap[0][0] >= length or not cost_heap):
                negated_space, cost, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, -negated_space))
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
            piece_length = min(length, free_space)
            sequences[seq_idx].append(Piece(doc_idx, start, piece_length))
            if piece_length < length:
                heapq.heappush(
                    doc_heap, (piece_length - length, doc_idx, start + piece_length)
                )
            if piece_length < free_space:
                heapq.heappush(
                    space_heap,
                    (
                        piece_length - free_space,
                        cost + self.cost(piece_length),
                        seq_idx,
                    ),
                )
        return sequences

    def _pools(self, documents: Iterable[Document]) -> Iterator[list[Document]]:
        pool, n_tokens = [], 0
        for doc_id, token_ids in documents:
            pool.append((doc_id, token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= self.pool_sequences * self.capacity:
                yield pool
                pool, n_tokens = [], 0
        if pool:
            yield pool

    def _sequences(self, pool: list[Document], first_id: int) -> Columns:
        doc_ids, token_ids = zip(*pool)
        sequences = self.assign([len(row) for row in token_ids])
        token_slices, piece_metadata = [], []
        for pieces in sequences:
            offsets = accumulate((piece.length for piece in pieces), initial=0)
            token_slices += [
                token_ids[doc_idx][start : start + length]
                for doc_idx, start, length in pieces
            ]
            piece_metadata.append(
                [
                    (doc_ids[doc_idx], start, length, len(token_ids[doc_idx]), offset)
                    for (doc_idx, start, length), offset in zip(pieces, offsets)
                ]
            )
        lengths = [sum(piece.length for piece in pieces) for pieces in sequences]
        return {
            "sequence_id": first_id + np.arange(len(sequences)),
            "cost": [
                sum(self.cost(piece.length) for piece in pieces) for pieces in sequences
            ],
            "ids": RaggedArray.from_lengths(np.concatenate(token_slices), lengths),
            "n_tokens": lengths,
            "pieces": piece_metadata,
        }
