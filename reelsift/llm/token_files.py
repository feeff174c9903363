"""On-disk format for a tokenized corpus, with token ids bit-packed to the minimum width for the vocabulary.

``blocks/`` has one Parquet file per shard, range-partitioned by ``doc_id``. Parquet is only a container that lets Spark
commit the files on any file system. Each row is a block of whole documents: ``payload`` holds their token ids as a
little-endian bit stream, ``first_token`` and ``stop_token`` are the block's offsets in its shard, and ``doc_offsets``
are the document offsets in the block. ``shard_starts.npy`` stores the shard offsets in the corpus, and
``manifest.json``, written last, stores the bit width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.corpus import Columns, map_partitions, slice_batches, select_texts
from reelsift.llm.ragged import RaggedArray, chunk_boundaries, lengths_to_offsets
from reelsift.llm.tokenizing import DocumentEncoder, id_column, id_type
from reelsift.sources import files
from reelsift.sources.artifacts import MANIFEST, Artifact

BLOCKS_SCHEMA = """shard int, first_token bigint, stop_token bigint, doc_ids array<bigint>, doc_offsets array<bigint>,
    payload binary"""
BLOCK_TOKENS = 65_536

# Use small, uncompressed row groups to limit read amplification when fetching individual blocks.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack id ``i`` at bit offset ``i * bits``, LSB first. Uses eight lanes because eight ids fill ``bits`` bytes."""
    lanes = np.append(ids, np.zeros(-len(ids) % 8, ids.dtype)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)`` without decoding the rest of the payload."""
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    int64_view = np.ndarray(len(payload), "<i8", payload + bytes(8), strides=(1,))
    return (int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bits) - 1).astype(
        np.int32
    )


@dataclass(frozen=True)
class TokenLayout(Artifact):
    """The bit width of a token id and the start offset of each shard. The last offset is the total token count."""

    bits: int
    shard_starts: np.ndarray


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus on disk, readable by document or by token range."""

    blocks: DataFrame
    layout: TokenLayout

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: DocumentEncoder,
        path: str,
        block_tokens: int = BLOCK_TOKENS,
    ) -> TokenFiles:
        """Tokenize each text once and write the token ids in ascending ``doc_id`` order.

        Raises ``FileExistsError`` if ``path`` already contains a corpus, since a training job may be reading it.

        A null or empty text is stored as just the end token, and a long text extends its block. Null ids sort first,
        and rows with duplicate ids are all stored, ordered by text hash. Extra columns are ignored. Empty input
        produces files with no blocks.
        """
        spark = docs.sparkSession
        bits = max((encoder.vocabulary_size - 1).bit_length(), 1)
        if {"blocks", MANIFEST} & set(files.list_names(spark, path)):
            raise FileExistsError(f"{path} already holds token files or a saved model")

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard = TaskContext.get().partitionId()
            n_written = 0
            for batch in slice_batches(batches):
                ids, doc_ids = (
                    encoder.encode(batch["text"]),
                    batch["doc_id"].to_pylist(),
                )
                bounds = chunk_boundaries(ids.lengths, block_tokens)
                blocks = RaggedArray(ids.values, ids.offsets[bounds])
                yield {
                    "shard": [shard] * len(blocks),
                    "first_token": n_written + blocks.offsets[:-1],
                    "stop_token": n_written + blocks.offsets[1:],
                    "doc_ids": [doc_ids[low:high] for low, high in pairwise(bounds)],
                    "doc_offsets": [
                        ids.offsets[low : high + 1] - ids.offsets[low]
                        for low, high in pairwise(bounds)
                    ],
                    "payload": [pack_bits(block, bits) for block in blocks],
                }
                n_written += len(ids.values)

        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_df = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        map_partitions(sorted_df, encode_shard, BLOCKS_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{path}/blocks")

        shard_sizes = dict(
            _read_blocks(spark, path)
            .groupBy("shard")
            .agg(F.max("stop_token"))
            .collect()
        )
        starts = lengths_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ]
        )
        TokenLayout(bits, starts).save(spark, path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        return cls(
            layout=TokenLayout.load(spark, path), blocks=_read_blocks(spark, path)
        )

    @property
    def n_tokens(self) -> int:
        return int(self.layout.shard_starts[-1])

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for every document, where ``start`` is its token offset in the corpus."""
        layout = self.layout

        def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                offsets = block["doc_offsets"].values.to_numpy()
                ids = unpack_bits(block["payload"].as_py(), layout.bits, 0, offsets[-1])
                block_start = (
                    layout.shard_starts[block["shard"].as_py()]
                    + block["first_token"].as_py()
                )
                yield {
                    "doc_id": block["doc_ids"].values,
                    "start": block_start + offsets[:-1],
                    "ids": id_column(RaggedArray(ids, offsets), as_bytes),
                }

        return map_partitions(
            self.blocks,
            unpack_blocks,
            f"doc_id bigint, start bigint, ids {id_type(as_bytes)}",
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at corpus positions ``[start, stop)``, fetching only the overlapping blocks."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the {self.n_tokens} stored ids"
            )
        starts = self.layout.shard_starts
        parts = [np.zeros(0, np.int32)]
        for shard in np.flatnonzero(
            (starts[:-1] < stop) & (starts[1:] > start)
        ).tolist():
            low = int(start - starts[shard])
            high = int(stop - starts[shard])
            overlaps_range = (
                (F.col("shard") == shard)
                & (F.col("first_token") < high)
                & (F.col("stop_token") > low)
            )
            block_rows = (
                self.blocks.where(overlaps_range)
                .select("first_token", "stop_token", "payload")
                .collect()
            )
            for first, last, payload in sorted(block_rows):
                parts.append(
                    unpack_bits(
                        payload,
                        self.layout.bits,
                        max(low - first, 0),
                        min(high, last) - first,
                    )
                )
        return np.concatenate(parts)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
