"""Compact windows: a compressed encoding of the min-hashes of a text's long subsequences (Peng, Wang and Deng, 2023).

In the Cartesian tree over a text's token hashes, the node at ``centre`` is the minimum of the range ``left:right`` that
its subtree spans. Every subsequence within that range that includes the centre has this min-hash. Nodes narrower than
the minimum subsequence length are never built, which leaves about ``2 n / (width + 1)`` windows for ``n`` tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelsift.llm.ragged import RaggedArray

# Break ties between equal hashes by Fibonacci hashing the position, so the tree stays shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = 0xFFFFFFFF


class Windows(NamedTuple):
    """Compact windows as parallel arrays. Positions are token offsets within the window's ``row``."""

    row: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray
    min_hash: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of start positions for each window's subsequences of exactly ``width`` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def compact_windows(
    tokens: RaggedArray, width: int, multipliers: np.ndarray
) -> Windows:
    """Build the windows of at least ``width`` tokens for each hash function, level by level across all rows."""
    tie_breakers = (tokens.positions() * _HASH_MULTIPLIER & _LOW_32_BITS_MASK).astype(
        np.uint64
    )
    keys = np.zeros(len(tokens.values) + 1, np.uint64)
    levels = []
    for multiplier in multipliers:
        np.multiply(tokens.values, multiplier, out=keys[:-1])
        keys &= _LOW_32_BITS_MASK << 32
        keys[:-1] |= tie_breakers
        row = np.arange(len(tokens))
        bounds = np.column_stack([tokens.offsets[:-1], tokens.offsets[1:]])
        while True:
            (valid_indices,) = (bounds[:, 1] - bounds[:, 0] >= width).nonzero()
            row = row[valid_indices]
            bounds = bounds.take(valid_indices, axis=0)
            (left, right), offset = bounds.T, tokens.offsets[row]
            min_keys = np.minimum.reduceat(keys, bounds.ravel())[::2]
            centre = offset + (
                min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK
            ).astype(np.int64)
            levels.append(
                (
                    row,
                    left - offset,
                    centre - offset,
                    right - offset,
                    tokens.values[centre] * multiplier,
                )
            )
            if not len(row):
                break
            row = np.repeat(row, 2)
            bounds = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return Windows(*map(np.concatenate, zip(*levels)))
