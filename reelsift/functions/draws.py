"""Random draws made by hashing a row's key.

Unlike ``rand()``, they give the same value however the rows are partitioned and however often a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """64 random bits per key. Draws for different purposes are independent of each other."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def random_int(
    limit: Column | int, key: Column | str, purpose: str, seed: int = SEED
) -> Column:
    """An evenly drawn whole number from 0 to ``limit - 1``."""
    return F.pmod(random_bits(key, purpose, seed), F.lit(limit))


def random_uniform(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """An evenly drawn number in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, purpose, seed), 11) / float(2**53)


def md5_bucket(key: Column, seed: int = SEED) -> Column:
    """A number from 0 to 99 taken from the MD5 of ``<seed>:<key>``, which any other system can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
