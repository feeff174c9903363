"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from reelsift.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 100_000

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit. Runs one Spark job."""
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    row_bytes = sum(
        (F.coalesce(_variable_length_bytes(field), F.lit(0)) for field in df.schema),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _variable_length_bytes(field: StructField) -> Column:
    """Estimate the bytes a value occupies beyond its fixed-width slot in the row."""
    match field.dataType:
        case StringType() | BinaryType():
            return F.octet_length(field.name)
        case AtomicType():
            return F.lit(0)
        case ArrayType(elementType=NumericType()):
            return _FIELD_BYTES * F.array_size(field.name)
    return F.octet_length(F.to_json(field.name))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key (``inner``, ``left``, ``semi`` or ``anti``).

    Small lookup tables are broadcast; larger ones fall back to ``salted_join``. The size check evaluates ``lookup``
    an extra time, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, row_id, how, key_counts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys by ``row_id`` to spread their rows across tasks.

    Detecting hot keys takes a pass over ``rows``. To skip it, provide ``key_counts``: some or all of the join key
    columns, plus a ``count`` that is an upper bound on the row count of any key with those values.
    """
    counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
    # Structs with null fields compare as equal, so a hot null key is salted like any other.
    key = F.struct(*counts.drop("count").columns)
    # Keys beyond the limit are not salted; each accounts for less than 1/MAX_HOT_KEYS of the rows.
    hot_key_counts = (
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts))
    hot_keys = materialize(
        hot_key_counts.select(key.alias("_key"), salts_per_key.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key == F.col("_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(row_id), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def merge(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join``, preserving column order and suffixing overlapping columns with ``_x`` and ``_y``."""
    overlapping_cols = set(rows.columns) & set(lookup.columns) - {key}
    left = rows.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    right = lookup.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols})
    joined = lookup_join(
        left, right, [key], f"{row_id}_x" if row_id in overlapping_cols else row_id, how
    )
    return joined.select(*left.columns, *right.drop(key).columns)
