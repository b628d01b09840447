"""Joining a large table to a small per-key table (statistics, assets).

The small side is materialised first (a checkpoint in the shared folder), so
its size is a measured fact rather than a planner estimate.  Up to
``BROADCAST_BYTES`` it is broadcast and the large side is never shuffled.
Beyond that both sides are shuffled.  A caller whose keys may be hot names columns to
salt by: every large-side row then gets one of ``salts`` values, and each small-side
row is repeated once per salt, so a key holding a third of all rows is spread over
``salts`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DateType, DoubleType,
                               FloatType, IntegerType, LongType, ShortType, StringType, StructField,
                               TimestampNTZType, TimestampType)

from wattsight.session import work_dir

BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 64


_FIXED = (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType,
          DateType, TimestampType, TimestampNTZType)


def _value_bytes(field: StructField) -> Column:
    """About how many bytes each value of a column takes beyond its 8 in the row."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FIXED):
        return F.lit(0)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, _FIXED):
        return F.coalesce(F.size(value), F.lit(0)) * 8 + 16
    # The text form of a nested value is seldom much smaller than the value.
    return F.octet_length(F.to_json(F.struct(value))) * 2


def measured_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take in memory, long strings and arrays included."""
    row = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        row = row + _value_bytes(field)
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
               salt_from: list[str] | None = None, salts: int = SALTS,
               broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``big.join(small, keys, how)`` with a size-checked broadcast or a salted join.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (the large side is
    the one kept).
    ``salt_from`` names large-side columns that spread a hot key (a row id); without
    it a small side beyond the limit is joined as it is.
    """
    work_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    if measured_bytes(small) <= broadcast_bytes:
        return big.join(F.broadcast(small), keys, how)
    if not salt_from:
        return big.join(small, keys, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salts)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
