"""Blocked Bloom filters as small tables, for joins that few rows pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters up to this many 64-bit blocks (16 MB of rows) are sent to every task.
BROADCAST_BLOCKS = 1_000_000
#: Keys per 64-bit block: about 16 bits each.
PER_BLOCK = 4
#: Bits that a key sets within its block.
BITS = 5


def _mask(key: Column) -> Column:
    """The bits of a hashed key within its block, each from six bits of the hash."""
    places = [F.shiftright(key, 6 * k + 20).bitwiseAND(63).cast("int") for k in range(BITS)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def maybe_among(rows: DataFrame, keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """The rows whose ``key``, a 64-bit hash, is among ``n_keys`` given ones, and one in some thousand others."""
    blocks = -(-n_keys // PER_BLOCK)
    block = F.pmod(F.col(key), F.lit(blocks))
    bloom = keys.groupBy(block.alias("_block")).agg(F.bit_or(_mask(F.col(key))).alias("_bits"))
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)
    found = rows.withColumn("_block", block).join(bloom, "_block")
    return found.where(F.col("_bits").bitwiseAND(_mask(F.col(key))) == _mask(F.col(key))).drop("_block", "_bits")
