"""Keys mapped to their hash chains and bit positions, as tables.

One row per key and chain step: for the Murmur families the chain value
h_i (i = 1..k, a signed int) and its position in a filter of m bits; for
md5 the double-hashing position of step i = 0..k-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.functions.hashing import check_family, digest, position


def chain_positions(df: DataFrame, key: str, family: str, m: int, k: int) -> DataFrame:
    """(key, i, h, position) for Murmur families, (key, i, position) for md5; NULL keys left out."""
    check_family(family)
    if m < 1 or k < 1:
        raise ValueError("m and k must be at least 1")
    rows = df.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    if family == "md5":
        d = rows.select(key, digest(key, "md5", k).alias("d"))
        ex = d.select(key, "d", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
        return ex.select(key, "i", position("d", "i", m, "md5").alias("position"))
    d = rows.select(key, digest(key, family, k).alias("d"))
    ex = d.select(key, "d", F.posexplode("d").alias("i0", "h"))
    return ex.select(key, (F.col("i0") + 1).alias("i"), "h", position("d", "i0", m, family).alias("position"))
