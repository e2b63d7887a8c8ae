"""The filter bank as two tables.

A bank is the pair ``(params, words)``:

* ``params``: one row per filter -- ``cls``, ``n``, ``p``, ``m``, ``k``,
  ``hash_family``.  Extra key columns (a sweep's ``p``, a calibration round)
  may sit beside ``cls``.
* ``words``: ``cls``, ``word_idx``, ``word``.  Bit b of a filter is bit
  b mod 64, least significant first, of the word with word_idx = b div 64;
  bit 63 set makes the long negative.  All-zero words are omitted.

One filter spreads over many rows, so no filter has to fit in one task.
Only probing by broadcast packs a filter into a single dense array, and it
does so only after checking the bank's size (see :func:`profile`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from sieveworks.functions.hashing import FAMILIES

# Banks up to this size are broadcast to every task for probing; larger
# banks are probed by joining exploded positions to the words table.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

PARAMS_COLUMNS = ("cls", "n", "p", "m", "k", "hash_family")
WORDS_COLUMNS = ("cls", "word_idx", "word")


@dataclass
class Bank:
    params: DataFrame
    words: DataFrame
    # stray bits cleared per class when the bank was loaded, if it was
    cleared: DataFrame | None = None


@dataclass(frozen=True)
class Profile:
    """Driver-side summary of a bank's params: a handful of numbers."""

    filters: int
    k_max: int
    m_max: int
    words_total: int
    family: str | None
    # rows the bank was built from, when known
    rows_total: int | None = None

    @property
    def dense_bytes(self) -> int:
        return 8 * self.words_total

    def broadcastable(self, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
        return self.dense_bytes <= limit


def profile_of_rows(rows) -> Profile:
    """Profile of a params table already on the driver (a list of rows with m, k, hash_family)."""
    families = {r["hash_family"] for r in rows if r["hash_family"] is not None}
    if len(families) > 1:
        raise ValueError("a bank must use one hash family for all its filters")
    ks = [r["k"] for r in rows if r["k"] is not None]
    ms = [r["m"] for r in rows if r["m"] is not None]
    return Profile(len(rows), max(ks, default=1), max(ms, default=1), sum(-(-m // 64) for m in ms),
                   next(iter(families), None))


def profile(params: DataFrame, max_rows: int = 100_000) -> Profile:
    """Summarise a params table: the only values of a bank brought to the driver.

    A params table has one row per filter; up to ``max_rows`` filters (a local
    relation needs no job to read) it is summarised on the driver, a larger
    one by an aggregate.  Raises when the filters of one bank mix hash
    families.
    """
    rows = params.select("m", "k", "hash_family").limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return profile_of_rows(rows)
    row = params.agg(
        F.count(F.lit(1)).alias("filters"),
        F.max("k").alias("k_max"),
        F.max("m").alias("m_max"),
        F.sum(F.ceil(F.col("m") / 64)).alias("words_total"),
        F.count_distinct("hash_family").alias("families"),
        F.min("hash_family").alias("family"),
    ).first()
    if row["families"] and row["families"] > 1:
        raise ValueError("a bank must use one hash family for all its filters")
    return Profile(int(row["filters"]), int(row["k_max"] or 1), int(row["m_max"] or 1),
                   int(row["words_total"] or 0), row["family"])


def total_rows(params: DataFrame, max_rows: int = 100_000) -> int:
    """Rows a bank was built from: the sum of n over its classes.

    A class with several filters (a sweep over p, calibration rounds) has the
    same n in each and counts once.
    """
    rows = params.select("cls", "n").limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return total_of_rows(rows)
    return params.select("cls", "n").distinct().agg(F.sum("n")).first()[0] or 0


def total_of_rows(rows) -> int:
    return sum({r["cls"]: r["n"] or 0 for r in rows}.values())


def check_params(params: DataFrame) -> None:
    """Fail when a filter has m < 1, k < 1 or an unknown hash family."""
    bad = params.where(
        F.col("m").isNull() | (F.col("m") < 1) | F.col("k").isNull() | (F.col("k") < 1)
        | ~F.col("hash_family").isin(list(FAMILIES)) | F.col("hash_family").isNull()
    ).select("cls", "m", "k", "hash_family").limit(5).collect()
    if bad:
        raise ValueError(f"unusable filter parameters: {[r.asDict() for r in bad]}")


def low_mask(word_idx, m):
    """Mask of the bits of word ``word_idx`` that lie below position m."""
    w, m = F.col(word_idx) if isinstance(word_idx, str) else word_idx, F.col(m) if isinstance(m, str) else m
    lo = w * 64
    # the low (m - lo) bits, 1..63 of them: all ones shifted right without sign
    partial = F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), (F.lit(64) - (m - lo)).cast("int"))
    return (F.when(m >= lo + 64, F.lit(-1).cast("bigint"))
            .when(m <= lo, F.lit(0).cast("bigint"))
            .otherwise(partial))


def or_words(words: DataFrame, keys=("cls",)) -> DataFrame:
    """OR together all stored rows of one (filter, word_idx)."""
    return words.groupBy(*keys, "word_idx").agg(F.bit_or("word").alias("word"))


def normalise_words(params: DataFrame, words: DataFrame, keys=("cls",)) -> DataFrame:
    """Stored words made canonical: rows of one word OR-ed, bits at or past m cleared,
    words of filters absent from params dropped, zero words omitted."""
    merged = or_words(words, keys)
    shape = F.broadcast(params.select(*keys, "m"))
    return (merged.join(shape, list(keys))
            .select(*keys, "word_idx", (F.col("word").bitwiseAND(low_mask("word_idx", "m"))).alias("word"))
            .where(F.col("word") != 0))


def stray_bits(params: DataFrame, words: DataFrame, keys=("cls",)) -> DataFrame:
    """Set bits stored at positions m or above, per filter: what loading clears."""
    merged = or_words(words, keys)
    shape = F.broadcast(params.select(*keys, "m"))
    cleared = merged.join(shape, list(keys)).select(
        *keys, F.bit_count(F.col("word").bitwiseAND(F.bitwise_not(low_mask("word_idx", "m")))).alias("b"))
    return (params.select(*keys).join(cleared.groupBy(*keys).agg(F.sum("b").alias("stray_bits")),
                                      list(keys), "left")
            .select(*keys, F.coalesce("stray_bits", F.lit(0)).cast("bigint").alias("stray_bits")))


def pack(params: DataFrame, words: DataFrame, keys=("cls",)) -> DataFrame:
    """Dense per-filter arrays for broadcast probing: keys, m, k, words array<bigint>.

    Word j of the array is word_idx j; absent words are zero.  Only call this
    for banks whose :class:`Profile` passed :meth:`Profile.broadcastable`.
    """
    slots = params.select(*keys, "m", "k",
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.ceil(F.col("m") / 64).cast("bigint") - 1)).alias("word_idx"))
    dense = slots.join(words.select(*keys, "word_idx", "word"), [*keys, "word_idx"], "left")
    return (dense.groupBy(*keys, "m", "k")
            .agg(F.sort_array(F.collect_list(F.struct("word_idx", F.coalesce("word", F.lit(0).cast("bigint"))
                                                      .alias("word")))).alias("slots"))
            .select(*keys, "m", "k", F.col("slots.word").alias("words")))


def set_bits(words: DataFrame, keys=("cls",)) -> DataFrame:
    """One row per set bit: keys, bit = word_idx * 64 + offset."""
    b = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("b")
    return (words.select(*keys, "word_idx", "word", b)
            .where(F.getbit(F.col("word"), F.col("b")) == 1)
            .select(*keys, (F.col("word_idx") * 64 + F.col("b")).alias("bit")))


def bits_set(words: DataFrame, keys=("cls",)) -> DataFrame:
    """Set positions per filter, counted word by word."""
    return words.groupBy(*keys).agg(F.sum(F.bit_count("word")).cast("bigint").alias("bits_set"))


__all__ = ["Bank", "Profile", "profile", "check_params", "normalise_words", "stray_bits", "pack",
           "or_words", "low_mask", "set_bits", "bits_set", "DEFAULT_BROADCAST_BYTES"]
