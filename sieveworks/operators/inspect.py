"""Inspecting, comparing and validating stored banks.

All of these work word by word on the ``words`` table with JVM bit
functions; a filter is never gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.operators.bank import Bank, bits_set, low_mask, or_words, set_bits
from sieveworks.operators.sizing import sized_k, sized_m


def filter_bits(bank: Bank) -> DataFrame:
    """One row per filter and set position b < m: (cls, bit)."""
    words = bank.words
    bits = set_bits(words)
    shape = F.broadcast(bank.params.select("cls", "m"))
    return bits.join(shape, "cls").where((F.col("bit") >= 0) & (F.col("bit") < F.col("m"))).select("cls", "bit")


def _highest_bit(word) -> F.Column:
    """Position of the highest set bit of a nonzero long, counted from 0."""
    return F.length(F.bin(word)) - 1


def describe_filters(params: DataFrame, words: DataFrame) -> DataFrame:
    """Per filter: m, k, hash family, bits set below m, used length, stray bits at or past m.

    ``used_length`` is the highest set position below m plus one (0 when no
    bit is set), the length a bit set reports.  Repeated stored words are
    OR-ed first; words at negative indexes belong to no position.
    """
    merged = or_words(words.where("word_idx >= 0"))
    shape = F.broadcast(params.select("cls", "m"))
    w = merged.join(shape, "cls").select(
        "cls", "word_idx",
        F.col("word").bitwiseAND(low_mask("word_idx", "m")).alias("low"),
        F.col("word").bitwiseAND(F.bitwise_not(low_mask("word_idx", "m"))).alias("high"))
    stats = w.groupBy("cls").agg(
        F.sum(F.bit_count("low")).alias("bits_set"),
        F.max(F.when(F.col("low") != 0, F.col("word_idx") * 64 + _highest_bit(F.col("low")) + 1)).alias("used_length"),
        F.sum(F.bit_count("high")).alias("stray_bits"))
    return (params.join(stats, "cls", "left")
            .select("cls", "m", "k", "hash_family",
                    F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set"),
                    F.coalesce("used_length", F.lit(0)).cast("bigint").alias("used_length"),
                    F.coalesce("stray_bits", F.lit(0)).cast("bigint").alias("stray_bits")))


def compare_filters(a: Bank, b: Bank) -> DataFrame:
    """Per class of bank ``a``: whether ``b`` holds the same filter, and how many words differ.

    Equal means the same m, k, hash family and set bits; words are compared
    by a full outer join on (cls, word_idx), absent words reading as zero.
    """
    wa = a.words.select("cls", "word_idx", F.col("word").alias("wa"))
    wb = b.words.select("cls", "word_idx", F.col("word").alias("wb"))
    diff = (wa.join(wb, ["cls", "word_idx"], "full")
            .where(~F.coalesce("wa", F.lit(0)).eqNullSafe(F.coalesce("wb", F.lit(0))))
            .groupBy("cls").agg(F.count(F.lit(1)).alias("changed_words")))
    pa_ = a.params.select("cls", F.col("m").alias("ma"), F.col("k").alias("ka"), F.col("hash_family").alias("fa"))
    pb = b.params.select("cls", F.col("m").alias("mb"), F.col("k").alias("kb"), F.col("hash_family").alias("fb"))
    out = pa_.join(pb, "cls", "left").join(diff, "cls", "left")
    changed = F.coalesce("changed_words", F.lit(0)).cast("bigint")
    same = (F.col("ma").eqNullSafe(F.col("mb")) & F.col("ka").eqNullSafe(F.col("kb"))
            & F.col("fa").eqNullSafe(F.col("fb")) & (changed == 0))
    return out.select("cls", same.alias("same"), changed.alias("changed_words"))


def validate_stored_bank(params: DataFrame, words: DataFrame) -> DataFrame:
    """Damage report of a stored bank, one row per params row.

    stored_rows, repeated_rows (identical rows beyond the first),
    conflicting_words (word_idx stored with two or more different words),
    zero_words, words_past_end (distinct word_idx outside 0..ceil(m/64)-1),
    stray_bits (distinct set positions >= m inside the last word range) and
    sized_ok (m and k as the sizing rule gives them for n and p).
    """
    shape = params.select("cls", "m", F.ceil(F.col("m") / 64).alias("W"))
    per_row = words.groupBy("cls", "word_idx", "word").agg(F.count(F.lit(1)).alias("copies"))
    per_idx = per_row.groupBy("cls", "word_idx").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"),
        F.sum(F.when(F.col("word") == 0, F.col("copies")).otherwise(0)).alias("zeros"),
        F.bit_or("word").alias("word"))
    j = per_idx.join(F.broadcast(shape), "cls")
    in_range = (F.col("word_idx") >= 0) & (F.col("word_idx") < F.col("W"))
    stats = j.groupBy("cls").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum("rows").alias("_rows"),
        F.sum("variants").alias("_variants"),
        F.sum(F.when(F.col("variants") >= 2, 1).otherwise(0)).alias("conflicting_words"),
        F.sum("zeros").alias("zero_words"),
        F.sum(F.when(~in_range, 1).otherwise(0)).alias("words_past_end"),
        F.sum(F.when(in_range, F.bit_count(F.col("word").bitwiseAND(F.bitwise_not(low_mask("word_idx", "m")))))
              .otherwise(0)).alias("stray_bits"))
    distinct_rows = per_row.groupBy("cls").agg(F.count(F.lit(1)).alias("_distinct"))
    sized = ((F.col("m") == sized_m(F.col("n"), F.col("p")))
             & (F.col("k") == sized_k(F.col("m"), F.col("n"))))
    z = F.lit(0).cast("bigint")
    return (params.join(stats, "cls", "left").join(distinct_rows, "cls", "left")
            .select("cls",
                    F.coalesce("stored_rows", z).cast("bigint").alias("stored_rows"),
                    (F.coalesce("_rows", z) - F.coalesce("_distinct", z)).cast("bigint").alias("repeated_rows"),
                    F.coalesce("conflicting_words", z).cast("bigint").alias("conflicting_words"),
                    F.coalesce("zero_words", z).cast("bigint").alias("zero_words"),
                    F.coalesce("words_past_end", z).cast("bigint").alias("words_past_end"),
                    F.coalesce("stray_bits", z).cast("bigint").alias("stray_bits"),
                    F.coalesce(sized, F.lit(False)).alias("sized_ok")))


def class_overlap(bank: Bank) -> DataFrame:
    """Estimated distinct keys that each two filters share and hold together, from their bits alone.

    A filter with x of m bits set by k hashes holds about -(m / k) ln(1 - x / m) keys (Swamidass and
    Baldi, 2007), and two filters of one shape united hold the keys of either.  Returns cls_a <
    cls_b, shared and total for every two filters.  Fails if filters differ in m, k or hash family.
    """
    shapes = bank.params.select("m", "k", "hash_family").distinct().limit(2).collect()
    if len(shapes) > 1:
        raise ValueError("overlaps need filters of one size, number of hashes and hash family")
    m, k = (shapes[0]["m"], shapes[0]["k"]) if shapes else (1, 1)

    def keys(x) -> F.Column:
        return -F.log(1 - F.least(x, F.lit(m - 1)) / F.lit(m)) * (m / k)

    side = {s: bank.words.select(F.col("cls").alias(f"cls_{s}"), "word_idx", F.col("word").alias(f"word_{s}")) for s in "ab"}
    common = (side["a"].join(side["b"], "word_idx").where("cls_a < cls_b").groupBy("cls_a", "cls_b")
              .agg(F.sum(F.bit_count(F.col("word_a").bitwiseAND(F.col("word_b")))).alias("common")))
    filled = bank.params.select("cls").join(bits_set(bank.words), "cls", "left").fillna(0, ["bits_set"])
    of = {s: filled.select(F.col("cls").alias(f"cls_{s}"), F.col("bits_set").alias(s)) for s in "ab"}
    pairs = of["a"].join(of["b"], F.col("cls_a") < F.col("cls_b")).join(common, ["cls_a", "cls_b"], "left")
    total = keys(F.col("a") + F.col("b") - F.coalesce("common", F.lit(0)))
    shared = F.greatest(keys(F.col("a")) + keys(F.col("b")) - total, F.lit(0.0))
    return pairs.select("cls_a", "cls_b", F.round(F.least(shared, total)).cast("bigint").alias("shared"),
                        F.round(total).cast("bigint").alias("total"))
