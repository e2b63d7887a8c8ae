"""Filter banks that follow the rating feed: with titles that leave, and with any number of titles.

A plain filter cannot forget a key, nor take more keys than it was made for.
:func:`keep_current_bank` counts for every bit how many titles hold it, so that a title that
changes class takes its bits along.  :func:`grow_bank` gives a full filter company and
asks less and less error of each new one, so that all together keep to the target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.functions.hashing import bit_mask, bit_offset, position, word_index
from sieveworks.operators.bank import Bank, or_words, profile
from sieveworks.operators.build import DIGEST, build_words, with_digest
from sieveworks.operators.probe import accepted_pairs
from sieveworks.operators.sizing import RATING_DOMAIN, sized_k, sized_m, valid_rating_rows
from sieveworks.plans.history import class_or_none
from sieveworks.sources.bank_store import load_filters, save_filters
from sieveworks.streaming.buckets import BucketTable
from sieveworks.streaming.feed import run_available


# ---------------------------------------------------------------- titles that leave

def current_classes(stream: DataFrame) -> DataFrame:
    """Class of each title's latest change (ties to the larger update_id), null if it has none."""
    change = F.struct("event_time", "update_id", class_or_none("average_rating").alias("cls"))
    return stream.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(F.max(change)["cls"].alias("cls"))


def bit_changes(moves: DataFrame, m: int, k: int, family: str) -> DataFrame:
    """By how many titles each bit gains or loses: cls, word_idx, bit, titles; from ``moves`` (title_id, old, new)."""
    sides = F.array(F.struct(F.col("old").alias("cls"), F.lit(-1).alias("titles")), F.struct(F.col("new").alias("cls"), F.lit(1).alias("titles")))
    hashed = with_digest(moves, family, k, "title_id").select(DIGEST, F.inline(sides)).where("cls is not null")
    each = hashed.select("cls", "titles", DIGEST, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
    at = position(DIGEST, "i", F.lit(m).cast("bigint"), family)
    # A title whose hashes meet in one bit holds it several times, and lets it go as often.
    return (each.groupBy("cls", word_index(at).alias("word_idx"), bit_offset(at).alias("bit"))
            .agg(F.sum("titles").alias("titles")))


def keep_current_bank(stream: DataFrame, out: str, n: int, p: float, m: int, k: int, family: str = "murmur3") -> DataFrame:
    """Class filters that hold exactly the titles now in each class; their words.

    After each batch the bank is stored under ``out/bank``.  The state of the feed lies in
    ``out/checkpoint``, the classes of the stored bank in ``out/titles`` and the titles per bit in ``out/bits``;
    a batch rewrites only the parts of these tables that it touches.
    """
    spark = stream.sparkSession
    params = spark.createDataFrame([(c, n, p, m, k, family) for c in RATING_DOMAIN],
                                   "cls int, n bigint, p double, m bigint, k int, hash_family string")
    titles = BucketTable(f"{out}/titles", "title_id string, cls int", ["title_id"])
    bits = BucketTable(f"{out}/bits", "cls int, word_idx bigint, bit int, titles bigint", ["cls", "word_idx"])

    def follow(batch: DataFrame, batch_id: int) -> None:
        now = titles.placed(batch).persist()
        before = titles.touched(now, batch_id)
        old = before.select("title_id", F.col("cls").alias("old"))
        moves = (now.join(old, "title_id", "left").where(~F.col("cls").eqNullSafe(F.col("old")))
                 .select("title_id", "old", F.col("cls").alias("new")))
        changes = bits.placed(bit_changes(moves, m, k, family)).persist()
        held = changes.unionByName(bits.touched(changes, batch_id))
        bits.write(held.groupBy("cls", "word_idx", "bit", "bucket").agg(F.sum("titles").alias("titles")), batch_id)
        titles.write(now.unionByName(before.join(now, "title_id", "left_anti")), batch_id)
        now.unpersist()
        changes.unpersist()
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
        words = (bits.read(batch.sparkSession, batch_id + 1).where("titles > 0")
                 .groupBy("cls", "word_idx").agg(F.bit_or(mask).alias("word")))
        save_filters(Bank(params, words), f"{out}/bank")

    run_available(current_classes(stream).writeStream.outputMode("update").foreachBatch(follow), f"{out}/checkpoint")
    return load_filters(spark, f"{out}/bank").words


# ---------------------------------------------------------------- any number of titles

GROWTH = 2
PART = "stage int, cls int, capacity bigint, n bigint, p double, m bigint, k int, hash_family string"


def stage_rate(p: float, stage: int) -> float:
    """Target rate of the filter of a stage; the rates of all stages add up to less than ``p``."""
    return p * 6 / (math.pi * (stage + 1)) ** 2


def growing_bank(spark: SparkSession, out: str, before: int | None = None) -> Bank:
    """The bank grown under ``out``, or as it was before a batch: its filters have a stage besides their class."""
    parts, words = (spark.read.schema(f"{s}, batch_id bigint").parquet(f"{out}/{t}")
                    for t, s in (("params", PART), ("words", "stage int, cls int, word_idx bigint, word bigint")))
    if before is not None:
        parts, words = (t.where(F.col("batch_id") < before) for t in (parts, words))
    shape = ["stage", "cls", "capacity", "p", "m", "k", "hash_family"]
    return Bank(parts.groupBy(*shape).agg(F.sum("n").alias("n")), or_words(words, ("stage", "cls")))


def members(rows: DataFrame, bank: Bank) -> DataFrame:
    """(key, cls) of the classes that a growing bank may hold a key in: all, or only ``cls`` if ``rows`` has it."""
    prof = profile(bank.params)
    own = F.col("cls") == F.col("f_cls") if "cls" in rows.columns else None
    found = accepted_pairs(with_digest(rows, prof.family, prof.k_max), bank, prof, ("stage", "cls"), where=own)
    return found.select("key", F.col("f_cls").alias("cls")).distinct()


def grow_bank(stream: DataFrame, out: str, room: int = 1000, p: float = 0.01, family: str = "murmur3") -> Bank:
    """Class filters that start with ``room`` for some titles and take any number at a false-positive rate of ``p``.

    Only titles that the bank does not accept yet are added.  If a batch brings more of them than the
    newest filter of a class has room for, they go to a new one, at least twice as large.  Each batch
    stores what it adds under ``out/params`` and ``out/words``, and a replayed batch replaces it.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rating_rows(batch.where(F.col("title_id").isNotNull())).select(F.col("title_id").alias("key"), "cls").distinct()
        newest = {c: (0, room, 0) for c in RATING_DOMAIN}       # stage, capacity and keys of each class's last filter
        if batch_id:
            bank = growing_bank(batch.sparkSession, out, batch_id)
            rows = rows.join(members(rows, bank), ["key", "cls"], "left_anti")
            newest |= {r.cls: tuple(r.last) for r in bank.params.groupBy("cls").agg(F.max(F.struct("stage", "capacity", "n")).alias("last")).collect()}
        rows = rows.persist()
        added = {r.cls: r.n for r in rows.groupBy("cls").agg(F.count("*").alias("n")).collect()}
        parts = []
        for cls, (stage, capacity, held) in newest.items():
            n = added.get(cls, 0)
            if held + n > capacity:
                stage, capacity = (stage + 1, max(GROWTH * capacity, n)) if batch_id else (0, n)
            parts.append((stage, cls, capacity, n, stage_rate(p, stage), family))
        parts = batch.sparkSession.createDataFrame(parts, "stage int, cls int, capacity bigint, n bigint, p double, hash_family string")
        parts = parts.withColumn("m", sized_m("capacity", F.col("p"))).withColumn("k", sized_k("m", "capacity"))
        parts.coalesce(1).write.mode("overwrite").parquet(f"{out}/params/batch_id={batch_id}")
        parts = batch.sparkSession.read.schema(PART).parquet(f"{out}/params/batch_id={batch_id}")
        prof = profile(parts)
        words = build_words(with_digest(rows, prof.family, prof.k_max), parts, prof, ("stage", "cls"))
        words.write.mode("overwrite").parquet(f"{out}/words/batch_id={batch_id}")
        rows.unpersist()

    run_available(stream.writeStream.foreachBatch(add), f"{out}/checkpoint")
    return growing_bank(spark, out)


def growth_report(bank: Bank, rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """What a grown bank costs and gets wrong: cls, titles, bits, missed, false_positives.

    ``rows`` (key, cls) are all that went in, and ``catalogue`` (key) the titles to try.
    """
    inside = rows.select("key", "cls").distinct()
    accepted = members(inside.select("key").union(catalogue.select("key")).distinct(), bank)
    counts = inside.withColumn("titles", F.lit(1)).join(accepted.withColumn("hit", F.lit(1)), ["key", "cls"], "full")
    known = catalogue.select("key", F.lit(1).alias("listed")).distinct()
    per_class = counts.join(known, "key", "left").groupBy("cls").agg(
        F.count("titles").alias("titles"), F.count_if(F.col("titles").isNotNull() & F.col("hit").isNull()).alias("missed"),
        F.count_if(F.col("titles").isNull() & F.col("listed").isNotNull()).alias("false_positives"))
    bits = bank.params.groupBy("cls").agg(F.sum("m").alias("bits"))
    return bits.join(per_class, "cls", "left").fillna(0).select("cls", "titles", "bits", "missed", "false_positives")
