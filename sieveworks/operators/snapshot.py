"""Keeping the rating snapshot current, and finding the keys that distort counts.

The snapshot (``title_ratings``) and the feed (``rating_updates``) disagree
over time; these jobs merge them and report the repeated, conflicting and
variant keys that inflate class counts or hash as strangers.  Every
per-title step is a grouped aggregate with a map-side partial, so a title
holding a third of the feed costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.operators.sizing import RATING_DOMAIN, rating_class, valid_rating_rows
from sieveworks.sources.rating_lines import trim_control


def merge_candidates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Snapshot rows and feed rows as competing candidates per title.

    The rank struct orders candidates: latest time, then an update over a
    snapshot row, then the larger update_id, rating and vote count (NULL
    lowest, NaN highest: Spark's own ordering of doubles).
    """
    s = snapshot.select("title_id", F.col("updated_at").alias("t"), F.lit(0).alias("src"),
                        F.lit(None).cast("bigint").alias("update_id"), "average_rating", "num_votes")
    u = (updates.where(F.col("title_id").isNotNull())
         .select("title_id", F.col("event_time").alias("t"), F.lit(1).alias("src"), "update_id",
                 "average_rating", "num_votes"))
    return s.unionByName(u)


def upsert_ratings(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """One current row per title: the latest change wins (see :func:`merge_candidates`).

    A NULL rating is kept: it means the rating was withdrawn.  Redelivered
    feed rows are identical, so they change nothing.
    """
    c = merge_candidates(snapshot, updates)
    best = c.groupBy("title_id").agg(
        F.max(F.struct("t", "src", "update_id", "average_rating", "num_votes")).alias("w"))
    return best.select("title_id", F.col("w.average_rating").alias("average_rating"),
                       F.col("w.num_votes").alias("num_votes"), F.col("w.t").alias("updated_at"))


def duplicate_keys(snapshot: DataFrame) -> DataFrame:
    """Titles listed more than once: rows and distinct non-null ratings (NaN is one value)."""
    return (snapshot.groupBy("title_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("average_rating").alias("distinct_ratings"))
            .where(F.col("rows") >= 2))


def conflicting_class_keys(rows: DataFrame) -> DataFrame:
    """Keys found in two or more classes: their classes ascending and their rows."""
    return (rows.groupBy("key")
            .agg(F.sort_array(F.collect_set("cls")).alias("classes"), F.count(F.lit(1)).alias("lines"))
            .where(F.size("classes") >= 2))


def normal_key(key) -> F.Column:
    """Trimmed of characters up to U+0020 and lower-cased letter by letter.

    ``lower`` alone writes a dotted capital I as two letters, and a capital sigma by its place in the word.
    """
    return F.lower(F.translate(trim_control(F.col(key) if isinstance(key, str) else key), "İΣ", "iσ"))


def key_variants(*raw_keys: DataFrame) -> DataFrame:
    """Normal forms reached by two or more distinct raw keys, with the variants in code-point order."""
    keys = raw_keys[0].select(F.col("key"))
    for other in raw_keys[1:]:
        keys = keys.unionByName(other.select("key"))
    distinct = keys.where(F.col("key").isNotNull()).distinct()
    return (distinct.groupBy(normal_key("key").alias("norm_key"))
            .agg(F.sort_array(F.collect_list("key")).alias("variants"))
            .where(F.size("variants") >= 2))


def latest_class(df: DataFrame, time: str, tie: str) -> DataFrame:
    """Class of each title's latest valid row (ties to the larger ``tie`` column)."""
    valid = valid_rating_rows(df.where(F.col("title_id").isNotNull()), "average_rating", RATING_DOMAIN)
    return (valid.groupBy("title_id").agg(F.max(F.struct(time, tie, "cls")).alias("w"))
            .select("title_id", F.col("w.cls").alias("cls")))


def class_moves(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles by snapshot class and latest feed class: which filters need a rebuild."""
    src = latest_class(snapshot, "updated_at", "average_rating").withColumnRenamed("cls", "from_cls")
    dst = latest_class(updates, "event_time", "update_id").withColumnRenamed("cls", "to_cls")
    return (src.join(dst, "title_id").groupBy("from_cls", "to_cls")
            .agg(F.count(F.lit(1)).alias("titles")))


def stale_memberships(updates: DataFrame) -> DataFrame:
    """Titles that feed-built filters still hold in classes they have since left."""
    valid = valid_rating_rows(updates.where(F.col("title_id").isNotNull()), "average_rating", RATING_DOMAIN)
    per = valid.groupBy("title_id").agg(
        F.max(F.struct("event_time", "update_id", "cls")).alias("w"),
        F.collect_set("cls").alias("all_cls"))
    out = per.select("title_id", F.col("w.cls").alias("latest_cls"),
                     F.sort_array(F.array_remove("all_cls", F.col("w.cls"))).alias("stale_classes"))
    return out.where(F.size("stale_classes") > 0)


def snapshot_class_rows(snapshot: DataFrame) -> DataFrame:
    """(key, cls) of snapshot rows with a valid rating in 1..10, repeats kept."""
    return valid_rating_rows(snapshot, "average_rating", RATING_DOMAIN).select(
        F.col("title_id").alias("key"), "cls")


def feed_class_rows(updates: DataFrame) -> DataFrame:
    """(key, cls) of feed rows with a title and a rating in 1..10, copies kept."""
    u = updates.where(F.col("title_id").isNotNull() & F.col("average_rating").isNotNull())
    return (u.withColumn("cls", rating_class("average_rating")).where(F.col("cls").isin(list(RATING_DOMAIN)))
            .select(F.col("title_id").alias("key"), "cls"))


ASCII_CAPITALS, ASCII_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stray_keys(titles: DataFrame, *tables: DataFrame) -> DataFrame:
    """Keys that miss the catalogue, with the title each fits: raw_key, title_id, reason, row_count.

    A key fits a title if both agree once characters up to U+0020 are trimmed and A-Z are
    read as a-z.  Keys that fit none or several titles have no title_id but a reason.
    """
    def plain(key: str) -> F.Column:
        return F.translate(trim_control(F.col(key)), ASCII_CAPITALS, ASCII_LETTERS)

    counts = [t.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(F.count(F.lit(1)).alias("n")) for t in tables]
    used = counts[0]
    for other in counts[1:]:
        used = used.unionByName(other)
    known = titles.select("title_id").distinct()
    stray = used.groupBy("title_id").agg(F.sum("n").alias("row_count")).join(known, "title_id", "left_anti")
    fits = known.groupBy(plain("title_id").alias("plain")).agg(F.count(F.lit(1)).alias("fits"), F.min("title_id").alias("fit"))
    return (stray.withColumn("plain", plain("title_id")).join(fits, "plain", "left")
            .select(F.col("title_id").alias("raw_key"), F.when(F.col("fits") == 1, F.col("fit")).alias("title_id"),
                    F.when(F.col("fits").isNull(), F.lit("no_title")).when(F.col("fits") > 1, F.lit("several_titles")).alias("reason"),
                    "row_count"))


def repair_keys(table: DataFrame, strays: DataFrame, repaired_path: str, quarantine_path: str) -> None:
    """Write ``table`` with the keys that ``strays`` (see :func:`stray_keys`) repairs.

    Rows without a key, or whose key fits no single title, go to the quarantine with their reason.
    """
    found = strays.select("raw_key", F.col("title_id").alias("_fit"), F.col("reason").alias("_reason"))
    joined = table.join(found, F.col("title_id") == F.col("raw_key"), "left")
    reason = F.when(F.col("title_id").isNull(), F.lit("no_key")).otherwise(F.col("_reason"))
    rest = [c for c in table.columns if c != "title_id"]
    (joined.where(reason.isNull()).select(F.coalesce("_fit", "title_id").alias("title_id"), *rest).select(*table.columns)
     .write.mode("overwrite").parquet(repaired_path))
    joined.where(reason.isNotNull()).select(*table.columns, reason.alias("reason")).write.mode("overwrite").parquet(quarantine_path)
