"""Jobs that keep keys, filters and their readers in step with the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators import cascade, snapshot as snap
from sieveworks.operators.bank import Bank, profile
from sieveworks.operators.build import build_filters, with_digest
from sieveworks.operators.evaluate import bank_from_rows, false_positive_counts
from sieveworks.operators.inspect import class_overlap
from sieveworks.operators.probe import foreign_pairs
from sieveworks.operators.sizing import RATING_DOMAIN, class_counts, share_bits, size_filters
from sieveworks.plans.common import feed, out_dir, snapshot, titles
from sieveworks.sources.bank_store import load_filters, save_filters
from sieveworks.sources.filter_files import write_filter_files

PUBLISHED_P = 0.4
OVERLAP_P = 1e-6        # sparse filters, whose bits tell the number of keys within a few
BUDGET_P = 0.01


def stored_bank(bank: Bank, path: str) -> Bank:
    save_filters(bank, path)
    return load_filters(bank.params.sparkSession, path)


def publish_filter_files(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot's class filters as one binary file each: cls, bytes, md5."""
    out = out_dir(spark, "publish_filter_files", base)
    bank, _, _ = bank_from_rows(snap.snapshot_class_rows(snapshot(spark, base)), PUBLISHED_P, "murmur2", RATING_DOMAIN)
    return write_filter_files(stored_bank(bank, f"{out}/bank"), f"{out}/filter-")


def overlap_report(rows: DataFrame, path: str) -> DataFrame:
    """Estimated titles that each two classes share, from filters of one size stored under ``path``.

    The size fits the largest class of ``rows`` (key, cls).
    """
    counts = class_counts(rows, "cls", RATING_DOMAIN)
    largest = counts.agg(F.max("n")).first()[0]
    params = size_filters(counts.withColumn("n", F.lit(largest)), OVERLAP_P, "murmur3")
    return class_overlap(stored_bank(Bank(params, build_filters(rows, params)), path))


def estimated_class_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Titles that each two rating classes of the feed share: cls_a, cls_b, shared, total."""
    return overlap_report(snap.feed_class_rows(feed(spark, base)), f"{out_dir(spark, 'estimated_class_overlap', base)}/bank")


def repair_title_keys(spark: SparkSession, base: str) -> DataFrame:
    """Write the snapshot and the feed with repaired title keys; the stray keys and the titles they fit."""
    out = out_dir(spark, "repair_title_keys", base)
    tables = {"title_ratings": snapshot(spark, base), "rating_updates": feed(spark, base)}
    snap.stray_keys(titles(spark, base), *tables.values()).write.mode("overwrite").parquet(f"{out}/strays")
    strays = spark.read.parquet(f"{out}/strays")
    for name, table in tables.items():
        snap.repair_keys(table, strays, f"{out}/{name}", f"{out}/{name}_quarantine")
    return strays.select("raw_key", "title_id", "row_count")


def exact_cascade(catalogue: DataFrame, rated: DataFrame, path: str) -> DataFrame:
    """Filters that answer exactly for every title of ``catalogue`` (key): cls, level, n, m, k, accepted.

    ``rated`` (key, cls) may repeat rows and hold other keys.  Fails if any title is answered wrongly.
    """
    keys = catalogue.select("key").distinct()
    members = rated.select("key", "cls").distinct().join(keys, "key", "left_semi")
    report = cascade.build_cascade(members, keys, path, domain=RATING_DOMAIN)
    answers = cascade.look_up(keys, path).withColumn("side", F.lit(1)).unionByName(members.withColumn("side", F.lit(-1)))
    wrong = answers.groupBy("key", "cls").agg(F.sum("side").alias("side")).where("side <> 0").count()
    if wrong:
        raise ValueError(f"the cascade under {path} gives {wrong} wrong answers")
    return report


def exact_class_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Exact class lookups for the whole catalogue from a cascade of filters."""
    catalogue = titles(spark, base).select(F.col("title_id").alias("key"))
    return exact_cascade(catalogue, snap.snapshot_class_rows(snapshot(spark, base)), f"{out_dir(spark, 'exact_class_cascade', base)}/bank")


def budget_report(rows: DataFrame, path: str, budget: int | None = None) -> DataFrame:
    """Filters that share ``budget`` bits with the fewest false positives: cls, n, m, k, false_positives.

    Without a budget they share what filters for one error in a hundred each would take.
    """
    spark = rows.sparkSession
    sized = sorted(size_filters(class_counts(rows, "cls"), BUDGET_P, "murmur3").collect())
    shapes = share_bits([r.n for r in sized], sum(r.m for r in sized) if budget is None else budget)
    params = spark.createDataFrame([(r.cls, r.n, r.p, m, k, r.hash_family) for r, (m, k) in zip(sized, shapes)],
                                   "cls int, n bigint, p double, m bigint, k int, hash_family string")
    if not sized:
        return params.select("cls", "n", "m", "k", F.col("n").alias("false_positives"))
    bank = stored_bank(Bank(params, build_filters(rows, params)), path)
    prof = profile(bank.params)
    hashed = with_digest(rows, prof.family, prof.k_max).select("cls", "_digest")
    found = false_positive_counts(foreign_pairs(hashed, bank, prof, weighted=True), bank.params)
    return bank.params.join(found, "cls").select("cls", "n", "m", "k", "false_positives")


def fixed_budget_bank(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot's class filters with their bits shared out for the fewest false positives."""
    return budget_report(snap.snapshot_class_rows(snapshot(spark, base)), f"{out_dir(spark, 'fixed_budget_bank', base)}/bank")


# DuckDB statement over the input tables that states what the key repair returns; the test suite compares them.
STRAY_KEYS_SQL = r"""
WITH used AS (
    SELECT title_id AS raw_key, CAST(count(*) AS BIGINT) AS row_count
    FROM (SELECT title_id FROM title_ratings UNION ALL SELECT title_id FROM rating_updates)
    WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT title_id FROM titles) GROUP BY 1
), catalogue AS (
    SELECT translate(regexp_replace(title_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS plain, min(title_id) AS title_id, count(DISTINCT title_id) AS fits
    FROM titles GROUP BY 1
)
SELECT raw_key, CASE WHEN fits = 1 THEN title_id END AS title_id, row_count
FROM used LEFT JOIN catalogue ON plain = translate(regexp_replace(raw_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
