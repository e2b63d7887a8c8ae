"""False-positive reports with other keys and classes.

The same per-class filter analysis applies to any key and any groupable
class: title types, release decades and genres of the catalogue, users by
event type, whole document texts by language.  Classes come from the data;
string classes and keys in several classes work as they do for ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators.bank import bits_set
from sieveworks.operators.build import with_digest
from sieveworks.operators.evaluate import bank_from_rows, false_positive_counts, fp_report
from sieveworks.operators.probe import accepted_pairs
from sieveworks.plans.common import table, titles
from sieveworks.plans.murmur_sql import bank_ctes, report_sql

P = 0.01


def _report(rows: DataFrame, name: str) -> DataFrame:
    r = fp_report(rows, p=P, family="murmur3", domain=None)
    return r.select(F.col("cls").alias(name), "n", "m", "k", "false_positives", "fp_rate")


def fp_report_by_title_type(spark: SparkSession, base: str) -> DataFrame:
    t = titles(spark, base)
    return _report(t.select(F.col("title_id").alias("key"), F.col("title_type").alias("cls")), "title_type")


def fp_report_by_decade(spark: SparkSession, base: str) -> DataFrame:
    t = titles(spark, base).where(F.col("start_year").isNotNull())
    decade = (F.col("start_year") - F.pmod(F.col("start_year"), F.lit(10))).cast("int")
    return _report(t.select(F.col("title_id").alias("key"), decade.alias("cls")), "decade")


def fp_report_events_users(spark: SparkSession, base: str) -> DataFrame:
    """User ids (as decimal text) by event type: repeated keys and keys shared by several types."""
    e = table(spark, base, "events").where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    return _report(e.select(F.col("user_id").cast("string").alias("key"), F.col("event_type").alias("cls")),
                   "event_type")


def fp_report_documents_lang(spark: SparkSession, base: str) -> DataFrame:
    """Whole document texts, unchanged, by language: long keys hashed in full."""
    d = table(spark, base, "documents").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    return _report(d.select(F.col("text").alias("key"), F.col("lang").alias("cls")), "lang")


def _genre_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles with at least one genre and their distinct genres (NULL entries are no genre)."""
    t = titles(spark, base).select("title_id", F.array_compact(F.array_distinct("genres")).alias("genres"))
    return t.where(F.col("genres").isNotNull() & (F.size("genres") > 0))


def _genre_bank(spark: SparkSession, base: str):
    gt = _genre_titles(spark, base)
    members = gt.select(F.col("title_id").alias("key"), F.explode("genres").alias("cls"))
    bank, prof, _ = bank_from_rows(members, P, "murmur3", None)
    return gt, bank, prof


def genre_filters(spark: SparkSession, base: str) -> DataFrame:
    """One filter per genre over its titles' keys: genre, n, m, k, bits_set."""
    _, bank, _ = _genre_bank(spark, base)
    b = bits_set(bank.words)
    return (bank.params.join(b, "cls", "left")
            .select(F.col("cls").alias("genre"), "n", "m", "k",
                    F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set")))


def fp_report_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Each genre filter probed with the titles that have genres but not that one."""
    gt, bank, prof = _genre_bank(spark, base)
    total = gt.count()
    dig = with_digest(gt.withColumnRenamed("title_id", "key"), prof.family, prof.k_max).select("genres", "_digest")
    pairs = accepted_pairs(dig, bank, prof, where=~F.array_contains(F.col("genres"), F.col("f_cls")))
    fp = false_positive_counts(pairs, bank.params)
    probes = F.lit(total) - F.col("n")
    return (bank.params.join(fp, "cls")
            .select(F.col("cls").alias("genre"), "n", "m", "k", "false_positives",
                    F.try_divide(F.col("false_positives").cast("double"), probes.cast("double")).alias("fp_rate")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables stating what some of these reports
# return; the test suite compares the jobs with them.

TITLE_TYPE_REPORT_SQL = report_sql("""
rows AS (SELECT row_number() OVER () AS rid, title_id AS key, title_type AS cls FROM titles),
classes AS (SELECT DISTINCT cls FROM rows)""", P, 7, "title_type")

DECADE_REPORT_SQL = report_sql("""
rows AS (SELECT row_number() OVER () AS rid, title_id AS key, CAST(start_year - start_year % 10 AS INTEGER) AS cls
         FROM titles WHERE start_year IS NOT NULL),
classes AS (SELECT DISTINCT cls FROM rows)""", P, 7, "decade")

EVENT_USERS_REPORT_SQL = report_sql("""
rows AS (SELECT row_number() OVER () AS rid, CAST(user_id AS VARCHAR) AS key, event_type AS cls FROM events
         WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
classes AS (SELECT DISTINCT cls FROM rows)""", P, 7, "event_type")

_GENRE_ROWS_CTES = """
genre_titles AS (
    SELECT title_id, list_distinct(list_filter(genres, lambda g: g IS NOT NULL)) AS gs FROM titles
    WHERE len(list_filter(genres, lambda g: g IS NOT NULL)) > 0
),
rows AS (SELECT row_number() OVER () AS rid, title_id AS key, unnest(gs) AS cls FROM genre_titles),
classes AS (SELECT DISTINCT cls FROM rows)"""

GENRE_FILTER_FILL_SQL = bank_ctes(_GENRE_ROWS_CTES, P, 7) + """,
fill AS (SELECT cls, count(*) AS bits_set FROM bits GROUP BY cls)
SELECT p.cls AS genre, p.n, p.m, p.k, CAST(coalesce(f.bits_set, 0) AS BIGINT) AS bits_set
FROM params p LEFT JOIN fill f USING (cls)
"""

GENRE_REPORT_SQL = bank_ctes(_GENRE_ROWS_CTES, P, 7) + """,
title_probes AS (
    SELECT g.title_id, ps.f_cls, ps.k, ps.bit FROM genre_titles g JOIN pos ps ON ps.key = g.title_id
    WHERE NOT list_contains(g.gs, ps.f_cls)
), title_hits AS (
    SELECT t.title_id, t.f_cls FROM title_probes t LEFT JOIN bits b ON b.cls = t.f_cls AND b.bit = t.bit
    GROUP BY t.title_id, t.f_cls, t.k HAVING count(b.bit) = t.k
), per AS (SELECT f_cls AS cls, count(*) AS fp FROM title_hits GROUP BY 1)
SELECT p.cls AS genre, p.n, p.m, p.k, CAST(coalesce(per.fp, 0) AS BIGINT) AS false_positives,
       CASE WHEN (SELECT count(*) FROM genre_titles) - p.n = 0 THEN NULL
            ELSE coalesce(per.fp, 0) / ((SELECT count(*) FROM genre_titles) - p.n) END AS fp_rate
FROM params p LEFT JOIN per USING (cls)
"""
