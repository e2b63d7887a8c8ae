"""How rating classes change over time, and what that does to the filters built from them.

The feed (``rating_updates``) arrives late and in copies; every job here orders
a title's changes by ``event_time``, ties by ``update_id``, so neither matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sieveworks.operators.bank import DEFAULT_BROADCAST_BYTES, Bank, bits_set
from sieveworks.operators.build import DIGEST, build_words, keyed_rows, with_digest
from sieveworks.operators.evaluate import bank_from_rows, false_positive_counts, prepare_bank
from sieveworks.operators.probe import accepted_pairs, foreign_pairs
from sieveworks.operators.sizing import RATING_DOMAIN, rating_class, valid_rating_rows
from sieveworks.operators.slices import build_slices, look_up, save_slices
from sieveworks.plans.common import feed, out_dir, titles
from sieveworks.plans.murmur_sql import own_bits_sql
from sieveworks.sources.bank_store import load_filters, save_filters


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def class_or_none(rating: str) -> Column:
    """Class of a rating, null for ratings without a class of the domain."""
    cls = rating_class(rating)
    return F.when(cls.isin(list(RATING_DOMAIN)), cls)


# ---------------------------------------------------------------- class history

def class_history(updates: DataFrame) -> DataFrame:
    """Each title's unbroken stays in a class: title_id, cls, valid_from, valid_to (exclusive, null if open).

    A title may hold a large part of the feed, so its changes are never sorted
    in one task: they are compared day by day, and only one row per title and
    day goes into the comparison between days.
    """
    latest = F.max(F.struct("update_id", class_or_none("average_rating").alias("cls"))).alias("row")
    states = (updates.where(F.col("title_id").isNotNull()).groupBy("title_id", "event_time").agg(latest)
              .select("title_id", utc_day("event_time").alias("day"), "event_time", "row.cls"))
    in_day = Window.partitionBy("title_id", "day").orderBy("event_time")
    by_day = Window.partitionBy("title_id").orderBy("day")

    last = states.groupBy("title_id", "day").agg(F.max_by(F.struct("cls"), "event_time").alias("last"))
    carried = last.select("title_id", "day", F.lag("last").over(by_day).alias("carried"))
    changes = (states.withColumn("before", F.lag(F.struct("cls")).over(in_day)).join(carried, ["title_id", "day"])
               .withColumn("before", F.coalesce("before", "carried"))
               .where(F.col("before").isNull() | ~F.col("before.cls").eqNullSafe(F.col("cls")))
               .select("title_id", "day", "event_time", "cls"))

    first = changes.groupBy("title_id", "day").agg(F.min("event_time").alias("first"))
    following = first.select("title_id", "day", F.lead("first").over(by_day).alias("following"))
    return (changes.withColumn("next", F.lead("event_time").over(in_day)).join(following, ["title_id", "day"])
            .where(F.col("cls").isNotNull())
            .select("title_id", "cls", F.col("event_time").alias("valid_from"),
                    F.coalesce("next", "following").alias("valid_to")))


def title_class_history(spark: SparkSession, base: str) -> DataFrame:
    """The feed's class history, written as a table from which a bank can be rebuilt as of any moment."""
    path = f"{out_dir(spark, 'title_class_history', base)}/history"
    class_history(feed(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- ageing

def ageing_report(updates: DataFrame, p: float = 0.01, family: str = "murmur3") -> DataFrame:
    """What a bank built at the end of the feed's first month gets wrong at the end of each month.

    Returns month, cls, titles, missed (titles of the class that its filter
    rejects) and false_positives (titles of other classes that it accepts).
    A title is probed once for each stay over months in a class, and months are
    only told apart in the counts.
    """
    day = utc_day("event_time")
    month = F.year(day) * 12 + F.month(day) - 1
    first, last = updates.agg(F.min(month), F.max(month)).first()
    if first is None:
        first, last = 0, -1
    latest = F.max(F.struct("event_time", "update_id", class_or_none("average_rating").alias("cls"))).alias("row")
    ends = updates.where(F.col("title_id").isNotNull()).groupBy("title_id", month.alias("since")).agg(latest)
    until = F.coalesce(F.lead("since").over(Window.partitionBy("title_id").orderBy("since")), F.lit(last + 1))
    stays = (ends.select(F.col("title_id").alias("key"), F.col("row.cls").alias("cls"), "since", until.alias("until"))
             .where(F.col("cls").isNotNull()))

    bank, prof, _ = bank_from_rows(stays.where(F.col("since") == first), p, family, domain=RATING_DOMAIN)
    digested = with_digest(stays, prof.family, prof.k_max).select("cls", "since", "until", DIGEST)
    hits = accepted_pairs(digested, bank, prof).groupBy("cls", "f_cls", "since", "until").agg(F.count("*").alias("n"))
    own, none = F.col("cls") == F.col("f_cls"), F.lit(0)
    parts = [
        stays.groupBy("cls", "since", "until").agg(F.count("*").alias("n"))
        .select("cls", "since", "until", F.col("n").alias("titles"), F.col("n").alias("missed"), none.alias("foreign")),
        hits.select(F.col("f_cls").alias("cls"), "since", "until", none.alias("titles"),
                    F.when(own, -F.col("n")).otherwise(0).alias("missed"), F.when(own, 0).otherwise(F.col("n")).alias("foreign")),
        bank.params.where(F.lit(first <= last))
        .select("cls", F.lit(first).alias("since"), F.lit(last + 1).alias("until"), none.alias("titles"),
                none.alias("missed"), none.alias("foreign")),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    months = counts.withColumn("m", F.explode(F.sequence(F.col("since"), F.col("until") - 1)))
    return (months.groupBy("m", "cls").agg(*[F.sum(c).alias(c) for c in ("titles", "missed", "foreign")])
            .select(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"), "cls",
                    "titles", "missed", F.col("foreign").alias("false_positives")))


def bank_ageing_report(spark: SparkSession, base: str) -> DataFrame:
    """How the filters of the feed's first month age, month by month, to time their rebuild."""
    return ageing_report(feed(spark, base))


# ---------------------------------------------------------------- purging

def withdrawn_title_days(updates: DataFrame, p: float = 0.01, family: str = "murmur3") -> DataFrame:
    """Days whose filter may hold changes of a title that is now withdrawn: title_id, day, changes.

    A title is withdrawn when its latest change has no rating.  No change of such
    a title lies outside its listed days; where a filter errs, ``changes`` is 0.
    """
    changes = updates.where(F.col("title_id").isNotNull())
    latest = F.max(F.struct("event_time", "update_id", "average_rating")).alias("row")
    withdrawn = changes.groupBy(F.col("title_id").alias("key")).agg(latest).where(F.col("row.average_rating").isNull())
    days = changes.select(F.col("title_id").alias("key"), utc_day("event_time").alias("cls"))
    bank, prof, _ = bank_from_rows(days, p, family)
    listed = accepted_pairs(with_digest(withdrawn.select("key"), prof.family, prof.k_max), bank, prof)
    counted = days.groupBy(F.col("key").alias("title_id"), F.col("cls").alias("day")).agg(F.count("*").alias("changes"))
    return (listed.select(F.col("key").alias("title_id"), F.col("f_cls").alias("day")).join(counted, ["title_id", "day"], "left")
            .select("title_id", "day", F.coalesce("changes", F.lit(0)).alias("changes")))


def purge_day_index(spark: SparkSession, base: str) -> DataFrame:
    """For each withdrawn title, the days that a purge of its changes has to read."""
    return withdrawn_title_days(feed(spark, base))


# ---------------------------------------------------------------- finding a title's days

def days_of_titles(updates: DataFrame, catalogue: DataFrame, path: str, p: float = 0.01) -> DataFrame:
    """Days of the feed that may hold changes of each title of ``catalogue``: title_id, days (ascending).

    The filters of all days are one sliced bank, stored under ``path``, so the
    work for a title hardly grows with the number of days.  No day with a change
    of the title is missing; a title without any has an empty list.
    """
    changes = updates.select(F.col("title_id").alias("key"), utc_day("event_time").alias("cls"))
    bank = save_slices(build_slices(changes, p), path)
    found = look_up(catalogue.select(F.col("title_id").alias("key")), bank)
    listed = found.groupBy(F.col("key").alias("title_id")).agg(F.sort_array(F.collect_list("cls")).alias("days"))
    return (catalogue.select("title_id").join(listed, "title_id", "left")
            .select("title_id", F.coalesce("days", F.array().cast("array<date>")).alias("days")))


def title_day_index(spark: SparkSession, base: str) -> DataFrame:
    """For every catalogue title, the days of the feed to read for its rating history."""
    return days_of_titles(feed(spark, base), titles(spark, base), f"{out_dir(spark, 'title_day_index', base)}/bank")


# ---------------------------------------------------------------- a very large bank

def large_bank_report(rows: DataFrame, path: str, p: float = 1e-6, family: str = "murmur3") -> DataFrame:
    """False positives of a bank that may be too large for one task: cls, n, m, k, bits_set, false_positives.

    The bank is stored under ``path``, and probes meet its words in joins; no
    filter is ever gathered.  ``rows`` has ``key`` and ``cls``; a row that comes again is
    counted, but hashed only once.
    """
    keyed = keyed_rows(rows, "key", "cls")
    params, prof = prepare_bank(keyed, p, family, RATING_DOMAIN)
    once = keyed.groupBy("key", "cls").agg(F.count(F.lit(1)).alias("_mult"))
    digested = with_digest(once, prof.family, prof.k_max).select("cls", DIGEST, "_mult")
    save_filters(Bank(params, build_words(digested, params, prof)), path)
    bank = load_filters(rows.sparkSession, path)
    pairs = foreign_pairs(digested, bank, prof, strategy="shuffle", limit=2 * DEFAULT_BROADCAST_BYTES, weighted=True)
    found = false_positive_counts(pairs, bank.params)
    return (bank.params.join(bits_set(bank.words), "cls", "left").join(found, "cls")
            .select("cls", "n", "m", "k", F.coalesce("bits_set", F.lit(0)).alias("bits_set"), "false_positives"))


def shuffle_probe_large_bank(spark: SparkSession, base: str) -> DataFrame:
    """False positives per class of filters for one error in a million, over the whole feed."""
    rows = valid_rating_rows(feed(spark, base)).select(F.col("title_id").alias("key"), "cls")
    return large_bank_report(rows, f"{out_dir(spark, 'shuffle_probe_large_bank', base)}/bank")


# DuckDB statement over the input tables that states which days each title lists; the test suite compares them.
# Titles stand among the rows without a class, so that their keys are hashed too.
TITLE_DAYS_SQL = own_bits_sql("""
rows AS (SELECT title_id AS key, CAST(timezone('UTC', event_time) AS DATE) AS cls FROM rating_updates
         WHERE title_id IS NOT NULL AND event_time IS NOT NULL
         UNION ALL SELECT title_id, NULL FROM titles),
largest AS (SELECT max(n) AS n FROM (SELECT count(*) AS n FROM rows WHERE cls IS NOT NULL GROUP BY cls)),
shape AS (SELECT n, CAST(greatest(1, round((-n * ln(0.01)) / (ln(2) * ln(2)))) AS BIGINT) AS m FROM largest)""",
    "SELECT DISTINCT cls, m, CAST(greatest(1, round(m * ln(2) / n)) AS INTEGER) AS k FROM rows, shape WHERE cls IS NOT NULL",
    7) + """,
title_bits AS (SELECT DISTINCT ch.key, ch.i, ((ch.h % s.m) + s.m) % s.m AS bit, s.k
               FROM chain ch, (SELECT DISTINCT m, k FROM fparams) s WHERE ch.i <= s.k),
hits AS (SELECT t.key, b.cls FROM title_bits t JOIN own_bits b USING (bit) GROUP BY t.key, b.cls, t.k HAVING count(*) = t.k)
SELECT t.title_id, coalesce(list_sort(list(h.cls) FILTER (WHERE h.cls IS NOT NULL)), CAST([] AS DATE[])) AS days
FROM titles t LEFT JOIN hits h ON h.key = t.title_id GROUP BY t.title_id
"""
