"""Feed jobs over a folder of tables: each runs its stream over what has arrived and returns its table.

Checkpoints and tables live in the job's folder under the session's shared
checkpoint location, keyed by the input folder, so calling a job again
resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators.snapshot import feed_class_rows
from sieveworks.plans.common import delivered_bank, feed, out_dir, titles
from sieveworks.sources.bank_store import save_filters
from sieveworks.operators.bank import Bank
from sieveworks.streaming import banks, feed as fs
from sieveworks.plans.murmur_sql import WORDS_OF_BITS, own_bits_sql

# Fixed-capacity class filters grown from the feed: sized for 1,000,000 keys at p = 0.01.
STREAM_BANK_N = 1_000_000
STREAM_BANK_P = 0.01
STREAM_BANK_M = 9_585_058
STREAM_BANK_K = 7


def feed_source(base: str) -> str:
    """The feed's files under an input folder (a glob, so a single file or a folder of them)."""
    return f"{base.rstrip('/')}/rating_updates.parquet*"


def _paths(spark, job, base):
    d = out_dir(spark, job, base)
    return f"{d}/table", f"{d}/checkpoint"


def stream_class_counts(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_class_counts", base)
    return fs.publish_complete(fs.class_counts_stream(fs.read_feed(spark, feed_source(base))), table, ckpt)


def stream_hourly_class_counts(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_hourly_class_counts", base)
    return fs.publish_complete(fs.hourly_class_counts_stream(fs.read_feed(spark, feed_source(base))), table, ckpt)


def stream_late_update_counts(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_late_update_counts", base)
    return fs.publish_complete(fs.late_update_counts_stream(fs.read_feed(spark, feed_source(base))), table, ckpt)


def stream_latest_rating_upsert(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_latest_rating_upsert", base)
    return fs.upsert(fs.latest_rating_stream(fs.read_feed(spark, feed_source(base))), table, ckpt, "title_id")


def stream_dedup_updates(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_dedup_updates", base)
    return fs.append_exactly_once(fs.distinct_changes(fs.read_feed(spark, feed_source(base))), table, ckpt)


def stream_probe_updates(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_probe_updates", base)
    return fs.probe_changes(fs.read_feed(spark, feed_source(base)), delivered_bank(spark, base), table, ckpt)


def stream_fp_monitor(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_fp_monitor", base)
    return fs.monitor_false_positives(fs.read_feed(spark, feed_source(base)), delivered_bank(spark, base), table, ckpt)


def stream_watermarked_counts(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_watermarked_counts", base)
    agg = fs.watermarked_counts_stream(fs.read_feed(spark, feed_source(base)))
    return fs.publish_updates(agg, table, ckpt, ("window_start", "cls"))


def stream_build_filters(spark: SparkSession, base: str) -> DataFrame:
    """Grow fixed-capacity class filters (m = 9,585,058, k = 7) from the feed, storing the bank after each batch."""
    d = out_dir(spark, "stream_build_filters", base)
    words = fs.fixed_bank_words_stream(fs.read_feed(spark, feed_source(base)), STREAM_BANK_M, STREAM_BANK_K)
    params = spark.createDataFrame(
        [(c, STREAM_BANK_N, STREAM_BANK_P, STREAM_BANK_M, STREAM_BANK_K, "murmur3") for c in range(1, 11)],
        "cls int, n bigint, p double, m bigint, k int, hash_family string")

    def store(batch: DataFrame, batch_id: int) -> None:
        save_filters(Bank(params, batch), f"{d}/bank")

    fs.run_available(words.writeStream.outputMode("complete").foreachBatch(store), f"{d}/checkpoint")
    return spark.read.schema("cls int, word_idx bigint, word bigint").parquet(f"{d}/bank/words") \
        .select("cls", "word_idx", "word")


def stream_current_bank(spark: SparkSession, base: str) -> DataFrame:
    """Words of class filters that hold exactly the titles now in each class, as the feed has it."""
    return banks.keep_current_bank(fs.read_feed(spark, feed_source(base)), out_dir(spark, "stream_current_bank", base),
                                   STREAM_BANK_N, STREAM_BANK_P, STREAM_BANK_M, STREAM_BANK_K).select("cls", "word_idx", "word")


def stream_growing_bank(spark: SparkSession, base: str) -> DataFrame:
    """Class filters grown from the feed without counting it first, and what they get wrong on the catalogue."""
    bank = banks.grow_bank(fs.read_feed(spark, feed_source(base)), out_dir(spark, "stream_growing_bank", base))
    return banks.growth_report(bank, feed_class_rows(feed(spark, base)), titles(spark, base).select(F.col("title_id").alias("key")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the whole feed stating the final result each stream
# job reaches; the test suite compares the jobs with them.

_DISTINCT_FEED = """
WITH feed AS (SELECT DISTINCT * FROM rating_updates)
"""

FEED_CLASS_COUNTS_SQL = _DISTINCT_FEED + """
SELECT CAST(round(average_rating) AS INTEGER) AS cls, CAST(count(DISTINCT update_id) AS BIGINT) AS n
FROM feed WHERE average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10 GROUP BY 1
"""

FEED_HOURLY_CLASS_COUNTS_SQL = _DISTINCT_FEED + """
SELECT date_trunc('hour', event_time) AS window_start, CAST(round(average_rating) AS INTEGER) AS cls,
       CAST(count(DISTINCT update_id) AS BIGINT) AS n
FROM feed WHERE average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10 GROUP BY 1, 2
"""

FEED_WITHOUT_COPIES_SQL = _DISTINCT_FEED + """
SELECT update_id, title_id, average_rating, num_votes, event_time, ingest_time, source FROM feed
"""

FEED_LATENESS_PER_DAY_SQL = _DISTINCT_FEED + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS BIGINT) AS late
FROM feed GROUP BY 1
"""

FEED_LATEST_PER_TITLE_SQL = _DISTINCT_FEED + """
SELECT title_id, update_id, average_rating, num_votes, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY event_time DESC, update_id DESC) AS rn
    FROM feed WHERE title_id IS NOT NULL
) WHERE rn = 1
"""

FIXED_FEED_BANK_WORDS_SQL = own_bits_sql("""
rows AS (SELECT title_id AS key, CAST(round(average_rating) AS INTEGER) AS cls FROM rating_updates
         WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10)""",
    f"SELECT CAST(range AS INTEGER) AS cls, {STREAM_BANK_M} AS m, {STREAM_BANK_K} AS k FROM range(1, 11)",
    STREAM_BANK_K) + WORDS_OF_BITS.replace("{bits}", "own_bits")

CURRENT_FEED_BANK_WORDS_SQL = own_bits_sql("""
latest AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY event_time DESC, update_id DESC) AS rn
           FROM rating_updates WHERE title_id IS NOT NULL),
rows AS (SELECT title_id AS key, CAST(round(average_rating) AS INTEGER) AS cls FROM latest
         WHERE rn = 1 AND average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10)""",
    f"SELECT CAST(range AS INTEGER) AS cls, {STREAM_BANK_M} AS m, {STREAM_BANK_K} AS k FROM range(1, 11)",
    STREAM_BANK_K) + WORDS_OF_BITS.replace("{bits}", "own_bits")
