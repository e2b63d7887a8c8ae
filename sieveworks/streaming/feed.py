"""Structured Streaming jobs over the rating feed.

The feed is an append-only folder of Parquet files read with its declared
schema.  Every job keeps its progress and state in a checkpoint folder, so a
stopped job restarts where it left off and reaches the same final result;
:func:`run_available` processes whatever has arrived and stops, the way a
scheduled job runs.

Redelivered copies share an ``update_id``.  Jobs that count changes drop
them with stateful deduplication on ``update_id``; since late changes must
still count, no event-time watermark bounds that state.  By default it is
exact and keeps every id (use the RocksDB state store provider for large
feeds); :func:`distinct_changes` can bound it by a redelivery horizon on
arrival time instead.  Building filters needs no deduplication: setting
a bit twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from sieveworks.functions.hashing import bit_mask, digest, position, word_index
from sieveworks.operators.bank import Bank, DEFAULT_BROADCAST_BYTES, profile
from sieveworks.operators.build import DIGEST, with_digest
from sieveworks.operators.evaluate import false_positive_counts
from sieveworks.operators.probe import foreign_pairs, might_contain
from sieveworks.operators.sizing import RATING_DOMAIN, rating_class
from sieveworks.sources.tables import SCHEMAS
from sieveworks.streaming.buckets import BUCKETS, BucketTable

FEED_SCHEMA = SCHEMAS["rating_updates"]
HOUR = "1 hour"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, schema declared.  ``path`` is a folder or a glob of files."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file that has arrived, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _publish(path: str):
    """foreachBatch sink that replaces a table with a batch's complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def distinct_changes(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """One row per update_id: redelivered copies dropped with keyed state.

    By default every update_id seen is kept in state, which is exact
    whatever the delay of a redelivery.  A feed that redelivers within a
    known horizon can bound that state: ``redelivery_horizon`` (such as
    ``"2 days"``) deduplicates within a watermark on ``ingest_time``, the
    arrival time a copy shares with its original, and forgets ids older
    than the horizon.  Changes late in event time still count; only rows
    arriving with an ingest time older than the horizon are dropped.
    """
    if redelivery_horizon is None:
        return stream.dropDuplicates(["update_id"])
    return stream.withWatermark("ingest_time", redelivery_horizon).dropDuplicatesWithinWatermark(["update_id"])


def rated_changes(stream: DataFrame, domain=RATING_DOMAIN) -> DataFrame:
    """Changes with a rating, their class added and kept if in the domain."""
    s = stream.where(F.col("average_rating").isNotNull()).withColumn("cls", rating_class("average_rating"))
    return s.where(F.col("cls").isin(list(domain))) if domain is not None else s


# ---------------------------------------------------------------- running counts

def class_counts_stream(stream: DataFrame) -> DataFrame:
    """Distinct changes per rating class, a complete-mode aggregate."""
    return rated_changes(distinct_changes(stream)).groupBy("cls").agg(F.count(F.lit(1)).alias("n"))


def hourly_class_counts_stream(stream: DataFrame) -> DataFrame:
    """Distinct changes per UTC event hour and class; late rows update their own hour."""
    agg = (rated_changes(distinct_changes(stream))
           .groupBy(F.window("event_time", HOUR).alias("w"), "cls").agg(F.count(F.lit(1)).alias("n")))
    return agg.select(F.col("w.start").alias("window_start"), "cls", "n")


def late_update_counts_stream(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per UTC event day: distinct changes and those ingested more than ``lateness`` after they happened."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    late = F.col("ingest_time") > F.col("event_time") + F.expr(f"INTERVAL {lateness}")
    return (distinct_changes(stream).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("total"), F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late")))


def latest_rating_stream(stream: DataFrame) -> DataFrame:
    """Each title's current row: greatest event_time, ties to the larger update_id, whatever the arrival order."""
    best = (stream.where(F.col("title_id").isNotNull()).groupBy("title_id")
            .agg(F.max(F.struct("event_time", "update_id", "average_rating", "num_votes")).alias("w")))
    return best.select("title_id", F.col("w.update_id").alias("update_id"),
                       F.col("w.average_rating").alias("average_rating"),
                       F.col("w.num_votes").alias("num_votes"), F.col("w.event_time").alias("event_time"))


def watermarked_counts_stream(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly class counts that drop changes more than ``delay`` behind the newest event time seen.

    With a watermark, deduplication and window state are bounded: windows
    older than the watermark are final and leave the state store.
    """
    s = stream.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["update_id"])
    agg = rated_changes(s).groupBy(F.window("event_time", HOUR).alias("w"), "cls").agg(
        F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), "cls", "n")


# ---------------------------------------------------------------- filters over the stream

def fixed_bank_words_stream(stream: DataFrame, m: int, k: int, family: str = "murmur3") -> DataFrame:
    """Words of fixed-size class filters grown from the stream: an OR aggregate per (cls, word_idx).

    The state holds at most ceil(m / 64) words per class, whatever the
    feed's length.
    """
    rows = rated_changes(stream.where(F.col("title_id").isNotNull()))
    dig = rows.select("cls", digest("title_id", family, k).alias(DIGEST))
    ex = dig.select("cls", DIGEST, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
    pos = position(DIGEST, "i", F.lit(m).cast("bigint"), family)
    return (ex.select("cls", word_index(pos).alias("word_idx"), bit_mask(pos).alias("mask"))
            .groupBy("cls", "word_idx").agg(F.bit_or("mask").alias("word")))


def probe_changes(stream: DataFrame, bank: Bank, table: str, checkpoint: str,
                  limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Flag each distinct change with a title and a rating when the filter of its class may hold the title.

    Batches are probed like tables, so the bank may be of any size: above
    ``limit`` bytes it is joined instead of broadcast.  Flags are appended to
    ``table``, each change once.
    """
    prof = profile(bank.params)
    s = distinct_changes(stream).where(F.col("title_id").isNotNull() & F.col("average_rating").isNotNull())
    s = s.select("update_id", "title_id", rating_class("average_rating").alias("cls"))
    log_batches(s, table, checkpoint, lambda batch: might_contain(batch, bank, key="title_id", prof=prof, limit=limit))
    return stream.sparkSession.read.parquet(table).drop("batch_id")


def monitor_false_positives(stream: DataFrame, bank: Bank, table: str, checkpoint: str,
                            limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per bank filter: distinct changes of other classes probed, how many it accepted, and their share.

    ``table`` gets one row per filter and batch; the result adds them up.  A
    filter that no change has probed has a row with zeros and a NULL rate.
    """
    prof = profile(bank.params)

    def count(batch: DataFrame) -> DataFrame:
        dig = with_digest(batch, prof.family, prof.k_max, "title_id").select("cls", DIGEST)
        accepted = false_positive_counts(foreign_pairs(dig, bank, prof, limit=limit, weighted=True), bank.params)
        own = batch.groupBy("cls").agg(F.count(F.lit(1)).alias("own"))
        return accepted.join(own, "cls", "left").select(
            "cls", (F.lit(batch.count()) - F.coalesce("own", F.lit(0))).cast("bigint").alias("probes"),
            F.col("false_positives").alias("accepted"))

    changes = rated_changes(distinct_changes(stream).where(F.col("title_id").isNotNull())).select("title_id", "cls")
    log_batches(changes, table, checkpoint, count)
    return (stream.sparkSession.read.parquet(table).groupBy("cls")
            .agg(F.sum("probes").alias("probes"), F.sum("accepted").alias("accepted"))
            .select("*", F.try_divide(F.col("accepted").cast("double"), F.col("probes").cast("double")).alias("rate")))


# ---------------------------------------------------------------- sinks

def publish_complete(agg: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate, replacing ``table`` with the complete result after each batch."""
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_publish(table)), checkpoint)
    return agg.sparkSession.read.parquet(table)


def append_exactly_once(rows: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table; the sink's log makes each row land once across restarts."""
    run_available(rows.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)
    return rows.sparkSession.read.parquet(table)


def log_batches(rows: DataFrame, table: str, checkpoint: str, step: Callable[[DataFrame], DataFrame] | None = None,
                mode: str = "append") -> None:
    """Write each batch, or what ``step`` makes of it, to its own ``batch_id`` folder under ``table``.

    A replayed batch rewrites its folder, so every row lands once across
    restarts.  A batch is kept while ``step`` reads it more than once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if step:
            batch.persist()
        (step(batch) if step else batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if step:
            batch.unpersist()

    run_available(rows.writeStream.outputMode(mode).foreachBatch(write), checkpoint)


def publish_updates(agg: DataFrame, table: str, checkpoint: str, keys) -> DataFrame:
    """Run an update-mode aggregate whose batches log their changed rows under ``table``.

    The table reads as the newest row per key, so only changed keys are
    written per batch.
    """
    log_batches(agg, table, checkpoint, mode="update")
    return latest_rows(agg.sparkSession, table, keys)


def upsert(agg: DataFrame, table: str, checkpoint: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the changed rows of an aggregate into ``table`` by ``key`` after each batch, bucket by bucket."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in agg.schema)
    kept = BucketTable(table, schema, [key], buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = kept.placed(batch).persist()
        kept.write(new.unionByName(kept.touched(new, batch_id).join(new, key, "left_anti")), batch_id)
        new.unpersist()

    run_available(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return kept.read(agg.sparkSession).select(*agg.columns)


def latest_rows(spark: SparkSession, table: str, keys) -> DataFrame:
    log = spark.read.parquet(table)
    cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
