"""Feed streams: restart from a checkpoint, exactly-once appends, and agreement with batch results."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sieveworks.operators.bank import Bank, DEFAULT_BROADCAST_BYTES
from sieveworks.operators.build import build_words, keyed_rows, with_digest
from sieveworks.operators.bank import profile
from sieveworks.operators.probe import might_contain
from sieveworks.operators.snapshot import feed_class_rows
from sieveworks.operators.sizing import class_counts, rating_class, size_filters
from sieveworks.sources.tables import SCHEMAS
from sieveworks.streaming import feed as fs

FEED = SCHEMAS["rating_updates"]
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _batch(i: int):
    """Made-up feed rows of arrival batch i, with copies and late rows."""
    rows = []
    for j in range(40):
        uid = i * 100 + j
        et = T0 + timedelta(hours=i * 3 + j % 3)
        late = j % 7 == 0
        it = et + (timedelta(days=2) if late else timedelta(minutes=5))
        rating = None if j % 13 == 0 else round(1 + (uid * 7 % 90) / 10, 1)
        rows.append((uid, f"tt{j % 11}", rating, j, et, it, "web"))
    rows.append(rows[3])            # a redelivered copy in the same file
    if i > 0:
        rows.append(_first_row(i - 1))  # and one from an earlier file
    return rows


def _first_row(i):
    j = 1
    uid = i * 100 + j
    et = T0 + timedelta(hours=i * 3 + j % 3)
    return (uid, f"tt{j % 11}", round(1 + (uid * 7 % 90) / 10, 1), j, et, et + timedelta(minutes=5), "web")


def _land(spark, folder, i):
    spark.createDataFrame(_batch(i), FEED).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def _all(spark, n):
    rows = [r for i in range(n) for r in _batch(i)]
    return spark.createDataFrame(rows, FEED)


def test_class_counts_resume_after_restart(spark, scratch):
    land = os.path.join(scratch, "feed")
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    _land(spark, land, 0)
    _land(spark, land, 1)
    fs.publish_complete(fs.class_counts_stream(fs.read_feed(spark, land + "/*", 1)), table, ckpt)
    _land(spark, land, 2)
    # a restart picks up only the new file, with the earlier state restored
    got = {r.cls: r.n for r in fs.publish_complete(
        fs.class_counts_stream(fs.read_feed(spark, land + "/*", 1)), table, ckpt).collect()}
    batch = _all(spark, 3).dropDuplicates(["update_id"])
    want = {r.cls: r.n for r in class_counts(feed_rows_with_class(batch), "cls").collect()}
    assert got == want


def feed_rows_with_class(df):
    return (df.where(F.col("average_rating").isNotNull()).withColumn("cls", rating_class("average_rating"))
            .where(F.col("cls").between(1, 10)))


def test_dedup_appends_each_update_once(spark, scratch):
    land = os.path.join(scratch, "feed")
    table, ckpt = os.path.join(scratch, "dedup"), os.path.join(scratch, "ckpt")
    _land(spark, land, 0)
    fs.append_exactly_once(fs.distinct_changes(fs.read_feed(spark, land + "/*")), table, ckpt)
    _land(spark, land, 1)
    out = fs.append_exactly_once(fs.distinct_changes(fs.read_feed(spark, land + "/*")), table, ckpt)
    ids = [r.update_id for r in out.select("update_id").collect()]
    assert len(ids) == len(set(ids)) == _all(spark, 2).select("update_id").distinct().count()


def test_latest_rating_and_late_counts_match_batch(spark, scratch):
    land = os.path.join(scratch, "feed")
    for i in range(2):  # the second run resumes from the first one's checkpoint
        _land(spark, land, i)
        latest = fs.upsert(fs.latest_rating_stream(fs.read_feed(spark, land + "/*", 1)),
                           os.path.join(scratch, "latest"), os.path.join(scratch, "c1"), "title_id", buckets=4)
    rows = _all(spark, 2).collect()
    want = {}
    for r in rows:
        if r.title_id is not None:
            cur = want.get(r.title_id)
            if cur is None or (r.event_time, r.update_id) > (cur.event_time, cur.update_id):
                want[r.title_id] = r
    got = {r.title_id: r.update_id for r in latest.collect()}
    assert latest.count() == len(got)
    assert got == {t: r.update_id for t, r in want.items()}
    late = fs.publish_complete(fs.late_update_counts_stream(fs.read_feed(spark, land + "/*", 1)),
                               os.path.join(scratch, "late"), os.path.join(scratch, "c2"))
    distinct = {r.update_id: r for r in rows}
    assert sum(r.total for r in late.collect()) == len(distinct)
    assert sum(r.late for r in late.collect()) == sum(
        1 for r in distinct.values() if r.ingest_time - r.event_time > timedelta(hours=1))


def test_stream_built_filters_equal_batch_build(spark, scratch):
    land = os.path.join(scratch, "feed")
    _land(spark, land, 0)
    _land(spark, land, 1)
    m, k = 997, 3
    words = fs.fixed_bank_words_stream(fs.read_feed(spark, land + "/*", 1), m, k)
    out = fs.publish_complete(words, os.path.join(scratch, "words"), os.path.join(scratch, "ckpt"))
    rows = feed_class_rows(_all(spark, 2))
    params = spark.createDataFrame([(c, 0, 0.01, m, k, "murmur3") for c in range(1, 11)],
                                   "cls int, n bigint, p double, m bigint, k int, hash_family string")
    prof = profile(params)
    batch = build_words(with_digest(keyed_rows(rows, "key", "cls"), "murmur3", k), params, prof)
    assert sorted(out.collect()) == sorted(batch.collect())


@pytest.mark.parametrize("limit", [0, DEFAULT_BROADCAST_BYTES])
def test_probe_streams_match_batch_probe(spark, scratch, limit):
    """Banks above and below the broadcast limit give the same flags and counts, over two runs."""
    land = os.path.join(scratch, "feed")
    rows = feed_class_rows(_all(spark, 1)).where("cls < 9")
    params = size_filters(class_counts(rows, "cls"), 0.2)
    bank = Bank(params, build_words(with_digest(keyed_rows(rows, "key", "cls"), "murmur3", 7), params,
                                    profile(params)))
    for i in range(2):
        _land(spark, land, i)
        out = fs.probe_changes(fs.read_feed(spark, land + "/*", 1), bank, os.path.join(scratch, "probe"),
                               os.path.join(scratch, "c1"), limit)
        seen = fs.monitor_false_positives(fs.read_feed(spark, land + "/*", 1), bank, os.path.join(scratch, "monitor"),
                                          os.path.join(scratch, "c2"), limit)
    feed = _all(spark, 2).dropDuplicates(["update_id"]).where("title_id is not null and average_rating is not null")
    feed = feed.select("update_id", "title_id", rating_class("average_rating").alias("cls")).cache()
    want = might_contain(feed, bank, key="title_id")
    assert sorted((r.update_id, r.hit) for r in out.collect()) == sorted((r.update_id, r.hit) for r in want.collect())

    classes = [r.cls for r in params.select("cls").collect()]
    pairs = feed.where("cls between 1 and 10").select("title_id", F.col("cls").alias("own"),
                                                      F.explode(F.array(*map(F.lit, classes))).alias("cls"))
    hits = might_contain(pairs.where("own != cls"), bank, key="title_id").collect()
    want = {c: (sum(r.cls == c for r in hits), sum(r.cls == c and r.hit for r in hits)) for c in classes}
    assert {r.cls: (r.probes, r.accepted) for r in seen.collect()} == want
    assert all(r.rate == r.accepted / r.probes for r in seen.collect())


def test_watermark_drops_changes_far_behind(spark, scratch):
    land = os.path.join(scratch, "feed")
    base = [(1, "a", 5.0, 1, T0, T0, "web"), (2, "b", 5.0, 1, T0 + timedelta(hours=10), T0, "web")]
    spark.createDataFrame(base, FEED).coalesce(1).write.parquet(os.path.join(land, "p0"))
    table, ckpt = os.path.join(scratch, "wm"), os.path.join(scratch, "ckpt")
    fs.publish_updates(fs.watermarked_counts_stream(fs.read_feed(spark, land + "/*", 1)), table, ckpt,
                       ("window_start", "cls"))
    # 9 hours behind the newest event time seen: dropped; 1 hour behind: counted
    late = [(3, "c", 5.0, 1, T0 + timedelta(hours=1), T0, "web"), (4, "d", 5.0, 1, T0 + timedelta(hours=9), T0, "web")]
    spark.createDataFrame(late, FEED).coalesce(1).write.parquet(os.path.join(land, "p1"))
    got = fs.publish_updates(fs.watermarked_counts_stream(fs.read_feed(spark, land + "/*", 1)), table, ckpt,
                             ("window_start", "cls")).collect()
    hours = {(r.window_start.astimezone(timezone.utc) - T0).total_seconds() // 3600: r.n for r in got}
    assert hours.get(9.0) == 1 and 1.0 not in hours


def test_dedup_within_a_redelivery_horizon(spark, scratch):
    """Copies redelivered within the horizon are dropped; rows late in event time still count."""
    land = os.path.join(scratch, "feed")
    t = T0 + timedelta(days=30)
    first = [(1, "a", 5.0, 1, t - timedelta(days=20), t, "web"), (2, "b", 6.0, 1, t, t, "web")]
    second = [first[0], (3, "c", 7.0, 1, t - timedelta(days=19), t + timedelta(hours=1), "web")]
    spark.createDataFrame(first, FEED).coalesce(1).write.parquet(os.path.join(land, "p0"))
    spark.createDataFrame(second, FEED).coalesce(1).write.parquet(os.path.join(land, "p1"))
    out = fs.append_exactly_once(fs.distinct_changes(fs.read_feed(spark, land + "/*", 1), "1 day"),
                                 os.path.join(scratch, "dedup"), os.path.join(scratch, "ckpt"))
    assert sorted(r.update_id for r in out.collect()) == [1, 2, 3]
