"""Snapshot upkeep and key reports against brute-force models on small made-up rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from sieveworks.operators import snapshot as snap

SNAP = "title_id string, average_rating double, num_votes bigint, updated_at timestamp"
FEED = ("update_id bigint, title_id string, average_rating double, num_votes bigint, event_time timestamp, "
        "ingest_time timestamp, source string")


def ts(h: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=h)


def _snapshot(spark):
    return spark.createDataFrame([
        ("a", 5.0, 10, ts(1)), ("a", 6.0, 11, ts(3)), ("b", 7.0, 1, ts(5)), ("c", None, None, ts(2)),
        ("d", 2.0, 5, ts(4)), ("d", 2.0, 5, ts(4)), ("e", float("nan"), 3, ts(1)), ("E ", 1.0, 1, ts(1)),
        ("f", 3.0, None, ts(2)), ("f", 3.0, 7, ts(2)),
    ], SNAP)


def _feed(spark):
    return spark.createDataFrame([
        (1, "a", 8.0, 20, ts(2), ts(2), "web"),      # older than the snapshot's latest row
        (2, "b", 9.0, 2, ts(5), ts(6), "app"),       # same time as the snapshot: the update wins
        (3, "b", 4.0, 2, ts(5), ts(6), "app"),       # same time, larger update_id wins
        (3, "b", 4.0, 2, ts(5), ts(6), "app"),       # a redelivered copy
        (4, "c", 6.5, 9, ts(7), ts(30), "batch"),    # late arrival, still newest
        (5, None, 5.0, 1, ts(8), ts(8), "web"),      # no title
        (6, "g", None, None, ts(9), ts(9), "partner"),  # withdrawn rating
        (7, "e ", 3.0, 1, ts(1), ts(1), "web"),      # a key variant
    ], FEED)


def model_upsert(snapshot_rows, feed_rows):
    best = {}
    for t, r, v, at in snapshot_rows:
        cand = (at, 0, -1, r, v)
        best.setdefault(t, []).append(cand)
    for uid, t, r, v, et, *_ in feed_rows:
        if t is not None:
            best.setdefault(t, []).append((et, 1, uid, r, v))

    def rank(c):
        at, src, uid, r, v = c
        rr = (-math.inf if r is None else (math.inf if isinstance(r, float) and math.isnan(r) else r))
        vv = -math.inf if v is None else v
        return (at, src, uid, rr, vv)

    out = {}
    for t, cands in best.items():
        w = max(cands, key=rank)
        out[t] = (w[3], w[4], w[0])
    return out


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_upsert_matches_model(spark):
    s, f = _snapshot(spark), _feed(spark)
    got = {r.title_id: (r.average_rating, r.num_votes, r.updated_at) for r in snap.upsert_ratings(s, f).collect()}
    want = model_upsert([tuple(r) for r in s.collect()], [tuple(r) for r in f.collect()])
    assert got.keys() == want.keys()
    for t in want:
        assert all(_same(x, y) for x, y in zip(got[t], want[t])), t
    assert got["b"][0] == 4.0 and got["a"][0] == 6.0 and got["g"][0] is None and got["c"][0] == 6.5


def test_duplicate_keys(spark):
    got = {r.title_id: (r.rows, r.distinct_ratings) for r in snap.duplicate_keys(_snapshot(spark)).collect()}
    assert got == {"a": (2, 2), "d": (2, 1), "f": (2, 1)}


def test_conflicting_class_keys(spark):
    rows = spark.createDataFrame([("x", 2), ("x", 9), ("x", 2), ("y", 3), ("y", 3)], "key string, cls int")
    got = [(r.key, r.classes, r.lines) for r in snap.conflicting_class_keys(rows).collect()]
    assert got == [("x", [2, 9], 3)]


def test_key_variants(spark):
    a = spark.createDataFrame([("tt1",), ("TT1",), (" tt1",), ("tt2",), (None,)], "key string")
    b = spark.createDataFrame([("tt1",), ("Tt2 ",), ("tt3",)], "key string")
    got = {r.norm_key: r.variants for r in snap.key_variants(a, b).collect()}
    assert got == {"tt1": [" tt1", "TT1", "tt1"], "tt2": ["Tt2 ", "tt2"]}


def test_class_moves_and_stale(spark):
    s, f = _snapshot(spark), _feed(spark)
    moves = {(r.from_cls, r.to_cls): r.titles for r in snap.class_moves(s, f).collect()}
    # a: snapshot 6 -> feed 8; b: snapshot 7 -> feed 4 (larger update_id at the same time)
    assert moves == {(6, 8): 1, (7, 4): 1}
    stale = {r.title_id: (r.latest_cls, r.stale_classes) for r in snap.stale_memberships(f).collect()}
    assert stale == {"b": (4, [9])}


def test_feed_and_snapshot_rows(spark):
    rows = sorted(tuple(r) for r in snap.snapshot_class_rows(_snapshot(spark)).collect())
    assert ("e", None) not in rows and ("c", None) not in rows and rows.count(("d", 2)) == 2
    feed_rows = sorted(tuple(r) for r in snap.feed_class_rows(_feed(spark)).collect())
    assert feed_rows == sorted([("a", 8), ("b", 9), ("b", 4), ("b", 4), ("c", 7), ("e ", 3)])
