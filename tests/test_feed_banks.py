"""Banks that follow the feed, stopped and resumed, against direct models.  The feed rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import model_positions, words_to_bits
from sieveworks.operators.snapshot import feed_class_rows
from sieveworks.sources.bank_store import load_filters
from sieveworks.sources.tables import SCHEMAS
from sieveworks.streaming import banks, feed as fs

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _class(rating):
    return None if rating is None or rating != rating or not 0.5 <= rating < 10.5 else int(rating + 0.5)


@pytest.fixture(scope="module")
def batches():
    """Four arrivals: titles that change class, lose their rating or come back; late rows, equal times and copies."""
    draw = random.Random(8)
    out = []
    for arrival in range(4):
        rows = []
        for i in range(400):
            title = draw.choice([None, "tt0", *(f"tt{j}" for j in range(60 * (arrival + 1)))])
            time = START + timedelta(hours=draw.randrange(60) + 20 * arrival)
            rating = draw.choice([None, float("nan"), 0.2, 3.0, 3.4, 6.5, 9.9])
            rows.append((1000 * arrival + i, title, rating, 1, time, time, "web"))
        out.append(rows + (out[-1][:30] if out else []))
    return out


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMAS["rating_updates"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_current_bank_forgets_titles_that_left(spark, batches, scratch):
    for stop in (2, 3, 4):      # runs that stop after two, three and four arrivals
        for i in range(0 if stop == 2 else stop - 1, stop):
            _land(spark, scratch + "/feed", batches[i], i)
        stream = fs.read_feed(spark, scratch + "/feed/*", 1)
        got = banks.keep_current_bank(stream, scratch + "/out", 100, 0.01, 997, 5)
        latest = {}
        for update, title, rating, _, time, *_ in (r for rows in batches[:stop] for r in rows):
            if title is not None:
                latest[title] = max(latest.get(title, (time, -1, None)), (time, update, _class(rating)), key=lambda r: r[:2])
        expected = defaultdict(set)
        for title, (_, _, cls) in latest.items():
            if cls:
                expected[cls].update(model_positions(title, "murmur3", 997, 5))
        assert words_to_bits(map(tuple, got.select("cls", "word_idx", "word").collect())) == expected
    assert load_filters(spark, scratch + "/out/bank").params.count() == 10


def test_growing_bank_keeps_its_target(spark, scratch):
    draw = random.Random(9)
    arrivals = [[(1000 * a + i, f"tt{draw.randrange(size)}", 7.0 if i % 4 else 3.0, 1, START, START, "web") for i in range(size)]
                for a, size in enumerate((30, 300, 2500, 3000))]
    _land(spark, scratch + "/feed", arrivals[0], 0)
    _land(spark, scratch + "/feed", arrivals[1], 1)
    banks.grow_bank(fs.read_feed(spark, scratch + "/feed/*", 1), scratch + "/out", room=50)
    _land(spark, scratch + "/feed", arrivals[2], 2)
    _land(spark, scratch + "/feed", arrivals[3], 3)
    bank = banks.grow_bank(fs.read_feed(spark, scratch + "/feed/*", 1), scratch + "/out", room=50)
    assert bank.params.where("cls = 7").count() > 2
    assert bank.params.where("n > capacity").count() == 0

    rows = spark.createDataFrame([r for a in arrivals for r in a], SCHEMAS["rating_updates"])
    catalogue = spark.createDataFrame([(f"tt{i}",) for i in range(9000)], "key string")
    titles = {c: {r[1] for a in arrivals for r in a if r[2] == c} for c in (3.0, 7.0)}
    report = {r.cls: r for r in banks.growth_report(bank, feed_class_rows(rows), catalogue).collect()}
    assert len(report) == 10
    for cls, r in report.items():
        n = len(titles.get(float(cls), ()))
        others = 9000 - n
        assert (r.titles, r.missed) == (n, 0)
        assert r.false_positives <= 0.01 * others + others**0.5 / 2 and r.bits <= 100 * max(n, 50)
