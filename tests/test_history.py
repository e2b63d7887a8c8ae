"""Class histories, ageing banks, purge days and the large-bank probe against plain Python models.

The feed rows are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import model_accepts, model_bank
from sieveworks.operators.sizing import RATING_DOMAIN, valid_rating_rows
from sieveworks.plans import history
from sieveworks.sources.tables import SCHEMAS

START = datetime(2026, 1, 20, tzinfo=timezone.utc)


def _class(rating):
    if rating is None or rating != rating:
        return None
    cls = int(rating + 0.5)
    return cls if 1 <= cls <= 10 else None


@pytest.fixture(scope="module")
def rows():
    """Changes of forty titles, one of which has a third of them; copies, equal times and ratings without a class."""
    draw = random.Random(5)
    out = []
    for i in range(900):
        title = "tt0" if i % 3 == 0 else draw.choice([None, *(f"tt{j}" for j in range(1, 40))])
        rating = draw.choice([None, float("nan"), 0.0, 12.3, 6.5, 6.4, 7.0, 7.0, 7.2, 3.0])
        time = START + timedelta(hours=draw.randrange(24 * 100))
        if time.month == 3:
            time += timedelta(days=31)  # a month without changes
        out.append((i, title, rating, 1, time, time, "web"))
    out += out[10:30]
    draw.shuffle(out)
    return out


@pytest.fixture(scope="module")
def updates(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rating_updates"]).repartition(3).cache()


def _per_title(rows):
    titles = defaultdict(dict)
    for i, title, rating, _, time, *_ in sorted(rows, key=lambda r: r[0]):
        if title is not None:
            titles[title][time] = rating
    return {t: sorted(states.items()) for t, states in titles.items()}


def test_class_history_equals_a_walk_over_each_title(updates, rows):
    expected = set()
    for title, states in _per_title(rows).items():
        current, since = None, None
        for time, rating in [*states, (None, None)]:
            if _class(rating) != current or time is None:
                if current is not None:
                    expected.add((title, current, since.timestamp(), time and time.timestamp()))
                current, since = _class(rating), time
    got = history.class_history(updates).select(
        "title_id", "cls", F.unix_micros("valid_from") / 1e6, F.unix_micros("valid_to") / 1e6).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_ageing_report_equals_the_model_in_every_month(updates, rows):
    times = [r[4] for r in rows]
    months = range(min(times).month, max(times).month + 1)
    titles = _per_title(rows)

    def state(month):
        last = {t: [r for time, r in s if time.month <= month][-1:] for t, s in titles.items()}
        return {t: _class(r[0]) for t, r in last.items() if r and _class(r[0])}

    bank = model_bank(list(state(months[0]).items()), 0.01, "murmur3", RATING_DOMAIN)
    expected = {}
    for month in months:
        now = state(month)
        for c in RATING_DOMAIN:
            own = [t for t in now if now[t] == c]
            missed = sum(not model_accepts(bank[c], t, "murmur3") for t in own)
            foreign = sum(model_accepts(bank[c], t, "murmur3") for t in now if now[t] != c)
            expected[date(2026, month, 1), c] = (len(own), missed, foreign)
    got = {(r.month, r.cls): (r.titles, r.missed, r.false_positives) for r in history.ageing_report(updates).collect()}
    assert got == expected


def test_purge_days_hold_every_change_of_withdrawn_titles(updates, rows):
    days = [(r[1], r[4].date()) for r in rows if r[1] is not None]
    bank = model_bank(days, 0.01, "murmur3")
    withdrawn = [t for t, states in _per_title(rows).items() if states[-1][1] is None]
    changes = Counter(days)
    expected = {(t, d): changes[t, d] for t in withdrawn for d in bank if model_accepts(bank[d], t, "murmur3")}
    got = {(r.title_id, r.day): r.changes for r in history.withdrawn_title_days(updates).collect()}
    assert withdrawn and got == expected


@pytest.mark.parametrize("p", [0.3, 1e-3, 1e-6])
def test_large_bank_counts_every_repeat_of_a_hot_title(updates, rows, scratch, p):
    keyed = [(r[1], _class(r[2])) for r in rows if r[1] is not None and _class(r[2])]
    bank = model_bank(keyed, p, "murmur3", RATING_DOMAIN)
    expected = {c: (*bank[c][:3], len(bank[c][3]) if bank[c][0] else 0,
                    sum(d != c and model_accepts(bank[c], t, "murmur3") for t, d in keyed)) for c in RATING_DOMAIN}
    source = valid_rating_rows(updates).select(F.col("title_id").alias("key"), "cls")
    got = {r.cls: tuple(r)[1:] for r in history.large_bank_report(source, scratch + "/bank", p=p).collect()}
    assert got == expected


def test_reports_over_an_empty_feed(spark, scratch):
    empty = spark.createDataFrame([], SCHEMAS["rating_updates"])
    assert history.class_history(empty).count() == 0
    assert history.ageing_report(empty).count() == 0
    assert history.withdrawn_title_days(empty).count() == 0
