"""Cascades, overlaps, repaired keys and shared budgets against direct models on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from conftest import model_accepts, model_bank
from sieveworks.operators import snapshot as snap
from sieveworks.operators.bank import Bank
from sieveworks.operators.inspect import class_overlap
from sieveworks.operators.sizing import RATING_DOMAIN, share_bits
from sieveworks.plans import upkeep


def test_cascade_equals_the_model_level_by_level(spark, scratch):
    draw = random.Random(2)
    keys = [f"tt{i}" for i in range(3000)]
    rated = [(k, c) for k in keys[:2000] for c in {draw.choice([2, 5, 5, 5, 9]), draw.choice([5, 9])}] + [("unknown", 5)]
    expected = {}
    for c in RATING_DOMAIN:
        inside = {k for k, d in rated if d == c} & set(keys)
        outside, level = set(keys) - inside, 1
        while level == 1 or inside:
            bank = model_bank([(f"{level}{k}", c) for k in inside], 0.01, "murmur3", [c])[c]
            wrong = {k for k in outside if bank[0] and model_accepts(bank, f"{level}{k}", "murmur3")}
            expected[c, level] = (*bank[:3], len(wrong))
            inside, outside, level = wrong, inside, level + 1
    catalogue = spark.createDataFrame([(k,) for k in keys], "key string")
    report = upkeep.exact_cascade(catalogue, spark.createDataFrame(rated + rated[:50], "key string, cls int"), scratch)
    assert {(r.cls, r.level): tuple(r)[2:] for r in report.collect()} == expected
    assert max(level for _, level in expected) > 2


def test_overlap_is_near_the_true_one(spark, scratch):
    draw = random.Random(3)
    rows = [(f"tt{draw.randrange(9000)}", c) for c, n in ((1, 40), (2, 6000), (3, 9000), (7, 500)) for _ in range(n)]
    titles = defaultdict(set)
    for key, c in rows:
        titles[c].add(key)
    got = upkeep.overlap_report(spark.createDataFrame(rows, "key string, cls int"), scratch).collect()
    assert len(got) == 45
    for a, b, shared, total in got:
        true = len(titles[a] | titles[b])
        assert 0 <= shared <= total
        assert max(abs(total - true), abs(shared - len(titles[a] & titles[b]))) <= max(10, 0.02 * true)


def test_overlap_needs_equal_shapes(spark):
    params = spark.createDataFrame([(1, 64, 2, "md5"), (2, 128, 2, "md5")], "cls int, m bigint, k int, hash_family string")
    with pytest.raises(ValueError):
        class_overlap(Bank(params, spark.createDataFrame([], "cls int, word_idx bigint, word bigint")))


def test_stray_keys_are_repaired_or_set_aside(spark, scratch):
    titles = spark.createDataFrame([("tt1",), ("tt2",), ("TT2",), ("é3",), (" tt4",)], "title_id string")
    rows = [("tt1", 1), (" TT1\t", 2), (" TT1\t", 2), ("tT2", 3), ("É3", 4), ("É3 ", 4), ("tt4", 5), (None, 6), ("tt01", 7), (" tt1", 8)]
    table = spark.createDataFrame(rows, "title_id string, v int")
    strays = snap.stray_keys(titles, table, table.where("v = 2"))
    got = {r.raw_key: (r.title_id, r.reason, r.row_count) for r in strays.collect()}
    none = (None, "no_title", 1)
    assert got == {" TT1\t": ("tt1", None, 4), "tT2": (None, "several_titles", 1), "É3": none, "É3 ": none, "tt4": (" tt4", None, 1),
                   "tt01": none, " tt1": none}
    snap.repair_keys(table, strays, scratch + "/good", scratch + "/bad")
    good, bad = (sorted(map(tuple, spark.read.parquet(scratch + p).collect()), key=str) for p in ("/good", "/bad"))
    assert good == sorted([("tt1", 1), ("tt1", 2), ("tt1", 2), (" tt4", 5)], key=str)
    assert Counter(r[2] for r in bad) == {"no_title": 4, "several_titles": 1, "no_key": 1}


@pytest.mark.parametrize("sizes", [[100, 5000, 90_000, 1_000_000], [7], [1, 1, 1], [3, 2_000_000]])
def test_shared_bits_come_near_the_least_errors(sizes):
    budget = sum(round(-n * math.log(0.01) / math.log(2) ** 2) for n in sizes)
    shapes = share_bits(sizes, budget)
    assert sum(m for m, _ in shapes) <= budget and all(m >= 1 and k >= 1 for m, k in shapes)

    def errors(shapes):
        return sum((sum(sizes) - n) * (1 - math.exp(-k * n / m)) ** k for n, (m, k) in zip(sizes, shapes))

    least = errors(shapes)
    for i in range(len(sizes)):         # no move of bits from one filter to another, with the best k, saves much
        for j in set(range(len(sizes))) - {i}:
            for part in (0.001, 0.01, 0.1):
                moved = [m for m, _ in shapes]
                step = int(moved[i] * part)
                moved[i], moved[j] = moved[i] - step, moved[j] + step
                tried = [(m, min(range(1, 60), key=lambda k: (1 - math.exp(-k * n / m)) ** k)) for m, n in zip(moved, sizes)]
                assert errors(tried) >= least * 0.985 or least < 1e-6


def test_budget_bank_counts_errors(spark, scratch):
    rows = [(f"tt{i}", 1 + (i % 10 == 0)) for i in range(4000)]
    got = upkeep.budget_report(spark.createDataFrame(rows, "key string, cls int"), scratch).collect()
    assert {r.cls: r.n for r in got} == {1: 3600, 2: 400}
    assert 0 < sum(r.false_positives for r in got) < 40
    assert upkeep.budget_report(spark.createDataFrame([], "key string, cls int"), scratch).count() == 0
