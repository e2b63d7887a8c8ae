"""Sliced banks against a direct model of equal-sized filters, on made-up rows."""

from __future__ import annotations

import random

import pytest

from conftest import model_positions, model_size
from sieveworks.operators.slices import FILTERS, build_slices, look_up, place_filters, save_slices


@pytest.mark.parametrize("family,classes", [("murmur3", 5), ("md5", 300)])
def test_look_up_equals_testing_every_filter(spark, scratch, family, classes):
    draw = random.Random(classes)
    rows = [(f"tt{draw.randrange(900)}", draw.randrange(classes)) for _ in range(4000)] + [("hot", 3)] * 500
    counts = [sum(c == d for _, d in rows) for c in range(classes)]
    m, k = model_size(max(counts), 0.1)
    filters = [set() for _ in range(classes)]
    for key, c in set(rows):
        filters[c].update(model_positions(key, family, m, k))
    keys = [f"tt{i}" for i in range(1200)] + ["hot", "", "é"]
    expected = {(key, c) for key in keys for c in range(classes) if set(model_positions(key, family, m, k)) <= filters[c]}

    table = spark.createDataFrame(rows + [(None, 1), ("tt1", None)], "key string, cls int")
    bank = save_slices(build_slices(table, 0.1, family), scratch)
    assert (bank.m, bank.k) == (m, k)
    found = [tuple(r) for r in look_up(spark.createDataFrame([(x,) for x in keys + keys[:9] + [None]], "key string"), bank).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {(key, c) for key, c in rows if key in keys} <= expected


def test_every_class_has_its_own_place(spark):
    placed = place_filters(spark.range(5000).withColumnRenamed("id", "cls"), 5000).collect()
    assert len({(r.part, r.place) for r in placed}) == len(placed) == 5000
    assert max(r.place for r in placed) < FILTERS and len({r.part for r in placed}) < 2 * 5000 / FILTERS


def test_no_rows_accept_nothing(spark):
    bank = build_slices(spark.createDataFrame([], "key string, cls date"))
    assert look_up(spark.createDataFrame([("tt1",)], "key string"), bank).collect() == []


def test_keys_meet_the_bank_without_a_row_per_position(spark, scratch):
    """Parts that fit a broadcast only one by one give the same classes as joined positions, without such a join."""
    table = spark.createDataFrame([(f"tt{i % 400}", i % 150) for i in range(3000)], "key string, cls int")
    bank = save_slices(build_slices(table, 0.1), scratch)
    keys = spark.createDataFrame([(f"tt{i}",) for i in range(600)], "key string")
    one_part, joined = look_up(keys, bank, 8 * bank.m), look_up(keys, bank, 0)
    assert sorted(one_part.collect()) == sorted(joined.collect()) == sorted(look_up(keys, bank).collect())
    assert "Generate explode" not in one_part._jdf.queryExecution().executedPlan().toString()
