"""Hard negatives against a direct model that scores all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sieveworks.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def model(rows, is_anchor):
    whole = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c in rows
             if i is not None and c is not None and v and None not in v and all(map(math.isfinite, v))]
    out = []
    for i, v, c in whole:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, d) for j, w, d in whole if j != i and len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == c][:5]:
            fit = [(j, -s) for s, j, d in scored if d != c and -30 * ps <= -100 * s <= -90 * ps][:10]
            out += [(i, p, rank, j, -ps, s) for rank, (j, s) in enumerate(fit, 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of many lengths: clusters, ties, copies, two sizes and unusable rows."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    vectors = [(centres[i % 6] + draw.normal(size=12) * (0.1 if i % 2 else 1)) * draw.choice([0.1, 1, 5]) for i in range(900)]
    out = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    out += [(1000 + i, centres[0].tolist(), i % 3) for i in range(120)]
    out += [(2000 + i, draw.normal(size=3).tolist(), i % 2) for i in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] * 12]
    out += [(3000 + 50 * i, v, 1) for i, v in enumerate(odd)] + [(3500, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    return out


@pytest.mark.parametrize("bucket", [1000, 30])
def test_negatives_equal_a_score_of_all_pairs(spark, rows, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_VECTORS", bucket)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0")).collect())
    assert got == sorted(model(rows, lambda i: i % 50 == 0))


def test_ranges_rule_out_only_vectors_below_the_limit(rows):
    vectors = np.array([np.floor(256 * np.array(v)) for _, v, _ in rows[:900]]).astype(int)
    length, unit = hard_negatives.at_length_one(vectors)
    lists = np.argsort(unit, axis=0).T
    none = np.zeros(20, int)
    searches = hard_negatives.Searches(none, none, vectors[:20], none, none, True)
    limit = 0.97 * length[:20] * length.max()
    inside = searches.candidates(limit, unit, length.max(), lists)
    assert not (~inside & (vectors[:20] @ vectors.T >= limit[:, None])).any()
    assert inside.mean() < 0.3


def test_empty_tables(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine(vectors.limit(0), vectors.where("vec_id = 50")).count() == 0
    assert hard_negatives.mine(vectors, vectors.limit(0)).count() == 0
