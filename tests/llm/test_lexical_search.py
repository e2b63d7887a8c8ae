"""Ranked search against a direct model that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sieveworks.llm import lexical_search, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_list(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))


def model(docs, items, top):
    bags = [(i, Counter(term_list(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_all = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_all
            gain = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                       for t in term_list(text) if bag[t])
            if gain > 0:
                scores.append((-gain, i is None, i))
        out |= {(item, rank, i, -gain) for rank, (gain, _, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up texts: many copies, one very long text, odd separators, nulls and a row without an id."""
    draw = random.Random(3)
    words = [w for w in "été Ñu Straße ΣΑΣ x1 and the of a b c d e f 日本 it's".split() for _ in range(draw.randint(1, 3))]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-", "\x7f", " "]) for _ in range(n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(300)] + [(1000 + i, "The copy of THE copy") for i in range(40)]
    docs += [(2000, text(30_000)), (2001, None), (2002, ""), (2003, " .,;"), (None, "zebra and été")]
    items = [(i, text(draw.randint(1, 12))) for i in range(25)] + [(50, None), (51, "..."), (52, "nowhere"), (53, "copy copy zebra"), (53, "copy copy zebra")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_a_score_of_every_document(spark, tables, monkeypatch, small):
    if small:   # many blocks, passes and slices; the constants reach tasks with the functions that use them
        for name, value in {"BLOCK_DOCUMENTS": 7, "QUERY_TERMS": 60}.items():
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), top=20)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == model(docs, items, 20)


def test_best_matches_are_kept_by_score_and_id():
    queries = lexical_search.Queries(pa.array(["a b b", "c"]))
    assert queries.repeats[queries.starts[queries.find(queries.terms)[1]]].sum() == 4
    best = ranking.Best(1, 2)
    best.add(np.array([0]), np.array([[5, 7, 7, 0]]), np.array([1, 2, 3, 4]))
    best.add(np.array([0]), np.array([[7, 6]]), np.array([0, 9]))
    assert best.ids.tolist() == [[0, 2]] and best.scores.tolist() == [[7, 7]]


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, ["doc_id long, text string", "item_id long, text string"]))
    empty = lexical_search.build_index(docs.limit(0))
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0
