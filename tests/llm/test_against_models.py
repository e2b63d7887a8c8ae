"""Text corpus operators against models that look at every case.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sieveworks.llm import mixing, near_duplicates, quality, site_lines, token_store, winnowing
from sieveworks.llm.storage import new_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdeghilnorst") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def test_token_files_hold_the_ids_of_the_library(spark):
    draw = random.Random(1)
    texts = [None, "", "  ", "Ünï ÇÖDÉ 12 it's", *(" ".join(prose(draw, n)) for n in (1, 50, 4000))]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = new_folder(spark, "test")
    token_store.write_tokens(docs, path, VOCABULARY, end_id=2)
    library, expected, start = Tokenizer.from_file(VOCABULARY), [], 0
    for i, text in sorted((9 - i, t) for i, t in enumerate(texts)):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.document_checksums(token_store.read_segments(spark, path)).collect())) == expected


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(12):
        base = prose(draw, draw.choice([30, 120, 300]))
        texts.append(base)
        for part in (0.0, 0.01, 0.3):       # a copy, a near copy and a distant one
            at = set(draw.sample(range(len(base)), int(part * len(base))))
            texts.append([f"x{draw.random()}" if i in at else w for i, w in enumerate(base)])
    bags = [Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            group = [group[a] if g == group[b] else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts)


def test_dropped_lines_equal_a_count_of_all_pages(spark):
    draw = random.Random(3)
    shared = [f"line {i}" for i in range(12)]
    rows = [(i, "\n".join(draw.choice([*shared[: 1 + i % 12], "", f"own {i} {j}"]) for j in range(6)), draw.choice(["a", "b", "b", None]))
            for i in range(300)]
    pages = defaultdict(set)
    for _, text, site in rows:
        pages[site].add(text)
    count = Counter((site, line) for site, texts in pages.items() for t in texts for line in set(t.split("\n")) if line.strip())
    expected = {}
    for i, text, site in rows:
        drop = {line for (s, line), n in count.items() if s == site and n >= site_lines.LEAST_PAGES and n > site_lines.BOILERPLATE_RATIO * len(pages[s])
                and (n >= site_lines.MANY_PAGES or n > site_lines.FEW_PAGES_RATIO * len(pages[s]))}
        expected[i] = "\n".join(line for line in text.split("\n") if line not in drop)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs).collect()} == expected
    assert site_lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_kept_hashes_are_the_rightmost_least_of_each_window(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["a", "b", "a b a", "long" * 5]) for _ in range(n)) for n in (1, 2, 3, 5, 6, 90)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        winnowing.marks(winnowing.fingerprint(F.col("text"))).alias("kept"), winnowing.marks(winnowing.fingerprint(F.col("text"), window=1)).alias("all"))
    for row in rows.collect():
        hashes = [(m.hash, -m.position) for m in row["all"]]
        windows = [hashes[i : i + winnowing.WINDOW] for i in range(max(1, len(hashes) - winnowing.WINDOW + 1))]
        assert [(m.hash, -m.position) for m in row.kept] == list(dict.fromkeys(min(w) for w in windows))


def test_sources_meet_their_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), source) for i, source in enumerate(["a"] * 60 + ["b"] * 900 + ["c"] * 300 + [None] * 500)]
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    target, open_, left = {}, set(weights), 1.5 * size.total()
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} if full else share
        left -= sum(2 * size[s] for s in full)
        open_ = open_ - full if full else set()
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source, taken = {i: s for i, _, s in rows}, Counter()
    for r in report:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]]
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(30, 0.01 * target[s]) for s in target)


def test_calibration_is_the_best_rising_curve():
    draw = np.random.default_rng(6)
    x = np.sort(draw.normal(size=60))
    y = (draw.random(60) < 1 / (1 + np.exp(-x))).astype(float)
    knots, value = quality.isotonic(x, y)
    assert (np.diff(knots) > 0).all() and (np.diff(value) > 0).all()
    best = [max(min(y[a : b + 1].mean() for b in range(i, 60)) for a in range(i + 1)) for i in range(60)]     # the min-max formula
    sizes = [len(list(g)) for g in np.split(np.array(best), np.flatnonzero(np.diff(best) > 1e-12) + 1)]
    means = [best[i] for i in np.cumsum([0] + sizes[:-1])]
    assert value == pytest.approx([(m * n + 0.5) / (n + 1) for m, n in zip(means, sizes)])


def test_pipeline_over_odd_rows(spark, scratch):
    """Null ids, texts and sources, repeated rows, a long text, and columns named like those that tokenization adds."""
    draw = random.Random(7)
    rows = [(i, " ".join(prose(draw, 60)) + "\nfooter", "en", draw.choice(["a", "b", None]), 0, 7) for i in range(200)]
    rows += [(1000 + i, "BUY!! NOW!! " * 30, "en", "a", 0, 7) for i in range(60)]
    rows += [rows[3], rows[3], (None, " ".join(prose(draw, 60)), None, None, None, None), (None, None, None, None, None, None), (5000, "", "en", "b", 0, 7),
             (5001, " ".join(prose(draw, 20_000)), "en", "b", 0, 7)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_tokens int"
    spark.createDataFrame(rows, schema).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows[:260]], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_tokens", "token_ids"]
    library = Tokenizer.from_file(VOCABULARY)
    found = out.collect()
    assert found and not any(r.doc_id and 1000 <= r.doc_id < 1060 for r in found)
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
    assert not any("footer" in (r.text or "") for r in found)
    assert max(Counter((r.doc_id, r.text) for r in found).values()) <= 2
