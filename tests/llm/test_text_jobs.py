"""The text corpus operators on small tables with odd rows, against direct models."""

from __future__ import annotations

import gzip
import io
import json
import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sieveworks.llm import (bpe, lattice_model, mixing, near_duplicates, near_vectors, quality, site_lines, token_store,
                            web_archives, winnowing)
from sieveworks.llm.storage import new_folder

SCHEMA = "doc_id long, text string, source string, lang string, _site string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeghilnorst") for _ in range(draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, nulls, blanks, a long text without spaces and a repeated row."""
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [(i, " ".join(words(i + 10, 60)), "s1", "en", "x") for i in range(12)]
    rows += [(20, " ".join(base), "s2", None, None), (21, " ".join(near), None, "de", None), (22, " ".join(base), "s1", "de", None),
             (23, None, "s1", None, None), (24, "", None, None, None), (25, "ab" * 20_000, "s2", "en", None),
             (26, " <|endoftext|>It's ΣΑΣ é́  ", "s2", "fr", None), (26, " <|endoftext|>It's ΣΑΣ é́  ", "s2", "fr", None),
             (None, "no id", "s1", "en", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    coded = docs.select("text", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
    for row in coded.withColumn("back", bpe.decode(F.col("ids"), VOCABULARY)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_round_trip_digests_are_those_of_the_library(docs):
    library, expected = Tokenizer.from_file(VOCABULARY), Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected[row.doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(back.encode()).hexdigest()] += 1
    digests = bpe.round_trip_digests(docs, VOCABULARY)
    assert Counter(map(tuple, digests.collect())) == expected
    assert bpe.round_trip_digests(docs.limit(0), VOCABULARY).collect() == []


def test_repeated_pieces_are_normalised_once(monkeypatch):
    """Made-up texts of odd characters, white space and special tokens, in several groups."""
    draw = random.Random(7)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", " ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", " ", "　",
             "́", "e", "J̌", "İ", "Σ", "'s", "'LL", "1", "½", "漢字", "\x00", "The", "ing"]
    texts = [None, "", " ", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 12))) for _ in range(3000))]
    library, encoder = Tokenizer.from_file(VOCABULARY), bpe.TextEncoder(VOCABULARY)
    with monkeypatch.context() as small:
        small.setattr(bpe, "ENCODED_BYTES", 5000)
        small.setattr(bpe, "REMEMBERED_WORDS", 500)
        found = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []

    normalised, normal = [], encoder.normalize
    monkeypatch.setattr(encoder, "normalize", lambda piece: normalised.append(piece) or normal(piece))
    encoder.encode(pa.array(["Été is plain Été, Été"] * 500))
    assert sorted(normalised) == ["Été", "Été,"]


def test_vocabulary_without_special_tokens(tmp_path):
    with open(VOCABULARY, encoding="utf-8") as f:
        spec = json.load(f) | {"added_tokens": []}
    path = tmp_path / "plain.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    text = "E\u0301te\u0301 <|endoftext|> it's"
    ids = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(bpe.TextEncoder(str(path)).encode(pa.array([text]))[0].as_py(), "<u4").tolist() == ids


def test_token_files_round_trip(spark, docs):
    ids = np.array([0, 255, 256, 65_536, 2**32 - 1] * 300, np.uint32)
    codes = token_store.Codes(token_store.pack(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(ids))]
    path = new_folder(spark, "test")
    token_store.write_tokens(docs, path, VOCABULARY, end_id=2)
    segments = token_store.read_segments(spark, path)
    read = token_store.document_checksums(segments).orderBy("start").collect()
    assert len(read) == docs.count()
    assert [r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read])[:-1].tolist()
    ends = spark.createDataFrame([(r.start + r.n_tokens - 1,) for r in read], "position long")
    assert {r.token for r in token_store.tokens_at(segments, ends).collect()} == {2}


def test_mix_reaches_targets_and_keeps_columns(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id", "text").count().where("doc_id <> 26 and count > 2").count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_takes_documents_without_id_one_by_one(spark):
    rows = [(None, f"text {i} of ten words a b c d e f", s) for s in "ab" for i in range(200)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 400, "b": 200}


def test_cube_keeps_totals():
    draw = random.Random(5)
    block = pd.DataFrame({"source": "a", "doc_id": range(1500), "unit": 0, "size": [draw.randint(0, 900) for _ in range(1500)],
                          "open": 0.3, "block": 0, "last": True})
    done = mixing.settle(block)
    assert set(done["open"]) == {0.0, 1.0}
    assert abs((done["open"] * done["size"]).sum() - 0.3 * block["size"].sum()) < 5
    assert abs(done["open"].sum() - 450) < 10


def test_near_duplicates_form_one_group(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert groups[20] == groups[21] == groups[22] == 20
    assert groups[23] == groups[24] == 23
    assert all(groups[i] == i for i in range(12))
    assert near_duplicates.keep_first(docs).columns == docs.columns
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Null, shared and repeated ids."""
    a, b, c, d = (" ".join(words(i, 30)) for i in range(40, 44))
    rows = [(None, a), (None, b), (5, b), (7, c), (7, b), (8, d), (8, d), (9, d)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (5, b), (7, c), (8, d)])


def test_edited_copies_find_their_original(spark):
    """Made-up texts: copies that are near their original but not each other, and a text that is edited on and on."""
    draw = random.Random(6)
    original = words(5, 304)

    def edited(text, n):
        at = set(draw.sample(range(len(text)), n))
        return [f"new{draw.random()}" if i in at else w for i, w in enumerate(text)]

    versions = [words(6, 304)]
    for _ in range(60):
        versions.append(edited(versions[-1], 3))
    texts = [original] + [edited(original, 5) for _ in range(400)] + versions
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = Counter(r.group_id for r in near_duplicates.duplicate_groups(docs).collect())
    assert groups == {0: 401, 401: 61}


def test_members_of_a_bucket_are_all_compared(spark):
    """Pairs of near copies in one bucket, none of them linked before."""
    texts = [" ".join(words(i // 2, 100)) + " end" * (i % 2) for i in range(40)]
    keys = [bytes([i]) for i in range(40)]
    bags = near_duplicates._bag_elements(pa.array(texts)).to_pylist()
    bag = spark.createDataFrame(list(zip(keys, bags)), "key binary, bag array<int>")
    members = spark.createDataFrame([(7, k) for k in keys], "band long, key binary")
    none = spark.createDataFrame([], "a binary, b binary")
    found = near_duplicates._links_between_groups(members, bag, none).collect()
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in found} == {frozenset(keys[i : i + 2]) for i in range(0, 40, 2)}


def test_signatures_estimate_weighted_similarity():
    base = words(3, 400)
    texts = [" ".join(base + base[:150]), " ".join(base[:350] + base[:50])]
    bags = [Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in texts]
    truth = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    first = near_duplicates.signatures(2, *near_duplicates.bags(texts))
    assert abs((first[0] == first[1]).mean() - truth) < 0.15


def test_site_lines(spark):
    rows = [(i, f"menu home about\n\nown line {i}\nLes.", "a") for i in range(9)] + [(9, None, "a"), (10, "menu home about", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _site string")
    cleaned = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs, "_site").collect()}
    assert cleaned[3] == "\nown line 3"
    assert cleaned[9] is None and cleaned[10] == "menu home about"


def test_lines_of_a_small_section_are_boilerplate(spark):
    """Made-up pages: a footer on 3% of a site's pages goes, a line that five pages share stays."""
    rows = [(i, f"own line {i}" + "\nTous droits" * (i < 12) + "\nby chance" * (i >= 395), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs).collect()}
    assert cleaned == {i: f"own line {i}" + "\nby chance" * (i >= 395) for i in range(400)}


def test_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(60, 16))
    x[30:] = x[:30] + 0.1 * draw.normal(size=(30, 16))
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    rows += [(60, 0, None), (61, 0, [0.0] * 16), (62, 0, [float("nan")] * 16), (63, None, x[0].tolist()), (64, 0, x[0].tolist()), (65, 0, [None])]
    found = {r.vec_id: r for r in near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    x, label = np.vstack([x, x[:1]]), np.array([i % 2 for i in range(60)] + [0])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= near_vectors.COSINE) & (label[:, None] == label) & ~np.eye(61, dtype=bool)
    assert [found[i].n_links for i in [*range(60), 64]] == links.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (60, 61, 62, 63, 65))


def test_vectors_of_a_dense_cluster_find_each_other(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 64))
    x[:1500] = x[0] / np.linalg.norm(x[0]) + 0.0325 * draw.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= near_vectors.COSINE).sum(1) - 1
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.linked_vectors(table).collect()}
    assert links.sum() > 100_000
    assert sum(found.values()) >= 0.99 * links.sum()


def test_quality_learns_and_scores_empty_texts(spark):
    rows = [(i, " ".join(words(i, 50)) if i % 2 else "BUY!! NOW!! " * 25, i % 2) for i in range(300)] + [(300, None, None), (301, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.quality_scores(table.select("doc_id", "text"), table.select("doc_id", "quality")).collect()
    held = [r for r in scores if r.held_out and r.doc_id < 300]
    assert held and all(r.predicted == r.doc_id % 2 for r in held)
    assert all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in quality.quality_scores(table.select("doc_id", "text"), table.limit(0)).collect()} == {0.5}


def test_lattice_sums_over_all_spellings(docs):
    vocabulary = lattice_model.Vocabulary(VOCABULARY)
    scores = np.full(len(vocabulary.length), -5.0)
    symbols = bpe.word_symbols(b"thing")
    ways = [1.0] + [0.0] * len(symbols)
    for end in range(1, len(symbols) + 1):
        ways[end] = sum(ways[a] * np.exp(-5.0) for a in range(end) if vocabulary.matches.exists(symbols[a:end]))
    keys = pa.array([b"a", b"thing"])
    words = pa.RecordBatch.from_arrays([keys, *vocabulary.occurrences(keys)], ["key", "pieces", "ends"])
    lattice = lattice_model.Lattice(words, vocabulary.length)
    assert lattice.log_probability(scores[None])[1, 0] == pytest.approx(np.log(ways[-1]))
    assert not lattice.expected_pieces(scores, np.array([False, False])).any()


def test_document_scores_rest_on_counts_of_the_training_texts(docs):
    """Counts and base scores equal a direct model; a text made of known words is likelier than one of new words."""
    texts = [(r.doc_id, re.sub("[A-Z]", lambda c: c.group().lower(), r.text or "")) for r in docs.collect()]
    token_lists = [re.findall(r"[^\x20\x09-\x0D]+", t) + [None] for _, t in texts]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in texts]
    seen = Counter(w for row, h in zip(token_lists, held) if not h for w in row)
    total = seen.total() + len(seen) + 1
    expected = sorted((str(i), h, len(row), sum(w in seen for w in row), seen.total(), round(sum(math.log10((seen[w] + 1) / total) for w in row), 5))
                      for (i, _), h, row in zip(texts, held, token_lists))
    rows = lattice_model.score_documents(docs, VOCABULARY, group="lang").collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == expected
    assert any(held) and all(np.isfinite(r.score) and r.score < 0 for r in rows)


def test_winnowing(spark):
    text = " ".join(words(4, 80))
    rows = spark.createDataFrame([(text, "x " + text), (None, ""), ("a", "a")], "a string, b string")
    a, b = winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))
    found = rows.select(winnowing.likeness(winnowing.hash_set(a), winnowing.hash_set(b)).alias("near"), winnowing.marks(a).alias("marks")).collect()
    assert found[0].near > 0.9 and found[1].near == found[2].near == 1
    places = [m.position for m in found[0].marks]
    assert places == sorted(places) and max(np.diff(places)) <= winnowing.WINDOW


def test_arc_versions_become_warc(spark):
    def arc(version, more, *pages):
        about = f"{version} 0 test\nfields\n"
        out = f"filedesc://t.arc 0.0.0.0 20080430204825 text/plain {len(about)}\n{about}"
        for url, n, body in pages:
            block = f"HTTP/1.1 200 OK\r\nN: {n}\r\nContent-Length: {len(body)}\r\n\r\n{body}"
            out += f"\n{url} 192.0.2.1 20080430204826 text/html {more}{len(block)}\n{block}"
        return out.encode()

    files = [("a", arc(1, "", ("http://a/", 5, "same"), ("http://b c/", 3, "\r\n\r\nWARC/1.1\r\n"))),
             ("b", arc(2, "200 - - 0 f ", ("http://c/", 4, "same"), ("http://d/", 9, ""))), ("c", b"damaged"), ("d", None)]
    path = new_folder(spark, "test")
    web_archives.convert_arc(spark.createDataFrame(files, "path string, content binary"), path, "N")
    pages = {r.serial: r for r in web_archives.archived_pages(web_archives.warc_records(spark, path, "N")).collect()}
    assert {n: (r.record_type, r.payload_bytes, r.refers_to) for n, r in pages.items()} == {
        3: ("response", 14, None), 4: ("response", 4, None), 5: ("revisit", 4, 4), 9: ("response", 0, None)}
    assert list(web_archives.read_warc(io.BytesIO(b""))) == []


def test_arc_reading_goes_on_after_damage(spark):
    """Made-up archives, damaged on purpose: a broken header line, lengths too large and too small, a broken gzip member."""
    def record(i, length=6):
        return f"http://a/{i} 192.0.2.1 20080430204826 text/html {length}\nbody {i}\n".encode()

    start = b"filedesc://t.arc 0.0.0.0 20080430204825 text/plain 9\n1 0 test\n\n"

    def read(content):
        return [(h["url"][-1], b) for _, h, b in web_archives.read_arc(web_archives.unzipped(content)[0]) if h]

    whole = [(str(i), f"body {i}".encode()) for i in range(4)]
    parts = [start, *map(record, range(4))]
    assert read(b"".join(parts)) == read(b"".join(map(gzip.compress, parts))) == whole
    broken = b"".join([start, record(0), b"http://a/1 broken\nbody 1\n", record(2), record(3)])
    assert read(broken) == [whole[0], *whole[2:]]
    assert [u for u, _ in read(b"".join([start, record(0, 70), record(1), record(2, 3), record(3)]))] == list("0123")
    member = bytearray(gzip.compress(record(1)))
    member[12:20] = b"\xff" * 8
    zipped = b"".join([*map(gzip.compress, parts[:2]), bytes(member), *map(gzip.compress, parts[3:])])
    assert [r for r in read(zipped) if r[0] != "1"] == [whole[0], *whole[2:]]
    files = spark.createDataFrame([("a", b"".join(parts)), ("b", broken), ("c", zipped)], "path string, content binary")
    skipped = {r.path: r.skipped_bytes for r in web_archives.skipped_bytes(files).collect()}
    assert skipped == {"a": 0, "b": 25, "c": len(member)}


def test_vectors_find_each_other_among_many_pivots(spark):
    """Many lists, several blocks in the longest, near copies at all cosines above the threshold."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(6000, 32))
    x[:2500] = x[0] + 0.2 * draw.normal(size=(2500, 32))
    x[4500:] = x[3000:4500] + draw.uniform(0, 0.4, size=(1500, 1)) * draw.normal(size=(1500, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= near_vectors.COSINE) & ~np.eye(len(x), dtype=bool)
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.linked_vectors(table).collect()}
    assert near_vectors.pivot_count(len(x)) > near_vectors.FEWEST_PIVOTS
    for part in (slice(0, 2500), slice(2500, 6000)):
        true = linked[part].sum(1)
        got = np.array([found[i] for i in range(6000)[part]])
        assert true.sum() > 1000 and (got <= true).all() and got.sum() >= 0.98 * true.sum()


def test_tables_without_comparable_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>, key string"
    assert near_vectors.linked_vectors(spark.createDataFrame([], schema)).collect() == []
    alone = spark.createDataFrame([(7, None, [1.0], "x"), (8, 1, [], "x")], schema)
    assert sorted(tuple(r) for r in near_vectors.linked_vectors(alone).collect()) == [(7, 0, 7, True), (8, 0, 8, True)]
