"""Ranked search over an index whose documents are grouped by length.

The score of a document falls with its length through the normaliser m alone, a
whole number.  Documents with equal m form a stratum, cut into blocks of bounded size.
A block is one row of the index: its document ids, and for each term and each number
of occurrences the documents that hold the term so often.  Within a stratum the
impact of a term depends only on that number, so it is computed once for all of them.

A search reads the index twice: for the document frequencies of the query's terms,
and for the scores.  The most frequent use of each term in a block bounds every score
in it.  Blocks are visited in the order of their bounds, and a query skips blocks that
cannot reach its current list of best documents.

Terms are runs of letters and digits, with all characters past ASCII as letters and
only A-Z lower-cased.  They are kept as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sieveworks.llm.ranking import NO_ID, Best
from sieveworks.llm.storage import stored

BLOCK_TERMS = 100_000       # terms in a block of documents; a longer document is a block of its own
BLOCK_DOCUMENTS = 1000
SLICE_BYTES = 4_000_000     # text cut into terms at once
QUERY_TERMS = 500_000       # query terms that meet the index in one pass
CELLS = 2_000_000           # scores held at once: queries by documents

INDEX = "m long, docs array<long>, terms array<long>, uses array<int>, ends array<int>, places array<int>"

LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Texts in slices of bounded size: number of the first one, bounds of each in the bytes, and the bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1)
        low, high = int(bounds[start]), int(bounds[end])
        yield start, bounds[start : end + 1] - low, data[low:high].to_pybytes() if high > low else b""
        start = end


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The terms of some texts in order, slice by slice: number of the text of each, and the terms in UTF-8."""
    for first, bounds, data in _slices(texts):
        letters = np.frombuffer(data.translate(LETTERS), np.uint8)
        inside = letters != 0x20
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = bounds[:-1][np.diff(bounds) > 0]
        begins[at] = inside[at]     # a text ends the last term of the one before
        offsets = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
        yield first + np.searchsorted(bounds, np.flatnonzero(begins), "right") - 1, words


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and 64-bit hash of each term."""
    numbers, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, words in terms(texts):
        coded = words.dictionary_encode()
        distinct = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        numbers.append(text)
        hashes.append(distinct.view(np.int64)[coded.indices.to_numpy()])
    return np.concatenate(numbers), np.concatenate(hashes)


@F.arrow_udf(LongType())
def n_terms(texts: pa.Array) -> pa.Array:
    """Number of terms of each text, repeats included."""
    counts = np.zeros(len(texts), np.int64)
    for text, _ in terms(texts):
        counts += np.bincount(text, minlength=len(texts))
    return pa.array(counts)


def _block(members: pa.Table) -> pa.Table:
    """One row of the index from the documents (``doc_id``, ``text``, ``m``) of a block."""
    ids = members["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    text, term = hashed_terms(members["text"].combine_chunks())
    term, which = np.unique(term, return_inverse=True)
    held, uses = np.unique(which * len(ids) + place[text], return_counts=True)
    which, place = np.divmod(held, len(ids))
    order = np.lexsort((uses, which))
    which, place, uses = which[order], place[order], uses[order]
    ends = np.flatnonzero(np.append((np.diff(which) != 0) | (np.diff(uses) != 0), True)) + 1
    row = {"m": members["m"][0].as_py(), "docs": np.sort(ids), "terms": term[which[ends - 1]], "uses": uses[ends - 1], "ends": ends,
           "places": place}
    return pa.table({f: pa.array([row[f]], t) for f, t in zip(row, [pa.int64()] + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 3)})


def build_index(docs: DataFrame) -> DataFrame:
    """Index of all ``docs`` (``doc_id``, ``text``) that have a term, written to the shared folder.

    With N documents and L terms in all, a document of n terms has
    m = 75 + (25 n N) div L.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", n_terms("text").alias("n")).where("n > 0")
    lengths = stored(sized.groupBy("n").agg(F.count("*").alias("docs")), "lengths")
    n_docs, n_all = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.expr("docs * n")), F.lit(1))).first()
    m = (F.expr(f"75 + (25 * n * {n_docs}L) div {n_all}L")).alias("m")
    # No hint: there are at most as many lengths as the longest document has terms, and Spark sees their size.
    strata = stored(lengths.select("n", m, "docs").groupBy("m").agg(
        F.greatest(F.ceil(F.sum("docs") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.expr("docs * n")) / BLOCK_TERMS)).alias("blocks")), "strata")
    placed = (sized.select("doc_id", "text", m, F.monotonically_increasing_id().alias("row")).join(strata, "m")
              .select("doc_id", "text", "m", F.expr("row % blocks").alias("block")))
    return stored(placed.groupBy("m", "block").applyInArrow(_block, INDEX), "lexical-index")


class Queries:
    """The terms of some queries, term by term: which queries hold it, and how often."""

    def __init__(self, texts: pa.Array):
        self.n = len(texts)
        query, term = hashed_terms(texts)
        self.terms, which = np.unique(term, return_inverse=True)
        pairs, self.repeats = np.unique(which * max(self.n, 1) + query, return_counts=True)
        which, self.query = np.divmod(pairs, max(self.n, 1))
        self.starts = np.searchsorted(which, np.arange(len(self.terms) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``terms`` that hold a query term, and the number of that term."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = np.flatnonzero(self.terms[at] == terms)
        return found, at[found]

    def spread(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each of ``term`` once for every query that holds it: its place, the query and the repeats there."""
        counts = self.starts[term + 1] - self.starts[term]
        place = np.repeat(np.arange(len(term)), counts)
        pair = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(self.starts[term], counts)
        return place, self.query[pair], self.repeats[pair]


def _frequencies(index: DataFrame, queries: Queries) -> np.ndarray:
    """Number of documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for held, ends in zip(batch["terms"], batch["ends"]):
                found, term = queries.find(held.values.to_numpy())
                np.add.at(total, term, np.diff(ends.values.to_numpy(), prepend=0)[found])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    counts = index.select("terms", "ends").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    out, got = np.zeros(len(queries.terms), np.int64), counts.toArrow()
    out[got["term"].to_numpy()] = got["docs"].to_numpy()
    return out


def _visit(queries: Queries, best: Best, docs: np.ndarray, ends: np.ndarray, places: np.ndarray,
           found: np.ndarray, term: np.ndarray, impact: np.ndarray, bounds: np.ndarray) -> None:
    """Scores the documents of one block for the queries that may find a better one there."""
    open_ = np.flatnonzero((bounds > 0) & (bounds >= best.scores[:, -1]))
    step = max(1, CELLS // len(docs))
    for some in (open_[i : i + step] for i in range(0, len(open_), step)):
        row = np.full(queries.n, -1)
        row[some] = np.arange(len(some))
        group, query, repeats = queries.spread(term)
        asked = row[query] >= 0
        group, query, value = group[asked], row[query[asked]], (repeats * impact[group])[asked]
        start = np.concatenate([[0], ends])[found[group]]
        size = ends[found[group]] - start
        held = places[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)]
        scores = np.zeros(len(some) * len(docs), np.int64)
        np.add.at(scores, np.repeat(query * len(docs), size) + held, np.repeat(value, size))
        best.add(some, scores.reshape(len(some), -1), docs)


def _ranked(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each query in each task: ``query``, ``doc_id`` and ``score``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.n, top)
        for batch in batches:
            blocks = []
            for m, docs, held, uses, ends, places in zip(*(batch[c] for c in ("m", "docs", "terms", "uses", "ends", "places"))):
                found, term = queries.find(held.values.to_numpy())
                count, which = np.unique(uses.values.to_numpy()[found].astype(np.int64), return_inverse=True)
                impact = (1_000_000_000 * count // (1000 * count + 12 * m.as_py()))[which] * queries.weights[term]
                most = np.flatnonzero(np.append(np.diff(term), 1)) if len(term) else found
                group, query, repeats = queries.spread(term[most])
                bounds = np.zeros(queries.n, np.int64)
                np.add.at(bounds, query, repeats * impact[most][group])
                blocks.append((int(bounds.max(initial=0)), len(blocks),
                               (docs.values.to_numpy(), ends.values.to_numpy(), places.values.to_numpy(), found, term, impact, bounds)))
            for *_, block in sorted(blocks, key=lambda b: -b[0]):
                _visit(queries, best, *block)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.found()], ["query", "doc_id", "score"])

    return index.mapInArrow(score, "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of the index for each of ``queries`` (``item_id``, ``text``).

    A term held by df of N documents weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and
    a document that uses it tf times gains w ((10^9 tf) div (1000 tf + 12 m)), once for each
    time the query holds it.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, only for
    scores above 0; equal scores rank by ascending ``doc_id``, a null one last.  Repeated
    rows of ``queries`` count once, and different texts with one id are queries of their own.  Queries
    without a known term, and null ones, find nothing.
    """
    spark = index.sparkSession
    n_docs = index.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0))).first()[0]
    asked = stored(queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
                   .withColumn("n", n_terms("text")).where("n > 0"), "queries")
    passes = math.ceil((asked.agg(F.sum("n")).first()[0] or 0) / QUERY_TERMS)
    found = spark.createDataFrame([], "item_id long, query long, doc_id long, score long")
    for part in range(passes if n_docs else 0):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        if not len(rows):
            continue
        some = Queries(rows["text"].combine_chunks())
        held = _frequencies(index, some)
        some.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        names = spark.createDataFrame(pa.table({"query": np.arange(some.n), "item_id": rows["item_id"]}))
        ranked = stored(_ranked(index, some, top), "ranked")
        found = found.unionByName(ranked.join(names, "query").withColumn("query", F.col("query") * passes + part))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")).alias("doc_id"), "score"))
