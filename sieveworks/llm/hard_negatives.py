"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Vectors are cut into buckets by length.  A bucket holds a sorted list of the values of each
coordinate, taken from its vectors at length 1.  A search for scores above some limit
needs a minimal cosine in a bucket, which follows from the limit and from the longest vector
there.  A cosine that high leaves each coordinate only a range of values; the ranges of
the anchor's largest coordinates are looked up in the sorted lists, and only vectors inside all of
them are scored.  Limits rise while a search goes on, so the longest vectors come first.

Scores are inner products of whole numbers and exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveworks.llm.ranking import Best
from sieveworks.llm.storage import stored

SCALE = 256                 # components become floor(SCALE * x)
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90          # a negative's score in hundredths of the positive's
BUCKET_VECTORS = 1000
FOCUS = 3                   # coordinates of an anchor looked up in the lists
ANCHORS = 10_000            # anchors that meet all vectors in one pass
SEARCHES = 1000             # searches in a bucket at once
NEVER = np.iinfo(np.int64).min + 1

BUCKETS = "size int, ids array<long>, labels array<long>, vectors binary, lists binary"


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and whole-number vectors of the rows that take part, for each vector size."""
    sizes = batch["embedding"].value_lengths().fill_null(0).to_numpy()
    flat = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    known = batch["vec_id"].is_valid().to_numpy(False) & batch["label"].is_valid().to_numpy(False)
    usable = known & (sizes > 0) & (odd[ends] == odd[ends - sizes])
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        vectors = np.floor(SCALE * flat[(ends[rows] - size)[:, None] + np.arange(size)]).astype(np.int64)
        yield (*(batch[c].take(pa.array(rows)).cast(pa.int64()).to_numpy() for c in ("vec_id", "label")), vectors)


def at_length_one(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of vectors, and the vectors at length 1 (zero stays zero)."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    return length, vectors / np.where(length > 0, length, 1)[:, None]


def _bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, labels, vectors in whole_vectors(batch):
            length, unit = at_length_one(vectors)
            order = np.argsort(-length, kind="stable")
            for start in range(0, len(order), BUCKET_VECTORS):
                some = order[start : start + BUCKET_VECTORS]
                some = some[np.argsort(ids[some], kind="stable")]
                lists = np.argsort(unit[some], axis=0, kind="stable").T.astype("<i2")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([vectors.shape[1]], pa.int32()), *(pa.array([x[some]], pa.list_(pa.int64())) for x in (ids, labels)),
                     pa.array([vectors[some].astype("<i8").tobytes()], pa.binary()), pa.array([lists.tobytes()], pa.binary())],
                    ["size", "ids", "labels", "vectors", "lists"])


def length_buckets(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` that take part, in buckets of similar length, written to the shared folder.

    Buckets form within the parts in which Spark reads the table, so that each task of a
    search meets vectors of all lengths and its limits rise early.
    """
    return stored(vectors.select("vec_id", "label", "embedding").mapInArrow(_bucket, BUCKETS), "length-buckets")


@dataclass
class Searches:
    """Searches for the best matches of some vectors of one size, with scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def part(self, some: np.ndarray) -> Searches:
        return Searches(*(x[some] for x in (self.ids, self.labels, self.vectors, self.low, self.high)), self.same_label)

    def candidates(self, limit: np.ndarray, unit: np.ndarray, longest: float, lists: np.ndarray) -> np.ndarray:
        """Which vectors of a bucket (columns) may reach the limit of each search (rows)."""
        length, own = at_length_one(self.vectors)
        reach = length * longest
        cosine = np.divide(limit, reach, out=np.full(len(limit), 2.0), where=reach > 0)
        inside = np.repeat(((cosine <= 1 + 1e-9) | (limit <= 0))[:, None], len(unit), axis=1)
        # No more than this angle lies between the two vectors; a limit of 0 or less rules out nothing.
        angle = np.where(limit > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi)
        focus = np.argsort(-np.abs(own), axis=1, kind="stable")[:, :FOCUS]
        for column in focus.T:
            for f in np.unique(column):
                rows = np.flatnonzero((column == f) & (angle < np.pi))
                to_axis = np.arccos(np.clip(own[rows, f], -1, 1))
                values = unit[lists[f], f]
                first = np.searchsorted(values, np.cos(np.minimum(to_axis + angle[rows], np.pi)) - 1e-9)
                last = np.searchsorted(values, np.cos(np.maximum(to_axis - angle[rows], 0)) + 1e-9, "right")
                place = np.empty(len(unit), np.int64)
                place[lists[f]] = np.arange(len(unit))
                inside[rows] &= (place >= first[:, None]) & (place < last[:, None])
        return inside


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows; they must fit 64 bits."""
    if at_length_one(left)[0].max(initial=0) * at_length_one(right)[0].max(initial=0) < 2.0**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _search_bucket(searches: Searches, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lists: np.ndarray) -> None:
    length, unit = at_length_one(vectors)
    for start in range(0, len(searches.ids), SEARCHES):
        numbers = np.arange(start, min(start + SEARCHES, len(searches.ids)))
        some = searches.part(numbers)
        inside = some.candidates(np.maximum(some.low, best.scores[numbers, -1]), unit, length.max(), lists)
        inside &= ((some.labels[:, None] == labels) == some.same_label) & (some.ids[:, None] != ids)
        rows, columns = np.flatnonzero(inside.any(1)), np.flatnonzero(inside.any(0))
        if not len(rows):
            continue
        scores = inner_products(some.vectors[rows], vectors[columns])
        fit = inside[np.ix_(rows, columns)] & (scores >= some.low[rows][:, None]) & (scores <= some.high[rows][:, None])
        best.add(numbers[rows], np.where(fit, scores, NEVER), ids[columns])


def _best_matches(buckets: DataFrame, searches: Searches, top: int) -> DataFrame:
    """The ``top`` matches of each search over all buckets: ``search``, ``rank``, ``vec_id`` and ``score``."""
    size = searches.vectors.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(searches.ids), top, NEVER)
        for batch in batches:
            buckets = []
            for ids, labels, vectors, lists in zip(*(batch[c] for c in ("ids", "labels", "vectors", "lists"))):
                vectors = np.frombuffer(vectors.as_py(), "<i8").reshape(-1, size)
                lists = np.frombuffer(lists.as_py(), "<i2").reshape(size, -1)
                buckets.append((ids.values.to_numpy(), labels.values.to_numpy(), vectors, lists))
            for bucket in sorted(buckets, key=lambda b: -at_length_one(b[2])[0].max()):
                _search_bucket(searches, best, *bucket)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.found()], ["search", "vec_id", "score"])

    found = buckets.where(F.col("size") == size).drop("size").mapInArrow(search, "search long, vec_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "matches")


def mine(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of each of ``anchors`` among ``vectors`` (both ``vec_id``, ``label``, ``embedding``).

    An anchor's positives are its ``POSITIVES`` best other vectors of the same label.  Its
    negatives for a positive are the ``NEGATIVES`` best vectors of other labels that score ``LOW``
    to ``HIGH`` hundredths of the positive's score.  Higher scores come first, ties by
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id or label, or whose vector is null, empty or holds a null or
    non-finite component, take no part; vectors are compared with those of the same size.  Each
    repeated row counts, but rows with an anchor's own id are never its positives.
    """
    spark = vectors.sparkSession
    buckets = length_buckets(vectors)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, values in whole_vectors(batch):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(labels), pa.array(values.tolist(), pa.list_(pa.int64()))],
                                                 ["vec_id", "label", "vector"])

    asked = stored(anchors.select("vec_id", "label", "embedding").mapInArrow(kept, "vec_id long, label long, vector array<long>"), "anchors")
    sizes = asked.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()
    mined = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for size, passes in ((r["size"], math.ceil(r["n"] / ANCHORS)) for r in sizes):
        for part in range(passes):
            of_part = (F.size("vector") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part)
            rows = asked.where(of_part).toArrow()
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            free = np.full(len(ids), NEVER)
            positives = _best_matches(buckets, Searches(ids, labels, values, free, -free, True), POSITIVES).toArrow()
            anchor, score = positives["search"].to_numpy(), positives["score"].to_numpy()
            near = Searches(ids[anchor], labels[anchor], values[anchor], -(-LOW * score // 100), HIGH * score // 100, False)
            names = spark.createDataFrame(pa.table({"search": np.arange(len(anchor)), "anchor_id": ids[anchor],
                                                    "positive_id": positives["vec_id"], "positive_score": positives["score"]}))
            mined = mined.unionByName(_best_matches(buckets, near, NEGATIVES).join(names, "search").select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return mined
