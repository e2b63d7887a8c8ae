"""Near-duplicate embeddings through a pivot permutation index.

Each vector is described by the pivots (reference vectors) nearest to it.  Similar
vectors have similar neighbours, so a pair is looked at only if it shares enough
pivots; candidates come from the inverted lists of vectors per pivot, and every
candidate's cosine is computed in double precision.

The number of pivots grows with the square root of the number of vectors, and so
does the length of a list, unless many vectors lie close together.  Finding the
pivots of a vector then costs about as much as comparing it with its lists.

Lists are cut into blocks, and blocks of one list meet in pairs, so a long list is
many tasks.  A pair of vectors counts in the first list that they share.  A meeting
returns one row per vector, with its number of links and a neighbour that keeps its
component together, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.components import components, join_groups, local_roots
from sieveworks.llm.storage import stored

COSINE = 0.93
PIVOTS_PER_ROOT = 4     # pivots by the square root of the number of vectors
FEWEST_PIVOTS = 128
MOST_PIVOTS = 16384     # the pivots are the only vectors on the driver, with a sample of SAMPLED times as many
SAMPLED = 4
APART = 0.7         # pivots have a lower cosine than this to each other
NEAREST = 8         # pivots that describe a vector
SHARED = 2          # pivots a pair must have in common
BLOCK_VECTORS = 1000
SLICE_NUMBERS = 1 << 21     # cosines with pivots that a task holds at a time

INDEXED = "vec_id long, key binary, space string, vector binary, nearest array<int>"


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots closest to each unit vector, nearest first."""
    found = []
    step = max(1, SLICE_NUMBERS // len(pivots))
    for start in range(0, len(vectors), step):
        far = -(vectors[start:start + step] @ pivots.T)
        near = np.argpartition(far, min(NEAREST, len(pivots)) - 1, axis=1)[:, :NEAREST]
        order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
        found.append(np.take_along_axis(near, order, axis=1))
    return np.concatenate(found)


def pivot_count(vectors: int) -> int:
    return min(max(FEWEST_PIVOTS, PIVOTS_PER_ROOT * math.isqrt(vectors)), MOST_PIVOTS)


def unit_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int | None, str, np.ndarray]]:
    """Id, space (label and length) and unit vector of each comparable row."""
    for vec_id, label, values in zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "embedding"))):
        if label is None or not values or None in values:
            continue
        vector = np.array(values, float)
        top = np.abs(vector).max()
        if np.isfinite(top) and top > 0:
            vector /= top
            yield vec_id, f"{label}|{len(vector)}", vector / np.sqrt(vector @ vector)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link counts and one neighbour for the vectors of two blocks of a list."""
    for batch in batches:
        for row in range(len(batch)):
            pivot, same = batch["pivot"][row].as_py(), batch["same"][row].as_py()
            blocks = [batch[side][row].as_py() for side in ("left", "right")[: 1 if same else 2]]
            # Only pivots near these vectors get a column.
            used = np.unique([m["nearest"] for members in blocks for m in members])
            pivot = np.searchsorted(used, pivot)
            sides = []
            for members in blocks:
                has = np.zeros((len(members), len(used)), np.float32)
                np.put_along_axis(has, np.searchsorted(used, [m["nearest"] for m in members]), 1, axis=1)
                sides.append(([m["key"] for m in members], np.array([m["copies"] for m in members]),
                              np.frombuffer(b"".join(m["vector"] for m in members)).reshape(len(members), -1), has))
            (keys, copies, vectors, has), (other_keys, other_copies, others, other_has) = sides[0], sides[-1]
            needed = min(SHARED, int(has[0].sum()))
            linked = (vectors @ others.T >= COSINE) & (has @ other_has.T >= needed) & (has[:, :pivot] @ other_has[:, :pivot].T == 0)
            if same:
                np.fill_diagonal(linked, False)
                links, names = linked @ copies, keys
                left, right = np.nonzero(linked)
            else:
                links, names = np.concatenate([linked @ other_copies, copies @ linked]), keys + other_keys
                left, right = np.nonzero(linked)
                right = right + len(keys)
            root = local_roots(left, right, len(names))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in some], pa.binary()), pa.array(links[some].astype(np.int64)),
                 pa.array([names[root[i]] for i in some], pa.binary())], ["key", "links", "other"])


def _by_length(batches: list[pa.RecordBatch]) -> dict[int, list[np.ndarray]]:
    found: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for _, _, vector in unit_vectors(batch):
            found.setdefault(len(vector), []).append(vector)
    return found


def index(vectors: DataFrame) -> DataFrame:
    """The comparable rows of ``vectors`` with their unit vectors and nearest pivots.

    Pivots are drawn by a hash of the vector, up to :func:`pivot_count` for the
    vectors of one length.  They lie apart: many pivots in one dense cluster would be about
    equally near to each member, and linked members would pick different ones.
    Lengths with few pivots or one are compared in full.
    """
    comparable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    labelled = comparable.where("label is not null")
    most = pivot_count(labelled.count())
    sample = labelled.orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLED * max(most, 4 * FEWEST_PIVOTS))
    tables: dict[int, np.ndarray] = {}
    for n, vectors_of_length in _by_length(sample.toArrow().to_batches()).items():
        table, count = np.empty((most, n)), 0
        for vector in vectors_of_length:
            if count < most and (table[:count] @ vector < APART).all():
                table[count] = vector
                count += 1
        tables[n] = table[:count].copy()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list] = {}
            for row in unit_vectors(batch):
                by_length.setdefault(len(row[2]), []).append(row)
            for n, rows in by_length.items():
                ids, spaces, units = zip(*rows)
                near = nearest_pivots(np.array(units), tables.get(n, np.zeros((1, n))))
                packed = [u.tobytes() for u in units]
                keys = [hashlib.md5(s.encode() + p).digest() for s, p in zip(spaces, packed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(spaces), pa.array(packed, pa.binary()),
                     pa.array(near.tolist(), pa.list_(pa.int32()))], ["vec_id", "key", "space", "vector", "nearest"])

    return comparable.mapInArrow(describe, INDEXED)


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector its number of near duplicates and its component.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Returns ``vec_id``,
    ``n_links`` (other vectors of the same label and length at a cosine of
    ``COSINE`` or more), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is its own).  Without a label, or with a vector that is
    null, empty, zero or not finite throughout, a row links with nothing.
    Rows that share an id share their answer; an empty table gives an empty result.
    """
    indexed = stored(index(vectors), "vectors")
    copies = indexed.groupBy("key").agg(F.count("*").alias("copies"))
    distinct = indexed.drop("vec_id").dropDuplicates(["key"]).join(copies, "key")
    listed = stored(distinct.select("*", F.explode("nearest").alias("pivot")), "pivot-lists")
    sizes = stored(listed.groupBy("space", "pivot").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")), "list-sizes")
    blocks = stored(
        listed.join(sizes, ["space", "pivot"])
        .groupBy("space", "pivot", "blocks", F.pmod(F.xxhash64("key"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("key", "copies", "vector", "nearest")).alias("members")), "list-blocks")
    within = blocks.select("pivot", F.lit(True).alias("same"), F.col("members").alias("left"), F.lit(None).alias("right"))
    split = blocks.where("blocks > 1")
    other = split.select("space", "pivot", F.col("block").alias("other_block"), F.col("members").alias("right"))
    between = (split.withColumnRenamed("members", "left").join(other, ["space", "pivot"]).where("block < other_block")
               .select("pivot", F.lit(False).alias("same"), "left", "right"))
    meetings = within.unionByName(between)
    met = stored(meetings.mapInArrow(_meet, "key binary, links long, other binary"), "vector-links")

    of = components(met.select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = met.groupBy("key").agg(F.sum("links").alias("links"))
    members = (indexed.select(F.col("vec_id").alias("id"), "key").join(copies, "key").join(links, "key", "left")
               .join(of, F.col("key") == F.col("node"), "left")
               .select("id", F.coalesce("component", "key").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    members = stored(members, "vector-members")
    first = members.groupBy("component").agg(F.min("id").alias("first"))
    found = join_groups(members, first, "component").groupBy("id").agg(F.max("links").alias("links"), F.min("first").alias("first"))
    return (vectors.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("first", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
