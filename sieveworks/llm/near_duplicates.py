"""Near-duplicate documents by BagMinHash signatures over runs of five words.

A document is a bag of five-word runs, and two documents are near copies if the
weighted Jaccard similarity of their bags (sum of smaller counts by sum of larger
counts) is at least 0.8.

Counts are cut into the intervals [0, 1), [1, 2), [2, 4), [4, 8), ...  Over each
interval of each run lies a Poisson process whose points have a moment, a height
in the interval and a register, all derived from a hash of the run.  A document
sees the points below its own count, and each register of its signature holds the
moment of its first point.  Two signatures agree in a register with a probability
equal to the weighted similarity.  Points are made in order of time, and only as
long as they can still come first somewhere, so long texts cost little more than
one point for each run.

Signatures are cut into bands, and documents that agree in a band share a bucket.
Each is first compared with the two members of its bucket that have the most and
the fewest companions over all bands: an original stands out among its edited
copies in this way.  Then all members of a bucket that are not yet in one group are
compared, block against block.  Every link is verified on the full bags; only pairs
whose link could not change a group are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.components import components, join_groups, local_roots
from sieveworks.llm.storage import free_name, stored

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS

# Words signed at once, and distinct words a worker remembers.
GROUP_WORDS = 100_000
REMEMBERED_WORDS = 100_000

# Digests of documents to verify that are sent to every task, at most (16 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000

# Size of a block of bucket members: run numbers in their bags, and so many more for each member.
BLOCK_COST = 2_000_000
MEMBER_COST = 1000
OVERLAP_COLUMNS = 4096

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of some texts: parallel arrays of text number, run hash and count.

    A text of fewer than five words has one run of what is there, one without words none.
    """
    words = [t.split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    lookup = _word_hashes().__getitem__
    hashes = np.fromiter((h for row in words for h in map(lookup, row)), np.uint64, int(lengths.sum()))
    hashes = np.concatenate([hashes, np.zeros(RUN_WORDS, np.uint64)])
    runs = np.where(lengths > 0, np.maximum(lengths - RUN_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(np.cumsum(lengths) - lengths, runs)
    end = np.repeat(np.cumsum(lengths), runs)
    run = np.zeros(len(text), np.uint64)
    for k in range(RUN_WORDS):
        run = _mixed(run * ODD + np.where(start + k < end, hashes[start + k], np.uint64(0)))
    # One sort finds equal runs of equal texts: the text number goes into the hash.
    _, first, count = np.unique(run ^ _mixed(text.astype(np.uint64) + ODD), return_index=True, return_counts=True)
    return text[first], run[first], count


def signatures(n_texts: int, text: np.ndarray, run: np.ndarray, count: np.ndarray) -> np.ndarray:
    """BagMinHash signatures: a row of first moments for each text; infinite for texts without runs."""
    parts, low, width = [], 0, 1
    while len(at := np.flatnonzero(count > low)):
        parts.append((text[at], _mixed(run[at] + np.uint64(low)), count[at] - low, np.full(len(at), width)))
        low, width = low + width, max(1, low + width)
    first = np.full(n_texts * REGISTERS, np.inf)
    if not parts:
        return first.reshape(n_texts, REGISTERS)
    text, seed, height, width = (np.concatenate(p) for p in zip(*parts))
    moment = np.zeros(len(text))
    while len(text):
        seed = seed + ODD
        draw = _mixed(seed)
        moment = moment - np.log(((draw >> np.uint64(24)).astype(float) + 0.5) / 2.0 ** 40) / width
        register = (draw & np.uint64(0xFFFFFF)).astype(np.int64) % REGISTERS
        level = _mixed(draw) % width.astype(np.uint64)
        seen = level < height
        np.minimum.at(first, text[seen] * REGISTERS + register[seen], moment[seen])
        open_until = first.reshape(n_texts, REGISTERS).max(1)
        more = moment < open_until[text]
        text, seed, height, width, moment = (x[more] for x in (text, seed, height, width, moment))
    return first.reshape(n_texts, REGISTERS)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, null as empty, in groups of about ``GROUP_WORDS`` words."""
    group, size = [], 0
    for t in texts:
        group.append(t.as_py() or "")
        size += len(group[-1]) // 5 + 1
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in _groups(batch["text"]):
            first = signatures(len(texts), *bags(texts))
            bands = first.view(np.uint64).reshape(len(texts), BANDS, BAND_REGISTERS)
            value = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_REGISTERS):
                value = _mixed(value * ODD + bands[:, :, k])
            value = value.view(np.int64)
            rows = [v if np.isfinite(f[0]) else v[:0] for v, f in zip(value, first)]
            keys = [hashlib.md5(t.encode()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))], ["key", "bands"])


def _bag_elements(texts: pa.Array) -> pa.Array:
    """Bags as sets of 32-bit numbers, the repeats of a run numbered, so that set overlap is bag overlap."""
    out, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for group in _groups(texts):
        text, run, count = bags(group)
        copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        text, run = np.repeat(text, count), _mixed(np.repeat(run, count) + copy.astype(np.uint64) * ODD)
        order = np.argsort(text, kind="stable")
        out.append((run[order] >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(text, minlength=len(group)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(out)))


def overlaps(bags: pa.Array, is_left: np.ndarray) -> np.ndarray:
    """Number of shared elements of each left bag (row) and each other bag (column)."""
    sizes = bags.value_lengths().to_numpy()
    place = np.where(is_left, np.cumsum(is_left), np.cumsum(~is_left)) - 1
    place, on_left = np.repeat(place, sizes), np.repeat(is_left, sizes)
    _, element = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    n = element.max(initial=-1) + 1
    common = (np.bincount(element[on_left], minlength=n) > 0) & (np.bincount(element[~on_left], minlength=n) > 0)
    column = (np.cumsum(common) - 1)[element]
    sides = []
    for side in (on_left, ~on_left):
        at = np.flatnonzero(side & common[element])
        at = at[np.argsort(column[at], kind="stable")]
        sides.append((column[at], place[at]))
    counts = [int(is_left.sum()), int((~is_left).sum())]
    shared = np.zeros(counts, np.float32)
    for start in range(0, int(common.sum()), OVERLAP_COLUMNS):
        width = min(OVERLAP_COLUMNS, int(common.sum()) - start)
        has = []
        for (columns, places), count in zip(sides, counts):
            low, high = np.searchsorted(columns, [start, start + width])
            has.append(np.zeros((count, width), np.float32))
            has[-1][places[low:high], columns[low:high] - start] = 1
        shared += has[0] @ has[1].T
    return shared


def _meet(meeting: pa.Table) -> pa.Table:
    """Compares the two sides of a meeting; one link per linked member, which keeps its group together."""
    is_left = meeting["is_left"].to_numpy()
    bags = pa.concat_arrays(meeting["bag"].chunks)
    sizes, keys = bags.value_lengths().to_numpy(), meeting["key"].to_pylist()
    shared = overlaps(bags, is_left)
    linked = shared >= SIMILARITY * (sizes[is_left][:, None] + sizes[~is_left] - shared)
    row, column = np.nonzero(linked)
    root = local_roots(np.flatnonzero(is_left)[row], np.flatnonzero(~is_left)[column], len(keys))
    found = [(keys[i], keys[r]) for i, r in enumerate(root) if keys[i] != keys[r]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def _links_between_groups(members: DataFrame, bag: DataFrame, links: DataFrame) -> DataFrame:
    """Links that are missing from ``links``, among the ``members`` (``band``, ``key``) of each bucket.

    The largest group of a bucket need not be compared with itself.  All other
    members of the bucket are compared with every member.
    """
    of = components(links)
    costs = bag.select("key", (F.size("bag") + MEMBER_COST).cast("long").alias("cost"))
    placed = stored(members.join(costs, "key").join(of, F.col("key") == F.col("node"), "left")
                    .select("band", "key", "cost", F.coalesce("component", "key").alias("component")), "near-placed")
    parts = placed.groupBy("band", "component").agg(F.sum("cost").alias("cost"))
    buckets = (parts.groupBy("band").agg(F.sum("cost").alias("all"), F.max(F.struct("cost", "component")).alias("main"))
               .where(F.col("all") > F.col("main.cost"))
               .select("band", F.col("main.component").alias("main"), F.ceil(F.col("all") / BLOCK_COST).alias("blocks"),
                       F.ceil((F.col("all") - F.col("main.cost")) / BLOCK_COST).alias("left_blocks")))
    block = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    meeting = lambda left, right, is_left: F.struct(left.alias("left"), right.alias("right"), F.lit(is_left).alias("is_left"))
    as_right = F.transform(F.sequence(F.lit(0).cast("long"), F.col("left_blocks") - 1), lambda i: meeting(i, block("blocks"), False))
    as_left = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: meeting(block("left_blocks"), i, True))
    sides = F.when(F.col("component") == F.col("main"), as_right).otherwise(F.concat(as_right, as_left))
    met = placed.join(buckets, "band").select("band", "key", F.inline(sides)).join(bag, "key")
    return met.groupBy("band", "left", "right").applyInArrow(_meet, "a binary, b binary")


def near_links(docs: DataFrame) -> DataFrame:
    """Links between different texts, digests ``a`` and ``b``, that join all near copies to groups.

    Texts are named by their MD5 digests; copies of a text count once.
    """
    key = _text_key(F.col("text")).alias("key")
    signed = docs.select("text").mapInArrow(_sign, "key binary, bands array<bigint>").dropDuplicates(["key"])
    rows = stored(signed.select("key", F.explode("bands").alias("band")), "bands")
    sizes = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(rows.join(sizes, "band"), "bucket-members")
    companions = members.groupBy("key").agg(F.sum("members").alias("companions"))
    rank = F.struct("companions", "key")
    buckets = members.join(companions, "key").groupBy("band").agg(F.min(rank)["key"].alias("low"), F.max(rank)["key"].alias("high"))
    met = members.join(buckets, "band").select("key", F.explode(F.array("low", "high")).alias("other")).where("key <> other")
    pairs = stored(met.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct(), "near-pairs")

    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "near-keys")
    if involved.count() <= BROADCAST_KEYS:
        involved = F.broadcast(involved)
    texts = docs.select(key, "text").join(involved, "key", "left_semi").dropDuplicates(["key"])
    elements = F.arrow_udf(_bag_elements, "array<int>")
    bag = stored(texts.select("key", elements("text").alias("bag")), "near-bags")
    both = (pairs.join(bag.select(F.col("key").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bag.select(F.col("key").alias("b"), F.col("bag").alias("bag_b")), "b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    links = stored(both.where(shared >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b"), "near-links")
    # In a bucket of two or three, all pairs have been compared.
    return links.union(_links_between_groups(members.where("members > 3").select("band", "key"), bag, links))


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _members(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, the digest ``key`` of its text and its ``component``."""
    of = components(near_links(docs))
    named = docs.select("doc_id", _text_key(F.col("text")).alias("key"))
    placed = named.join(of, named["key"] == of["node"], "left")
    return stored(placed.select("doc_id", "key", F.coalesce("component", "key").alias("component")), "near-members")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document the group of copies and near copies it belongs to.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``group_id`` (the
    smallest id in its group) and ``kept`` (whether the document is that one).
    Equal texts are copies, and so are all null, empty or blank-equal ones; rows
    that share an id are one document.  Similar documents need not be linked
    directly: a chain of near copies is one group.
    """
    placed = _members(docs)
    groups = placed.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return join_groups(placed, groups, "component").select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, rows without an id last.

    Rows are told apart by id and text together, so ids may be null or shared.
    Of rows that repeat both, one stays.
    """
    placed = _members(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = placed.groupBy("component").agg(F.min(rank).alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    distinct = placed.groupBy("doc_id", "key", "component").agg(F.count("*").alias("copies"))
    name = free_name(docs, "_row")
    rows = stored(join_groups(distinct, first, "component").select(
        F.struct("doc_id", "key").alias(name), rank.eqNullSafe(F.col("first")).alias("stays"), "copies"), "near-rows")
    same = docs["doc_id"].eqNullSafe(F.col(name)["doc_id"]) & (_text_key(docs["text"]) == F.col(name)["key"])
    # Hashing the short side of ids spares a sort of all texts.
    kept = docs.join(rows.where("not stays").select(name).hint("shuffle_hash"), same, "left_anti")
    repeated = rows.where("stays and copies > 1").select(name)
    if repeated.isEmpty():
        return kept
    one_each = (docs.join(repeated.hint("shuffle_hash"), same, "left_semi").withColumn(name, _text_key(F.col("text")))
                .dropDuplicates(["doc_id", name]).drop(name))
    return kept.join(repeated.hint("shuffle_hash"), same, "left_anti").union(one_each)
