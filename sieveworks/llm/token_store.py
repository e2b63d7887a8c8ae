"""Token id files with random access: directly addressable codes.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap says which ids continue, and only those have a chunk on the
next level.  A rank directory (set bits before each 512-bit block) leads from
a position on one level to its position on the next, so any token is read by
at most four lookups, without decoding its neighbours.

A store is a Parquet dataset of segments.  Each segment row holds some whole
documents in order: their ids and ends, and one coded block (``codes``):

    uint32 number of ids on level 0, then per level:
    its chunks; its bitmap, padded to 64 bytes; uint32 rank per 512 bits;
    uint32 number of ids on the next level (0 ends the block)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_BITS = 512

# A segment ends with the document that takes it to this many tokens.
SEGMENT_TOKENS = 1 << 18

# Bytes of distinct words (about 14 each) a worker remembers before it starts afresh.
REMEMBERED_BYTES = 32 << 20

# New words that the library encodes in one call.
JOINED_WORDS = 200

SEGMENT_SCHEMA = (
    "part int, segment int, start_in_part long, n_tokens long, "
    "doc_ids array<bigint>, doc_ends array<bigint>, codes binary"
)


# ------------------------------------------------------------------ the code

def pack(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids as one block."""
    out = []
    rest = ids.astype("<u4")
    while True:
        out.append(np.uint32(len(rest)).tobytes())
        if not len(rest):
            return b"".join(out)
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK_BITS // 8)))
        counts = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 8).sum(1)
        ranks = np.cumsum(counts) - counts
        out += [rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()]
        rest = rest[more] >> 8


class Codes:
    """Reads single ids, or all of them, out of a coded block."""

    def __init__(self, block: bytes):
        self.levels, at = [], 0
        while n := int.from_bytes(block[at : at + 4], "little"):
            blocks = -(-n // BLOCK_BITS)
            chunks = np.frombuffer(block, np.uint8, n, at + 4)
            bits = np.frombuffer(block, np.uint8, blocks * BLOCK_BITS // 8, at + 4 + n)
            ranks = np.frombuffer(block, "<u4", blocks, at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                return value
            block = i // BLOCK_BITS
            before = np.bitwise_count(bits[block * BLOCK_BITS // 8 : byte]).sum()
            i = int(ranks[block]) + int(before) + int(bits[byte] & (1 << bit) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)] |= values << 8
            values = here
        return values


# ------------------------------------------------------------------ writing

class _Words:
    """Encodes texts; each distinct word goes to the library once and is then remembered.

    The ids of word ``i`` of ``known`` lie in ``ids`` from ``starts[i]`` to ``starts[i + 1]``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _rows(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words in ``known``, after encoding those that are new."""
        found = pc.index_in(words, self.known)
        new = words.filter(found.is_null())
        if self.known.nbytes + new.nbytes > REMEMBERED_BYTES:
            self._forget()
            found, new = pa.nulls(len(words), pa.int32()), words
        rows = found.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        rows[rows < 0] = len(self.known) + np.arange(len(new))
        ids, counts = [self.ids], [np.diff(self.starts)]
        for at in range(0, len(new), JOINED_WORDS):
            some = new.slice(at, JOINED_WORDS).to_pylist()
            code = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in some[:-1]])
            of_word = np.searchsorted(begins, [begin for begin, _ in code.offsets], "right") - 1
            ids.append(np.array(code.ids, np.uint32))
            counts.append(np.bincount(of_word, minlength=len(some)))
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.starts = np.concatenate(ids), np.cumsum(np.concatenate([[0], *counts]))
        return rows

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        row = self._rows(words.dictionary)[words.indices.to_numpy()]
        starts, counts = self.starts[row], self.starts[row + 1] - self.starts[row]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())])[:-1]


@lru_cache(2)
def _words(path: str) -> _Words:
    return _Words(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode documents and write their ids to a new store in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty, and every document ends with ``end_id``.  Null ids come
    first; rows that share an id are ordered by a hash of their text, then the text.  The vocabulary must
    drop white space, so that words can be encoded one by one, and its file
    must be readable on every executor.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        words = _words(tokenizer)
        segment = start = size = 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(some) + 1 for some in ids]).tolist()
            codes = pack(np.concatenate([part for some in ids for part in (some, end)]))
            values = (part, segment, start, size, doc_ids, ends, codes)
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            names = ("part", "segment", "start_in_part", "n_tokens", "doc_ids", "doc_ends", "codes")
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(found) + 1
                if size >= SEGMENT_TOKENS:
                    yield row()
                    segment, start, size, doc_ids, ids = segment + 1, start + size, 0, [], []
        if ids:
            yield row()

    # Ranges are cut by the hash, so that no whole texts are sampled to find their borders.
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), "text")
     .repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
     .select("doc_id", "text").mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path))


# ------------------------------------------------------------------ reading

def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a store with ``start``: the number of ids before each.

    The running total is taken over one row per written part, not per document;
    there are as many parts as the writing job had tasks, so they are broadcast
    and the coded blocks stay where they are read.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def document_checksums(segments: DataFrame) -> DataFrame:
    """Read every document back: its id, position, token count and the CRC-32 of its ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, ends, block in zip(*(batch[c] for c in ("start", "doc_ids", "doc_ends", "codes"))):
                ids = Codes(block.as_py()).all()
                ends = np.array(ends.as_py(), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("start", "doc_ids", "doc_ends", "codes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(segments: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up single tokens: ``positions`` has ``position``; returns it with ``token``.

    Positions outside the store are left out.  Only the segments asked for are
    opened, and nothing beside the asked tokens is decoded.
    """

    @F.arrow_udf("array<long>")
    def pick(blocks: pa.Array, wanted: pa.Array) -> pa.Array:
        opened = (Codes(b.as_py()) for b in blocks)
        return pa.array([[codes[i] for i in w.as_py()] for codes, w in zip(opened, wanted)], pa.list_(pa.int64()))

    # Both sides meet on stretches of the length of a segment.
    end = F.col("start") + F.col("n_tokens")
    stretches = F.sequence(F.expr(f"start div {SEGMENT_TOKENS}"), F.expr(f"(start + n_tokens - 1) div {SEGMENT_TOKENS}"))
    spans = segments.select("part", "segment", "start", end.alias("end"), F.explode(stretches).alias("stretch"))
    asked = (positions.select("position", F.expr(f"position div {SEGMENT_TOKENS}").alias("stretch")).distinct()
             .join(spans, "stretch").where((F.col("position") >= F.col("start")) & (F.col("position") < F.col("end")))
             .groupBy("part", "segment").agg(F.collect_list("position").alias("positions")))
    found = asked.join(segments.select("part", "segment", "start", "codes"), ["part", "segment"])
    inner = F.transform("positions", lambda p: p - F.col("start"))
    return found.select(F.explode(F.arrays_zip("positions", pick("codes", inner).alias("tokens"))).alias("x")).select(
        F.col("x.positions").alias("position"), F.col("x.tokens").alias("token"))
