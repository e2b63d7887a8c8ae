"""SentencePiece encoding that knows which bytes of the text each piece came from.

A text is first normalised through the model's compiled character map: at each
place the longest known prefix is replaced by its normal form, and every byte
written remembers the source bytes it stands for.  The model's merges then cut the
normal form into pieces, and the bytes of a piece lead back to its span in the
text.  Pieces, spans and decoded texts are those of whole texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE_MARK = "▁".encode()
GROUP_CHARACTERS = 1_000_000    # texts encoded at once; a longer text is a group of its own

PIECES = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"


def map_entries(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map.

    The map is the size of a double-array trie, the trie, and the normal forms, each
    closed by a zero byte.  A unit of the trie holds a label, the way to its children
    and whether a key ends there; the unit of that end says where the normal form starts.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, forms = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    labels = units & 0x800000FF
    bytes_ = np.arange(1, 256)

    def children(at: int) -> int:
        unit = int(units[at])
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    entries, open_nodes = {}, [(b"", children(0))]
    while open_nodes:
        key, base = open_nodes.pop()
        for label in bytes_[labels[base ^ bytes_] == bytes_].tolist():
            node, longer = base ^ label, key + bytes([label])
            below = children(node)
            if units[node] & 0x100:
                start = int(units[below]) & 0x7FFFFFFF
                entries[longer.decode()] = forms[start : forms.index(b"\0", start)].decode()
            open_nodes.append((longer, below))
    return entries


class Normaliser:
    """Normal forms of texts, with the source bytes of each of their bytes."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.forms = map_entries(spec.precompiled_charsmap)
        self.longest = max(map(len, self.forms), default=0)
        self.prefix, self.single_spaces = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # A place can only change if its character has a normal form or a known sequence may go on after it.
        # Characters past U+FFFF always count as such places: a class that lists them is slow.
        alone, second = ("".join(re.escape(c) for c in sorted(some) if c <= "\uffff")
                         for some in ({k for k in self.forms if len(k) == 1}, {k[1] for k in self.forms if len(k) > 1}))
        far = "\U00010000-\U0010ffff"
        self.places = re.compile(f"[{alone}{far}]|.(?=[{second}{far}])", re.DOTALL) if self.forms else None

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text with every longest known prefix replaced, and the source span of each byte."""
        parts, spans, done, at = [], [], 0, 0     # spans: source start and end, and bytes written for them
        while self.places and (place := self.places.search(text, at)):
            at = place.start()
            end = next((e for e in range(at + self.longest, at, -1) if text[at:e] in self.forms), at + 1)
            if (form := self.forms.get(text[at:end])) is not None:
                parts += [text[done:at].encode(), form.encode()]
                start = (spans[-1][1] if spans else 0) + len(parts[-2])
                spans.append((start, start + len(text[at:end].encode()), len(parts[-1])))
                done = end
            at = end
        parts.append(text[done:].encode())
        starts, last = [], 0
        ends = []
        for start, end, written in spans:
            starts += [np.arange(last, start), np.full(written, start)]
            ends += [np.arange(last, start) + 1, np.full(written, end)]
            last = end
        rest = np.arange(last, last + len(parts[-1]))
        return b"".join(parts), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normal form in UTF-8, and for each of its bytes the start and end of its source bytes."""
        data, starts, ends = self._replaced(text)
        letters = np.frombuffer(data, np.uint8)
        space = letters == 0x20
        if self.single_spaces:
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            if kept.any() and space[-1]:
                kept[len(kept) - np.argmin(space[::-1])] = False    # the first of the spaces at the end
            letters, space, starts, ends = letters[kept], space[kept], starts[kept], ends[kept]
        if not len(letters):
            return b"", starts, ends
        wide = np.where(space, len(SPACE_MARK), 1)
        marked = letters.tobytes().replace(b" ", SPACE_MARK)
        starts, ends = np.repeat(starts, wide), np.repeat(ends, wide)
        if self.prefix:
            none = np.full(len(SPACE_MARK), starts[0])
            marked, starts, ends = SPACE_MARK + marked, np.concatenate([none, starts]), np.concatenate([none, ends])
        return marked, starts, ends


class PieceEncoder:
    """Cuts texts into the pieces of a model with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must have byte fallback and mark spaces before words")
        if any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.normalise = Normaliser(model.normalizer_spec)
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.decode = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()).decode
        # Texts come to the merges in their normal form.
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()).encode

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Ids of the pieces of each text, and the start and end of each piece in its UTF-8 bytes."""
        normal = [self.normalise(t) for t in texts]
        for ids, (data, starts, ends) in zip(self.merge([n[0].decode() for n in normal], num_threads=1), normal):
            until = np.cumsum(self.lengths[ids]) if ids else np.zeros(0, np.int64)
            if len(data) != (until[-1] if ids else 0):
                raise ValueError("pieces do not cover the text")
            yield ids, starts[until - self.lengths[ids]] if ids else until, ends[until - 1] if ids else until


@lru_cache(2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in groups of bounded length."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(text: Column, model: str) -> Column:
    """Pieces of a text: ``ids``, and ``starts`` and ``ends`` of their spans in its UTF-8 bytes.

    ``model`` is the path of a model file that every executor can open.  Null and
    empty texts have no pieces.  Texts are encoded whole, without begin or end ids.
    The mark before the first word has an empty span of its own; pieces cut from one
    replaced sequence share its span.
    """

    @F.arrow_udf(PIECES)
    def coded(texts: pa.Array) -> pa.Array:
        rows = [row for group in _groups(texts) for row in _encoder(model).encode(group)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in range(3)],
                                          ["ids", "starts", "ends"])

    return coded(text)


def decode(ids: Column, model: str) -> Column:
    """Text of an array of ids; null stays null."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else _encoder(model).decode(r) for r in rows.to_pylist()], pa.string())

    return texts(ids)


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document its number of pieces, and digests of their ids, spans and decoded text.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` and
    ``spans_sha256`` (of starts and ends as little-endian 64-bit integers, each in a
    row).  Null texts count as empty; each repeated row has its own result, and an
    empty table gives an empty one.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            rows = []
            for group in _groups(batch["text"]):
                for ids, starts, ends in encoder.encode(group):
                    made = (",".join(map(str, ids)).encode(), encoder.decode(ids).encode() if ids else b"",
                            starts.astype("<i8").tobytes() + ends.astype("<i8").tobytes())
                    rows.append((len(ids), *(hashlib.sha256(m).hexdigest() for m in made)))
            counts, *made = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), *(pa.array(m, pa.string()) for m in made)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")
