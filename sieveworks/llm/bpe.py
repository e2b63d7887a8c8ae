"""Exact byte-pair encoding in linear time by backtracking, and decoding by an offset table.

A byte-pair vocabulary encodes a word in exactly one way, and a sequence of
tokens is that encoding if and only if every two neighbours are compatible:
encoding their joined text gives the same two tokens.  So the encoder takes
the longest token that matches at a position (all matches of a word come from
one Aho-Corasick pass), checks it against the token before it, and steps back
when no match fits.  A position that failed once is never tried again, which
bounds the work by the length of the word.

Texts are cut at white space first, and only the distinct pieces of many texts are
normalised and split into words; their ids are then dealt back to the texts.  Each
distinct word is encoded once per worker and remembered.  The module reads vocabulary
files with a word-end suffix, a splitting pattern that drops white space, and no decoder.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Code points of a word's last characters are moved up by this much, so that
# "g" inside a word and "g" at its end are different symbols.
WORD_END = 0x1000

# Distinct words, and pairs of tokens, that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 500_000

# Bytes of text encoded at once, which bounds the memory of an encoding step; a longer text goes alone.
ENCODED_BYTES = 2_000_000

# Stands between the ids of two pieces.  Ids stay below 2**24, so no bytes of theirs look like it.
PIECE_END = b"\xff" * 4

# Tokens decoded at once, which bounds the memory of a decoding step.
DECODED_TOKENS = 2_000_000

# Documents whose ids and decoded texts are held at once while their digests are taken.
DIGESTED_ROWS = 1000


def byte_symbols() -> dict[str, str]:
    """The characters by which byte-level vocabularies write bytes, each with its byte as a character.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


def token_symbols(vocab: dict[str, int], suffix: str) -> dict[str, int]:
    """Tokens as strings of symbols, one for each byte; a word's last byte is a symbol of its own."""
    as_bytes = str.maketrans(byte_symbols())
    out = {}
    for token, i in vocab.items():
        ends_word = token.endswith(suffix) and token != suffix
        symbols = (token[: -len(suffix)] if ends_word else token).translate(as_bytes)
        out[symbols[:-1] + chr(ord(symbols[-1]) + WORD_END) if ends_word else symbols] = i
    return out


def word_symbols(word: bytes) -> str:
    symbols = word.decode("latin-1")
    return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)


class BacktrackingEncoder:
    """Encodes single words of a byte-pair vocabulary with a word-end suffix."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        self.formed: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.joined[pair] = rank
            self.formed[whole], self.parts[whole] = rank, pair
        self.length = [0] * (max(vocab.values()) + 1)
        self.matches = ahocorasick.Automaton()
        for symbols, i in token_symbols(vocab, suffix).items():
            self.length[i] = len(symbols)
            self.matches.add_word(symbols, i)
        self.matches.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """Tokens that stand at one edge of a token while it is built: (token, formed, absorbed)."""
        edge, absorbed = [], float("inf")
        while True:
            formed = self.formed.get(token, -1)
            edge.append((token, formed, absorbed))
            if token not in self.parts:
                return edge
            token, absorbed = self.parts[token][side], formed

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge joins the two across their border before each is complete."""
        for x, x_formed, x_absorbed in self._edge(left, 1):
            for y, y_formed, y_absorbed in self._edge(right, 0):
                rank = self.joined.get((x, y))
                if rank is None:
                    continue
                moment = max(rank, x_formed, y_formed)
                # Of equal merges the leftmost comes first.
                if moment < x_absorbed and moment <= y_absorbed:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        symbols = word_symbols(word.encode())
        n, length, compatible = len(symbols), self.length, self.compatible
        starting: list[list[int]] = [[] for _ in range(n + 1)]
        for end, token in self.matches.iter(symbols):
            starting[end + 1 - length[token]].append(token)  # ends ascend, so the longest is last
        failed: set[int] = set()
        out: list[int] = []
        at, before = 0, -1
        while at < n:
            options = starting[at]
            while options:  # what was tried here once is not needed again
                token = options.pop()
                if at + length[token] in failed:
                    continue
                if before >= 0:
                    fits = compatible.get((before, token))
                    if fits is None:
                        if len(compatible) >= REMEMBERED_PAIRS:
                            compatible.clear()
                        fits = compatible[before, token] = self._fits(before, token)
                    if not fits:
                        continue
                out.append(token)
                at += length[token]
                before = token
                break
            else:
                failed.add(at)
                at -= length[out.pop()]
                before = out[-1] if out else -1
        return out


class TextEncoder(dict):
    """Encodes texts; as a dict, holds the packed ids of words seen so far.

    Pieces hold no ASCII white space, so it is free to write other things between
    words: a line feed ends a piece, and tabs with a carriage return are a special token.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.words = BacktrackingEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.ascii = {i: self.normalize(chr(i)) for i in range(128)} | {ord("\n"): "\n"}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if re.search(r"\s", "".join([*special, *regex.findall(pattern, " a 1 . ")])):
            raise ValueError("the splitting pattern must drop white space, and special tokens must hold none")
        self.split = regex.compile(rf"\n|\t+\r|{pattern}").findall
        self.signs = {mark: "\t" * i + "\r" for i, mark in enumerate(special, 1)}
        either = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self.marks = re.compile(f"({either or '(?!)'})")     # without special tokens, nothing matches
        self.fixed = {"\n": PIECE_END} | {self.signs[mark]: array("I", [i]).tobytes() for mark, i in special.items()}
        self.update(self.fixed)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(self.fixed)
        packed = self[word] = array("I", self.words.encode(word)).tobytes()
        return packed

    def _normal(self, lines: str) -> str:
        """Normal form of each line; ASCII characters have theirs whatever stands beside them."""
        return "\n".join(["\n".join(run).translate(self.ascii) if plain else "\n".join(map(self.normalize, run))
                          for plain, run in groupby(lines.split("\n"), str.isascii)])

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece."""
        parts = self.marks.split("\n".join(pieces))
        words = self.split("".join([self.signs.get(part) or self._normal(part) for part in parts]))
        return b"".join(map(self.__getitem__, words)).split(PIECE_END)

    def _encode(self, texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        ids = pa.array(self._pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]).cast(pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text; null is empty."""
        texts = texts.fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // ENCODED_BYTES
        borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([pa.array([], pa.binary()), *(self._encode(texts.slice(a, b - a)) for a, b in zip(borders, borders[1:]) if a < b)])


class OffsetTable:
    """Token texts back to back in one buffer with their offsets; decoding copies slices of it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        texts = dict.fromkeys(range(max(spec["model"]["vocab"].values()) + 1), "")
        texts |= {i: t for t, i in spec["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.table = pa.array([texts.get(i, "") + " " for i in range(max(texts) + 1)], pa.large_string())

    def decode(self, rows: list[bytes | None]) -> list[str | None]:
        """The tokens of each row, separated by single spaces."""
        out: list[str | None] = []
        some: list[bytes | None] = []
        held = 0
        for row in rows:
            some.append(row)
            held += len(row or b"") // 4
            if held >= DECODED_TOKENS:
                out += self._decode(some)
                some, held = [], 0
        return out + self._decode(some)

    def _decode(self, rows: list[bytes | None]) -> list[str | None]:
        tokens = self.table.take(pa.array(np.frombuffer(b"".join(r or b"" for r in rows), "<u4")))
        _, offsets, data = tokens.buffers()
        ends = np.cumsum([0] + [len(r or b"") // 4 for r in rows])
        if not data:
            return [None if r is None else "" for r in rows]
        at = np.frombuffer(offsets, np.int64)[ends]
        view = memoryview(data)
        return [None if r is None else str(view[a : max(a, b - 1)], "utf-8") for r, a, b in zip(rows, at.tolist(), at[1:].tolist())]


@lru_cache(2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@lru_cache(2)
def _offsets(path: str) -> OffsetTable:
    return OffsetTable(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text as a binary of little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a vocabulary file that every executor can
    open.  A null or blank text has no tokens.  Texts are encoded whole.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoder(tokenizer).encode(texts)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of a binary of token ids, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array(_offsets(tokenizer).decode(rows.to_pylist()), pa.string())

    return texts(ids)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the text decoded from them.

    Both steps run in one pass over the rows: as two columns, the second of which
    takes the first, they would have Spark encode every text twice.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offsets = _encoder(tokenizer), _offsets(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, DIGESTED_ROWS):
                some = batch.slice(at, DIGESTED_ROWS)
                ids = encoder.encode(some["text"]).to_pylist()
                sums = [[sha256(row).hexdigest() for row in ids], [sha256(text.encode()).hexdigest() for text in offsets.decode(ids)]]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([len(row) // 4 for row in ids], pa.int64()), *(pa.array(s, pa.string()) for s in sums)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
