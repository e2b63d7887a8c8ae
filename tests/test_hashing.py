"""Hash chains: published vectors, an independent scalar model, and the Spark column path."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from sieveworks.functions.hashing import digest, position
from sieveworks.functions.murmur import chain_of, chain_values

# First three chain values of MurmurHash3 x86_32 and of Hadoop's MurmurHash,
# as published for these keys (they cover every tail length and a
# non-ASCII tail).
VECTORS = {
    "": ([0, 0, 0], [0, 0, 0]),
    "a": ([1009084850, -1992951912, 1016942464], [-1838653602, 1529584742, 507861454]),
    "ab": ([-1681926305, 888370449, 430845056], [1525573013, -1464330887, -1096641660]),
    "abc": ([-1277324294, 514955923, 1288146909], [1775488903, 1492699528, -1540251996]),
    "abcd": ([1139631978, -2078066772, -1867172366], [646393889, -524664927, 797144740]),
    "tt0000001": ([-574690686, -2107971309, -1321082628], [-471537376, -471955235, 1975765892]),
    "tt10000001": ([580351599, -302718154, -2133705422], [-262909612, -2008619050, 1465974079]),
    "é": ([269551495, -1455369811, -115134572], [-384040333, 1849032984, 249031250]),
}


def _signed(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= 1 << 31 else x


def scalar_murmur3(data: bytes, seed: int) -> int:
    """Textbook MurmurHash3 x86_32, one block at a time."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return _signed(h)


def scalar_murmur2(data: bytes, seed: int) -> int:
    """Hadoop's MurmurHash variant: tail bytes sign-extended, the last at shift 0."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    n = len(data)
    h = (seed ^ n) & mask
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = (h * m) & mask
        h ^= k
    left = n % 4
    if left:
        def sx(b):
            return (b - 256 if b >= 128 else b) & mask
        if left >= 3:
            h ^= (sx(data[n - 3]) << 16) & mask
        if left >= 2:
            h ^= (sx(data[n - 2]) << 8) & mask
        h ^= sx(data[n - 1])
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return _signed(h)


def scalar_chain(key: str, family: str, k: int) -> list[int]:
    fn = scalar_murmur3 if family == "murmur3" else scalar_murmur2
    out, seed = [], 0
    for _ in range(k):
        seed = fn(key.encode("utf-8"), seed)
        out.append(seed)
    return out


@pytest.mark.parametrize("key", list(VECTORS))
def test_published_vectors(key):
    m3, m2 = VECTORS[key]
    assert chain_of(key, "murmur3", 3) == m3
    assert chain_of(key, "murmur2", 3) == m2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.sampled_from(["murmur3", "murmur2"]))
def test_vectorised_matches_scalar(keys, family):
    got = chain_values(pa.array(keys, pa.string()), family, 4).to_pylist()
    assert got == [scalar_chain(k, family, 4) for k in keys]


def test_long_and_mixed_lengths():
    rnd = random.Random(7)
    keys = ["x" * rnd.randint(0, 3000) + "é" * rnd.randint(0, 5) for _ in range(20)] + ["", "a" * 100001]
    got = chain_values(pa.array(keys), "murmur3", 2).to_pylist()
    assert got == [scalar_chain(k, "murmur3", 2) for k in keys]


def test_nulls_stay_null():
    got = chain_values(pa.array(["a", None, "ab"]), "murmur2", 2).to_pylist()
    assert got[1] is None and got[0] == VECTORS["a"][1][:2]


def test_spark_digest_and_positions(spark):
    keys = list(VECTORS) + [None]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    rows = df.select("key", digest("key", "murmur3", 3).alias("d3"), digest("key", "murmur2", 3).alias("d2"),
                     position(digest("key", "murmur2", 1), 0, 10, "murmur2").alias("p2"),
                     position(digest("key", "murmur3", 1), 0, 10, "murmur3").alias("p3")).collect()
    for r in rows:
        if r.key is None:
            assert r.d3 is None and r.p3 is None
            continue
        assert r.d3 == VECTORS[r.key][0] and r.d2 == VECTORS[r.key][1]
        assert r.p3 == VECTORS[r.key][0][0] % 10
        assert r.p2 == abs(VECTORS[r.key][1][0]) % 10


def test_position_conventions_differ_for_negative_hashes():
    # h = -7, m = 10: floored modulo gives 3, the absolute remainder 7
    assert -7 % 10 == 3 and abs(-7) % 10 == 7


def test_md5_positions(spark):
    import hashlib
    df = spark.createDataFrame([("tt0000001",), ("é",), ("",)], "key string")
    got = df.select("key", *[position(digest("key", "md5", 0), i, 9585058, "md5").alias(f"p{i}")
                             for i in range(3)]).collect()
    for r in got:
        h = hashlib.md5(r.key.encode()).hexdigest()
        a, b = int(h[:12], 16), int(h[12:24], 16)
        assert [r.p0, r.p1, r.p2] == [(a + i * b) % 9585058 for i in range(3)]


def test_chain_position_tables(spark):
    from sieveworks.operators.positions import chain_positions
    df = spark.createDataFrame([("tt0000001",), ("abcd",), ("",), (None,)], "title_id string")
    m3 = {(r.title_id, r.i): (r.h, r.position) for r in chain_positions(df, "title_id", "murmur3", 9585058, 7).collect()}
    assert len(m3) == 21
    assert m3[("tt0000001", 1)] == (-574690686, -574690686 % 9585058)
    assert m3[("tt0000001", 2)][0] == -2107971309 and m3[("abcd", 1)][0] == 1139631978
    assert all(m3[("", i)] == (0, 0) for i in range(1, 8))
    m2 = {(r.title_id, r.i): (r.h, r.position) for r in chain_positions(df, "title_id", "murmur2", 1907139, 3).collect()}
    assert m2[("tt0000001", 1)] == (-471537376, 471537376 % 1907139)
    md5 = chain_positions(df, "title_id", "md5", 9585058, 7)
    assert md5.columns == ["title_id", "i", "position"] and md5.count() == 21
