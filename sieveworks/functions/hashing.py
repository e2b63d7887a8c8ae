"""Hash families and bit positions as Column expressions.

Every family turns a key into a *digest* once, and the i-th bit position of a
filter with m bits is a cheap JVM expression of that digest, so the digest is
computed once per row however many filters (of any size) probe it.

* ``murmur3``: digest = first K MurmurHash3 chain values (array<int>);
  position i (0-based) = h_(i+1) mod m, floored (``pmod``).
* ``murmur2``: digest = first K Hadoop-Murmur chain values (array<int>);
  position i = |h_(i+1) rem m| (Java's truncated remainder, then ``abs``).
* ``md5``: digest = [a, b], the integers of hex digits 1-12 and 13-24 of
  md5(key); position i = (a + i*b) mod m (Kirsch-Mitzenmacher double hashing).
  Built only from JVM functions: no Python worker is involved.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, functions as F, types as T

from sieveworks.functions import murmur

FAMILIES = ("murmur3", "murmur2", "md5")


def check_family(family: str) -> str:
    if family not in FAMILIES:
        raise ValueError(f"unknown hash family {family!r}; expected one of {FAMILIES}")
    return family


@lru_cache(maxsize=None)
def _chain_udf(family: str, k: int):
    def chain(keys: pa.Array) -> pa.Array:
        return murmur.chain_values(keys, family, k)

    return F.arrow_udf(chain, T.ArrayType(T.IntegerType()))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digest(key, family: str, k: int) -> Column:
    """Digest of a key column, enough for positions 0..k-1 of any filter."""
    check_family(family)
    key = _col(key).cast("string")
    if family == "md5":
        h = F.md5(key)
        a = F.conv(F.substring(h, 1, 12), 16, 10).cast("bigint")
        b = F.conv(F.substring(h, 13, 12), 16, 10).cast("bigint")
        return F.when(key.isNotNull(), F.array(a, b))
    if k < 1:
        raise ValueError("k must be at least 1")
    return _chain_udf(family, int(k))(key)


def position(dig, i, m, family: str) -> Column:
    """Bit position ``i`` (0-based, a Column or int) of a digest in a filter of ``m`` bits.

    Murmur values have 32 bits, so filters past 2^32 bits are used in part only
    and their false-positive rate rises; md5 positions reach further.
    """
    dig, m = _col(dig), _col(m) if not isinstance(m, int) else F.lit(m).cast("bigint")
    i = F.lit(i) if isinstance(i, int) else _col(i)
    if family == "md5":
        return F.pmod(F.get(dig, 0) + i.cast("bigint") * F.get(dig, 1), m)
    h = F.get(dig, i).cast("bigint")
    if family == "murmur3":
        return F.pmod(h, m)
    if family == "murmur2":
        return F.abs(h % m)
    raise ValueError(f"unknown hash family {family!r}")


def chain_value(dig, i) -> Column:
    """h_(i+1) of a Murmur digest, as a signed int."""
    return F.get(_col(dig), F.lit(i) if isinstance(i, int) else _col(i))


def word_index(pos: Column) -> Column:
    """Word holding a bit position: pos div 64."""
    return F.shiftright(pos.cast("bigint"), 6)


def bit_offset(pos: Column) -> Column:
    """Place of a bit position in its word: pos mod 64, least significant first."""
    return pos.cast("bigint").bitwiseAND(F.lit(63)).cast("int")


def bit_mask(pos: Column) -> Column:
    """The 64-bit word mask of a bit position: 1 << (pos mod 64)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset(pos))


def bit_is_set(words: Column, pos: Column) -> Column:
    """True when bit ``pos`` of a dense word array is set; false past its end."""
    w = F.get(words, word_index(pos).cast("int"))
    return F.coalesce(F.getbit(w, bit_offset(pos)) == 1, F.lit(False))


def accepts(dig: Column, m: Column, k: Column, words: Column, family: str, k_max: int) -> Column:
    """True when all k positions of a digest are set in a packed filter.

    The test is unrolled over ``k_max`` positions so that it stays inside
    whole-stage code generation and stops at the first clear bit.
    """
    cond = None
    for i in range(k_max):
        term = bit_is_set(words, position(dig, i, m, family))
        if i > 0:
            term = (k <= F.lit(i)) | term
        cond = term if cond is None else (cond & term)
    return cond
