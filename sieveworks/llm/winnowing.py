"""Document fingerprints by winnowing, in column expressions only.

A text is read as units: its words, long ones cut every eight characters.  Each
run of GRAM units is hashed.  Of every WINDOW neighbouring hashes the smallest is
kept, the rightmost of equal ones, with its position.  Two texts that share
WINDOW + GRAM - 1 units in a row are sure to share a kept hash.

Hash and position travel in one long, hash first and the position counted
downwards, so that taking the minimum applies the tie rule too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT = r"[^\x20\x09-\x0D]{1,8}"
GRAM = 3
WINDOW = 4

POSITION_BITS = 28
LAST_POSITION = (1 << POSITION_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also inside lambdas over arrays."""
    return F.transform(F.array(value), use)[0]


def _smaller_of_pairs(hashes: Column, apart: int) -> Column:
    """Minimum of each element and the one ``apart`` places on; arrays too short for a pair give their minimum."""
    pairs = F.size(hashes) - apart
    return F.when(pairs < 1, F.array(F.array_min(hashes))).otherwise(
        F.zip_with(F.slice(hashes, 1, F.greatest(pairs, F.lit(0))),
                   F.slice(hashes, apart + 1, F.greatest(pairs, F.lit(0))), lambda a, b: F.least(a, b)))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes of a text in order, each packed with its position; see :func:`marks`.

    A text of fewer than ``gram`` units has one hash over all of them, a null
    or blank text none.
    """
    def hashes(units: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(units) - gram + 1, F.lit(1))),
            lambda i: F.shiftleft(F.xxhash64(F.slice(units, i, gram)), POSITION_BITS) + (LAST_POSITION - i))

    def kept(units: Column) -> Column:
        found, reach = hashes(units), 1
        while reach < window:
            apart = min(reach, window - reach)
            # One parameter only: a second one would receive the place in the array.
            found = _let(found, lambda h: _smaller_of_pairs(h, apart))
            reach += apart
        return F.when(F.size(units) == 0, F.array().cast("array<bigint>")).otherwise(F.array_distinct(found))

    return _let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), kept)


def marks(kept: Column) -> Column:
    """A fingerprint as structs of ``hash`` and ``position`` (of the first unit, from 1)."""
    return F.transform(kept, lambda m: F.struct(
        F.shiftright(m, POSITION_BITS).alias("hash"),
        (LAST_POSITION - m.bitwiseAND(LAST_POSITION)).cast("int").alias("position")))


def hash_set(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda m: F.shiftright(m, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two hash sets, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)


def as_text(kept: Column) -> Column:
    """A fingerprint as one string: its hashes in order, in hexadecimal."""
    return F.array_join(F.transform(kept, lambda m: F.hex(F.shiftright(m, POSITION_BITS))), " ")
