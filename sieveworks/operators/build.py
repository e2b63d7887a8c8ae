"""Building, merging and growing filters.

Building explodes each row's k positions in its class's filter and ORs the
one-bit masks per (class, word).  Catalyst plans this as a partial
``bit_or`` on the map side and a final one after the shuffle, so a hot key
or a hot class never concentrates rows in one task: each task ships at most
one word per (class, word_idx) it touched, and the shuffle is spread over
(class, word_idx) rather than over ten classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.functions.hashing import bit_mask, check_family, digest, position, word_index
from sieveworks.operators.bank import Bank, Profile, normalise_words, or_words, profile
from sieveworks.session import SMALL_TABLE_ROWS

DIGEST = "_digest"


def keyed_rows(df: DataFrame, key: str, cls: str) -> DataFrame:
    """(key string, cls) rows, NULL keys and classes left out."""
    return (df.select(F.col(key).cast("string").alias("key"), F.col(cls).alias("cls"))
            .where(F.col("key").isNotNull() & F.col("cls").isNotNull()))


def with_digest(df: DataFrame, family: str, k_max: int, key: str = "key") -> DataFrame:
    """Add the hash digest of ``key``; it serves every filter that later probes the row."""
    return df.withColumn(DIGEST, digest(key, family, k_max))


def params_side(params: DataFrame, prof: Profile, cols) -> DataFrame:
    """The params table as a join side: one row per filter, broadcast up to SMALL_TABLE_ROWS filters."""
    side = params.select(*cols)
    return F.broadcast(side) if prof.filters <= SMALL_TABLE_ROWS else side


def build_words(digested: DataFrame, params: DataFrame, prof: Profile, keys=("cls",)) -> DataFrame:
    """Words of every filter from rows that already carry a digest and a ``cls``.

    ``params`` may hold several filters per class (extra key columns in
    ``keys``); each row is inserted into every filter of its class.
    """
    family = prof.family
    side = params_side(params, prof, [*keys, "m", "k"])
    joined = digested.select("cls", DIGEST).join(side, "cls")
    ex = joined.select(*keys, "m", DIGEST,
                       F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("i"))
    pos = position(DIGEST, "i", "m", family)
    return (ex.select(*keys, word_index(pos).alias("word_idx"), bit_mask(pos).alias("mask"))
            .groupBy(*keys, "word_idx").agg(F.bit_or("mask").alias("word")))


def build_filters(df: DataFrame, params: DataFrame, key: str = "key", cls: str = "cls",
                  prof: Profile | None = None) -> DataFrame:
    """Build one filter per params row from ``df``'s keys, as a words table.

    Rows whose class has no filter are not inserted.  The result does not
    depend on row order or partitioning: OR is commutative and idempotent.
    """
    prof = prof or profile(params)
    check_family(prof.family)
    rows = with_digest(keyed_rows(df, key, cls), prof.family, prof.k_max)
    return build_words(rows, params, prof)


def merge_words(*word_tables: DataFrame, keys=("cls",)) -> DataFrame:
    """Bitwise OR of word tables per (filter, word_idx)."""
    union = word_tables[0].select(*keys, "word_idx", "word")
    for w in word_tables[1:]:
        union = union.unionByName(w.select(*keys, "word_idx", "word"))
    return or_words(union, keys)


def check_same_shape(params: DataFrame) -> None:
    """Fail unless all rows of a class agree on m, k and hash family."""
    shapes = params.select("cls", "m", "k", "hash_family").distinct()
    bad = shapes.groupBy("cls").count().where("count > 1").limit(5).collect()
    if bad:
        raise ValueError(f"cannot merge filters of different shapes for classes {[r.cls for r in bad]}")


def merge_filters(*banks: Bank) -> Bank:
    """Unite banks filter by filter: words OR-ed, n added.

    Raises unless filters of one class agree on m, k and hash family; a class
    present in one bank only is kept as it is.
    """
    if not banks:
        raise ValueError("nothing to merge")
    params = banks[0].params
    for other in banks[1:]:
        params = params.unionByName(other.params)
    check_same_shape(params)
    params = params.groupBy("cls").agg(
        F.sum("n").cast("bigint").alias("n"), F.first("p").alias("p"), F.first("m").alias("m"),
        F.first("k").alias("k"), F.first("hash_family").alias("hash_family"))
    return Bank(params, merge_words(*[b.words for b in banks]))


def add_keys(bank: Bank, df: DataFrame, key: str = "key", cls: str = "cls",
             prof: Profile | None = None) -> Bank:
    """Insert more keys into a bank's filters, keeping each filter's m and k.

    The stored words are first made canonical (bits past m cleared); rows of
    classes the bank lacks are not inserted.  ``n`` grows by the rows added.
    """
    prof = prof or profile(bank.params)
    rows = keyed_rows(df, key, cls)
    new = build_words(with_digest(rows, prof.family, prof.k_max), bank.params, prof)
    words = merge_words(normalise_words(bank.params, bank.words), new)
    added = rows.groupBy("cls").agg(F.count(F.lit(1)).alias("added"))
    params = (bank.params.join(F.broadcast(added), "cls", "left")
              .withColumn("n", (F.col("n") + F.coalesce("added", F.lit(0))).cast("bigint")).drop("added"))
    return Bank(params, words)
