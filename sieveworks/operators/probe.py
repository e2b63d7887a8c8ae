"""Probing rows against a bank.

Two strategies, which give the same answers:

``broadcast``
    The bank is packed into one dense word array per filter and broadcast.
    Each row's digest is tested inside the join condition, so the arrays never
    reach the output.  Chosen automatically when the packed bank is at most
    :data:`~sieveworks.operators.bank.DEFAULT_BROADCAST_BYTES` (about 1.2 bytes
    per key at p = 0.01).

``shuffle``
    For banks of any size.  Rows are first reduced to distinct probes with a
    multiplicity (a map-side partial aggregate, so a hot key costs one row per
    task).  As many words of each filter as a broadcast holds rule out most
    (probe, filter) pairs at once.  Each pair left meets the ``words`` table on
    (filter, word_idx) with one position at a time until few pairs are left, then
    with all its other positions in one join.  The plan has the same few joins
    however many hashes the filters use.  Counts add up the multiplicities;
    only pairs are expanded back to them.

Evaluating every row against every foreign filter costs rows x filters
either way; it suits tens of filters, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.functions.hashing import accepts, position, word_index, bit_offset
from sieveworks.operators.bank import DEFAULT_BROADCAST_BYTES, Bank, Profile, pack, profile
from sieveworks.operators.build import DIGEST, params_side, with_digest
from sieveworks.session import SMALL_TABLE_ROWS

STRATEGIES = ("auto", "broadcast", "shuffle")

# Hash positions that a join probe tests one at a time before it tests all others together.
SINGLE_ROUNDS = 4


def choose(prof: Profile, strategy: str, limit: int = DEFAULT_BROADCAST_BYTES) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown probe strategy {strategy!r}")
    if strategy == "auto":
        return "broadcast" if prof.broadcastable(limit) else "shuffle"
    return strategy


def _filter_side(bank: Bank, keys, prefix: str = "f_") -> DataFrame:
    packed = pack(bank.params, bank.words, keys)
    return packed.select(*[F.col(c).alias(prefix + c) for c in keys],
                         F.col("m").alias(prefix + "m"), F.col("k").alias(prefix + "k"),
                         F.col("words").alias(prefix + "words"))


def _hit(prof: Profile, prefix: str = "f_"):
    return accepts(F.col(DIGEST), F.col(prefix + "m"), F.col(prefix + "k"), F.col(prefix + "words"),
                   prof.family, prof.k_max)


def accepted_pairs(digested: DataFrame, bank: Bank, prof: Profile, keys=("cls",),
                   where=None, strategy: str = "auto", limit: int = DEFAULT_BROADCAST_BYTES,
                   weighted: bool = False) -> DataFrame:
    """Pairs of (row, filter) where the filter accepts the row's key.

    ``digested`` carries a digest column made with this bank's family and
    ``k_max``.  The output holds the row's columns (without the digest) and
    the filter's key columns prefixed ``f_``.  ``where(row_cols, filter_cols)``
    is an optional extra pairing condition written first, before any bit
    test -- e.g. ``cls != f_cls`` for foreign filters.  Repeated rows give
    repeated pairs, or with ``weighted`` pairs that say in ``_mult`` how many
    rows they stand for, which is all that counting needs.  Rows may then have a
    ``_mult`` of their own.
    """
    how = choose(prof, strategy, limit)
    row_cols = [c for c in digested.columns if c not in (DIGEST, "_mult")]
    if how == "broadcast":
        side = F.broadcast(_filter_side(bank, keys))
        cond = _hit(prof)
        if where is not None:
            cond = where & cond
        one = F.col("_mult") if "_mult" in digested.columns else F.lit(1).cast("bigint").alias("_mult")
        weight = [one] if weighted else []
        return digested.join(side, cond).select(*row_cols, *[f"f_{c}" for c in keys], *weight)
    found = _shuffle_pairs(digested, bank, prof, keys, where, row_cols, limit)
    return found if weighted else _repeated(found, [*row_cols, *[f"f_{c}" for c in keys]])


def _first_words(bank: Bank, prof: Profile, keys, limit: int) -> DataFrame:
    """The first words of every filter, ``limit`` bytes in all but at least one word each: ``f_`` keys, f_m, f_k, f_words."""
    share = min(1.0, limit / prof.dense_bytes)
    known = F.greatest(F.floor(F.col("m") * share), F.lit(1)).cast("bigint")
    first = pack(bank.params.withColumn("m", known), bank.words, keys).select(*keys, "words")
    return (bank.params.select(*keys, "m", "k").join(first, list(keys))
            .select(*[F.col(c).alias(f"f_{c}") for c in keys], F.col("m").alias("f_m"), F.col("k").alias("f_k"), F.col("words").alias("f_words")))


def _not_ruled_out(prof: Profile):
    """True unless a position of the digest is clear in the words at hand."""
    cond = F.lit(True)
    for i in range(prof.k_max):
        pos = position(DIGEST, i, "f_m", prof.family)
        known = F.getbit(F.get("f_words", word_index(pos).cast("int")), bit_offset(pos)) == 1
        cond = cond & ((F.col("f_k") <= i) | F.coalesce(known, F.lit(True)))
    return cond


def _shuffle_pairs(digested, bank, prof, keys, where, row_cols, limit):
    """Join probe: the bank is never gathered, so it may be of any size.

    Rows are first reduced to distinct probes with a multiplicity, and pairs that the
    first words of a filter rule out are never shuffled.  The first
    :data:`SINGLE_ROUNDS` positions are tested one after the other, each on the
    pairs that passed the one before.  With filters about half full each round
    drops half the pairs that are not members, so that the last join, with a row
    for every other position of a pair, is about as large as the first.
    """
    family = prof.family
    fkeys = [f"f_{c}" for c in keys]
    mult = F.sum("_mult") if "_mult" in digested.columns else F.count(F.lit(1))
    probes = digested.groupBy(*row_cols, DIGEST).agg(mult.alias("_mult"))
    if 0 < prof.filters <= SMALL_TABLE_ROWS:
        cond = _not_ruled_out(prof)
        alive = (probes.join(F.broadcast(_first_words(bank, prof, keys, limit)), cond if where is None else where & cond)
                 .drop("f_words"))
    else:
        filters = params_side(bank.params, prof, [F.col(c).alias(f"f_{c}") for c in keys]
                              + [F.col("m").alias("f_m"), F.col("k").alias("f_k")])
        alive = probes.join(filters, where) if where is not None else probes.join(filters)
    # partitioned once on the join keys: every join reuses this exchange
    words = (bank.words.select(*[F.col(c).alias(f"f_{c}") for c in keys], F.col("word_idx").alias("_w"),
                               F.col("word").alias("_word"))
             .repartition(*fkeys, "_w"))

    def hits(pairs, i, cols):
        # a filter with fewer than i + 1 hashes re-checks its position 0, which the pair passed
        pos = F.when(F.col("f_k") > i, position(DIGEST, i, "f_m", family)).otherwise(
            position(DIGEST, 0, "f_m", family))
        return (pairs.select(*cols, word_index(pos).alias("_w"), bit_offset(pos).alias("_b")).join(words, [*fkeys, "_w"])
                .where(F.getbit(F.col("_word"), F.col("_b")) == 1).select(*cols))

    for i in range(min(prof.k_max, SINGLE_ROUNDS)):
        alive = hits(alive, i, alive.columns)
    out = [*row_cols, *fkeys, "_mult"]
    if prof.k_max <= SINGLE_ROUNDS:
        return alive.select(*out)
    # Two hashes name a digest, which is long, in the rows of its positions.
    left = F.greatest(F.col("f_k") - SINGLE_ROUNDS, F.lit(1))
    named = alive.select("*", F.xxhash64(DIGEST).alias("_id"), F.xxhash64(DIGEST, F.lit(1)).alias("_id2"), left.alias("_left"))
    each = named.select("*", F.explode(F.sequence(F.lit(SINGLE_ROUNDS), F.col("_left") + SINGLE_ROUNDS - 1)).alias("_i"))
    pair = [*out, "_id", "_id2", "_left"]
    return (hits(each, F.col("_i"), pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("_hits"))
            .where(F.col("_hits") == F.col("_left")).select(*out))


def _repeated(pairs: DataFrame, cols) -> DataFrame:
    """Each pair ``_mult`` times, in two steps, so that a very frequent key is never one long array."""
    first = F.explode(F.sequence(F.lit(0), F.shiftright(F.col("_mult") - 1, 12)))
    steps = pairs.select(*cols, "_mult", first.alias("_step")).repartition(*cols, "_step")
    left = F.least(F.col("_mult") - F.shiftleft(F.col("_step"), 12), F.lit(4096)).cast("int")
    return steps.select(*cols, F.explode(F.array_repeat(F.lit(1), left)).alias("_one")).drop("_one")


def foreign_pairs(digested: DataFrame, bank: Bank, prof: Profile, keys=("cls",), strategy: str = "auto",
                  limit: int = DEFAULT_BROADCAST_BYTES, weighted: bool = False) -> DataFrame:
    """Accepted pairs of a row and a filter of another class (``cls != f_cls``)."""
    return accepted_pairs(digested, bank, prof, keys, where=F.col("cls") != F.col("f_cls"),
                          strategy=strategy, limit=limit, weighted=weighted)


def might_contain(df: DataFrame, bank: Bank, key: str = "key", cls: str = "cls",
                  strategy: str = "auto", prof: Profile | None = None,
                  limit: int = DEFAULT_BROADCAST_BYTES, out: str = "hit") -> DataFrame:
    """Flag each row whose key the filter of class ``cls`` may contain.

    Never a false negative.  ``hit`` is false when the bank has no filter for
    the row's class and NULL when the class or key is NULL.  All input rows
    are kept, repeats included.
    """
    prof = prof or profile(bank.params)
    how = choose(prof, strategy, limit)
    keyed = df.withColumn("_key", F.col(key).cast("string"))
    dig = with_digest(keyed, prof.family, prof.k_max, "_key")
    if how == "broadcast":
        side = F.broadcast(_filter_side(bank, ("cls",)))
        joined = dig.join(side, F.col(cls) == F.col("f_cls"), "left")
        flag = (F.when(F.col(cls).isNull() | F.col("_key").isNull(), F.lit(None).cast("boolean"))
                .when(F.col("f_cls").isNull(), F.lit(False))
                .otherwise(_hit(prof)))
        return joined.select(*df.columns, flag.alias(out))
    probes = (dig.where(F.col(cls).isNotNull() & F.col("_key").isNotNull())
              .select(F.col(cls).alias("cls"), "_key", DIGEST).distinct())
    found = accepted_pairs(probes, bank, prof, ("cls",), where=F.col("cls") == F.col("f_cls"),
                           strategy="shuffle").select(F.col("cls").alias("_c"), F.col("_key").alias("_k2"))
    joined = keyed.join(found.distinct(), (F.col(cls) == F.col("_c")) & (F.col("_key") == F.col("_k2")), "left")
    flag = (F.when(F.col(cls).isNull() | F.col("_key").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col("_c").isNotNull()))
    return joined.select(*df.columns, flag.alias(out))


def probe_all(df: DataFrame, bank: Bank, key: str = "key", strategy: str = "auto",
              prof: Profile | None = None, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every (row, filter) pair the bank accepts, over all filters of the bank."""
    prof = prof or profile(bank.params)
    dig = with_digest(df.withColumn("_key", F.col(key).cast("string")), prof.family, prof.k_max, "_key")
    return accepted_pairs(dig.drop("_key"), bank, prof, ("cls",), strategy=strategy, limit=limit)
