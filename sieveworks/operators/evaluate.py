"""Measuring what filters really achieve.

The false positives of filter c are the rows of other classes whose key the
filter accepts.  They are counted as rows, not distinct
keys: a repeated row counts each time, and a key that is also a member of c
(listed in two classes) counts too, though it is a member.  The rate divides
by the rows outside c and is NULL when there are none.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, functions as F

from sieveworks.operators.bank import (Bank, Profile, bits_set, profile, profile_of_rows, total_of_rows,
                                       total_rows)
from sieveworks.operators.build import build_words, keyed_rows, with_digest
from sieveworks.operators.probe import accepted_pairs, foreign_pairs
from sieveworks.operators.sizing import class_counts, size_filters
from sieveworks.session import small_table


def false_positive_counts(pairs: DataFrame, params: DataFrame, keys=("cls",)) -> DataFrame:
    """Accepted foreign rows per filter, with 0 for filters that accept none.

    Weighted pairs count as many times as their ``_mult`` says.
    """
    rows = F.sum("_mult") if "_mult" in pairs.columns else F.count(F.lit(1))
    fp = pairs.groupBy(*[f"f_{c}" for c in keys]).agg(rows.alias("false_positives"))
    fp = fp.select(*[F.col(f"f_{c}").alias(c) for c in keys], "false_positives")
    return (params.select(*keys).join(F.broadcast(fp), list(keys), "left")
            .select(*keys, F.coalesce("false_positives", F.lit(0)).cast("bigint").alias("false_positives")))


def false_positive_rate(fp: str = "false_positives", negatives=None) -> F.Column:
    """fp / negatives, NULL when there are no negatives."""
    return F.try_divide(F.col(fp).cast("double"), negatives.cast("double"))


def prepare_bank(rows: DataFrame, p: float, family: str, domain=None, counts: DataFrame | None = None):
    """Class counts and sized params, computed once (one row per filter), and their profile.

    ``counts`` (cls, n) may be given when an earlier pass already counted
    the rows.  The profile carries the total row count in ``rows_total``.
    """
    if counts is None:
        counts = class_counts(rows, "cls", domain)
    got, params = small_table(size_filters(counts, p, family))
    if got is not None:
        prof = dataclasses.replace(profile_of_rows(got), rows_total=total_of_rows(got), family=family)
    else:
        prof = dataclasses.replace(profile(params), rows_total=total_rows(params), family=family)
    return params, prof


def fp_report(rows: DataFrame, p: float = 0.01, family: str = "murmur3", domain=None,
              strategy: str = "auto", key: str = "key", cls: str = "cls",
              counts: DataFrame | None = None) -> DataFrame:
    """The false-positive report of per-class filters built from ``rows``.

    ``rows`` has a key and a class column.  Returns one row per class (every
    class of ``domain`` when it is given): cls, n, m, k, false_positives,
    fp_rate.  The plan reads the input three times -- count, build, probe --
    and shuffles only per-class counts, filter words and per-class results;
    passing ``counts`` from an earlier pass saves the first read.
    """
    kr = keyed_rows(rows, key, cls)
    params, prof = prepare_bank(kr, p, family, domain, counts)
    total = prof.rows_total
    dig = with_digest(kr, prof.family, prof.k_max).select("cls", "_digest")
    words = build_words(dig, params, prof)
    pairs = foreign_pairs(dig, Bank(params, words), prof, strategy=strategy, weighted=True)
    fp = false_positive_counts(pairs, params)
    return (params.join(F.broadcast(fp), "cls")
            .select("cls", "n", "m", "k", "false_positives",
                    false_positive_rate(negatives=F.lit(total) - F.col("n")).alias("fp_rate")))


def bank_from_rows(rows: DataFrame, p: float, family: str, domain=None, key: str = "key",
                   cls: str = "cls") -> tuple[Bank, Profile, DataFrame]:
    """Size and build a bank from keyed rows; returns (bank, profile, keyed rows)."""
    kr = keyed_rows(rows, key, cls)
    params, prof = prepare_bank(kr, p, family, domain)
    words = build_words(with_digest(kr, prof.family, prof.k_max), params, prof)
    return Bank(params, words), prof, kr


def expected_rates(bank: Bank) -> DataFrame:
    """Bits set and the rate a filter's fill predicts, (bits_set / m)^k."""
    b = bits_set(bank.words)
    return (bank.params.join(b, "cls", "left")
            .select("cls", "m", "k", F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set"))
            .withColumn("expected_rate", F.pow(F.col("bits_set") / F.col("m"), F.col("k"))))


def false_negatives(rows: DataFrame, bank: Bank, prof: Profile, strategy: str = "auto") -> DataFrame:
    """Members rejected by their own filter, per class: always 0 for a correct bank."""
    dig = with_digest(rows.select("key", "cls"), prof.family, prof.k_max).select("cls", "_digest")
    own = accepted_pairs(dig, bank, prof, where=F.col("cls") == F.col("f_cls"), strategy=strategy)
    hits = own.groupBy("cls").agg(F.count(F.lit(1)).alias("hits"))
    members = rows.groupBy("cls").agg(F.count(F.lit(1)).alias("members"))
    return (bank.params.select("cls").join(members, "cls", "left").join(hits, "cls", "left")
            .select("cls", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    (F.coalesce("members", F.lit(0)) - F.coalesce("hits", F.lit(0))).cast("bigint")
                    .alias("false_negatives")))
