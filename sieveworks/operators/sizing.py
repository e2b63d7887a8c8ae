"""Rating classes, class counts and filter sizing.

A class is a rating rounded half away from zero.  Each class's filter is sized
from its row count n for a target false-positive rate p:

    m = round(-n * ln p / ln(2)^2),  k = round(m * ln 2 / n)

with halves rounded up, both at least 1, and m = k = 1 for an empty class.
Repeated rows count in n: filters are sized for rows, not distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sieveworks.functions.hashing import check_family

RATING_DOMAIN = tuple(range(1, 11))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_class(rating) -> Column:
    """Integer class of a rating: rounded half away from zero (6.5 -> 7, -2.5 -> -3).

    Works on doubles and decimals; NaN, null and values too large for an int
    give null.
    """
    r = _col(rating)
    return F.when(~F.isnan(r.cast("double")), F.round(r, 0)).try_cast("int")


def valid_rating_rows(df: DataFrame, rating: str = "average_rating", domain=RATING_DOMAIN) -> DataFrame:
    """Rows with a non-null, non-NaN rating whose class lies in the domain, with ``cls`` added."""
    r = F.col(rating)
    out = df.where(r.isNotNull() & ~F.isnan(r.cast("double"))).withColumn("cls", rating_class(r))
    if domain is not None:
        out = out.where(F.col("cls").isin(list(domain)))
    return out


def domain_frame(spark: SparkSession, domain: Iterable, cls: str = "cls") -> DataFrame:
    """A small table of the declared classes."""
    values = list(domain)
    if values and all(isinstance(v, int) for v in values):
        return spark.createDataFrame([(v,) for v in values], f"{cls} int")
    return spark.createDataFrame([(v,) for v in values], f"{cls} string")


def class_counts(df: DataFrame, cls: str = "cls", domain: Iterable | None = None) -> DataFrame:
    """Rows per class: (cls, n).  NULL classes are left out.

    Counting is a partial + final hash aggregate, so a hot class costs one
    row per task in the shuffle.  With a declared domain every class of the
    domain gets a row, 0 where there is no data.
    """
    counts = (df.where(F.col(cls).isNotNull()).groupBy(cls).agg(F.count(F.lit(1)).alias("n"))
              .withColumnRenamed(cls, "cls"))
    if domain is None:
        return counts
    return complete_classes(counts, domain)


def complete_classes(counts: DataFrame, domain: Iterable, fill: str = "n") -> DataFrame:
    """Give every class of the domain a row, with ``fill`` 0 where it has none.

    Classes outside the domain are dropped.
    """
    spark = counts.sparkSession
    dom = domain_frame(spark, domain)
    return (dom.join(F.broadcast(counts), "cls", "left")
            .select("cls", F.coalesce(F.col(fill), F.lit(0)).cast("bigint").alias(fill),
                    *[c for c in counts.columns if c not in ("cls", fill)]))


def sized_m(n, p) -> Column:
    """m = round(-n ln p / ln^2 2), at least 1 (1 for n = 0)."""
    n = _col(n)
    if isinstance(p, (int, float)):
        ln_p, ln2sq = F.lit(math.log(p)), F.lit(math.log(2) ** 2)
    else:
        ln_p, ln2sq = F.log(_col(p)), F.lit(math.log(2) ** 2)
    raw = F.round((-n).cast("double") * ln_p / ln2sq, 0).cast("bigint")
    return F.when(n <= 0, F.lit(1).cast("bigint")).otherwise(F.greatest(raw, F.lit(1).cast("bigint")))


def sized_k(m, n) -> Column:
    """k = round(m ln 2 / n), at least 1 (1 for n = 0)."""
    m, n = _col(m), _col(n)
    raw = F.round(m.cast("double") * F.lit(math.log(2)) / F.when(n > 0, n.cast("double")), 0).cast("int")
    return F.when(n <= 0, F.lit(1)).otherwise(F.greatest(raw, F.lit(1)))


def check_p(p: float) -> float:
    if not (isinstance(p, (int, float)) and 0.0 < p < 1.0):
        raise ValueError(f"target false-positive rate must lie strictly between 0 and 1, got {p!r}")
    return float(p)


def size_filters(counts: DataFrame, p: float, hash_family: str = "murmur3") -> DataFrame:
    """The ``params`` table of a bank: (cls, n, p, m, k, hash_family), one row per class."""
    p = check_p(p)
    check_family(hash_family)
    extra = [c for c in counts.columns if c not in ("cls", "n")]
    m = sized_m("n", p)
    return counts.select(
        "cls", *extra, F.col("n").cast("bigint").alias("n"), F.lit(p).alias("p"), m.alias("m"),
        sized_k(m, F.col("n")).alias("k"), F.lit(hash_family).alias("hash_family"))


def attach_params(df: DataFrame, params: DataFrame, cls: str = "cls") -> DataFrame:
    """Give each row the (m, k) of its class: an equi-join to the per-class params.

    ``params`` has one row per class, so it is broadcast.
    """
    small = params.select(F.col("cls").alias(cls), "m", "k")
    return df.join(F.broadcast(small), cls)


def share_bits(sizes: list[int], budget: int) -> list[tuple[int, int]]:
    """(m, k) of filters for ``sizes`` keys (each at least 1) that share ``budget`` bits with the fewest expected errors.

    A filter of m bits for n keys is probed by the keys of all others and errs with a
    probability of about exp(-m ln(2)^2 / n).  The total is least where one more bit would save
    equally much in every filter; that common saving is found by bisection.
    """
    total, square = sum(sizes), math.log(2) ** 2

    def bits(log_saving: float) -> list[int]:
        gains = [math.log(max(total - n, 1e-9) * square / n) - log_saving for n in sizes]
        return [max(1, math.floor(n * g / square)) for n, g in zip(sizes, gains)]

    low, high = -100.0, 100.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(bits(middle)) <= budget else (middle, high)

    def errors(m: int, n: int, k: int) -> float:
        return k * math.log(-math.expm1(-k * n / m))

    best = []
    for m, n in zip(bits(high), sizes):
        k = max(1, math.floor(m * math.log(2) / n))
        best.append((m, min((k, k + 1), key=lambda k: errors(m, n, k))))
    return best
