"""Exact membership from filters: each further filter holds the false positives of the one before.

Level 1 of a class holds its members.  The known keys that it accepts by mistake are
the members of level 2, whose mistakes among the members of level 1 make up level 3, and so
on, until a level makes none.  A known key then belongs to the class exactly if an odd
number of levels accept it before the first rejection.  Level L hashes keys with L in front of
them, so that a key that collides on one level need not on the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sieveworks.operators.bank import Bank, profile
from sieveworks.operators.build import with_digest
from sieveworks.operators.evaluate import bank_from_rows
from sieveworks.operators.probe import accepted_pairs


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _accepted(keys: DataFrame, bank: Bank, level: int) -> DataFrame:
    """(key, cls) of the filters of a level that accept a key: all filters, or that of ``cls`` if ``keys`` has it."""
    prof = profile(bank.params)
    named = with_digest(keys.withColumn("_level_key", F.concat(F.lit(str(level)), "key")), prof.family, prof.k_max, "_level_key")
    own = F.col("cls") == F.col("f_cls") if "cls" in keys.columns else None
    return accepted_pairs(named.drop("_level_key"), bank, prof, where=own).select("key", F.col("f_cls").alias("cls"))


def build_cascade(members: DataFrame, keys: DataFrame, path: str, p: float = 0.01, family: str = "murmur3", domain=None) -> DataFrame:
    """Build and store the filters that tell exactly which of ``keys`` are in which class.

    ``members`` (key, cls) and ``keys`` (key) have no repeated rows, and members are among the keys.  The
    cascade is stored as ``path/params`` and ``path/words``, with a ``level`` column.  Returns cls, level, n,
    m, k and accepted, the keys that the level accepts by mistake.
    """
    inside, outside, level, report = members.select("key", "cls"), None, 1, None
    while level == 1 or not inside.isEmpty():
        salted = inside.select(F.concat(F.lit(str(level)), "key").alias("key"), "cls")
        bank, _, _ = bank_from_rows(salted, p, family, domain if level == 1 else None)
        mode = "overwrite" if level == 1 else "append"
        for name, table in (("params", bank.params), ("words", bank.words)):
            table.withColumn("level", F.lit(level)).write.mode(mode).parquet(f"{path}/{name}")
        stored = load_level(keys.sparkSession, path, level)
        if level == 1:
            wrong = _accepted(keys, stored, level).join(inside, ["key", "cls"], "left_anti")
        else:
            wrong = _accepted(outside, stored, level)
        wrong = _written(wrong, f"{path}/mistakes/{level}")
        counts = wrong.groupBy("cls").agg(F.count("*").alias("accepted"))
        rows = stored.params.join(counts, "cls", "left").select(
            "cls", F.lit(level).alias("level"), "n", "m", "k", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"))
        report = rows if report is None else report.unionByName(rows)
        inside, outside, level = wrong, inside, level + 1
    return report


def load_level(spark, path: str, level: int) -> Bank:
    """The filters of one level of a stored cascade."""
    params, words = (spark.read.parquet(f"{path}/{name}").where(F.col("level") == level).drop("level") for name in ("params", "words"))
    return Bank(params, words)


def look_up(keys: DataFrame, path: str) -> DataFrame:
    """(key, cls) of all classes that ``keys`` (key) belong to, from the cascade stored under ``path``."""
    spark = keys.sparkSession
    levels = spark.read.parquet(f"{path}/params").agg(F.max("level")).first()[0]
    passed, found = keys.select("key"), None
    for level in range(1, levels + 1):
        passed = _written(_accepted(passed, load_level(spark, path, level), level), f"{path}/passed/{level}")
        found = passed if found is None else found.unionByName(passed)
    return found.groupBy("key", "cls").agg(F.count("*").alias("levels")).where("levels % 2 = 1").select("key", "cls")
