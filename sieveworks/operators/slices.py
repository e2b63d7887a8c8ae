"""Banks of many filters stored by bit position instead of by filter.

All filters of a sliced bank have one size, so a key has the same positions in
each of them.  A row of ``slices`` holds one position of up to 64 filters: bit
``place`` of ``word`` is that position in the filter with this ``part`` and
``place``.  A key then reads k rows for every 64 filters, and the AND of their
words names all filters that may hold it, where other banks test each filter on
its own.  That suits hundreds or thousands of classes, such as days or users.

The price is size: each filter is as large as the largest class needs, which
also makes the filters of smaller classes err less often.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sieveworks.functions.hashing import digest, position
from sieveworks.operators.bank import DEFAULT_BROADCAST_BYTES
from sieveworks.operators.sizing import class_counts, size_filters
from sieveworks.session import small_table

FILTERS = 64            # filters in a word
GROUP_FILTERS = 48      # classes that share a hash group on average, so that few groups need a second word
MAX_BROADCASTS = 32     # passes over the keys in which a bank may be broadcast part by part


@dataclass
class SlicedBank:
    """``filters``: cls, part, place; ``slices``: bit, part, word, words without a set bit omitted."""

    filters: DataFrame
    slices: DataFrame
    m: int
    k: int
    family: str


def place_filters(classes: DataFrame, count: int) -> DataFrame:
    """Give each of ``count`` distinct classes (cls) a part and a place of its own: cls, part, place.

    Classes are numbered within hash groups, never all in one task.
    """
    groups = -(-max(count, 1) // GROUP_FILTERS)
    grouped = classes.select("cls", F.pmod(F.xxhash64("cls"), F.lit(groups)).alias("_group"))
    number = F.row_number().over(Window.partitionBy("_group").orderBy("cls")) - 1
    return (grouped.withColumn("_number", number)
            .select("cls", (F.col("_group") + groups * F.floor(F.col("_number") / FILTERS)).cast("bigint").alias("part"),
                    (F.col("_number") % FILTERS).alias("place")))


def _positions(keys: DataFrame, m: int, k: int, family: str, *cols: str) -> DataFrame:
    """One row per key and hash, with its ``bit``."""
    bit: Column = position("_digest", "_i", m, family)
    return (keys.withColumn("_digest", digest("key", family, k))
            .select(*cols, "_digest", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_i"))
            .select(*cols, bit.alias("bit")))


def build_slices(rows: DataFrame, p: float = 0.01, family: str = "murmur3") -> SlicedBank:
    """A sliced bank over ``rows`` (key string, cls), sized for the class with the most rows.

    Rows without a key or class are left out; repeated rows count in the size
    only.  Without any rows the bank is empty and accepts nothing.
    """
    rows = rows.where(F.col("key").isNotNull() & F.col("cls").isNotNull())
    _, counts = small_table(class_counts(rows, "cls"))
    classes, largest = counts.agg(F.count("*"), F.max("n")).first()
    shape = size_filters(rows.sparkSession.createDataFrame([(0, largest or 0)], "cls int, n bigint"), p, family).first()
    filters = place_filters(counts, classes)
    bits = _positions(rows.select("key", "cls").distinct(), shape.m, shape.k, family, "cls").join(filters, "cls")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))
    # A word gets few of its bits from any one task, so rows are not combined before the shuffle.
    words = bits.select("bit", "part", mask.alias("mask")).repartition("bit", "part").groupBy("bit", "part")
    return SlicedBank(filters, words.agg(F.bit_or("mask").alias("word")), shape.m, shape.k, family)


def save_slices(bank: SlicedBank, path: str) -> SlicedBank:
    """Write the bank under ``path``, slices ordered by position, and return the stored one."""
    spark = bank.slices.sparkSession
    bank.filters.write.mode("overwrite").parquet(f"{path}/filters")
    bank.slices.repartitionByRange("bit").sortWithinPartitions("bit").write.mode("overwrite").parquet(f"{path}/slices")
    return SlicedBank(spark.read.schema(bank.filters.schema).parquet(f"{path}/filters"),
                      spark.read.schema(bank.slices.schema).parquet(f"{path}/slices"), bank.m, bank.k, bank.family)


def _dense(slices: DataFrame, m: int) -> DataFrame:
    """One row per part with the words of all ``m`` positions: part, words."""
    def fill(table: pa.Table) -> pa.Table:
        words = np.zeros(m, np.int64)
        words[table["bit"].to_numpy()] = table["word"].to_numpy()
        return pa.table({"part": table["part"][:1], "words": pa.array([words], pa.list_(pa.int64()))})

    return slices.select("part", "bit", "word").groupBy("part").applyInArrow(fill, "part bigint, words array<bigint>")


def _broadcast_words(keys: DataFrame, bank: SlicedBank, groups: list[list[int]]) -> DataFrame:
    """Words of the filters that may hold each key: key, part, word.  Each group of parts is broadcast."""
    hashed = keys.select("key", digest("key", bank.family, bank.k).alias("_digest")).distinct()
    word = reduce(Column.bitwiseAND, [F.get("words", position("_digest", i, bank.m, bank.family).cast("int")) for i in range(bank.k)])
    found = [hashed.join(F.broadcast(_dense(bank.slices.where(F.col("part").isin(group)), bank.m)), word != 0)
             .select("key", "part", word.alias("word")) for group in groups]
    return reduce(DataFrame.unionByName, found)


def _joined_words(keys: DataFrame, bank: SlicedBank) -> DataFrame:
    """The same words for a bank of any size: every position of a key meets its slices in a join."""
    probes = _positions(keys.distinct(), bank.m, bank.k, bank.family, "key")
    return (probes.join(bank.slices, "bit").groupBy("key", "part")
            .agg(F.bit_and("word").alias("word"), F.count("*").alias("_hits"))
            .where((F.col("_hits") == bank.k) & (F.col("word") != 0)))


def look_up(keys: DataFrame, bank: SlicedBank, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every class whose filter may hold a key of ``keys`` (key string): key, cls, without repeats.

    Never misses a class that holds the key.  The bank is broadcast in groups of parts of at most
    ``limit`` bytes, so that no key is shuffled once per position and part.  Where a part is larger
    or there would be more than :data:`MAX_BROADCASTS` groups, positions are joined to the slices.
    """
    keys = keys.select("key").where(F.col("key").isNotNull())
    together = limit // (8 * bank.m)
    most = together * MAX_BROADCASTS
    parts = [r.part for r in bank.filters.select("part").distinct().orderBy("part").limit(most + 1).collect()]
    if 0 < len(parts) <= most:
        found = _broadcast_words(keys, bank, [parts[i:i + together] for i in range(0, len(parts), together)])
    else:
        found = _joined_words(keys, bank)
    return (found.join(bank.filters, "part").where(F.getbit("word", F.col("place")) == 1).select("key", "cls"))
