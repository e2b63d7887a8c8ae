"""Filters as binary files, one per class, for readers outside Spark.

A file holds big-endian numbers: m, k and the number of words in 32 bits each, then
the words in 64 bits each, up to the last one that is not zero.  Bit b of the filter is
bit b mod 64, least significant first, of word b div 64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sieveworks.operators.bank import Bank
from sieveworks.sources.raw_files import write_files

WORDS_PER_PART = 65_536


def _big_endian(number: Column, digits: int) -> Column:
    return F.lpad(F.hex(number.cast("bigint")), digits, "0")


def filter_file_parts(bank: Bank) -> DataFrame:
    """The parts of each filter's file: cls, part (-1 for the head) and content.

    A class may have any number of words: each part is put together on its own.
    """
    words = bank.words.where("word <> 0")
    shape = (bank.params.select("cls", "m", "k")
             .join(words.groupBy("cls").agg((F.max("word_idx") + 1).alias("w")), "cls", "left").fillna(0, ["w"]))
    too_large = F.raise_error(F.concat(F.lit("too many bits for a filter file, class "), F.col("cls").cast("string")))
    m = F.when(F.col("m") < 2**31, F.col("m")).otherwise(too_large.cast("bigint"))
    head = shape.select("cls", F.lit(-1).cast("bigint").alias("part"),
                        F.unhex(F.concat(_big_endian(m, 8), _big_endian(F.col("k"), 8), _big_endian(F.col("w"), 8))).alias("content"))
    slots = shape.where("w > 0").select("cls", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("w") - 1)).alias("word_idx"))
    word = F.struct("word_idx", _big_endian(F.coalesce("word", F.lit(0)), 16).alias("digits"))
    body = (slots.join(words, ["cls", "word_idx"], "left")
            .groupBy("cls", F.floor(F.col("word_idx") / WORDS_PER_PART).alias("part")).agg(F.sort_array(F.collect_list(word)).alias("words"))
            .select("cls", "part", F.unhex(F.array_join("words.digits", "")).alias("content")))
    return head.unionByName(body)


def write_filter_files(bank: Bank, prefix: str) -> DataFrame:
    """Write one file per class, named ``prefix`` followed by the class, and read their sizes and digests back.

    Returns cls, bytes and md5 (lower-case hex).  Every filter of the bank replaces the
    file of an earlier run, so a bank of the same classes leaves none of its files.
    """
    folder, _, stem = prefix.rpartition("/")
    parts = filter_file_parts(bank).repartition("cls").sortWithinPartitions("cls", "part")
    write_files(parts.select(F.concat(F.lit(stem), F.col("cls").cast("string")).alias("path"), "content"), folder)
    spark = bank.params.sparkSession
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{stem}*").load(folder)
    cls = F.substring(F.element_at(F.split("path", "/"), -1), len(stem) + 1, 1000).cast(bank.params.schema["cls"].dataType)
    written = files.select(cls.alias("cls"), F.col("length").alias("bytes"), F.md5("content").alias("md5"))
    return written.join(bank.params.select("cls"), "cls", "left_semi")
