"""Storing and loading filter banks as Parquet tables.

A bank saved under ``path`` is two tables: ``path/params`` and
``path/words``.  Words are stored in the order of (cls, word_idx), so loading a
subset of classes skips the files and row groups of the others.  Classes
are no folders: joins on a folder column would prune it at run time, with a
copy of the plan below each join.  Saving replaces a bank already there.
Loading fails on a missing or unreadable bank, and on filters that cannot be
probed (m < 1, k < 1, unknown hash family); it ORs repeated words and clears
stray bits at or past m.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators.bank import Bank, check_params, normalise_words, stray_bits

PARAMS_SCHEMA = "cls int, n bigint, p double, m bigint, k int, hash_family string"
WORDS_SCHEMA = "cls int, word_idx bigint, word bigint"


def save_filters(bank: Bank, path: str, mode: str = "overwrite") -> None:
    """Write ``params`` and ``words`` under ``path``, replacing an earlier bank."""
    base = path.rstrip("/")
    bank.params.select("cls", "n", "p", "m", "k", "hash_family").coalesce(1) \
        .write.mode(mode).parquet(f"{base}/params")
    (bank.words.select("cls", "word_idx", "word").repartitionByRange("cls", "word_idx").sortWithinPartitions("cls", "word_idx")
     .write.mode(mode).option("partitionOverwriteMode", "static").parquet(f"{base}/words"))


def load_filters(spark: SparkSession, path: str, classes=None, cls_type: str = "int") -> Bank:
    """Load a saved bank; ``classes`` restricts it to some filters.

    The returned bank's words are canonical.  ``bank.cleared`` reports the
    stray bits cleared per class.
    """
    base = path.rstrip("/")
    try:
        params = spark.read.schema(PARAMS_SCHEMA.replace("cls int", f"cls {cls_type}")).parquet(f"{base}/params")
        words = (spark.read.schema(WORDS_SCHEMA.replace("cls int", f"cls {cls_type}"))
                 .parquet(f"{base}/words"))
        params.limit(1).count()
    except Exception as exc:
        raise IOError(f"cannot read the filter bank stored at {path}: {exc}") from exc
    if classes is not None:
        params = params.where(F.col("cls").isin(list(classes)))
        words = words.where(F.col("cls").isin(list(classes)))
    return bank_from_tables(params, words)


def bank_from_tables(params: DataFrame, words: DataFrame) -> Bank:
    """A probe-ready bank from raw params and words tables (e.g. one delivered by another system)."""
    check_params(params)
    bank = Bank(params, normalise_words(params, words))
    bank.cleared = stray_bits(params, words)
    return bank
