"""Tab-separated exchange files between the stages of the count job.

Counts are written as ``cls<TAB>n`` part files, one folder per result, with
no header and no quoting.  Readers take every part file of a folder; Spark's
file listing skips ``_SUCCESS`` and other marker or hidden files (names
starting with ``_`` or ``.``).  Every writer replaces what the folder held
before, so a rerun never mixes old and new parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators.sizing import RATING_DOMAIN, complete_classes


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as tab-separated text part files, NULL as an empty field."""
    (df.write.mode(mode).option("sep", "\t").option("header", False).option("quote", "")
     .option("nullValue", "").option("emptyValue", "").csv(path))


def read_counts_tsv(spark: SparkSession, path: str, value: str = "n", domain=RATING_DOMAIN,
                    cls_type: str = "int") -> DataFrame:
    """Read ``cls<TAB>count`` part files back; with a domain, absent classes read as 0."""
    df = spark.read.schema(f"cls {cls_type}, {value} bigint").option("sep", "\t").csv(path)
    if domain is None:
        return df
    return complete_classes(df, domain, fill=value)


def write_rates_tsv(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``cls<TAB>fp_rate`` lines in class order to exactly one file.

    The report has one row per class, so sorting it and writing a single
    partition costs nothing; NULL rates are written as empty fields.
    """
    write_tsv(report.select("cls", "fp_rate").orderBy("cls").coalesce(1), path, mode)


def read_rates_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rates file back as (line_no, cls, fp_rate), line_no counted from 1.

    The file is a single part, so the order of its lines is the order of
    the single partition that reads it.
    """
    df = spark.read.schema("cls int, fp_rate double").option("sep", "\t").csv(path).coalesce(1)
    return df.select((F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), "cls", "fp_rate")
