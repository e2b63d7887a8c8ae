"""Raw rating export lines: reading, validation, parsing and quarantine.

A line is ``key<TAB>rating[<TAB>anything...]``.  Field 1 is the key as
written (case and spaces are part of it); field 2 is the rating.  A line is
well-formed when its rating, trimmed of characters up to U+0020, is a decimal
number (optional sign and exponent) that rounds half away from zero to a class
of the domain 1..10.  Otherwise the first matching reason applies:

``blank``         nothing left after trimming the line
``no_rating``     the line has no tab
``bad_rating``    field 2 is not a decimal (NaN, Infinity, commas, headers...)
``out_of_range``  the rounded rating lies outside the domain

The rating is read once as an exact decimal, so ``7.45`` and ``7.49999999``
are class 7 and ``6.5`` is class 7.  Everything is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

LINES_SCHEMA = "file_name string, line_no bigint, line string"
RATING_TYPE = "decimal(38,18)"
# Only to decide the class: digits past the 28th decimal place are cut, not rounded,
# so that 7.4999... of any length stays below 7.5.
_CLASS_TYPE = "decimal(38,30)"
_LONG_FRACTION = r"(\.[0-9]{28})[0-9]+"
HEADER = "title_id\trating\tvotes"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
REASONS = ("blank", "no_rating", "bad_rating", "out_of_range")


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of lines (file_name, line_no, line) with its declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated text files as lines, one row per physical line.

    Files are split and read in parallel; ``file_name`` is the source file.
    Lines end at a line feed only, so a carriage return of a CRLF file stays
    on its line as it was written.  Line numbers are not known to a split
    reader, so ``line_no`` is NULL.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.input_file_name().alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def trim_control(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends (Java's String.trim)."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def classify(lines: DataFrame, line: str = "line", domain=(1, 10)) -> DataFrame:
    """Add key, rating, cls and reason (NULL when well-formed) to every line.

    The steps are separate projections so that each costly expression (the
    split, the trims, the pattern test, the decimal casts) is evaluated once
    per line and then referenced.
    """
    lo, hi = domain
    raw = F.col(line)
    parts = F.split(raw, "\t", 3)
    s1 = lines.select("*", F.get(parts, 0).alias("_f0"), F.get(parts, 1).alias("_f1"))
    s2 = s1.select("*", trim_control(F.col("_f1")).alias("_t"),
                   F.coalesce(raw.rlike(r"^[\x00-\x20]*\z"), F.lit(True)).alias("_blank"))
    cut = F.regexp_replace("_t", _LONG_FRACTION, "$1")
    s3 = s2.select("*", F.col("_t").rlike(DECIMAL_PATTERN).alias("_num"),
                   F.coalesce(F.round(cut.try_cast(_CLASS_TYPE), 0), F.round(cut.try_cast(RATING_TYPE), 0)).alias("_r"))
    in_range = F.col("_r").isNotNull() & (F.col("_r") >= lo) & (F.col("_r") <= hi)
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(F.col("_f1").isNull(), F.lit("no_rating"))
              .when(~F.col("_num"), F.lit("bad_rating"))
              .when(~in_range, F.lit("out_of_range")))
    s4 = s3.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return s4.select(*lines.columns, F.col("_f0").alias("key"),
                     F.when(ok, F.col("_t").try_cast(RATING_TYPE)).alias("rating"),
                     F.when(ok, F.col("_r").cast("int")).alias("cls"), "reason")


def rows_where(df: DataFrame, cond: Column, cols) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, projected to ``cols``, as one generator step.

    Unlike ``where`` followed by ``select``, a generator is not taken apart
    by predicate pushdown, so the per-line parsing it depends on is computed
    once per line, after any redistribution of the raw lines, rather than
    inlined into a filter below it and computed again above it.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))


def parse_rating_lines(lines: DataFrame, on_malformed: str = "fail", header: bool = False) -> DataFrame:
    """Typed rows (file_name, line_no, key, rating decimal(38,18), cls) of well-formed lines.

    By default the job fails at the first malformed line, so that bad
    input is never silently dropped; ``on_malformed='drop'`` leaves malformed lines out (see
    :func:`quarantine` for what was left out).  ``header=True`` skips line 1 of
    every file and, where lines have no number, those that read like the header.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    if header:
        lines = lines.where(F.when(F.col("line_no").isNull(), F.rtrim("line") != HEADER).otherwise(F.col("line_no") != 1))
    c = classify(lines)
    cols = ("file_name", "line_no", "key", "rating", "cls")
    if on_malformed == "drop":
        return rows_where(c, F.col("reason").isNull(), cols)
    else:
        c = c.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed rating line ("), F.col("reason"), F.lit(") at "),
                                   F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"),
                                   F.coalesce(F.col("line_no").cast("string"), F.lit("?"))))
            .cast("boolean")))
    return c.select("file_name", "line_no", "key", "rating", "cls")


QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def quarantine(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Every malformed line, unchanged, with the reason it was rejected."""
    c = classified if classified is not None else classify(lines)
    return rows_where(c, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def validation_report(lines: DataFrame) -> DataFrame:
    """Lines per (file_name, reason), with 'ok' for well-formed lines."""
    return (classify(lines).select("file_name", F.coalesce("reason", F.lit("ok")).alias("reason"))
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))


def well_formed(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """(key, cls) of well-formed lines, repeats included."""
    c = classified if classified is not None else classify(lines)
    return rows_where(c, F.col("reason").isNull(), ("key", "cls"))
