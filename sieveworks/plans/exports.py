"""Jobs over raw rating export lines.

The flagship, :func:`fp_rate_report`, turns export lines into the
false-positive rate each rating class's Bloom filter reaches at p = 0.01 with
the MurmurHash3 chain.  The count job (:func:`fp_count_report` and its three
stages) keeps the filters and counts in storage between stages, at p = 0.4
with the Hadoop Murmur chain.  The rest validate, parse and explore the
exports.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F

from sieveworks.operators.bank import (DEFAULT_BROADCAST_BYTES, Bank, bits_set, profile_of_rows, total_of_rows,
                                       total_rows)
from sieveworks.operators.build import build_words, keyed_rows, with_digest
from sieveworks.operators.evaluate import (bank_from_rows, expected_rates, false_negatives,
                                           false_positive_counts, false_positive_rate, fp_report)
from sieveworks.operators.bank import profile
from sieveworks.operators.probe import foreign_pairs
from sieveworks.operators.sizing import RATING_DOMAIN, class_counts, size_filters
from sieveworks.operators.snapshot import conflicting_class_keys as _conflicts
from sieveworks.plans.common import lines as _lines, out_dir
from sieveworks.plans.murmur_sql import WORDS_OF_BITS, bank_ctes, report_sql
from sieveworks.session import materialize_small
from sieveworks.sources import rating_lines as rl
from sieveworks.sources.bank_store import PARAMS_SCHEMA, WORDS_SCHEMA, load_filters, save_filters
from sieveworks.sources.tsv import read_counts_tsv, read_rates_tsv, write_rates_tsv, write_tsv

FLAGSHIP_P = 0.01
COUNT_JOB_P = 0.4
SWEEP_PS = (0.4, 0.1, 0.05, 0.01, 0.001)


# ---------------------------------------------------------------- validation

def parse_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed well-formed lines: file_name, line_no, key, rating decimal(38,18), cls."""
    return rl.parse_rating_lines(_lines(spark, base), on_malformed="drop")


def quarantine_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write every malformed line with its reason to a quarantine table, replacing the last one."""
    path = f"{out_dir(spark, 'quarantine_rating_lines', base)}/quarantine"
    rl.quarantine(_lines(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines per file and reason ('ok' for well-formed); a file's counts add up to its lines."""
    return rl.validation_report(_lines(spark, base))


def ingest(lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Load lines into a typed table and a quarantine; each line goes to exactly one.

    Returns per file: lines, loaded, quarantined.  Both tables are replaced
    on a rerun.
    """
    c = rl.classify(lines)
    rl.rows_where(c, F.col("reason").isNull(), ("file_name", "line_no", "key", "rating", "cls")) \
        .write.mode("overwrite").parquet(typed_path)
    rl.quarantine(lines, c).write.mode("overwrite").parquet(quarantine_path)
    spark = lines.sparkSession
    loaded = spark.read.parquet(typed_path).groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
    quarantined = spark.read.parquet(quarantine_path).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("quarantined"))
    # Every line is in one of the two tables, so their counts add up to the file's lines.
    return (loaded.join(quarantined, "file_name", "full").fillna(0, ["loaded", "quarantined"])
            .select("file_name", (F.col("loaded") + F.col("quarantined")).alias("lines"), "loaded", "quarantined"))


def ingest_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    d = out_dir(spark, "ingest_rating_lines", base)
    return ingest(_lines(spark, base), f"{d}/typed", f"{d}/quarantine")


def conflicting_class_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys the exports place in two or more classes; each is a false positive by definition."""
    return _conflicts(rl.well_formed(_lines(spark, base)))


# ---------------------------------------------------------------- flagship

def observed_class_counts(classified: DataFrame, domain):
    """Count well-formed lines per class of a declared domain while another action scans them.

    Returns the DataFrame to run that action on and a function giving the
    counts (cls, n) once it has run.  The counts are observed metrics of the
    pass that writes the quarantine, so the job needs no pass of its own to
    size the filters.  No shuffle lies between the observation and the
    write, so each partition's metrics are taken once, however often a task
    is retried.
    """
    obs = Observation("class_counts")
    metrics = [F.count(F.when(F.col("cls") == F.lit(v), 1)).alias(f"n{i}") for i, v in enumerate(domain)]
    counted = classified.observe(obs, *metrics)

    def counts() -> DataFrame:
        got = obs.get
        return classified.sparkSession.createDataFrame(
            [(v, int(got[f"n{i}"])) for i, v in enumerate(domain)], "cls int, n bigint")

    return counted, counts


def rate_report_job(lines: DataFrame, out: str, p: float = FLAGSHIP_P, family: str = "murmur3",
                    strategy: str = "auto") -> DataFrame:
    """Export lines to per-class false-positive rates, with its outputs written under ``out``.

    Malformed lines go to ``out/quarantine`` with file, line number and
    reason; the report is written to ``out/report`` and, as ten
    ``cls<TAB>fp_rate`` lines in class order, to the single file of
    ``out/rates``.  Every output replaces the previous run's.  Returns the
    written report.
    """
    spark = lines.sparkSession
    c = rl.classify(lines)
    counted, counts = observed_class_counts(c, RATING_DOMAIN)
    rl.quarantine(lines, counted).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = rl.well_formed(lines, c)
    report = fp_report(rows, p=p, family=family, domain=RATING_DOMAIN, strategy=strategy, counts=counts())
    report.write.mode("overwrite").parquet(f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    write_rates_tsv(written, f"{out}/rates")
    return written.orderBy("cls")


def fp_rate_report(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: cls, n, m, k, false_positives, fp_rate of each rating class at p = 0.01."""
    return rate_report_job(_lines(spark, base), out_dir(spark, "fp_rate_report", base))


def write_rates_tsv_job(spark: SparkSession, base: str) -> DataFrame:
    """The flagship's rates file read back: line_no, cls, fp_rate."""
    out = out_dir(spark, "write_rates_tsv", base)
    rate_report_job(_lines(spark, base), out)
    return read_rates_tsv(spark, f"{out}/rates")


def fp_rate_report_by_join(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report with filters probed by a join on (class, word) instead of a broadcast.

    This is the plan used for banks too large to broadcast; on any bank it
    gives the same report as the broadcast probe.
    """
    return fp_report(rl.well_formed(_lines(spark, base)), p=FLAGSHIP_P, family="murmur3", domain=RATING_DOMAIN,
                     strategy="shuffle")


def fp_rate_report_md5(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report with md5 double hashing, which needs no Python worker."""
    return fp_report(rl.well_formed(_lines(spark, base)), p=FLAGSHIP_P, family="md5", domain=RATING_DOMAIN)


# ---------------------------------------------------------------- filter studies

def _first_fitting(filters: list[Row], limit: int) -> list[Row]:
    """The first of ``filters`` that one broadcast of ``limit`` bytes holds together, at least one."""
    sizes = accumulate(8 * -(-f["m"] // 64) for f in filters)
    return filters[:max(1, sum(size <= limit for size in sizes))]


def _rates_together(rows: DataFrame, filters: list[Row], schema, keys, total: int, limit: int,
                    strategy: str = "auto") -> DataFrame:
    """False positives and rates of ``filters`` (rows of a params table), measured in one plan."""
    params = rows.sparkSession.createDataFrame(filters, schema)
    prof = profile_of_rows(filters)
    dig = with_digest(rows, prof.family, prof.k_max).select("cls", "_digest")
    bank = Bank(params, build_words(dig, params, prof, keys))
    pairs = foreign_pairs(dig, bank, prof, keys, strategy, limit, weighted=True)
    return (params.join(false_positive_counts(pairs, params, keys), list(keys))
            .withColumn("fp_rate", false_positive_rate(negatives=F.lit(total) - F.col("n"))))


def _multi_filter_rates(rows: DataFrame, params: DataFrame, keys, strategy: str = "auto",
                        limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """False positives and rates of several filters per class (keys beyond ``cls``).

    Filters are measured in groups that can be broadcast, so that many filters
    per class are no reason to pair all rows with them in a shuffle.
    """
    left, groups = params.orderBy(*keys).collect(), []
    total = total_of_rows(left)
    while left:
        group = _first_fitting(left, limit)
        groups.append(_rates_together(rows, group, params.schema, keys, total, limit, strategy))
        left = left[len(group):]
    return reduce(DataFrame.unionByName, groups)


def fp_rate_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Per-class rates of the export filters for p in 0.4, 0.1, 0.05, 0.01 and 0.001.

    All fifty filters are built and probed in one plan: each key is hashed
    once, for the largest k of the sweep.
    """
    rows = keyed_rows(rl.well_formed(_lines(spark, base)), "key", "cls")
    counts = materialize_small(class_counts(rows, "cls", RATING_DOMAIN))
    params = None
    for p in SWEEP_PS:
        one = size_filters(counts, p, "murmur3")
        params = one if params is None else params.unionByName(one)
    params = materialize_small(params)
    out = _multi_filter_rates(rows, params, ("p", "cls"))
    return out.select("p", "cls", "m", "k", "false_positives", "fp_rate")


def expected_vs_measured_fp(spark: SparkSession, base: str) -> DataFrame:
    """Each class filter's predicted rate from its fill, (bits_set / m)^k, beside its measured rate."""
    rows = rl.well_formed(_lines(spark, base))
    bank, prof, kr = bank_from_rows(rows, FLAGSHIP_P, "murmur3", RATING_DOMAIN)
    path = f"{out_dir(spark, 'expected_vs_measured_fp', base)}/bank"
    save_filters(bank, path)
    bank = load_filters(spark, path)
    total = total_rows(bank.params)
    dig = with_digest(kr, prof.family, prof.k_max).select("cls", "_digest")
    fp = false_positive_counts(foreign_pairs(dig, bank, prof), bank.params)
    exp = expected_rates(bank)
    return (exp.join(fp, "cls").join(bank.params.select("cls", "n"), "cls")
            .select("cls", "m", "k", "bits_set", "expected_rate",
                    false_positive_rate(negatives=F.lit(total) - F.col("n")).alias("fp_rate")))


def false_negative_check(spark: SparkSession, base: str) -> DataFrame:
    """Members rejected by their own class filter: the count must be 0."""
    rows = rl.well_formed(_lines(spark, base))
    bank, prof, kr = bank_from_rows(rows, FLAGSHIP_P, "murmur3", RATING_DOMAIN)
    return false_negatives(kr, bank, prof)


# Target rate of the filters used to estimate distinct keys: the estimate's
# standard deviation is about sqrt(0.31 n / -ln p), so a sparser filter
# (29 bits and 20 hashes per key) keeps small classes within a few keys.
ESTIMATE_P = 1e-6


def estimated_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys per class estimated from the class filter's fill.

    With X of m bits set by k hashes, n* = -(m / k) ln(1 - X / m)
    (Swamidass and Baldi, 2007).  A saturated filter gives no estimate; the
    class's row count, an upper bound, stands in.
    """
    rows = rl.well_formed(_lines(spark, base))
    bank, prof, kr = bank_from_rows(rows, ESTIMATE_P, "murmur3", RATING_DOMAIN)
    b = bits_set(bank.words)
    j = bank.params.join(b, "cls", "left").withColumn("x", F.coalesce("bits_set", F.lit(0)))
    est = F.round(-(F.col("m") / F.col("k")) * F.log(1 - F.col("x") / F.col("m")), 0).cast("bigint")
    return j.select("cls", F.when(F.col("n") == 0, F.lit(0).cast("bigint"))
                    .when(F.col("x") >= F.col("m"), F.col("n")).otherwise(est).alias("est_distinct"))


CALIBRATION_TARGET = 0.01
CALIBRATION_ROUNDS = 10


def calibrated_sizes(rows: DataFrame, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Size at which each class filter over ``rows`` (key, cls) meets the target: cls, rounds, m, fp_rate.

    The sizes of all ten rounds follow from m_1.  As many rounds as ``limit``
    bytes hold are built and measured in one plan, and classes that have met the
    target take no part in later ones.
    """
    counts = materialize_small(class_counts(rows, "cls", RATING_DOMAIN))
    first = size_filters(counts, CALIBRATION_TARGET, "murmur3").where(F.col("n") >= 1)
    # whole numbers only: ceil(1.1 m) = (11 m + 9) div 10
    sizes = F.expr(f"aggregate(sequence(2, {CALIBRATION_ROUNDS}), array(m), (acc, _r) -> "
                   "concat(acc, array((11 * element_at(acc, -1) + 9) div 10)))")
    params = first.select("cls", "n", "p", "k", "hash_family",
                          F.posexplode(sizes).alias("r0", "m")).withColumn("round", F.col("r0") + 1).drop("r0")
    left, met = params.orderBy("round", "cls").collect(), {}
    total = total_of_rows(left)
    while left:
        group = _first_fitting(left, limit)
        for r in _rates_together(rows, group, params.schema, ("round", "cls"), total, limit).orderBy("round").collect():
            if r.cls not in met and (r.fp_rate is None or r.fp_rate <= CALIBRATION_TARGET or r.round == CALIBRATION_ROUNDS):
                met[r.cls] = (r.cls, r.round, r.m, r.fp_rate)
        left = [f for f in left[len(group):] if f.cls not in met]
    return rows.sparkSession.createDataFrame(list(met.values()), "cls int, rounds int, m bigint, fp_rate double")


def calibrate_filter_size(spark: SparkSession, base: str) -> DataFrame:
    """Grow each class filter (k fixed, m_(r+1) = ceil(1.1 m_r)) until its measured rate meets 0.01.

    The first round that meets the target (or has no foreign lines) is reported, else round 10.
    """
    return calibrated_sizes(keyed_rows(rl.well_formed(_lines(spark, base)), "key", "cls"))


# ---------------------------------------------------------------- the count job

def count_classes_stage(rows: DataFrame, counts_path: str) -> None:
    """Stage 1: write well-formed lines per class as ``cls<TAB>n`` part files (present classes only)."""
    write_tsv(class_counts(rows, "cls").select("cls", "n"), counts_path)


def build_stage(rows: DataFrame, counts_path: str, filters_path: str, p: float = COUNT_JOB_P,
                family: str = "murmur2") -> Bank:
    """Stage 2: read the counts back (absent classes as 0), size, build and store the bank."""
    spark = rows.sparkSession
    counts = read_counts_tsv(spark, counts_path, domain=RATING_DOMAIN)
    params = materialize_small(size_filters(counts, p, family))
    prof = profile(params)
    words = build_words(with_digest(keyed_rows(rows, "key", "cls"), prof.family, prof.k_max), params, prof)
    save_filters(Bank(params, words), filters_path)
    return load_filters(spark, filters_path)


def probe_stage(rows: DataFrame, filters_path: str, results_path: str, strategy: str = "auto") -> DataFrame:
    """Stage 3: load the stored bank (failing if it cannot be read), count the foreign lines
    each filter accepts, and write ``cls<TAB>count`` files for all classes."""
    spark = rows.sparkSession
    bank = load_filters(spark, filters_path)
    prof = profile(bank.params)
    if not prof.filters:
        raise ValueError(f"no filters under {filters_path}: the run that was to build them has stopped")
    dig = with_digest(keyed_rows(rows, "key", "cls"), prof.family, prof.k_max).select("cls", "_digest")
    fp = false_positive_counts(foreign_pairs(dig, bank, prof, strategy=strategy, weighted=True), bank.params)
    write_tsv(fp.orderBy("cls"), results_path)
    return read_counts_tsv(spark, results_path, value="false_positives", domain=RATING_DOMAIN)


def clear_outputs(spark: SparkSession, counts_path: str, filters_path: str, results_path: str, quarantine_path: str) -> None:
    """Replace the outputs of an earlier run of the count job with empty ones.

    Results, counts and filters found together then always come from one run,
    even if the next run stops midway.
    """
    none = [spark.createDataFrame([], schema).coalesce(1) for schema in (PARAMS_SCHEMA, WORDS_SCHEMA, "cls int, n bigint")]
    write_tsv(none[2], results_path)
    write_tsv(none[2], counts_path)
    save_filters(Bank(*none[:2]), filters_path)
    spark.createDataFrame([], ", ".join(f"{c} string" for c in rl.QUARANTINE_COLUMNS)).coalesce(1).write.mode("overwrite").parquet(quarantine_path)


def count_job(lines: DataFrame, counts_path: str, filters_path: str, results_path: str,
              quarantine_path: str | None = None, p: float = COUNT_JOB_P, family: str = "murmur2") -> DataFrame:
    """The three-stage count job: class counts, a stored bank and per-class false-positive counts.

    Each stage writes its own folder and the next reads it back, so a stage
    can be rerun alone.  The class counts of stage 1 are observed while the
    quarantine is written, so the input is read once for them and the
    quarantine together.  All outputs of an earlier run are cleared before
    anything is written (see :func:`clear_outputs`).
    Malformed lines go to ``quarantine_path`` (default: beside the results).
    Returns cls, n, m, k, false_positives.
    """
    c = rl.classify(lines)
    qpath = quarantine_path or results_path.rstrip("/") + "_quarantine"
    clear_outputs(lines.sparkSession, counts_path, filters_path, results_path, qpath)
    counted, counts = observed_class_counts(c, RATING_DOMAIN)
    rl.quarantine(lines, counted).write.mode("overwrite").parquet(qpath)
    rows = rl.well_formed(lines, c)
    write_tsv(counts().where(F.col("n") > 0).coalesce(1), counts_path)
    bank = build_stage(rows, counts_path, filters_path, p, family)
    fp = probe_stage(rows, filters_path, results_path)
    return bank.params.join(fp, "cls").select("cls", "n", "m", "k", "false_positives")


def count_job_over_files(spark: SparkSession, input_path: str, counts_path: str, filters_path: str,
                         results_path: str) -> DataFrame:
    """The count job over a folder of tab-separated export files, read as text; see :func:`count_job`."""
    return count_job(rl.read_rating_text(spark, input_path), counts_path, filters_path, results_path)


def count_job_paths(spark: SparkSession, job: str, base: str) -> dict:
    d = out_dir(spark, job, base)
    return {"counts_path": f"{d}/counts", "filters_path": f"{d}/filters", "results_path": f"{d}/results",
            "quarantine_path": f"{d}/quarantine"}


def fp_count_report(spark: SparkSession, base: str) -> DataFrame:
    """The count job over the exports at p = 0.4 with the Hadoop Murmur chain."""
    return count_job(_lines(spark, base), **count_job_paths(spark, "fp_count_report", base))


def count_classes_to_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Stage 1 alone: the counts folder read back (present classes only)."""
    path = f"{out_dir(spark, 'count_classes_to_tsv', base)}/counts"
    count_classes_stage(rl.well_formed(_lines(spark, base)), path)
    return read_counts_tsv(spark, path, domain=None)


def build_and_store_filters(spark: SparkSession, base: str) -> DataFrame:
    """Stages 1 and 2: the stored p = 0.4 Hadoop Murmur bank's words."""
    paths = count_job_paths(spark, "build_and_store_filters", base)
    rows = rl.well_formed(_lines(spark, base))
    count_classes_stage(rows, paths["counts_path"])
    return build_stage(rows, paths["counts_path"], paths["filters_path"]).words


def probe_stored_filters(spark: SparkSession, base: str) -> DataFrame:
    """Stage 3 over a bank stored by stages 1 and 2: foreign lines accepted per filter."""
    paths = count_job_paths(spark, "probe_stored_filters", base)
    rows = rl.well_formed(_lines(spark, base))
    count_classes_stage(rows, paths["counts_path"])
    build_stage(rows, paths["counts_path"], paths["filters_path"])
    return probe_stage(rows, paths["filters_path"], paths["results_path"])


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables (registered as views under their
# names) that state what some of these jobs return; the test suite compares
# the jobs with them.  They are written independently of the Spark plans.

CLASSIFIED_LINES_SQL = r"""
WITH parts AS (
    SELECT file_name, line_no, line, string_split(line, chr(9)) AS p FROM rating_lines
), fields AS (
    SELECT file_name, line_no, line, p[1] AS key, CASE WHEN len(p) >= 2 THEN p[2] END AS f1,
           coalesce(regexp_full_match(line, '[\x00-\x20]*'), true) AS blank
    FROM parts
), trimmed AS (
    SELECT *, regexp_replace(f1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM fields
), judged AS (
    SELECT *, regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS num,
           coalesce(round(TRY_CAST(t AS DECIMAL(38,30)), 0), round(TRY_CAST(t AS DECIMAL(38,18)), 0)) AS r
    FROM trimmed
), classified AS (
    SELECT file_name, line_no, line, key, t, r,
           CASE WHEN blank THEN 'blank'
                WHEN f1 IS NULL THEN 'no_rating'
                WHEN NOT num THEN 'bad_rating'
                WHEN r IS NULL OR r < 1 OR r > 10 THEN 'out_of_range' END AS reason
    FROM judged
)
"""

WELL_FORMED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, key, TRY_CAST(t AS DECIMAL(38,18)) AS rating, CAST(r AS INTEGER) AS cls
FROM classified WHERE reason IS NULL
"""

MALFORMED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

LINES_PER_REASON_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, coalesce(reason, 'ok') AS reason, CAST(count(*) AS BIGINT) AS lines
FROM classified GROUP BY ALL
"""

LINES_LOADED_PER_FILE_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS quarantined
FROM classified GROUP BY file_name
"""

KEYS_IN_SEVERAL_CLASSES_SQL = CLASSIFIED_LINES_SQL + """
SELECT key, list_sort(list_distinct(list(CAST(r AS INTEGER)))) AS classes, CAST(count(*) AS BIGINT) AS lines
FROM classified WHERE reason IS NULL
GROUP BY key HAVING count(DISTINCT r) >= 2
"""

PRESENT_CLASS_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT CAST(r AS INTEGER) AS cls, CAST(count(*) AS BIGINT) AS n
FROM classified WHERE reason IS NULL GROUP BY 1
"""

DOMAIN_CLASS_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
, counts AS (SELECT CAST(r AS INTEGER) AS cls, count(*) AS n FROM classified WHERE reason IS NULL GROUP BY 1)
SELECT CAST(d.cls AS INTEGER) AS cls, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(1, 11) d(cls) LEFT JOIN counts c ON c.cls = d.cls
"""

MD5_RATE_REPORT_SQL = CLASSIFIED_LINES_SQL + """
, rows AS (
    SELECT row_number() OVER () AS rid, key, CAST(r AS INTEGER) AS cls FROM classified WHERE reason IS NULL
), counts AS (
    SELECT CAST(d.cls AS INTEGER) AS cls, CAST(count(r.rid) AS BIGINT) AS n
    FROM range(1, 11) d(cls) LEFT JOIN rows r ON r.cls = d.cls GROUP BY d.cls
), sized_m AS (
    SELECT cls, n, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round((-n * ln(0.01)) / (ln(2) * ln(2)))) END
                        AS BIGINT) AS m
    FROM counts
), params AS (
    SELECT cls, n, m, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round(m * ln(2) / n)) END AS INTEGER) AS k
    FROM sized_m
), digests AS (
    SELECT key, CAST('0x' || substr(md5(key), 1, 12) AS BIGINT) AS a,
           CAST('0x' || substr(md5(key), 13, 12) AS BIGINT) AS b
    FROM (SELECT DISTINCT key FROM rows)
), bits AS (
    SELECT DISTINCT r.cls, (d.a + i.i * d.b) % p.m AS bit
    FROM rows r JOIN digests d USING (key) JOIN params p ON p.cls = r.cls,
         LATERAL (SELECT unnest(range(p.k)) AS i) i
), probes AS (
    SELECT r.rid, p.cls AS f_cls, p.k, (d.a + i.i * d.b) % p.m AS bit
    FROM rows r JOIN digests d USING (key) JOIN params p ON p.cls <> r.cls,
         LATERAL (SELECT unnest(range(p.k)) AS i) i
), accepted AS (
    SELECT pr.rid, pr.f_cls FROM probes pr LEFT JOIN bits b ON b.cls = pr.f_cls AND b.bit = pr.bit
    GROUP BY pr.rid, pr.f_cls, pr.k HAVING count(b.bit) = pr.k
), fp AS (SELECT f_cls AS cls, count(*) AS fp FROM accepted GROUP BY 1)
SELECT p.cls, p.n, p.m, p.k, CAST(coalesce(fp.fp, 0) AS BIGINT) AS false_positives,
       CASE WHEN (SELECT sum(n) FROM counts) - p.n = 0 THEN NULL
            ELSE coalesce(fp.fp, 0) / ((SELECT sum(n) FROM counts) - p.n) END AS fp_rate
FROM params p LEFT JOIN fp USING (cls)
"""

# Well-formed lines as numbered rows, and the declared class domain, for the murmur3 statements.
_LINE_ROWS_CTES = CLASSIFIED_LINES_SQL.strip()[len("WITH "):] + """,
rows AS (SELECT row_number() OVER () AS rid, key, CAST(r AS INTEGER) AS cls FROM classified WHERE reason IS NULL),
classes AS (SELECT CAST(range AS INTEGER) AS cls FROM range(1, 11))"""

MURMUR3_RATE_REPORT_SQL = report_sql(_LINE_ROWS_CTES, FLAGSHIP_P, 7)

RATES_FILE_SQL = ("SELECT CAST(cls AS INTEGER) AS line_no, cls, fp_rate FROM ("
                  + MURMUR3_RATE_REPORT_SQL + ")")

OWN_FILTER_MISSES_SQL = bank_ctes(_LINE_ROWS_CTES, FLAGSHIP_P, 7) + """,
misses AS (
    SELECT r.rid, r.cls FROM rows r JOIN pos ps ON ps.key = r.key AND ps.f_cls = r.cls
    LEFT JOIN bits b ON b.cls = ps.f_cls AND b.bit = ps.bit
    GROUP BY r.rid, r.cls, ps.k HAVING count(b.bit) < ps.k
)
SELECT p.cls, p.n AS members, CAST((SELECT count(*) FROM misses m WHERE m.cls = p.cls) AS BIGINT) AS false_negatives
FROM params p
"""

FILL_VERSUS_MEASURED_SQL = bank_ctes(_LINE_ROWS_CTES, FLAGSHIP_P, 7) + """,
fill AS (SELECT cls, count(*) AS bits_set FROM bits GROUP BY cls)
SELECT p.cls, p.m, p.k, CAST(coalesce(f.bits_set, 0) AS BIGINT) AS bits_set,
       pow(coalesce(f.bits_set, 0) / p.m, p.k) AS expected_rate,
       CASE WHEN (SELECT sum(n) FROM counts) - p.n = 0 THEN NULL
            ELSE coalesce(fp.fp, 0) / ((SELECT sum(n) FROM counts) - p.n) END AS fp_rate
FROM params p LEFT JOIN fill f USING (cls) LEFT JOIN fp USING (cls)
"""

SWEEP_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({p!r} AS DOUBLE) AS p, cls, m, k, false_positives, fp_rate FROM ({report_sql(_LINE_ROWS_CTES, p, 10)})"
    for p in SWEEP_PS)

COUNT_JOB_REPORT_SQL = ("SELECT cls, n, m, k, false_positives FROM ("
                        + report_sql(_LINE_ROWS_CTES, COUNT_JOB_P, 3, family="murmur2") + ")")

STORED_BANK_FP_SQL = ("SELECT cls, false_positives FROM ("
                      + report_sql(_LINE_ROWS_CTES, COUNT_JOB_P, 3, family="murmur2") + ")")

COUNT_JOB_WORDS_SQL = bank_ctes(_LINE_ROWS_CTES, COUNT_JOB_P, 3, family="murmur2") + WORDS_OF_BITS.replace(
    "{bits}", "bits")
