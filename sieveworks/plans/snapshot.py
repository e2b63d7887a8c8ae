"""Jobs over the typed rating snapshot, the rating feed and the delivered bank."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, functions as F

from sieveworks.operators import inspect as ins
from sieveworks.operators import snapshot as snap
from sieveworks.operators.bank import total_rows, Bank, bits_set, profile
from sieveworks.operators.build import (add_keys as _add_keys, build_words, keyed_rows, merge_filters as _merge,
                                        with_digest)
from sieveworks.operators.evaluate import (bank_from_rows, false_positive_counts as _fp_counts,
                                           false_positive_rate, fp_report, prepare_bank)
from sieveworks.operators.positions import chain_positions
from sieveworks.operators.probe import accepted_pairs, foreign_pairs, might_contain as _might_contain
from sieveworks.operators.sizing import (RATING_DOMAIN, attach_params as _attach, class_counts as _counts,
                                         rating_class as _rating_class, size_filters as _size)
from sieveworks.plans.common import delivered_bank, feed, out_dir, snapshot, table, titles
from sieveworks.plans.murmur_sql import (DELIVERED_BITS_CTES, DELIVERED_K, WORDS_OF_BITS, bank_ctes,
                                         murmur2_chain, murmur3_chain, own_bits_sql, report_sql)
from sieveworks.session import materialize_small
from sieveworks.sources.bank_store import load_filters, save_filters
from sieveworks.sources.tables import orders_as_ratings, read_table
from sieveworks.sources.tsv import read_counts_tsv, write_tsv

P = 0.01


def _snapshot_rows(spark, base) -> DataFrame:
    return snap.snapshot_class_rows(snapshot(spark, base))


def _feed_rows(spark, base) -> DataFrame:
    return snap.feed_class_rows(feed(spark, base))


def _snapshot_bank(spark, base, family="murmur3"):
    return bank_from_rows(_snapshot_rows(spark, base), P, family, RATING_DOMAIN)


# ---------------------------------------------------------------- classes and sizes

def rating_class(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot row with a rating and its class, rounded half away from zero; any class kept."""
    s = snapshot(spark, base)
    r = F.col("average_rating")
    return (s.where(r.isNotNull() & ~F.isnan(r))
            .select("title_id", "average_rating", _rating_class(r).alias("cls")))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows per class 1..10 present: the n that sizes each filter."""
    return _counts(_snapshot_rows(spark, base), "cls")


def complete_classes(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per class of the declared domain 1..10, zero where there are none."""
    u = feed(spark, base)
    u = u.where(F.col("average_rating").isNotNull()).withColumn("cls", _rating_class("average_rating"))
    return _counts(u, "cls", RATING_DOMAIN)


def size_filters(spark: SparkSession, base: str) -> DataFrame:
    """One filter size per class 1..10 of the snapshot at p = 0.01."""
    return _size(_counts(_snapshot_rows(spark, base), "cls", RATING_DOMAIN), P, "murmur3")


def attach_params(spark: SparkSession, base: str) -> DataFrame:
    """Each kept snapshot row with its class's m and k."""
    rows = _snapshot_rows(spark, base)
    params = materialize_small(_size(_counts(rows, "cls", RATING_DOMAIN), P, "murmur3"))
    return _attach(rows, params, "cls").select(F.col("key").alias("title_id"), "cls", "m", "k")


def write_class_counts_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot class counts written as ``cls<TAB>n`` text, read back."""
    path = f"{out_dir(spark, 'write_class_counts_tsv', base)}/counts"
    write_tsv(_counts(_snapshot_rows(spark, base), "cls"), path)
    return read_counts_tsv(spark, path, domain=None)


# ---------------------------------------------------------------- building and storing

def build_filters(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot's class filters at p = 0.01 (MurmurHash3), as nonzero words."""
    bank, _, _ = _snapshot_bank(spark, base)
    return bank.words


def merge_filters(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot bank OR a feed bank of the same shape, per class."""
    a, prof, _ = _snapshot_bank(spark, base)
    b_words = build_words(with_digest(_feed_rows(spark, base), prof.family, prof.k_max), a.params, prof)
    return _merge(a, Bank(a.params, b_words)).words


def add_keys(spark: SparkSession, base: str) -> DataFrame:
    """The delivered bank with the feed's titles inserted, each filter keeping its m and k."""
    return _add_keys(delivered_bank(spark, base), _feed_rows(spark, base)).words


def save_filters_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the snapshot bank as params and words tables; returns the stored params read back."""
    bank, _, _ = _snapshot_bank(spark, base)
    path = f"{out_dir(spark, 'save_filters', base)}/bank"
    save_filters(bank, path)
    return load_filters(spark, path).params


def load_filters_job(spark: SparkSession, base: str) -> DataFrame:
    """The delivered bank's canonical words: repeats OR-ed, stray bits cleared.

    How many stray bits each class had is written to the job's ``cleared_bits`` table.
    """
    bank = delivered_bank(spark, base)
    bank.cleared.write.mode("overwrite").parquet(f"{out_dir(spark, 'load_filters', base)}/cleared_bits")
    return bank.words


def filter_bits(spark: SparkSession, base: str) -> DataFrame:
    return ins.filter_bits(delivered_bank(spark, base))


def describe_filters(spark: SparkSession, base: str) -> DataFrame:
    return ins.describe_filters(read_table(spark, base, "bank_params"), read_table(spark, base, "bank_words"))


def validate_stored_bank(spark: SparkSession, base: str) -> DataFrame:
    return ins.validate_stored_bank(read_table(spark, base, "bank_params"), read_table(spark, base, "bank_words"))


def compare_filters(spark: SparkSession, base: str) -> DataFrame:
    """Whether each delivered filter changes when the feed's titles are added to it."""
    a = delivered_bank(spark, base)
    u = feed(spark, base)
    rows = (u.where(F.col("title_id").isNotNull() & F.col("average_rating").isNotNull())
            .select(F.col("title_id").alias("key"), _rating_class("average_rating").alias("cls")))
    return ins.compare_filters(a, _add_keys(a, rows))


# ---------------------------------------------------------------- hash positions

# Filter shapes of the position tables: sized for 1,000,000 keys at p = 0.01
# (m = 9,585,058, k = 7) and at p = 0.4 (m = 1,907,139; three steps shown).
POSITIONS_M3 = (9_585_058, 7)
POSITIONS_M2 = (1_907_139, 3)


def positions_murmur3(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue key's seven MurmurHash3 chain values and positions in a 9,585,058-bit filter."""
    return chain_positions(titles(spark, base), "title_id", "murmur3", *POSITIONS_M3)


def positions_murmur2(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue key's first three Hadoop Murmur chain values and positions in a 1,907,139-bit filter."""
    return chain_positions(titles(spark, base), "title_id", "murmur2", *POSITIONS_M2)


def positions_md5(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue key's seven md5 double-hashing positions in a 9,585,058-bit filter."""
    return chain_positions(titles(spark, base), "title_id", "md5", *POSITIONS_M3)


# ---------------------------------------------------------------- probing

def might_contain(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot row probed against the delivered filter of its own class."""
    s = snapshot(spark, base).select("title_id", _rating_class("average_rating").alias("cls"))
    return _might_contain(s, delivered_bank(spark, base), key="title_id", cls="cls")


def probe_partner_bank(spark: SparkSession, base: str) -> DataFrame:
    """Every (title, delivered filter) pair the filter accepts."""
    bank = delivered_bank(spark, base)
    prof = profile(bank.params)
    t = titles(spark, base).select("title_id")
    dig = with_digest(t, prof.family, prof.k_max, "title_id")
    return accepted_pairs(dig, bank, prof).select("title_id", F.col("f_cls").alias("cls"))


def merge_partner_bank(spark: SparkSession, base: str) -> DataFrame:
    """The delivered bank OR the snapshot's keys inserted with its shapes: n, m, k, bits set."""
    bank = delivered_bank(spark, base)
    rows = _snapshot_rows(spark, base)
    prof = profile(bank.params)
    added = _counts(rows, "cls")
    side_params = (bank.params.select("cls", "p", "m", "k", "hash_family").join(added, "cls", "left")
                   .select("cls", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "p", "m", "k", "hash_family"))
    side = Bank(side_params, build_words(with_digest(keyed_rows(rows, "key", "cls"), prof.family, prof.k_max),
                                         bank.params, prof))
    merged = _merge(bank, side)
    b = bits_set(merged.words)
    return (merged.params.join(b, "cls", "left")
            .select("cls", "n", "m", "k", F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set")))


def membership_lookup_titles(spark: SparkSession, base: str) -> DataFrame:
    """For every catalogue title, the classes whose snapshot filter may contain it (ascending)."""
    bank, prof, _ = _snapshot_bank(spark, base)
    t = titles(spark, base).select("title_id")
    dig = with_digest(t, prof.family, prof.k_max, "title_id")
    pairs = accepted_pairs(dig, bank, prof)
    found = pairs.groupBy("title_id").agg(F.sort_array(F.collect_list("f_cls")).alias("classes"))
    return (t.join(found, "title_id", "left")
            .select("title_id", F.coalesce("classes", F.array().cast("array<int>")).alias("classes")))


def true_negative_fp_rate(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot filters' rate on catalogue titles rated nowhere: true non-members."""
    bank, prof, _ = _snapshot_bank(spark, base)
    rated = snapshot(spark, base).select("title_id").distinct()
    path = f"{out_dir(spark, 'true_negative_fp_rate', base)}/unrated"
    titles(spark, base).select("title_id").join(rated, "title_id", "left_anti").write.mode("overwrite").parquet(path)
    strangers = spark.read.parquet(path)
    probes = strangers.count()
    dig = with_digest(strangers, prof.family, prof.k_max, "title_id")
    acc = accepted_pairs(dig, bank, prof).groupBy("f_cls").agg(F.count(F.lit(1)).alias("accepted"))
    out = bank.params.select("cls").join(acc.withColumnRenamed("f_cls", "cls"), "cls", "left")
    accepted = F.coalesce("accepted", F.lit(0)).cast("bigint")
    return out.select("cls", F.lit(probes).cast("bigint").alias("probes"), accepted.alias("accepted"),
                      F.try_divide(accepted.cast("double"), F.lit(probes).cast("double")).alias("rate"))


# ---------------------------------------------------------------- measured false positives

def _snapshot_fp(spark, base, family="murmur3"):
    rows = _snapshot_rows(spark, base)
    bank, prof, kr = bank_from_rows(rows, P, family, RATING_DOMAIN)
    dig = with_digest(kr, prof.family, prof.k_max)
    return bank, prof, dig


def false_positive_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot row paired with every other class whose filter wrongly accepts its key."""
    bank, prof, dig = _snapshot_fp(spark, base)
    return foreign_pairs(dig, bank, prof).select(F.col("key").alias("title_id"), "cls",
                                                 F.col("f_cls").alias("filter_cls"))


def false_positive_counts(spark: SparkSession, base: str) -> DataFrame:
    bank, prof, dig = _snapshot_fp(spark, base)
    return false_positive_counts_of(bank, prof, dig)


def false_positive_counts_of(bank, prof, dig):
    return _fp_counts(foreign_pairs(dig.select("cls", "_digest"), bank, prof), bank.params)


def false_positive_rates(spark: SparkSession, base: str) -> DataFrame:
    bank, prof, dig = _snapshot_fp(spark, base)
    total = total_rows(bank.params)
    fp = false_positive_counts_of(bank, prof, dig)
    return (bank.params.join(fp, "cls")
            .select("cls", "n", "false_positives",
                    false_positive_rate(negatives=F.lit(total) - F.col("n")).alias("fp_rate")))


def fp_rate_report_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report over the typed snapshot."""
    return fp_report(_snapshot_rows(spark, base), p=P, family="murmur3", domain=RATING_DOMAIN)


def fp_rate_report_orders(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report over orders read as ratings (see :func:`orders_as_ratings`)."""
    o = orders_as_ratings(table(spark, base, "orders"))
    return fp_report(o.select("key", _rating_class("rating").alias("cls")), p=P, family="murmur3",
                     domain=RATING_DOMAIN)


def family_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Bits set and false positives per class of the same snapshot filters under each hash family."""
    rows = keyed_rows(_snapshot_rows(spark, base), "key", "cls")
    params, prof0 = prepare_bank(rows, P, "murmur3", RATING_DOMAIN)
    out = None
    for family in ("murmur3", "murmur2", "md5"):
        fp_params = params.withColumn("hash_family", F.lit(family))
        prof = dataclasses.replace(prof0, family=family)
        dig = with_digest(rows, family, prof.k_max).select("cls", "_digest")
        words = build_words(dig, fp_params, prof)
        bank = Bank(fp_params, words)
        fp = _fp_counts(foreign_pairs(dig, bank, prof), fp_params)
        b = bits_set(words)
        one = (fp.join(b, "cls", "left")
               .select(F.lit(family).alias("hash_family"), "cls",
                       F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set"), "false_positives"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- snapshot upkeep

def upsert(snapshot_df: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write the snapshot merged with the feed to ``path``, replacing it; returns the table."""
    snap.upsert_ratings(snapshot_df, updates).write.mode("overwrite").parquet(path)
    return snapshot_df.sparkSession.read.parquet(path)


def upsert_title_ratings(spark: SparkSession, base: str) -> DataFrame:
    path = f"{out_dir(spark, 'upsert_title_ratings', base)}/title_ratings"
    return upsert(snapshot(spark, base), feed(spark, base), path)


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    return snap.duplicate_keys(snapshot(spark, base))


def key_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Title keys written several ways across exports, snapshot and feed."""
    from sieveworks.plans.common import lines
    raw_lines = (lines(spark, base).where(F.col("line").contains("\t"))
                 .select(F.substring_index("line", "\t", 1).alias("key")))
    return snap.key_variants(raw_lines, snapshot(spark, base).select(F.col("title_id").alias("key")),
                             feed(spark, base).select(F.col("title_id").alias("key")))


def class_moves(spark: SparkSession, base: str) -> DataFrame:
    return snap.class_moves(snapshot(spark, base), feed(spark, base))


def stale_memberships(spark: SparkSession, base: str) -> DataFrame:
    return snap.stale_memberships(feed(spark, base))


def refresh_rating_bank(spark: SparkSession, base: str) -> DataFrame:
    """Nightly: merge the feed into the snapshot, rebuild and store the class filters.

    Writes the merged snapshot and the bank under the job's folder, both
    replaced on a rerun; returns cls, n, m, k, bits_set of the stored bank.
    """
    d = out_dir(spark, "refresh_rating_bank", base)
    merged = upsert(snapshot(spark, base), feed(spark, base), f"{d}/title_ratings")
    bank, _, _ = bank_from_rows(snap.snapshot_class_rows(merged), P, "murmur3", RATING_DOMAIN)
    save_filters(bank, f"{d}/bank")
    stored = load_filters(spark, f"{d}/bank")
    b = bits_set(stored.words)
    return (stored.params.join(b, "cls", "left")
            .select("cls", "n", "m", "k", F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set")))


# ---------------------------------------------------------------- filters as join accelerators

def bloom_semijoin_updates(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose title may be in the snapshot's class 10, pruned by that class's filter.

    No member is lost (filters have no false negatives); strangers pass at
    about the filter's rate, p = 0.01.
    """
    members = _snapshot_rows(spark, base).where(F.col("cls") == 10)
    bank, prof, _ = bank_from_rows(members, P, "murmur3", None)
    u = feed(spark, base).where(F.col("title_id").isNotNull()).withColumn("cls", F.lit(10))
    flagged = _might_contain(u, bank, key="title_id", cls="cls", prof=prof)
    return flagged.where("hit").select("update_id", "title_id", "average_rating", "event_time")


def bloom_prefilter_join(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows joined to the catalogue by title key.

    Nearly all of the feed has a catalogue title, so a filter built by hand would
    cost more than it prunes; Spark adds its own runtime filter where one pays.
    A hot title is split by adaptive execution's skew-join handling.
    """
    t = titles(spark, base).select("title_id", "title_type", "start_year")
    u = feed(spark, base).where(F.col("title_id").isNotNull()).select(
        "update_id", "title_id", "average_rating", "event_time")
    return u.join(t, "title_id").select("update_id", "title_id", "average_rating", "event_time",
                                        "title_type", "start_year")


def daily_update_banks(spark: SparkSession, base: str) -> DataFrame:
    """One filter per UTC event day of the feed over the titles updated that day."""
    u = feed(spark, base).where(F.col("title_id").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    rows = u.select(F.col("title_id").alias("key"), day.alias("cls"))
    bank, _, _ = bank_from_rows(rows, P, "murmur3", None)
    b = bits_set(bank.words)
    return (bank.params.join(b, "cls", "left")
            .select(F.col("cls").alias("day"), "n", "m", "k",
                    F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables (registered as views under their
# names) stating what some of these jobs return; the test suite compares the
# jobs with them.

RATED_SNAPSHOT_ROWS_SQL = """
SELECT title_id, average_rating, CAST(round(average_rating) AS INTEGER) AS cls
FROM title_ratings WHERE average_rating IS NOT NULL AND NOT isnan(average_rating)
"""

_VALID_SNAPSHOT = """
WITH valid AS (
    SELECT title_id, CAST(round(average_rating) AS INTEGER) AS cls FROM title_ratings
    WHERE average_rating IS NOT NULL AND NOT isnan(average_rating)
      AND round(average_rating) BETWEEN 1 AND 10
)
"""

SNAPSHOT_CLASS_COUNTS_SQL = _VALID_SNAPSHOT + """
SELECT cls, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY cls
"""

_SNAPSHOT_PARAMS = _VALID_SNAPSHOT + """
, counts AS (
    SELECT CAST(d.cls AS INTEGER) AS cls, CAST(count(v.title_id) AS BIGINT) AS n
    FROM range(1, 11) d(cls) LEFT JOIN valid v ON v.cls = d.cls GROUP BY d.cls
), sized_m AS (
    SELECT cls, n, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round((-n * ln(0.01)) / (ln(2) * ln(2)))) END
                        AS BIGINT) AS m
    FROM counts
), params AS (
    SELECT cls, n, m, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round(m * ln(2) / n)) END AS INTEGER) AS k
    FROM sized_m
)
"""

SNAPSHOT_FILTER_SIZES_SQL = _SNAPSHOT_PARAMS + """
SELECT cls, n, 0.01 AS p, m, k, 'murmur3' AS hash_family FROM params
"""

SNAPSHOT_ROWS_WITH_SIZES_SQL = _SNAPSHOT_PARAMS + """
SELECT v.title_id, v.cls, p.m, p.k FROM valid v JOIN params p USING (cls)
"""

FEED_DOMAIN_COUNTS_SQL = """
WITH rated AS (
    SELECT CAST(round(average_rating) AS INTEGER) AS cls FROM rating_updates WHERE average_rating IS NOT NULL
)
SELECT CAST(d.cls AS INTEGER) AS cls, CAST(count(r.cls) AS BIGINT) AS n
FROM range(1, 11) d(cls) LEFT JOIN rated r ON r.cls = d.cls GROUP BY d.cls
"""

REPEATED_SNAPSHOT_KEYS_SQL = """
SELECT title_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT average_rating) AS BIGINT) AS distinct_ratings
FROM title_ratings GROUP BY title_id HAVING count(*) >= 2
"""

LATEST_TITLE_RATINGS_SQL = """
WITH candidates AS (
    SELECT title_id, updated_at AS t, 0 AS src, CAST(NULL AS BIGINT) AS update_id, average_rating, num_votes
    FROM title_ratings
    UNION ALL
    SELECT title_id, event_time, 1, update_id, average_rating, num_votes
    FROM rating_updates WHERE title_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY t DESC, src DESC, update_id DESC NULLS LAST,
                                 average_rating DESC NULLS LAST, num_votes DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT title_id, average_rating, num_votes, t AS updated_at FROM ranked WHERE rn = 1
"""

CLASS_MOVES_SQL = """
WITH s AS (
    SELECT title_id, CAST(round(average_rating) AS INTEGER) AS cls, updated_at, average_rating FROM title_ratings
    WHERE average_rating IS NOT NULL AND NOT isnan(average_rating) AND round(average_rating) BETWEEN 1 AND 10
), u AS (
    SELECT title_id, CAST(round(average_rating) AS INTEGER) AS cls, event_time, update_id FROM rating_updates
    WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND NOT isnan(average_rating)
      AND round(average_rating) BETWEEN 1 AND 10
), s1 AS (
    SELECT title_id, arg_max(cls, (updated_at, average_rating)) AS from_cls FROM s GROUP BY title_id
), u1 AS (
    SELECT title_id, arg_max(cls, (event_time, update_id)) AS to_cls FROM u GROUP BY title_id
)
SELECT from_cls, to_cls, CAST(count(*) AS BIGINT) AS titles FROM s1 JOIN u1 USING (title_id) GROUP BY ALL
"""

STALE_MEMBERSHIPS_SQL = """
WITH u AS (
    SELECT title_id, CAST(round(average_rating) AS INTEGER) AS cls, event_time, update_id FROM rating_updates
    WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND NOT isnan(average_rating)
      AND round(average_rating) BETWEEN 1 AND 10
), per AS (
    SELECT title_id, arg_max(cls, (event_time, update_id)) AS latest_cls, list_distinct(list(cls)) AS all_cls
    FROM u GROUP BY title_id
)
SELECT title_id, latest_cls, list_sort(list_filter(all_cls, lambda c: c <> latest_cls)) AS stale_classes
FROM per WHERE len(list_filter(all_cls, lambda c: c <> latest_cls)) > 0
"""

KEY_VARIANTS_SQL = r"""
WITH raw AS (
    SELECT split_part(line, chr(9), 1) AS key FROM rating_lines WHERE contains(line, chr(9))
    UNION SELECT title_id FROM title_ratings
    UNION SELECT title_id FROM rating_updates WHERE title_id IS NOT NULL
)
SELECT lower(regexp_replace(key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm_key,
       list_sort(list(key)) AS variants
FROM raw WHERE key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

MD5_POSITIONS_SQL = """
SELECT title_id, CAST(i AS INTEGER) AS i,
       (CAST('0x' || substr(md5(title_id), 1, 12) AS BIGINT) + i * CAST('0x' || substr(md5(title_id), 13, 12) AS BIGINT))
       % 9585058 AS position
FROM titles, range(7) r(i) WHERE title_id IS NOT NULL
"""

FEED_JOINED_TO_CATALOGUE_SQL = """
SELECT u.update_id, u.title_id, u.average_rating, u.event_time, t.title_type, t.start_year
FROM rating_updates u JOIN titles t ON u.title_id = t.title_id
"""

_DELIVERED_WORDS = """
WITH merged AS (
    SELECT cls, word_idx, bit_or(word) AS word FROM bank_words GROUP BY cls, word_idx
), bits AS (
    SELECT m.cls, m.word_idx * 64 + b.b AS bit
    FROM merged m, range(64) b(b) WHERE (m.word >> b.b) & 1 = 1
)
"""

DELIVERED_SET_BITS_SQL = _DELIVERED_WORDS + """
SELECT b.cls, b.bit FROM bits b JOIN bank_params p USING (cls) WHERE b.bit < p.m
"""

DELIVERED_FILTER_SHAPES_SQL = _DELIVERED_WORDS + """
, stats AS (
    SELECT b.cls, count(*) FILTER (WHERE b.bit < p.m) AS bits_set,
           max(b.bit) FILTER (WHERE b.bit < p.m) + 1 AS used_length,
           count(*) FILTER (WHERE b.bit >= p.m) AS stray_bits
    FROM bits b JOIN bank_params p USING (cls) GROUP BY b.cls
)
SELECT p.cls, p.m, p.k, p.hash_family, CAST(coalesce(s.bits_set, 0) AS BIGINT) AS bits_set,
       CAST(coalesce(s.used_length, 0) AS BIGINT) AS used_length,
       CAST(coalesce(s.stray_bits, 0) AS BIGINT) AS stray_bits
FROM bank_params p LEFT JOIN stats s USING (cls)
"""

DELIVERED_WORDS_CLEARED_SQL = """
WITH merged AS (
    SELECT w.cls, w.word_idx, bit_or(w.word) AS word, any_value(p.m) AS m
    FROM bank_words w JOIN bank_params p USING (cls) GROUP BY w.cls, w.word_idx
), cleared AS (
    SELECT cls, word_idx,
           CASE WHEN m >= (word_idx + 1) * 64 THEN word
                WHEN m <= word_idx * 64 THEN 0
                WHEN m - word_idx * 64 = 63 THEN word & 9223372036854775807
                ELSE word & ((CAST(1 AS BIGINT) << CAST(m - word_idx * 64 AS INTEGER)) - 1) END AS word
    FROM merged
)
SELECT cls, word_idx, word FROM cleared WHERE word <> 0
"""

STORED_BANK_DAMAGE_SQL = """
WITH shape AS (SELECT cls, n, p, m, k, CAST(ceil(m / 64) AS BIGINT) AS w FROM bank_params),
per_row AS (SELECT cls, word_idx, word, count(*) AS copies FROM bank_words GROUP BY ALL),
per_idx AS (
    SELECT cls, word_idx, sum(copies) AS rows, count(*) AS variants,
           sum(CASE WHEN word = 0 THEN copies ELSE 0 END) AS zeros, bit_or(word) AS word
    FROM per_row GROUP BY cls, word_idx
), bits AS (
    SELECT i.cls, i.word_idx * 64 + b.b AS bit, i.word_idx FROM per_idx i, range(64) b(b)
    WHERE (i.word >> b.b) & 1 = 1
), stats AS (
    SELECT s.cls,
           sum(i.rows) AS stored_rows,
           sum(i.rows) - (SELECT count(*) FROM per_row r WHERE r.cls = s.cls) AS repeated_rows,
           count(*) FILTER (WHERE i.variants >= 2) AS conflicting_words,
           sum(i.zeros) AS zero_words,
           count(*) FILTER (WHERE i.word_idx < 0 OR i.word_idx >= s.w) AS words_past_end
    FROM shape s JOIN per_idx i USING (cls) GROUP BY s.cls
), strays AS (
    SELECT s.cls, count(*) AS stray_bits FROM shape s JOIN bits b USING (cls)
    WHERE b.bit >= s.m AND b.word_idx < s.w AND b.word_idx >= 0 GROUP BY s.cls
)
SELECT s.cls, CAST(coalesce(st.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(st.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(st.conflicting_words, 0) AS BIGINT) AS conflicting_words,
       CAST(coalesce(st.zero_words, 0) AS BIGINT) AS zero_words,
       CAST(coalesce(st.words_past_end, 0) AS BIGINT) AS words_past_end,
       CAST(coalesce(sb.stray_bits, 0) AS BIGINT) AS stray_bits,
       coalesce(s.m = CASE WHEN s.n = 0 THEN 1 ELSE greatest(1, round((-s.n * ln(s.p)) / (ln(2) * ln(2)))) END
                AND s.k = CASE WHEN s.n = 0 THEN 1
                               ELSE greatest(1, round(s.m * ln(2) / s.n)) END, false) AS sized_ok
FROM shape s LEFT JOIN stats st USING (cls) LEFT JOIN strays sb USING (cls)
"""

# Snapshot rows with a valid class as numbered rows, and the class domain, for the murmur3 statements.
_SNAPSHOT_ROWS_CTES = _VALID_SNAPSHOT.strip()[len("WITH "):] + """,
rows AS (SELECT row_number() OVER () AS rid, title_id AS key, cls FROM valid),
classes AS (SELECT CAST(range AS INTEGER) AS cls FROM range(1, 11))"""

SNAPSHOT_RATE_REPORT_SQL = report_sql(_SNAPSHOT_ROWS_CTES, P, 7)

SNAPSHOT_FP_COUNTS_SQL = "SELECT cls, false_positives FROM (" + SNAPSHOT_RATE_REPORT_SQL + ")"

SNAPSHOT_FP_RATES_SQL = "SELECT cls, n, false_positives, fp_rate FROM (" + SNAPSHOT_RATE_REPORT_SQL + ")"

SNAPSHOT_FP_PAIRS_SQL = bank_ctes(_SNAPSHOT_ROWS_CTES, P, 7) + """
SELECT key AS title_id, cls, f_cls AS filter_cls FROM accepted
"""

SNAPSHOT_FILTER_WORDS_SQL = bank_ctes(_SNAPSHOT_ROWS_CTES, P, 7) + """
SELECT cls, CAST(bit // 64 AS BIGINT) AS word_idx,
       CAST(sum(CASE WHEN bit % 64 = 63 THEN -9223372036854775808 ELSE CAST(1 AS BIGINT) << CAST(bit % 64 AS INTEGER) END)
            AS BIGINT) AS word
FROM bits GROUP BY cls, bit // 64
"""

ORDERS_RATE_REPORT_SQL = report_sql("""
rated AS (
    SELECT 'tt' || lpad(CAST(o_orderkey AS VARCHAR), greatest(7, length(CAST(o_orderkey AS VARCHAR)))::INT, '0') AS key,
           CAST((10 + CAST(floor(o_totalprice) AS BIGINT) % 91) / 10.0 AS DECIMAL(3,1)) AS rating
    FROM orders
),
rows AS (SELECT row_number() OVER () AS rid, key, CAST(round(rating) AS INTEGER) AS cls FROM rated),
classes AS (SELECT CAST(range AS INTEGER) AS cls FROM range(1, 11))""", P, 7)

MURMUR3_POSITIONS_SQL = "WITH RECURSIVE chain_keys AS (SELECT title_id AS key FROM titles),\n" + murmur3_chain(7) + """
SELECT key AS title_id, i, CAST(h AS INTEGER) AS h, ((h % 9585058) + 9585058) % 9585058 AS position FROM chain
"""

DELIVERED_PROBE_OF_SNAPSHOT_SQL = "WITH RECURSIVE " + DELIVERED_BITS_CTES + """,
rows AS (
    SELECT row_number() OVER () AS rid, title_id,
           CASE WHEN average_rating IS NULL OR isnan(average_rating) THEN NULL
                ELSE CAST(round(average_rating) AS INTEGER) END AS cls
    FROM title_ratings
),
chain_keys AS (SELECT title_id AS key FROM rows),
""" + murmur3_chain(DELIVERED_K) + """,
pos AS (
    SELECT r.rid, p.cls, p.k, ((ch.h % p.m) + p.m) % p.m AS bit
    FROM rows r JOIN bank_params p ON p.cls = r.cls JOIN chain ch ON ch.key = r.title_id AND ch.i <= p.k
), hits AS (
    SELECT pos.rid, count(b.bit) = any_value(pos.k) AS hit
    FROM pos LEFT JOIN bank_bits b ON b.cls = pos.cls AND b.bit = pos.bit GROUP BY pos.rid
)
SELECT r.title_id, r.cls, CASE WHEN r.cls IS NULL THEN NULL ELSE coalesce(h.hit, false) END AS hit
FROM rows r LEFT JOIN hits h USING (rid)
"""

DELIVERED_PROBE_OF_TITLES_SQL = "WITH RECURSIVE " + DELIVERED_BITS_CTES + """,
chain_keys AS (SELECT title_id AS key FROM titles),
""" + murmur3_chain(DELIVERED_K) + """,
pos AS (
    SELECT ch.key, p.cls, p.k, ((ch.h % p.m) + p.m) % p.m AS bit FROM chain ch JOIN bank_params p ON ch.i <= p.k
)
SELECT pos.key AS title_id, pos.cls FROM pos LEFT JOIN bank_bits b ON b.cls = pos.cls AND b.bit = pos.bit
GROUP BY pos.key, pos.cls, pos.k HAVING count(b.bit) = pos.k
"""

_SNAPSHOT_ROWS_AND_TITLES = _SNAPSHOT_ROWS_CTES + """,
catalogue AS (SELECT title_id AS key FROM titles),
strangers AS (SELECT title_id AS key FROM titles WHERE title_id NOT IN (SELECT title_id FROM title_ratings))"""

UNRATED_TITLES_FP_SQL = bank_ctes(_SNAPSHOT_ROWS_AND_TITLES, P, 7, "catalogue") + """,
stranger_hits AS (
    SELECT s.key, ps.f_cls FROM strangers s JOIN pos ps ON ps.key = s.key
    LEFT JOIN bits b ON b.cls = ps.f_cls AND b.bit = ps.bit
    GROUP BY s.key, ps.f_cls, ps.k HAVING count(b.bit) = ps.k
), per AS (SELECT f_cls AS cls, count(*) AS accepted FROM stranger_hits GROUP BY 1)
SELECT p.cls, CAST((SELECT count(*) FROM strangers) AS BIGINT) AS probes,
       CAST(coalesce(per.accepted, 0) AS BIGINT) AS accepted,
       CASE WHEN (SELECT count(*) FROM strangers) = 0 THEN NULL
            ELSE coalesce(per.accepted, 0) / (SELECT count(*) FROM strangers) END AS rate
FROM params p LEFT JOIN per USING (cls)
"""

TITLE_CLASS_LOOKUP_SQL = bank_ctes(_SNAPSHOT_ROWS_AND_TITLES, P, 7, "catalogue") + """,
title_hits AS (
    SELECT c.key, ps.f_cls FROM (SELECT DISTINCT key FROM catalogue) c JOIN pos ps ON ps.key = c.key
    LEFT JOIN bits b ON b.cls = ps.f_cls AND b.bit = ps.bit
    GROUP BY c.key, ps.f_cls, ps.k HAVING count(b.bit) = ps.k
)
SELECT t.title_id, coalesce(list_sort(list(h.f_cls) FILTER (WHERE h.f_cls IS NOT NULL)), CAST([] AS INTEGER[])) AS classes
FROM titles t LEFT JOIN title_hits h ON h.key = t.title_id GROUP BY t.title_id
"""

_DAILY_ROWS = """
rows AS (SELECT title_id AS key, CAST(timezone('UTC', event_time) AS DATE) AS cls FROM rating_updates
         WHERE title_id IS NOT NULL),
day_counts AS (SELECT cls, CAST(count(*) AS BIGINT) AS n FROM rows GROUP BY cls),
day_m AS (SELECT cls, n, CAST(greatest(1, round((-n * ln(0.01)) / (ln(2) * ln(2)))) AS BIGINT) AS m FROM day_counts),
day_params AS (SELECT cls, n, m, CAST(greatest(1, round(m * ln(2) / n)) AS INTEGER) AS k FROM day_m)"""

DAILY_FILTER_FILL_SQL = own_bits_sql(_DAILY_ROWS, "SELECT cls, m, k FROM day_params", 7) + """
SELECT p.cls AS day, p.n, p.m, p.k, CAST(coalesce(f.bits_set, 0) AS BIGINT) AS bits_set
FROM day_params p LEFT JOIN (SELECT cls, count(*) AS bits_set FROM own_bits GROUP BY cls) f USING (cls)
"""

# The delivered bank with the feed's titles added: stored bits below m, plus the new positions.
_FEED_KEY_ROWS = """
rows AS (SELECT title_id AS key, CAST(round(average_rating) AS INTEGER) AS cls FROM rating_updates
         WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10),
""" + DELIVERED_BITS_CTES.strip()

DELIVERED_BANK_WITH_FEED_SQL = own_bits_sql(_FEED_KEY_ROWS, "SELECT cls, m, k FROM bank_params",
                                                    DELIVERED_K) + """,
all_bits AS (
    SELECT cls, bit FROM own_bits
    UNION
    SELECT b.cls, b.bit FROM bank_bits b JOIN bank_params p USING (cls) WHERE b.bit < p.m
)
""" + WORDS_OF_BITS.replace("{bits}", "all_bits")

MURMUR2_POSITIONS_SQL = "WITH RECURSIVE chain_keys AS (SELECT title_id AS key FROM titles),\n" + murmur2_chain(3) + """
SELECT key AS title_id, i, CAST(h AS INTEGER) AS h, abs(h % 1907139) AS position FROM chain
"""

SNAPSHOT_AND_FEED_WORDS_SQL = own_bits_sql(_SNAPSHOT_PARAMS.strip()[len("WITH "):] + """,
rows AS (
    SELECT title_id AS key, cls FROM valid
    UNION ALL
    SELECT title_id, CAST(round(average_rating) AS INTEGER) FROM rating_updates
    WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND round(average_rating) BETWEEN 1 AND 10
)""", "SELECT cls, m, k FROM params", 7) + WORDS_OF_BITS.replace("{bits}", "own_bits")

REFRESHED_BANK_FILL_SQL = bank_ctes(LATEST_TITLE_RATINGS_SQL.strip()[len("WITH "):].split("\nSELECT title_id, average_rating, num_votes, t AS updated_at")[0] + """,
merged AS (SELECT title_id, average_rating FROM ranked WHERE rn = 1),
rows AS (
    SELECT row_number() OVER () AS rid, title_id AS key, CAST(round(average_rating) AS INTEGER) AS cls FROM merged
    WHERE average_rating IS NOT NULL AND NOT isnan(average_rating) AND round(average_rating) BETWEEN 1 AND 10
),
classes AS (SELECT CAST(range AS INTEGER) AS cls FROM range(1, 11))""", P, 7) + """
SELECT p.cls, p.n, p.m, p.k, CAST(coalesce(f.bits_set, 0) AS BIGINT) AS bits_set
FROM params p LEFT JOIN (SELECT cls, count(*) AS bits_set FROM bits GROUP BY cls) f USING (cls)
"""

DELIVERED_BANK_CHANGES_SQL = f"""
WITH a AS ({DELIVERED_WORDS_CLEARED_SQL}), b AS ({DELIVERED_BANK_WITH_FEED_SQL}),
diff AS (
    SELECT coalesce(a.cls, b.cls) AS cls FROM a FULL OUTER JOIN b ON a.cls = b.cls AND a.word_idx = b.word_idx
    WHERE coalesce(a.word, 0) <> coalesce(b.word, 0)
)
SELECT p.cls, count(d.cls) = 0 AS same, CAST(count(d.cls) AS BIGINT) AS changed_words
FROM bank_params p LEFT JOIN diff d USING (cls) GROUP BY p.cls
"""
