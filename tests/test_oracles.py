"""Jobs compared with their DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from sieveworks.plans import catalogue, exports, history, snapshot, upkeep
from sieveworks.streaming import jobs as stream_jobs

TABLES = ("titles", "rating_lines", "title_ratings", "rating_updates", "bank_params", "bank_words", "orders",
          "events")

CASES = [
    (exports.parse_rating_lines, exports.WELL_FORMED_LINES_SQL),
    (exports.quarantine_rating_lines, exports.MALFORMED_LINES_SQL),
    (exports.validate_rating_lines, exports.LINES_PER_REASON_SQL),
    (exports.ingest_rating_lines, exports.LINES_LOADED_PER_FILE_SQL),
    (exports.conflicting_class_keys, exports.KEYS_IN_SEVERAL_CLASSES_SQL),
    (exports.count_classes_to_tsv, exports.PRESENT_CLASS_COUNTS_SQL),
    (exports.fp_rate_report_md5, exports.MD5_RATE_REPORT_SQL),
    (exports.fp_rate_report, exports.MURMUR3_RATE_REPORT_SQL),
    (exports.fp_rate_report_by_join, exports.MURMUR3_RATE_REPORT_SQL),
    (exports.write_rates_tsv_job, exports.RATES_FILE_SQL),
    (snapshot.fp_rate_report_snapshot, snapshot.SNAPSHOT_RATE_REPORT_SQL),
    (snapshot.false_positive_counts, snapshot.SNAPSHOT_FP_COUNTS_SQL),
    (snapshot.false_positive_rates, snapshot.SNAPSHOT_FP_RATES_SQL),
    (snapshot.false_positive_pairs, snapshot.SNAPSHOT_FP_PAIRS_SQL),
    (snapshot.build_filters, snapshot.SNAPSHOT_FILTER_WORDS_SQL),
    (snapshot.fp_rate_report_orders, snapshot.ORDERS_RATE_REPORT_SQL),
    (snapshot.positions_murmur3, snapshot.MURMUR3_POSITIONS_SQL),
    (catalogue.fp_report_by_title_type, catalogue.TITLE_TYPE_REPORT_SQL),
    (catalogue.fp_report_by_decade, catalogue.DECADE_REPORT_SQL),
    (catalogue.fp_report_events_users, catalogue.EVENT_USERS_REPORT_SQL),
    (snapshot.might_contain, snapshot.DELIVERED_PROBE_OF_SNAPSHOT_SQL),
    (snapshot.probe_partner_bank, snapshot.DELIVERED_PROBE_OF_TITLES_SQL),
    (snapshot.true_negative_fp_rate, snapshot.UNRATED_TITLES_FP_SQL),
    (snapshot.membership_lookup_titles, snapshot.TITLE_CLASS_LOOKUP_SQL),
    (exports.false_negative_check, exports.OWN_FILTER_MISSES_SQL),
    (exports.expected_vs_measured_fp, exports.FILL_VERSUS_MEASURED_SQL),
    (catalogue.genre_filters, catalogue.GENRE_FILTER_FILL_SQL),
    (catalogue.fp_report_by_genre, catalogue.GENRE_REPORT_SQL),
    (exports.fp_rate_sweep, exports.SWEEP_RATES_SQL),
    (snapshot.daily_update_banks, snapshot.DAILY_FILTER_FILL_SQL),
    (snapshot.add_keys, snapshot.DELIVERED_BANK_WITH_FEED_SQL),
    (stream_jobs.stream_build_filters, stream_jobs.FIXED_FEED_BANK_WORDS_SQL),
    (exports.fp_count_report, exports.COUNT_JOB_REPORT_SQL),
    (exports.probe_stored_filters, exports.STORED_BANK_FP_SQL),
    (exports.build_and_store_filters, exports.COUNT_JOB_WORDS_SQL),
    (snapshot.positions_murmur2, snapshot.MURMUR2_POSITIONS_SQL),
    (snapshot.save_filters_job, snapshot.SNAPSHOT_FILTER_SIZES_SQL),
    (snapshot.merge_filters, snapshot.SNAPSHOT_AND_FEED_WORDS_SQL),
    (snapshot.refresh_rating_bank, snapshot.REFRESHED_BANK_FILL_SQL),
    (snapshot.compare_filters, snapshot.DELIVERED_BANK_CHANGES_SQL),
    (snapshot.rating_class, snapshot.RATED_SNAPSHOT_ROWS_SQL),
    (snapshot.class_counts, snapshot.SNAPSHOT_CLASS_COUNTS_SQL),
    (snapshot.write_class_counts_tsv, snapshot.SNAPSHOT_CLASS_COUNTS_SQL),
    (snapshot.size_filters, snapshot.SNAPSHOT_FILTER_SIZES_SQL),
    (snapshot.attach_params, snapshot.SNAPSHOT_ROWS_WITH_SIZES_SQL),
    (snapshot.complete_classes, snapshot.FEED_DOMAIN_COUNTS_SQL),
    (snapshot.duplicate_key_report, snapshot.REPEATED_SNAPSHOT_KEYS_SQL),
    (snapshot.upsert_title_ratings, snapshot.LATEST_TITLE_RATINGS_SQL),
    (snapshot.class_moves, snapshot.CLASS_MOVES_SQL),
    (snapshot.stale_memberships, snapshot.STALE_MEMBERSHIPS_SQL),
    (snapshot.key_variant_report, snapshot.KEY_VARIANTS_SQL),
    (snapshot.bloom_prefilter_join, snapshot.FEED_JOINED_TO_CATALOGUE_SQL),
    (snapshot.positions_md5, snapshot.MD5_POSITIONS_SQL),
    (snapshot.filter_bits, snapshot.DELIVERED_SET_BITS_SQL),
    (snapshot.describe_filters, snapshot.DELIVERED_FILTER_SHAPES_SQL),
    (snapshot.load_filters_job, snapshot.DELIVERED_WORDS_CLEARED_SQL),
    (snapshot.validate_stored_bank, snapshot.STORED_BANK_DAMAGE_SQL),
    (stream_jobs.stream_class_counts, stream_jobs.FEED_CLASS_COUNTS_SQL),
    (stream_jobs.stream_hourly_class_counts, stream_jobs.FEED_HOURLY_CLASS_COUNTS_SQL),
    (stream_jobs.stream_dedup_updates, stream_jobs.FEED_WITHOUT_COPIES_SQL),
    (stream_jobs.stream_late_update_counts, stream_jobs.FEED_LATENESS_PER_DAY_SQL),
    (stream_jobs.stream_latest_rating_upsert, stream_jobs.FEED_LATEST_PER_TITLE_SQL),
    (stream_jobs.stream_current_bank, stream_jobs.CURRENT_FEED_BANK_WORDS_SQL),
    (upkeep.repair_title_keys, upkeep.STRAY_KEYS_SQL),
    (history.title_day_index, history.TITLE_DAYS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls and repeated rows and keys when present."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, job, sql):
    df = job(spark, sf001)
    got = _rows(tuple(r) for r in df.collect())
    want = _rows(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
