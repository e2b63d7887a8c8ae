"""Reports end to end: golden tables, edge decisions, plans, text outputs and the count job."""

from __future__ import annotations

import glob
import os

import pytest
from sieveworks.operators.bank import bits_set
from sieveworks.operators.evaluate import bank_from_rows, fp_report
from sieveworks.operators.sizing import RATING_DOMAIN, rating_class
from sieveworks.plans import exports
from sieveworks.sources.tables import orders_as_ratings, read_table
from sieveworks.sources.tsv import read_counts_tsv, read_rates_tsv, write_rates_tsv, write_tsv

from conftest import model_report

# Orders at sf0.01 read as ratings: per class n, m at p = 0.01, then bits set and
# false positives for murmur3 and md5 (k = 7); m, bits set and false positives
# for murmur2 at p = 0.4 (k = 1).
ORDERS_001 = {
    1: (817, 7831, 4082, 148, 4068, 147, 1558, 636, 5798),
    2: (1666, 15969, 8277, 141, 8264, 139, 3177, 1287, 5358),
    3: (1645, 15767, 8156, 131, 8150, 164, 3137, 1304, 5523),
    4: (1638, 15700, 8151, 139, 8154, 131, 3124, 1302, 5637),
    5: (1622, 15547, 8006, 114, 8032, 121, 3093, 1276, 5529),
    6: (1691, 16208, 8446, 136, 8372, 140, 3225, 1308, 5483),
    7: (1635, 15672, 8105, 139, 8165, 141, 3118, 1273, 5442),
    8: (1674, 16045, 8330, 144, 8358, 136, 3193, 1316, 5555),
    9: (1632, 15643, 8037, 108, 8097, 161, 3112, 1282, 5463),
    10: (980, 9393, 4933, 162, 4881, 137, 1869, 756, 5677),
}


@pytest.fixture(scope="module")
def orders_rows(spark, data_dir):
    o = orders_as_ratings(read_table(spark, os.path.join(data_dir, "sf0.01"), "orders"))
    return o.select("key", rating_class("rating").alias("cls"))


@pytest.mark.parametrize("family,p,cols", [("murmur3", 0.01, (1, 2, 3)), ("md5", 0.01, (1, 4, 5)),
                                           ("murmur2", 0.4, (6, 7, 8))])
def test_orders_golden(spark, orders_rows, family, p, cols):
    rep = {r.cls: r for r in fp_report(orders_rows, p=p, family=family, domain=RATING_DOMAIN).collect()}
    bank, _, _ = bank_from_rows(orders_rows, p, family, RATING_DOMAIN)
    bits = {r.cls: r.bits_set for r in bits_set(bank.words).collect()}
    for c, exp in ORDERS_001.items():
        m_col, bits_col, fp_col = cols
        assert (rep[c].n, rep[c].m, bits[c], rep[c].false_positives) == (exp[0], exp[m_col], exp[bits_col],
                                                                          exp[fp_col])
        assert rep[c].k == (7 if p == 0.01 else 1)
        assert rep[c].fp_rate == pytest.approx(exp[fp_col] / (15000 - exp[0]))


def test_measured_rate_near_fill_prediction(spark, orders_rows):
    bank, _, _ = bank_from_rows(orders_rows, 0.01, "murmur3", RATING_DOMAIN)
    bits = {r.cls: r.bits_set for r in bits_set(bank.words).collect()}
    rep = {r.cls: r for r in fp_report(orders_rows, domain=RATING_DOMAIN).collect()}
    for c, r in rep.items():
        predicted = (bits[c] / r.m) ** r.k
        assert abs(r.fp_rate - predicted) < 0.005


def _rows(spark, data):
    return spark.createDataFrame(data, "key string, cls int")


def test_edge_semantics_match_model(spark):
    # repeated rows (D8), one key in two classes (D9), an empty class (D5) and an empty key (D13)
    data = [("a", 2), ("a", 2), ("b", 2), ("x", 9), ("x", 2), ("", 5), ("c", 1)] + [(f"k{i}", 7) for i in range(40)]
    got = {r.cls: tuple(r)[1:] for r in fp_report(_rows(spark, data), p=0.2, domain=RATING_DOMAIN).collect()}
    want = model_report(data, 0.2, "murmur3", RATING_DOMAIN)
    assert got.keys() == want.keys()
    for c in want:
        n, m, k, fp, rate = want[c]
        assert got[c][:4] == (n, m, k, fp)
        assert (got[c][4] is None and rate is None) or got[c][4] == pytest.approx(rate)
    assert got[3][:3] == (0, 1, 1) and got[3][3] == 0


def test_key_in_two_classes_is_a_false_positive(spark):
    rows = _rows(spark, [("x", 2), ("x", 9)])
    got = {r.cls: r.false_positives for r in fp_report(rows, domain=RATING_DOMAIN).collect()}
    assert got[2] == 1 and got[9] == 1


def test_all_rows_in_one_class_rate_is_null(spark):
    rows = _rows(spark, [("a", 4), ("b", 4)])
    got = {r.cls: r for r in fp_report(rows, domain=RATING_DOMAIN).collect()}
    assert got[4].fp_rate is None
    assert got[5].fp_rate == 0.0 or got[5].false_positives > 0


def test_null_keys_and_classes_left_out(spark):
    rows = _rows(spark, [("a", 4), (None, 4), ("b", None)])
    got = {r.cls: r.n for r in fp_report(rows, domain=RATING_DOMAIN).collect()}
    assert got[4] == 1 and sum(got.values()) == 1


def test_string_classes(spark):
    data = [(f"u{i % 30}", ["view", "click", "buy"][i % 3]) for i in range(120)]
    df = spark.createDataFrame(data, "key string, cls string")
    got = {r.cls: tuple(r)[1:] for r in fp_report(df, p=0.1).collect()}
    want = model_report(data, 0.1, "murmur3")
    assert {c: v[:4] for c, v in got.items()} == {c: v[:4] for c, v in want.items()}


def test_strategies_give_the_same_report(spark):
    data = [(f"t{i}", i % 10 + 1) for i in range(500)]
    a = fp_report(_rows(spark, data), domain=RATING_DOMAIN, strategy="broadcast").collect()
    b = fp_report(_rows(spark, data), domain=RATING_DOMAIN, strategy="shuffle").collect()
    assert sorted(a) == sorted(b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_probe_broadcasts_and_has_no_row_udf(spark):
    data = [(f"t{i}", i % 10 + 1) for i in range(50)]
    plan = _plan(fp_report(_rows(spark, data), domain=RATING_DOMAIN))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan
    md5 = _plan(fp_report(_rows(spark, data), family="md5", domain=RATING_DOMAIN))
    assert "ArrowEvalPython" not in md5 and "BatchEvalPython" not in md5


def test_counts_tsv_round_trip(spark, scratch):
    counts = spark.createDataFrame([(1, 5), (3, 7)], "cls int, n bigint")
    path = os.path.join(scratch, "counts")
    write_tsv(counts, path)
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "part-*")))
    assert sorted(text.split()) == sorted("1 5 3 7".split())
    got = {r.cls: r.n for r in read_counts_tsv(spark, path).collect()}
    assert got == {1: 5, 2: 0, 3: 7, **{c: 0 for c in range(4, 11)}}


def test_rates_file_is_one_ordered_file(spark, scratch):
    rep = spark.createDataFrame([(c, None if c == 4 else c / 100) for c in (3, 1, 2, 4, 10, 5, 6, 7, 8, 9)],
                                "cls int, fp_rate double")
    path = os.path.join(scratch, "rates")
    write_rates_tsv(rep, path)
    write_rates_tsv(rep, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert [ln.split("\t")[0] for ln in lines] == [str(c) for c in range(1, 11)]
    assert lines[3] == "4\t"
    back = read_rates_tsv(spark, path).collect()
    assert [(r.line_no, r.cls) for r in back] == [(i, i) for i in range(1, 11)]
    assert back[3].fp_rate is None and back[1].fp_rate == pytest.approx(0.02)


LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark):
    # Made-up export lines: a header, a blank, repeats and a key in two classes.
    raw = ["title_id\trating\tvotes", ""] + [f"tt{i:09d}\t{(i % 91 + 10) / 10:.1f}\t{i}" for i in range(600)]
    raw += ["tt000000001\t9.0", "tt000000001\t9.0"]
    return spark.createDataFrame([("f1", i + 1, ln) for i, ln in enumerate(raw)], LINE_SCHEMA)


def test_rate_report_job_outputs(spark, scratch):
    lines = _lines(spark)
    out = os.path.join(scratch, "job")
    rep = exports.rate_report_job(lines, out)
    assert rep.count() == 10
    q = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted(r.reason for r in q) == ["bad_rating", "blank"]
    assert read_rates_tsv(spark, os.path.join(out, "rates")).count() == 10
    rows = exports.rl.well_formed(lines).collect()
    want = model_report([(r.key, r.cls) for r in rows], 0.01, "murmur3", RATING_DOMAIN)
    assert {r.cls: r.false_positives for r in rep.collect()} == {c: v[3] for c, v in want.items()}


def test_count_job_and_rerun_over_stopped_run(spark, scratch):
    lines = _lines(spark)
    paths = {k: os.path.join(scratch, k) for k in ("counts_path", "filters_path", "results_path")}
    # outputs of an earlier run that stopped midway, with an extra class and a stray file
    write_tsv(spark.createDataFrame([(c, 1) for c in range(1, 12)], "cls int, n bigint"), paths["counts_path"])
    spark.createDataFrame([(11, 0, 1)], "cls int, word_idx bigint, word bigint").write.partitionBy("cls") \
        .parquet(os.path.join(paths["filters_path"], "words"))
    first = sorted(exports.count_job(lines, **paths).collect())
    again = sorted(exports.count_job(lines, **paths).collect())
    assert first == again
    stored = spark.read.parquet(os.path.join(paths["filters_path"], "words"))
    assert {r.cls for r in stored.select("cls").distinct().collect()} <= set(range(1, 11))
    rows = exports.rl.well_formed(lines).collect()
    want = model_report([(r.key, r.cls) for r in rows], 0.4, "murmur2", RATING_DOMAIN)
    assert {r.cls: (r.n, r.m, r.k, r.false_positives) for r in first} == {c: v[:4] for c, v in want.items()}
    results = read_counts_tsv(spark, paths["results_path"], value="false_positives").collect()
    assert len(results) == 10


def test_stopped_rerun_leaves_no_old_results(spark, scratch, monkeypatch):
    lines = _lines(spark)
    paths = {k: os.path.join(scratch, k) for k in ("counts_path", "filters_path", "results_path", "quarantine_path")}
    exports.count_job(lines, **paths)

    def stop(*_):
        raise RuntimeError("stopped after the counts")

    monkeypatch.setattr(exports, "build_stage", stop)
    with pytest.raises(RuntimeError):
        exports.count_job(lines, **paths)
    assert read_counts_tsv(spark, paths["counts_path"], domain=None).count() > 0
    assert read_counts_tsv(spark, paths["results_path"], domain=None).count() == 0
    with pytest.raises(ValueError, match="no filters"):
        exports.probe_stage(exports.rl.well_formed(lines), paths["filters_path"], paths["results_path"])


def test_snapshot_report_matches_model_on_odd_tables(spark, data_dir):
    """The murmur3 snapshot report over the small tables with nulls and repeats, against the model."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    from sieveworks.plans import snapshot as jobs
    got = {r.cls: (r.n, r.m, r.k, r.false_positives) for r in jobs.fp_rate_report_snapshot(spark, odd).collect()}
    s = read_table(spark, odd, "title_ratings").collect()
    rows = []
    for r in s:
        x = r.average_rating
        if x is None or x != x:
            continue
        from conftest import half_up
        c = half_up(x) if x >= 0 else -half_up(-x)
        if 1 <= c <= 10:
            rows.append((r.title_id, c))
    want = model_report(rows, 0.01, "murmur3", RATING_DOMAIN)
    assert got == {c: v[:4] for c, v in want.items()}


def test_join_probe_with_filters_of_different_k(spark):
    """A bank whose filters use different numbers of hashes (a sweep over p), probed both ways."""
    from sieveworks.operators.sizing import class_counts, size_filters
    from sieveworks.session import materialize_small
    data = [(f"t{i}", i % 4 + 1) for i in range(300)]
    rows = _rows(spark, data)
    counts = class_counts(rows, "cls")
    params = materialize_small(size_filters(counts, 0.4).unionByName(size_filters(counts, 0.01)))
    assert {r.k for r in params.collect()} == {1, 7}
    a = sorted(exports._multi_filter_rates(rows, params, ("p", "cls"), strategy="broadcast").collect())
    b = sorted(exports._multi_filter_rates(rows, params, ("p", "cls"), strategy="shuffle").collect())
    assert a == b
    for p in (0.4, 0.01):
        want = model_report(data, p, "murmur3")
        assert {r.cls: r.false_positives for r in a if r.p == p} == {c: v[3] for c, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimate_and_semijoin_bounds(spark, data_dir, folder):
    """The fill estimate stays within max(5, 3%) of the exact count; the semijoin loses no member."""
    from pyspark.sql import functions as F
    from sieveworks.operators.snapshot import snapshot_class_rows
    from sieveworks.plans import snapshot as jobs
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    est = {r.cls: r.est_distinct for r in exports.estimated_distinct_keys(spark, base).collect()}
    lines = read_table(spark, base, "rating_lines")
    exact = {r.cls: r.d for r in exports.rl.well_formed(lines).groupBy("cls")
             .agg(F.count_distinct("key").alias("d")).collect()}
    for c in range(1, 11):
        assert abs(est[c] - exact.get(c, 0)) <= max(5, 0.03 * exact.get(c, 0))
    out = jobs.bloom_semijoin_updates(spark, base)
    members = (snapshot_class_rows(read_table(spark, base, "title_ratings")).where("cls = 10")
               .select(F.col("key").alias("title_id")).distinct())
    feed = read_table(spark, base, "rating_updates").where(F.col("title_id").isNotNull())
    assert out.join(members, "title_id", "left_semi").count() == feed.join(members, "title_id", "left_semi").count()
    strangers = feed.join(members, "title_id", "left_anti").count()
    assert out.join(members, "title_id", "left_anti").count() <= 0.02 * strangers + 10
    assert out.where(F.col("title_id").isNull()).count() == 0


def test_hot_key_holding_a_third_of_rows(spark):
    """One key in a third of all rows: results match the model and build and upsert pre-aggregate."""
    data = [("hot", 3)] * 300 + [(f"k{i}", i % 10 + 1) for i in range(600)]
    rows = _rows(spark, data)
    got = {r.cls: (r.n, r.m, r.k, r.false_positives) for r in fp_report(rows, domain=RATING_DOMAIN).collect()}
    want = model_report(data, 0.01, "murmur3", RATING_DOMAIN)
    assert got == {c: v[:4] for c, v in want.items()}
    bank, _, _ = bank_from_rows(rows, 0.01, "murmur3", RATING_DOMAIN)
    plan = _plan(bank.words)
    assert "partial_bit_or" in plan
    from datetime import datetime, timezone
    from sieveworks.operators.snapshot import upsert_ratings
    snap = spark.createDataFrame([("hot", 5.0, 1, datetime(2026, 1, 1, tzinfo=timezone.utc))],
                                 "title_id string, average_rating double, num_votes bigint, updated_at timestamp")
    feed = spark.createDataFrame(
        [(i, "hot", float(i % 10), i, datetime(2026, 1, 2, tzinfo=timezone.utc), datetime(2026, 1, 2, tzinfo=timezone.utc), "web")
         for i in range(300)],
        "update_id bigint, title_id string, average_rating double, num_votes bigint, event_time timestamp, "
        "ingest_time timestamp, source string")
    up = upsert_ratings(snap, feed)
    assert "partial_max" in _plan(up)
    assert [(r.title_id, r.num_votes) for r in up.collect()] == [("hot", 299)]


def test_calibration_measures_no_more_filters_than_a_broadcast_holds(spark, monkeypatch):
    """Rounds measured a few filters at a time end like rounds measured all at once."""
    rows = spark.createDataFrame([(f"tt{i % 700}", 1 + i % 3 + i % 2) for i in range(2000)], "key string, cls int")
    sizes, pairs = [], exports.foreign_pairs
    monkeypatch.setattr(exports, "foreign_pairs", lambda d, bank, prof, *a, **kw: sizes.append(prof.dense_bytes) or pairs(d, bank, prof, *a, **kw))
    at_once = sorted(exports.calibrated_sizes(rows).collect())
    assert len(sizes) == 1
    limit = sizes.pop() // 4
    assert sorted(exports.calibrated_sizes(rows, limit).collect()) == at_once
    assert len(at_once) == 4 and len(sizes) > 1 and max(sizes) <= limit
