"""Classes, sizing, and the parsing of raw export lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieveworks.operators.sizing import (RATING_DOMAIN, class_counts, rating_class, size_filters,
                                         valid_rating_rows)
from sieveworks.sources import rating_lines as rl

from conftest import model_size

LINES = "file_name string, line_no bigint, line string"


@pytest.mark.parametrize("n,m1,k1,m4,k4", [
    (1, 10, 7, 2, 1), (2, 19, 7, 4, 1), (10, 96, 7, 19, 1), (1000, 9585, 7, 1907, 1),
    (1000000, 9585058, 7, 1907139, 1)])
def test_sizing_vectors(spark, n, m1, k1, m4, k4):
    counts = spark.createDataFrame([(1, n)], "cls int, n bigint")
    a = size_filters(counts, 0.01).first()
    b = size_filters(counts, 0.4, "murmur2").first()
    assert (a.m, a.k, b.m, b.k) == (m1, k1, m4, k4)
    assert model_size(n, 0.01) == (m1, k1)


def test_empty_class_and_large_p(spark):
    counts = spark.createDataFrame([(1, 0), (2, 1)], "cls int, n bigint")
    r = {x.cls: (x.m, x.k) for x in size_filters(counts, 0.8).collect()}
    assert r == {1: (1, 1), 2: (1, 1)}
    for bad in (0.0, 1.0, -0.1, 1.5):
        with pytest.raises(ValueError):
            size_filters(counts, bad)


def test_rating_class_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(6.5,), (-2.5,), (7.45,), (1.4,), (float("nan"),), (None,), (12.3,)], "r double")
    got = [x.c for x in df.select(rating_class("r").alias("c")).collect()]
    assert got == [7, -3, 7, 1, None, None, 12]


def test_valid_rows_drop_nan_null_and_out_of_range(spark):
    df = spark.createDataFrame([("a", 0.4), ("b", 10.4), ("c", float("nan")), ("d", None), ("e", 10.5), ("f", 1.0)],
                               "title_id string, average_rating double")
    got = sorted((x.title_id, x.cls) for x in valid_rating_rows(df).collect())
    assert got == [("b", 10), ("f", 1)]


def test_class_counts_complete_domain(spark):
    df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "cls int")
    got = {x.cls: x.n for x in class_counts(df, "cls", RATING_DOMAIN).collect()}
    assert got == {1: 2, 2: 0, 3: 1, **{c: 0 for c in range(4, 11)}}


# Made-up export lines exercising every rejection reason and the tricky accepted forms.
ODD_LINES = [
    ("title_id\trating\tvotes", "bad_rating", None),
    ("", "blank", None),
    ("  \t ", "blank", None),
    ("tt1", "no_rating", None),
    ("tt1\r", "no_rating", None),
    ("tt1\tNaN", "bad_rating", None),
    ("tt1\t\\N", "bad_rating", None),
    ("tt1\tn/a", "bad_rating", None),
    ("tt1\tInfinity", "bad_rating", None),
    ("tt1\t", "bad_rating", None),
    ("tt1\t7,5", "bad_rating", None),
    ("tt1\t\u00a07.5", "bad_rating", None),
    ("tt1\t 7.5", None, 8),
    ("tt1\t0", "out_of_range", None),
    ("tt1\t0.4", "out_of_range", None),
    ("tt1\t10.5", "out_of_range", None),
    ("tt1\t-3.2", "out_of_range", None),
    ("tt1\t1E50", "out_of_range", None),
    ("tt1\t6.5", None, 7),
    ("tt1\t7.45", None, 7),
    ("tt1\t7.49999999", None, 7),
    ("tt1\t7.5000001", None, 8),
    ("tt1\t7.50", None, 8),
    ("tt1\t7.3E0", None, 7),
    ("tt1\t 7.5 \t12", None, 8),
    ("tt1\t7.5\r", None, 8),
    ("tt1\t7.5\t12\textra", None, 8),
    ("tt1\t+9.9", None, 10),
    ("tt1\t.6", None, 1),
    (" tt1 \t5.0", None, 5),
]


def _odd_frame(spark):
    return spark.createDataFrame([("f", i + 1, line) for i, (line, _, _) in enumerate(ODD_LINES)], LINES)


def test_reasons_and_classes(spark):
    got = {x.line_no: (x.reason, x.cls, x.key) for x in rl.classify(_odd_frame(spark)).collect()}
    for i, (line, reason, cls) in enumerate(ODD_LINES):
        assert got[i + 1][:2] == (reason, cls), line
    assert got[len(ODD_LINES)][2] == " tt1 "


def test_rating_is_exact_decimal(spark):
    rows = rl.parse_rating_lines(_odd_frame(spark), on_malformed="drop").collect()
    by_line = {x.line_no: x for x in rows}
    line_of = {line: i + 1 for i, (line, _, _) in enumerate(ODD_LINES)}
    assert str(by_line[line_of["tt1\t7.45"]].rating) == "7.450000000000000000"
    assert str(by_line[line_of["tt1\t7.3E0"]].rating) == "7.300000000000000000"
    assert len(rows) == sum(1 for _, r, _ in ODD_LINES if r is None)


def test_parse_fails_by_default(spark):
    with pytest.raises(Exception, match="malformed"):
        rl.parse_rating_lines(_odd_frame(spark)).collect()


def test_header_option(spark):
    df = spark.createDataFrame([("f", 1, "title_id\trating"), ("f", 2, "tt1\t5.0")], LINES)
    assert [x.key for x in rl.parse_rating_lines(df, header=True).collect()] == ["tt1"]


def test_validation_counts_add_up(spark):
    rep = rl.validation_report(_odd_frame(spark)).collect()
    assert sum(x.lines for x in rep) == len(ODD_LINES)
    got = {x.reason: x.lines for x in rep}
    assert got["ok"] == sum(1 for _, r, _ in ODD_LINES if r is None)
    assert got["blank"] == 2 and got["no_rating"] == 2


def test_quarantine_keeps_lines_unchanged(spark):
    q = rl.quarantine(_odd_frame(spark)).collect()
    assert {x.line for x in q} == {line for line, r, _ in ODD_LINES if r is not None}


def test_split_selection_is_not_inlined_into_a_filter(spark):
    df = rl.well_formed(_odd_frame(spark).repartition(3)).where(F.col("cls") > 0)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the parsing sits above the exchange, inside one generator step
    assert "Generate" in plan and plan.index("Generate") < plan.index("Repartition")
