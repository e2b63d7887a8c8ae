"""Inputs beyond the usual range: long keys and ratings, large filters, damaged and mismatched banks."""

from __future__ import annotations

import pytest

from sieveworks.operators.bank import Bank
from sieveworks.operators.build import merge_filters
from sieveworks.operators.inspect import describe_filters, filter_bits
from sieveworks.operators.positions import chain_positions
from sieveworks.plans import exports
from sieveworks.sources.rating_lines import HEADER, classify, parse_rating_lines
from sieveworks.sources.tables import orders_as_ratings


def test_long_order_keys_stay_whole(spark):
    orders = spark.createDataFrame([(12345678, 1.0), (12345679, 1.0), (12, 1.0)], "o_orderkey long, o_totalprice double")
    assert {r.key for r in orders_as_ratings(orders).collect()} == {"tt12345678", "tt12345679", "tt0000012"}


def test_positions_past_two_to_the_31(spark):
    m = 5_000_000_001
    rows = chain_positions(spark.createDataFrame([("tt1",)], "key string"), "key", "murmur3", m, 3).orderBy("i").collect()
    assert [r.position for r in rows] == [r.h % m for r in rows]


def test_text_with_header_keeps_other_rows(spark):
    lines = spark.createDataFrame([("f", None, HEADER), ("f", None, "tt1\t7.5\t3")], "file_name string, line_no long, line string")
    assert [r.key for r in parse_rating_lines(lines, header=True).collect()] == ["tt1"]


@pytest.mark.parametrize("rating, cls, reason", [
    ("7.4" + "9" * 40, 7, None), ("7.5" + "0" * 40, 8, None), ("7.5\u0085", None, "bad_rating")])
def test_odd_ratings(spark, rating, cls, reason):
    row = classify(spark.createDataFrame([(f"tt1\t{rating}",)], "line string")).first()
    assert (row.cls, row.reason) == (cls, reason)


def _bank(spark, cls, m, family):
    params = spark.createDataFrame([(cls, 1, 0.01, m, 1, family)], "cls int, n long, p double, m long, k int, hash_family string")
    return Bank(params, spark.createDataFrame([(cls, 0, 1)], "cls int, word_idx long, word long"))


def test_later_banks_must_agree_too(spark):
    with pytest.raises(ValueError, match="different shapes"):
        merge_filters(_bank(spark, 1, 10, "murmur3"), _bank(spark, 2, 10, "murmur3"), _bank(spark, 2, 99, "murmur2"))


def test_negative_words_hold_no_bits(spark):
    bank = _bank(spark, 1, 10, "murmur3")
    words = bank.words.union(spark.createDataFrame([(1, -1, 1)], "cls int, word_idx long, word long"))
    assert [r.bit for r in filter_bits(Bank(bank.params, words)).collect()] == [0]
    assert describe_filters(bank.params, words).first().bits_set == 1


def test_count_job_reads_a_folder_of_export_files(spark, scratch):
    lines = ["title_id\trating\tvotes", *(f"tt{i}\t{1 + i % 9}.2\t5" for i in range(60)), "tt1\tn/a"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(scratch + "/exports")
    report = exports.count_job_over_files(spark, scratch + "/exports", *(f"{scratch}/{d}" for d in ("counts", "filters", "results")))
    assert {r.cls: r.n for r in report.collect()} == {c: sum(1 + i % 9 == c for i in range(60)) for c in range(1, 11)}
    assert spark.read.parquet(scratch + "/results_quarantine").count() == 2
