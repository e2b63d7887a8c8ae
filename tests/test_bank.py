"""Building, merging, storing, probing and inspecting banks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sieveworks.operators import inspect as ins
from sieveworks.operators.bank import Bank, normalise_words, profile
from sieveworks.operators.build import add_keys, build_filters, merge_filters, with_digest
from sieveworks.operators.evaluate import bank_from_rows, false_positive_counts
from sieveworks.operators.probe import foreign_pairs, might_contain, probe_all
from sieveworks.operators.sizing import RATING_DOMAIN, class_counts, rating_class, size_filters
from sieveworks.sources.bank_store import bank_from_tables, load_filters, save_filters

from conftest import model_accepts, model_bank, words_to_bits

# The 16-row bank: keys tt0000001..tt0000016 take these ratings in order.
RATINGS_16 = [1.0, 1.4, 1.5, 2.5, 4.4, 4.5, 5.4, 6.0, 6.5, 7.0, 7.4, 7.5, 8.4, 8.5, 9.5, 10.0]
# Per class: murmur3 m, set bits, false positives at p = 0.01; murmur2 m, set bits, false positives at p = 0.4.
BANK_16 = {
    1: (19, {0, 1, 5, 7, 8, 10, 12, 14, 15, 17, 18}, 0, 4, {0, 2}, 9),
    2: (10, {0, 1, 2, 3, 8, 9}, 1, 2, {1}, 4),
    3: (10, {3, 4, 5, 8, 9}, 0, 2, {0}, 10),
    4: (10, {4, 5, 7, 8, 9}, 0, 2, {1}, 4),
    5: (19, {1, 2, 5, 7, 8, 9, 11, 12, 13, 16, 18}, 0, 4, {1, 2}, 6),
    6: (10, {4, 5, 6, 7, 8}, 0, 2, {0}, 10),
    7: (29, {1, 2, 3, 4, 7, 8, 9, 12, 13, 19, 20, 21, 22, 23, 24, 26, 28}, 0, 6, {0, 5}, 3),
    8: (19, {2, 4, 5, 6, 8, 9, 10, 11, 15, 18}, 0, 4, {0}, 4),
    9: (10, {1, 4, 5, 6, 7}, 0, 2, {0}, 10),
    10: (19, {2, 3, 6, 7, 10, 11, 12, 13, 14, 18}, 0, 4, {2, 3}, 5),
}


def rows16(spark):
    data = [(f"tt{i + 1:07d}", r) for i, r in enumerate(RATINGS_16)]
    df = spark.createDataFrame(data, "key string, rating double")
    return df.select("key", rating_class("rating").alias("cls"))


@pytest.mark.parametrize("family,p,col_m,col_bits", [("murmur3", 0.01, 0, 1), ("murmur2", 0.4, 3, 4)])
def test_sixteen_row_bank(spark, family, p, col_m, col_bits):
    bank, _, _ = bank_from_rows(rows16(spark), p, family, RATING_DOMAIN)
    ms = {r.cls: r.m for r in bank.params.collect()}
    bits = words_to_bits([(r.cls, r.word_idx, r.word) for r in bank.words.collect()])
    for c, exp in BANK_16.items():
        assert ms[c] == exp[col_m]
        assert bits.get(c, set()) == exp[col_bits]


def test_build_matches_model_and_partitioning(spark):
    data = [(f"k{i % 37}", (i * 7) % 5 + 1) for i in range(400)] + [("", 2), ("é", 3)]
    df = spark.createDataFrame(data, "key string, cls int")
    params = size_filters(class_counts(df, "cls"), 0.05)
    a = build_filters(df.repartition(1), params).collect()
    b = build_filters(df.repartition(7, "key"), params).collect()
    assert sorted(a) == sorted(b)
    model = model_bank(data, 0.05, "murmur3")
    assert words_to_bits([(r.cls, r.word_idx, r.word) for r in a]) == {c: e[3] for c, e in model.items()}


def test_empty_key_sets_bit_zero(spark):
    df = spark.createDataFrame([("", 1)], "key string, cls int")
    for family in ("murmur3", "murmur2"):
        params = size_filters(class_counts(df, "cls"), 0.01, family)
        w = build_filters(df, params).collect()
        assert words_to_bits([(r.cls, r.word_idx, r.word) for r in w]) == {1: {0}}


def _bank(spark, data, p=0.01, family="murmur3"):
    df = spark.createDataFrame(data, "key string, cls int")
    params = size_filters(class_counts(df, "cls", RATING_DOMAIN), p, family)
    return Bank(params, build_filters(df, params)), df


def test_no_false_negatives_and_strategies_agree(spark):
    data = [(f"t{i}", i % 10 + 1) for i in range(300)] + [(f"t{i}", 3) for i in range(20)]
    bank, df = _bank(spark, data)
    probes = df.unionByName(spark.createDataFrame([("zzz", 2), (None, 1), ("t1", None), ("t1", 42)],
                                                  "key string, cls int"))
    b = might_contain(probes, bank, strategy="broadcast").collect()
    s = might_contain(probes, bank, strategy="shuffle").collect()
    def key(r):
        return (str(r.key), str(r.cls), str(r.hit))
    assert sorted(b, key=key) == sorted(s, key=key)
    assert len(b) == probes.count()
    members = {(r.key, r.cls) for r in df.collect()}
    for r in b:
        if (r.key, r.cls) in members:
            assert r.hit is True
        if r.key is None or r.cls is None:
            assert r.hit is None
        if r.cls == 42:
            assert r.hit is False


def test_probe_all_strategies_agree(spark):
    data = [(f"t{i}", i % 10 + 1) for i in range(200)]
    bank, df = _bank(spark, data, p=0.3)
    b = probe_all(df, bank, strategy="broadcast").groupBy("key", "f_cls").count().collect()
    s = probe_all(df, bank, strategy="shuffle").groupBy("key", "f_cls").count().collect()
    assert sorted(b) == sorted(s)
    model = model_bank(data, 0.3, "murmur3", RATING_DOMAIN)
    expected = sorted((k, c, 1) for k, _ in data for c, e in model.items() if model_accepts(e, k, "murmur3"))
    assert sorted(tuple(r) for r in b) == expected


def test_merge_properties(spark):
    a_data = [(f"a{i}", i % 3 + 1) for i in range(50)]
    b_data = [(f"b{i}", i % 3 + 1) for i in range(50)]
    both = spark.createDataFrame(a_data + b_data, "key string, cls int")
    params = size_filters(class_counts(both, "cls"), 0.01)
    A = Bank(params, build_filters(spark.createDataFrame(a_data, "key string, cls int"), params))
    B = Bank(params, build_filters(spark.createDataFrame(b_data, "key string, cls int"), params))
    U = build_filters(both, params).collect()
    ab = merge_filters(A, B).words.collect()
    ba = merge_filters(B, A).words.collect()
    aa = merge_filters(A, A).words.collect()
    assert sorted(ab) == sorted(ba) == sorted(U)
    assert sorted(aa) == sorted(A.words.collect())
    abc = merge_filters(merge_filters(A, B), A).words.collect()
    assert sorted(abc) == sorted(U)


def test_merge_rejects_unlike_filters(spark):
    bank, _ = _bank(spark, [("a", 1), ("b", 2)])
    other = Bank(bank.params.withColumn("m", F.col("m") + 1), bank.words)
    with pytest.raises(ValueError, match="different shapes"):
        merge_filters(bank, other)


def test_add_keys_keeps_shape_and_grows_n(spark):
    bank, _ = _bank(spark, [("a", 1), ("b", 2)])
    more = spark.createDataFrame([("c", 1), ("d", 1), ("e", 11)], "key string, cls int")
    grown = add_keys(bank, more)
    p0 = {r.cls: (r.m, r.k, r.n) for r in bank.params.collect()}
    p1 = {r.cls: (r.m, r.k, r.n) for r in grown.params.collect()}
    assert p1[1] == (p0[1][0], p0[1][1], p0[1][2] + 2) and p1[2] == p0[2]
    flags = might_contain(more, grown).collect()
    assert [r.hit for r in flags if r.cls == 1] == [True, True]


def test_save_load_round_trip_and_subset(spark, scratch):
    bank, _ = _bank(spark, [(f"t{i}", i % 10 + 1) for i in range(100)])
    path = os.path.join(scratch, "bank")
    save_filters(bank, path)
    save_filters(bank, path)
    loaded = load_filters(spark, path)
    assert sorted(loaded.words.collect()) == sorted(bank.words.collect())
    assert sorted(loaded.params.collect()) == sorted(bank.params.collect())
    part = load_filters(spark, path, classes=[3])
    assert {r.cls for r in part.words.collect()} == {3}


def test_unreadable_bank_raises(spark, scratch):
    with pytest.raises(IOError):
        load_filters(spark, os.path.join(scratch, "missing"))


def _damaged(spark):
    # A made-up damaged bank: repeats, a conflict, a zero word, stray bits and a word past the end.
    params = spark.createDataFrame([(1, 10, 0.01, 70, 7, "murmur3"), (2, 1, 0.01, 99, 7, "murmur3")],
                                   "cls int, n bigint, p double, m bigint, k int, hash_family string")
    words = spark.createDataFrame(
        [(1, 0, 5), (1, 0, 5), (1, 0, 8), (1, 1, 0), (1, 1, (1 << 6) | 1), (1, 3, 1), (2, 0, -1 << 63)],
        "cls int, word_idx bigint, word bigint")
    return params, words


def test_load_normalises_and_reports_stray_bits(spark):
    params, words = _damaged(spark)
    bank = bank_from_tables(params, words)
    assert sorted(tuple(r) for r in bank.words.collect()) == [(1, 0, 13), (1, 1, 1), (2, 0, -1 << 63)]
    assert {r.cls: r.stray_bits for r in bank.cleared.collect()} == {1: 2, 2: 0}


def test_load_rejects_bad_params(spark):
    params, words = _damaged(spark)
    with pytest.raises(ValueError):
        bank_from_tables(params.withColumn("k", F.lit(0)), words)
    with pytest.raises(ValueError):
        bank_from_tables(params.withColumn("hash_family", F.lit("crc")), words)


def test_validate_and_describe_damaged_bank(spark):
    params, words = _damaged(spark)
    v = {r.cls: r for r in ins.validate_stored_bank(params, words).collect()}
    assert (v[1].stored_rows, v[1].repeated_rows, v[1].conflicting_words, v[1].zero_words) == (6, 1, 2, 1)
    assert (v[1].words_past_end, v[1].stray_bits) == (1, 1)
    assert v[2].sized_ok is False and v[1].sized_ok is False
    d = {r.cls: r for r in ins.describe_filters(params, words).collect()}
    assert (d[1].bits_set, d[1].used_length, d[1].stray_bits) == (4, 65, 2)
    assert (d[2].bits_set, d[2].used_length) == (1, 64)


def test_bit_63_word_probes_true(spark):
    # One filter of m = 64 whose only set bit is 63: the stored word is negative.
    params = spark.createDataFrame([(1, 1, 0.5, 64, 1, "murmur3")],
                                   "cls int, n bigint, p double, m bigint, k int, hash_family string")
    words = spark.createDataFrame([(1, 0, -1 << 63)], "cls int, word_idx bigint, word bigint")
    bank = bank_from_tables(params, words)
    from sieveworks.functions.murmur import chain_of
    key = next(f"x{i}" for i in range(10000) if chain_of(f"x{i}", "murmur3", 1)[0] % 64 == 63)
    probe = spark.createDataFrame([(key, 1)], "key string, cls int")
    for strategy in ("broadcast", "shuffle"):
        assert might_contain(probe, bank, strategy=strategy).first().hit is True
    assert [r.bit for r in ins.filter_bits(bank).collect()] == [63]


def test_compare_filters(spark):
    bank, _ = _bank(spark, [("a", 1), ("b", 2)])
    same = ins.compare_filters(bank, bank).collect()
    assert all(r.same and r.changed_words == 0 for r in same)
    grown = add_keys(bank, spark.createDataFrame([("zz", 1)], "key string, cls int"))
    diff = {r.cls: r for r in ins.compare_filters(bank, grown).collect()}
    assert diff[2].same is True
    assert diff[1].same is False and diff[1].changed_words >= 1


def test_profile_and_normalise(spark):
    bank, _ = _bank(spark, [("a", 1), ("b", 2)])
    prof = profile(bank.params)
    assert prof.filters == 10 and prof.k_max == 7 and prof.family == "murmur3"
    assert sorted(normalise_words(bank.params, bank.words).collect()) == sorted(bank.words.collect())


def test_last_word_masks_for_every_tail_length(spark):
    # filters whose last word holds 1..64 bits, every stored bit set, plus one word past the end
    rows, params = [], []
    for r in range(1, 65):
        m = 64 + r
        params.append((r, 1, 0.5, m, 1, "murmur3"))
        rows += [(r, 0, -1), (r, 1, -1), (r, 2, -1)]
    p = spark.createDataFrame(params, "cls int, n bigint, p double, m bigint, k int, hash_family string")
    w = spark.createDataFrame(rows, "cls int, word_idx bigint, word bigint")
    d = {x.cls: x for x in ins.describe_filters(p, w).collect()}
    for r in range(1, 65):
        assert (d[r].bits_set, d[r].used_length, d[r].stray_bits) == (64 + r, 64 + r, 128 - r)
    bank = bank_from_tables(p, w)
    got = {x.cls: x for x in bank.words.where("word_idx = 1").collect()}
    assert got[63].word == (1 << 63) - 1 and got[64].word == -1 and got[1].word == 1


def test_pairs_are_ruled_out_by_any_share_of_the_words(spark):
    """The join probe agrees with the broadcast probe however few words it may broadcast, and counts rows by their multiplicity."""
    rows = spark.createDataFrame([(f"tt{i % 900}", 1 + i % 4) for i in range(1500)], "key string, cls int")
    bank, prof, keyed = bank_from_rows(rows, 0.05, "murmur3")
    each = with_digest(keyed, prof.family, prof.k_max).select("cls", "_digest")
    twice = each.selectExpr("*", "2L AS _mult")

    def counts(digested, **how):
        return {r.cls: r.false_positives for r in false_positive_counts(foreign_pairs(digested, bank, prof, weighted=True, **how), bank.params).collect()}

    expected = counts(each, strategy="broadcast")
    assert sum(expected.values()) > 0
    for limit in (1, prof.dense_bytes // 3, prof.dense_bytes):
        assert counts(twice, strategy="shuffle", limit=limit) == {c: 2 * n for c, n in expected.items()}
