"""Preparation steps."""

import math

import pytest

from shelfwise.operators import prepare, stats


def test_drop_columns_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, "a")], "id int, t string")
    assert prepare.drop_columns(df, ["t", "missing"]).columns == ["id"]


def test_fill_and_keep_positive(spark):
    df = spark.createDataFrame([("A", None, 1.0), ("B", "x", float("nan")), ("C", "y", -2.0)],
                               "asin string, t string, p double")
    filled = prepare.fill_missing(df, {"t": " "})
    assert [r.t for r in filled.orderBy("asin").collect()] == [" ", "x", "y"]
    assert [r.asin for r in prepare.keep_positive(df, "p").collect()] == ["A"]


def test_cast_price_bad_text_is_null(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",)], "price string")
    assert [r.price for r in prepare.cast_price(df).collect()] == [1.5, None]


def test_union_keeps_duplicates_and_distinct_counts_null_once(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "id int, k string")
    both = prepare.union_all([a, a])
    assert both.count() == 4
    assert prepare.distinct_keys(both, ["k"]).count() == 2


def test_pearson_from_sums_matches_moments(spark):
    df = spark.createDataFrame([(4.0, 2.5), (1.0, 2.0), (5.0, 3.0), (2.0, 2.0)], "x double, y double")
    r = prepare.pearson_from_sums(stats.moment_sums(df, "x", "y")).first()["r"]
    assert r == pytest.approx(10 / math.sqrt(110))
    assert r == pytest.approx(stats.pearson(df, "x", "y").first()["r"])
