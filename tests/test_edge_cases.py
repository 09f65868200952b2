"""Edge cases of the tokenizer, the scores and the correlation."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import stats, text
from shelfwise.schemas import BOOKS


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "asin string, reviewText string")


def test_whitespace_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(" a\tb\n\x0bc  ",), ("",), (None,)], "t string")
    from shelfwise.functions.text import whitespace_tokens
    got = [r[0] for r in df.select(whitespace_tokens(F.col("t"))).collect()]
    assert got == [["", "a", "b", "c", ""], [""], None]


def test_word_in_every_document_has_idf_zero(spark):
    counts = text.term_counts(text.tokenize(_reviews(spark, [("A", "x y"), ("B", "x")])))
    idf = {r.word: r.idf for r in text.inverse_document_frequency(counts).collect()}
    assert idf["x"] == 0.0
    assert idf["y"] == pytest.approx(math.log(2))


def test_null_asin_counts_as_document_but_has_no_rows(spark):
    reviews = _reviews(spark, [(None, "x"), ("A", "x y")])
    scores = text.review_tfidf(reviews).collect()
    assert {r.asin for r in scores} == {"A"}
    idf = {r.word: r.idf for r in scores}
    assert idf["x"] == 0.0 and idf["y"] == pytest.approx(math.log(2))


def test_idf_table_has_one_row_per_word(spark):
    counts = text.term_counts(text.tokenize(_reviews(spark, [("A", "x"), ("B", "x"), ("C", "x z")])))
    words = [r.word for r in text.inverse_document_frequency(counts).collect()]
    assert sorted(words) == ["x", "z"]


def _books(spark, prices):
    rows = [(f"d{i}", a, None, None, None, p, None, None, None, None) for i, (a, p) in enumerate(prices)]
    return spark.createDataFrame(rows, BOOKS)


def test_unusable_prices_are_left_out(spark):
    books = _books(spark, [("A", float("nan")), ("B", 0.0), ("C", -1.0), ("D", None), ("E", 0.99)])
    prices = stats.clean_prices(books).collect()
    assert [(r.asin, float(r.price)) for r in prices] == [("E", 0.9900000095367432)]


def test_non_numeric_price_text_is_dropped(spark):
    books = spark.createDataFrame([("d1", "A", "n/a"), ("d2", "B", "2.5")], "_id string, asin string, price string")
    assert [r.asin for r in stats.clean_prices(books).collect()] == ["B"]


def test_pearson_null_for_degenerate_input(spark):
    empty = spark.createDataFrame([], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    for df in (empty, one, const):
        assert stats.pearson(df, "x", "y").first()["r"] is None


def test_pearson_stable_for_large_offsets(spark):
    df = spark.createDataFrame([(1e9 + 1, 1.0), (1e9 + 2, 2.0), (1e9 + 3, 3.0)], "x double, y double")
    assert stats.pearson(df, "x", "y").first()["r"] == pytest.approx(1.0)


def test_same_asin_twice_is_two_observations(spark):
    books = _books(spark, [("A", 1.0), ("A", 2.0), ("B", 3.0)])
    reviews = _reviews(spark, [("A", "a b"), ("B", "a")])
    assert stats.price_length_correlation(books, reviews).first()["n"] == 3


def test_extra_field_does_not_shift_price(spark):
    books = spark.createDataFrame(
        [("d1", "A", "zzz", 2.0), ("d2", "B", "aaa", 3.0)], "_id string, asin string, aaa string, price double"
    )
    assert sorted(float(r.price) for r in stats.clean_prices(books).collect()) == [2.0, 3.0]
