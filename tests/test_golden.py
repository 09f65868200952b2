"""The hand-checkable case: eight reviews over six books and seven catalogue prices."""

import math

import pytest

from shelfwise.operators import stats, text
from shelfwise.schemas import BOOKS, REVIEWS

REVIEWS_ROWS = [
    (1, "A", "good book"),
    (2, "A", "good good read"),
    (3, "B", "bad book"),
    (4, "C", "Good  story "),
    (5, "C", None),
    (6, "D", None),
    (7, "E", "book"),
    (8, "F", "book"),
]
PRICES = [("A", 4.0), ("B", 1.0), ("C", 5.0), ("D", 2.0), ("F", 0.0), ("G", None), ("H", 3.0)]


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [(i, a, None, None, t, None, None, None, None, None) for i, a, t in REVIEWS_ROWS]
    return spark.createDataFrame(rows, REVIEWS)


@pytest.fixture(scope="module")
def books(spark):
    rows = [(f"id{a}", a, None, None, None, p, None, None, None, None) for a, p in PRICES]
    return spark.createDataFrame(rows, BOOKS)


def test_tfidf_golden(reviews):
    got = {(r.asin, r.word): r for r in text.review_tfidf(reviews).collect()}
    ln5 = math.log(5)
    want = {
        ("A", "good"): (5, 0.6, ln5), ("A", "book"): (5, 0.2, math.log(5 / 4)),
        ("A", "read"): (5, 0.2, ln5), ("B", "bad"): (2, 0.5, ln5),
        ("B", "book"): (2, 0.5, math.log(5 / 4)), ("C", "Good"): (3, 1 / 3, ln5),
        ("C", "story"): (3, 1 / 3, ln5), ("C", ""): (3, 1 / 3, ln5),
        ("E", "book"): (1, 1.0, math.log(5 / 4)), ("F", "book"): (1, 1.0, math.log(5 / 4)),
    }
    assert set(got) == set(want)
    for key, (doc_length, tf, idf) in want.items():
        row = got[key]
        assert row.doc_length == doc_length
        assert row.tf == pytest.approx(tf)
        assert row.idf == pytest.approx(idf)
        assert row.tfidf == pytest.approx(tf * idf)
    assert got[("A", "good")].tfidf == pytest.approx(0.965663, abs=1e-6)


def test_document_count_skips_books_without_tokens(reviews):
    counts = text.term_counts(text.tokenize(reviews))
    assert text.document_count(counts).first()["n_documents"] == 5


def test_pearson_golden(books, reviews):
    row = stats.price_length_correlation(books, reviews.select("asin", "reviewText")).first()
    assert row["n"] == 4
    assert row["r"] == pytest.approx(10 / math.sqrt(110))
    sums = stats.price_length_moment_sums(books, reviews).first()
    assert (sums.n, sums.sum_x, sums.sum_y, sums.sum_xy, sums.sum_xx, sums.sum_yy) == (
        4, 12.0, 9.5, 31.0, 46.0, 23.25
    )


def test_review_length_of_null_and_double_spaces(reviews):
    lengths = {r.asin: r.avg_length for r in stats.average_review_length(reviews).collect()}
    assert lengths["C"] == 3.0  # "Good  story " has 4 pieces, a null text 2
    assert lengths["D"] == 2.0
