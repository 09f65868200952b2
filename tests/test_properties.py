"""Laws the jobs keep on the sample tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog, stats, text
from shelfwise.plans import analytics
from shelfwise.sources.tables import load_table


def test_tf_sums_to_one_per_book(spark, sf001):
    tf = analytics.book_term_frequency(spark, sf001)
    sums = tf.groupBy("asin").agg(F.sum("tf").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_idf_within_bounds(spark, sf001):
    n = analytics.reviewed_book_count(spark, sf001).first()[0]
    idf = analytics.word_idf(spark, sf001).agg(F.min("idf"), F.max("idf")).first()
    assert idf[0] >= 0 and idf[1] <= math.log(n) + 1e-12


def test_pearson_symmetric_and_scale_free(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 1.0), (4.0, 7.0), (5.0, 2.0)], "x double, y double")
    r = stats.pearson(df, "x", "y").first()["r"]
    assert stats.pearson(df, "y", "x").first()["r"] == pytest.approx(r)
    scaled = df.select((F.col("x") * 1000 + 7).alias("x"), (F.col("y") * 0.01).alias("y"))
    assert stats.pearson(scaled, "x", "y").first()["r"] == pytest.approx(r)


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    reviews = load_table(spark, sf001, "reviews").select("asin", "reviewText")
    a = text.review_tfidf(reviews.repartition(1)).agg(F.sum("tfidf"), F.count("*")).first()
    b = text.review_tfidf(reviews.repartition(13, "asin")).agg(F.sum("tfidf"), F.count("*")).first()
    assert a[1] == b[1] and a[0] == pytest.approx(b[0])


def test_adding_books_twice_adds_nothing(spark, sf001):
    books = load_table(spark, sf001, "books")
    new = load_table(spark, sf001, "new_books")
    added = catalog.books_to_add(books, new)
    assert added.count() > 0
    again = catalog.books_to_add(catalog.append_books(books, added), new)
    assert again.count() == 0


def test_adding_reviews_twice_adds_nothing(spark, sf001):
    reviews = load_table(spark, sf001, "reviews")
    new = load_table(spark, sf001, "new_reviews")
    added = catalog.reviews_to_add(reviews, new)
    assert added.count() > 0
    grown = reviews.unionByName(added, allowMissingColumns=True)
    assert catalog.reviews_to_add(grown, new).count() == 0


def test_merge_replay_is_stable(spark, sf001):
    reviews = load_table(spark, sf001, "reviews")
    new = load_table(spark, sf001, "new_reviews")
    once = catalog.merge_review_submissions(reviews, new)
    twice = catalog.merge_review_submissions(once, new)
    assert sorted(once.collect(), key=lambda r: r.id) == sorted(twice.collect(), key=lambda r: r.id)


def test_search_ignores_case_of_query(spark, sf001):
    books = load_table(spark, sf001, "books")
    lower = {r._id for r in catalog.search_by_title(books, "lun").collect()}
    upper = {r._id for r in catalog.search_by_title(books, "LUN").collect()}
    assert lower == upper and lower


def test_sample_dir_exists():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
