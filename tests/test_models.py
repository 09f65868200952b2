"""Model jobs produce well-formed results."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from shelfwise.operators import models
from shelfwise.plans import models as model_plans
from shelfwise.sources.tables import load_table


def test_dense_ids_are_consecutive(spark):
    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)], "u string").repartition(7)
    ids = sorted(r.uid for r in models.dense_ids(df, "u", "uid").collect())
    assert ids == list(range(37))


def test_recommendations_shape(spark, sf001, tmp_dir):
    recs = model_plans.book_recommendations_to(spark, sf001, tmp_dir)
    ratings = models.ratings_table(load_table(spark, sf001, "reviews"))
    reviewers = ratings.select("reviewerID").distinct().count()
    assert recs.select("reviewerID").distinct().count() == reviewers
    per_user = recs.groupBy("reviewerID").agg(F.count("*").alias("n"), F.count_distinct("asin").alias("d"))
    assert per_user.where((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    reviewed = load_table(spark, sf001, "reviews").select("reviewerID", "asin")
    assert recs.join(reviewed, ["reviewerID", "asin"], "left_semi").count() == 0
    held_out = spark.read.json(f"{tmp_dir}/metrics").first()
    assert held_out["pairs"] > 0 and held_out["concordance"] > 0.5
    hits = spark.read.json(f"{tmp_dir}/hits").first()
    assert hits["random_hits"] < 5 or hits["hits"] > hits["random_hits"]


def test_concordance_equals_all_pairs(spark):
    draw = random.Random(2)
    rows = [(n, draw.randrange(4), draw.randint(1, 5), draw.choice([1.0, 2.0, 2.5, 4.0, float("nan")])) for n in range(80)]
    pairs = [a[3] > b[3] for a in rows for b in rows
             if a[1] == b[1] and a[2] > b[2] and not math.isnan(a[3]) and not math.isnan(b[3])]
    got = models.holdout_concordance(spark.createDataFrame(rows, "id long, user int, overall int, score double")).first()
    assert got["pairs"] == len(pairs) and got["concordance"] == pytest.approx(sum(pairs) / len(pairs))


def test_rating_model_shape(spark, sf001, tmp_dir):
    scored = model_plans.rating_from_text_model_to(spark, sf001, tmp_dir)
    assert scored.where(~F.col("predicted").between(1, 5)).count() == 0
    texts = load_table(spark, sf001, "reviews").where("reviewText IS NOT NULL").select("id").distinct().count()
    assert scored.count() == texts
    metrics = spark.read.json(f"{tmp_dir}/metrics").first()
    assert metrics["held_out_reviews"] > 0 and metrics["mae"] < metrics["baseline_mae"]


def test_every_book_with_text_has_topics_and_a_cluster(spark, sf001, tmp_dir):
    texts = load_table(spark, sf001, "reviews").where("asin is not null and reviewText is not null")
    books = texts.select("asin").distinct().count()
    topics = model_plans.review_topics_to(spark, sf001, tmp_dir, k=5).collect()
    assert len(topics) == len({r.asin for r in topics}) == books
    assert all(len(r.topic_mixture) == 5 and sum(r.topic_mixture) == pytest.approx(1) for r in topics)
    clusters = model_plans.book_clusters_by_reviews(spark, sf001, k=4).collect()
    assert len(clusters) == len({r.asin for r in clusters}) <= books and {r.cluster for r in clusters} <= set(range(4))


def test_mixtures_of_many_books_equal_those_of_single_ones():
    draw = np.random.default_rng(4)
    likely = draw.dirichlet(np.ones(50), 3).T
    books = [draw.choice(50, size, replace=False) for size in draw.integers(1, 30, 150)]
    times = [draw.integers(1, 9, len(words)).astype(float) for words in books]
    batch = pa.RecordBatch.from_arrays([pa.array([str(n) for n in range(150)]), pa.array(books, pa.list_(pa.int32())),
                                        pa.array(times, pa.list_(pa.float64()))], ["asin", "words", "times"])
    steps = list(models._mixtures(iter([batch]), likely, 0.5, together=64))
    assert len(steps) == 3
    uses = np.zeros((50, 3))
    for asins, words, mixtures, used in steps:
        np.add.at(uses, words, used)
        for asin, mixture in zip(asins.to_pylist(), mixtures, strict=True):
            probable, expected = likely[books[int(asin)]], np.full(3, 1 / 3)
            for _ in range(10):
                expected = expected * (times[int(asin)] / (probable @ expected) @ probable) + 0.5
                expected /= expected.sum()
            assert mixture == pytest.approx(expected)
    assert uses.sum() == pytest.approx(sum(map(sum, times)))


def test_words_used_alike_have_near_vectors(spark):
    # Sentences made up for the test: "cat" and "dog" stand in the same places, "tax" in others.
    draw = random.Random(3)
    lines = [f"the {draw.choice(['cat', 'dog'])} sleeps on a warm mat" if n % 2 else f"pay your tax before april {n % 7}"
             for n in range(3000)]
    vectors = models.word_vectors(spark.createDataFrame([(t,) for t in lines], "reviewText string"), size=16, partitions=1)
    known = {r.word: r.vector for r in vectors.where("word in ('cat', 'dog', 'tax')").collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    assert cosine(known["cat"], known["dog"]) > cosine(known["cat"], known["tax"])


def test_book_vectors_are_built_without_python(spark):
    entries = spark.createDataFrame([("a", 7, 0.5), ("a", 2, 1.0), ("a", 7, 0.25), ("a", 3, 0.0), ("b", 1, 0.0)], "asin string, i int, v double")
    vectors = models.sparse_vectors(entries, "asin", "i", "v", 10)
    assert "EvalPython" not in vectors._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in vectors.collect()] == [("a", 4, SparseVector(10, [2, 7], [1.0, 0.75]))]
