"""Physical plans of the main jobs stay JVM-side and avoid single-task windows."""

import re

from pyspark.sql import functions as F

from shelfwise.operators import text
from shelfwise.plans import analytics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tfidf_plan_is_native(spark, sf001):
    plan = _plan(analytics.book_tfidf(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_pearson_plan_is_native(spark, sf001):
    plan = _plan(analytics.price_review_length_pearson(spark, sf001))
    assert "EvalPython" not in plan and "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    counts = text.term_counts(text.tokenize(analytics.review_texts(spark, sf001)))
    assert "ReadSchema: struct<asin:string,reviewText:string>" in _plan(counts)


def test_tfidf_scans_text_once(spark, sf001):
    plan = _plan(analytics.book_tfidf(spark, sf001))
    assert plan.count("reviewText") == 0 and plan.count("Scan parquet") == 0


def test_per_book_top_k_limits_before_the_shuffle(spark, sf001):
    # A partial group limit on each side of the exchange: a hot book sends at
    # most k rows per task, not all of its words.
    plan = _plan(analytics.book_keywords(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_correlation_aggregates_reviews_before_the_join(spark, sf001):
    plan = _plan(analytics.price_review_length_pearson(spark, sf001))
    join_at = plan.find("Join")
    assert "partial_avg" in plan[join_at:]


def test_more_review_text_is_read_in_more_parts(spark, tmp_path):
    texts = spark.range(20_000).selectExpr("'b' AS asin", "sha2(string(id), 512) AS reviewText")
    texts.coalesce(1).write.parquet(f"{tmp_path}/reviews.parquet")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parts = analytics.review_texts(spark, str(tmp_path)).groupBy(F.spark_partition_id()).agg(F.sum(F.length("reviewText"))).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(parts) > spark.sparkContext.defaultParallelism
    assert sum(size for _, size in parts) == 20_000 * 128


def test_texts_are_shuffled_instead_of_their_word_counts(spark, sf001):
    plan = _plan(analytics.book_term_counts(spark, sf001))
    assert re.search(r"hashpartitioning\(asin#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(asin#\d+, word", plan)


def test_counts_do_not_depend_on_how_books_are_dealt_out(spark, tmp_path):
    spark.createDataFrame([("a", "x  y x"), ("a", " x"), ("a", None), ("b", ""), (None, "y z"), (None, "z\tz "), ("c", None), ("d", "x y")],
                          "asin string, reviewText string").write.parquet(f"{tmp_path}/reviews.parquet")
    reviews = spark.read.parquet(f"{tmp_path}/reviews.parquet")
    plain = text.term_counts(text.tokenize(reviews))
    counts = lambda df: sorted(df.select("asin", "word", "occurrences").collect(), key=str)
    # In parts of 4 bytes, the null book and the first one are larger than a part.
    for part_bytes in (4, 1 << 20):
        assert counts(text.pooled_term_counts(reviews, part_bytes=part_bytes)) == counts(plain)
        stored = text.stored_term_counts(reviews, part_bytes=part_bytes)
        assert counts(stored) == counts(plain)
        scores = lambda df: {(r.asin, r.word): (r.doc_length, round(r.tf, 12), round(r.tfidf, 12)) for r in df.collect()}
        expected = scores(text.tfidf(plain))
        assert len(expected) == 6 and expected["a", "x"][0] == 5
        # With 1, every word counts as rare.
        assert scores(text.tfidf(stored, most_common=1)) == scores(text.tfidf(stored)) == expected
