"""A store kept in buckets equals a full merge and recount, and a small batch writes a small part of it."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import catalog, increments, text
from shelfwise.plans import stores
from shelfwise.schemas import NEW_REVIEWS, REVIEWS
from shelfwise.sources.tables import load_table
from shelfwise.streaming import live_counts
from shelfwise.streaming.common import run_available

MAY = dt.datetime(2014, 5, 1)


def rows(df):
    return sorted(map(str, df.collect()))


# Reviews and submissions made up for the tests.
def review(id, asin, words, overall=4):
    return (id, asin, "[0, 0]", overall, words, "05 1, 2014", "r", "n", "s", 1398902400)


def submission(number, id, asin, words, overall=5, day=0):
    return (number, MAY + dt.timedelta(days=day), id, asin, overall, words, "r", "n", "s", 1398902400)


def small_store(spark, path, reviews, buckets=32):
    store = increments.review_store(spark, path, buckets)
    increments.import_reviews(store, spark.createDataFrame(reviews, REVIEWS))
    return store


def counts(store):
    return {(r["asin"], r["word"]): r["occurrences"] for r in store.read("term_counts").collect()}


def test_batches_equal_one_merge_and_a_recount(spark, sf001, tmp_dir):
    store = stores.updated_review_store(spark, tmp_dir, sf001, period="week")
    merged = catalog.merge_review_submissions(load_table(spark, sf001, "reviews"), load_table(spark, sf001, "new_reviews"))
    assert rows(store.read("reviews").select(*REVIEWS.fieldNames())) == rows(merged)
    recount = text.term_counts(text.tokenize(merged.select("asin", "reviewText")))
    assert rows(store.read("term_counts")) == rows(recount)
    batches = store._commits().select("batch").distinct().count()
    stores.updated_review_store(spark, tmp_dir, sf001, period="week")
    assert store._commits().select("batch").distinct().count() == batches > 4


def test_edits_and_moves_correct_the_counts(spark, tmp_dir):
    store = small_store(spark, tmp_dir, [review(1, "a", "so so good"), review(1, "a", "so so good"), review(2, "a", "so"),
                                         review(3, None, "lost"), review(4, "b", None)])
    assert counts(store) == {("a", "so"): 3, ("a", "good"): 1, (None, "lost"): 1}
    changes = spark.createDataFrame([
        submission(1, 1, "b", "so fine", day=2), submission(2, 1, "c", "older", day=1),  # moves to b; an older edit is late
        submission(3, 3, "a", None), submission(4, 9, "a", "", overall=0), submission(5, 5, "c", "new"),
    ], NEW_REVIEWS)
    increments.apply_submissions(store, "first", changes)
    expected = {("a", "so"): 1, ("b", "so"): 1, ("b", "fine"): 1, ("c", "new"): 1}
    assert counts(store) == expected
    # The same rows again, as another batch and as the same: nothing changes. Nor does an edit older than the stored one.
    increments.apply_submissions(store, "again", changes)
    increments.apply_submissions(store, "first", changes.withColumn("reviewText", F.lit("other")))
    increments.apply_submissions(store, "late", spark.createDataFrame([submission(6, 1, "c", "older still", day=1)], NEW_REVIEWS))
    increments.apply_submissions(store, "empty", changes.limit(0))
    assert counts(store) == expected and store.read("reviews").count() == 5


def test_a_small_batch_writes_a_small_share(spark, tmp_dir):
    store = small_store(spark, tmp_dir, [review(n, f"book{n % 50}", f"word{n} and more") for n in range(600)])
    increments.apply_submissions(store, "two", spark.createDataFrame(
        [submission(1, 7, "book7", "changed"), submission(2, 8, "book8", "changed")], NEW_REVIEWS))
    written = store._commits().where("batch = 'two'").groupBy("table").count()
    assert {r["table"]: r["count"] for r in written.collect()} == {"reviews": 2, "term_counts": 2}
    folder = store._commits().where("batch = 'two' and table = 'reviews'").first()["folder"]
    assert 0 < spark.read.parquet(folder).count() < 90 and store.read("reviews").count() == 600


def test_a_batch_that_touches_every_bucket_writes_only_its_changes(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(increments, "MOST_ADDITIONS", 2)
    store = small_store(spark, tmp_dir, [review(n, f"book{n % 50}", f"word{n} and more") for n in range(600)], buckets=4)
    for batch in range(3):
        increments.apply_submissions(store, f"batch {batch}", spark.createDataFrame(
            [submission(100 * batch + n, n, f"book{n % 50}", f"edit{batch} of {n}", day=batch) for n in range(60)], NEW_REVIEWS))
        written = store._commits().where(f"batch = 'batch {batch}' and table = 'reviews'").collect()
        assert len(written) == 4 and spark.read.parquet(written[0]["folder"]).count() == 60
        # The second batch is followed by a rewrite that puts all changes into the buckets.
        assert store.additions() == [1, 0, 1][batch]
        found = counts(store)
        assert found["book7", f"edit{batch}"] == 2 and found["book7", "more"] == 10 and ("book7", "word7") not in found
        assert store.read("reviews").count() == 600 == store.read("reviews").select("id").distinct().count()


def test_a_batch_that_failed_before_it_was_recorded_is_not_seen(spark, tmp_dir):
    store = small_store(spark, tmp_dir, [review(1, "a", "one")])
    spark.createDataFrame([review(2, "b", "half written")], REVIEWS).write.parquet(f"{tmp_dir}/run-broken/reviews/bucket=1")
    assert store.read("reviews").count() == 1


def test_live_counts_follow_moves_over_restarts(spark, tmp_dir):
    source = f"{tmp_dir}/submissions"
    store = live_counts.book_counts(spark, f"{tmp_dir}/counts", buckets=8)

    def deliver(*submitted):
        spark.createDataFrame(submitted, NEW_REVIEWS).write.mode("append").parquet(source)
        stream = spark.readStream.schema(NEW_REVIEWS).parquet(source)
        run_available(live_counts.start_live_counts(stream, store, f"{tmp_dir}/checkpoint"))
        return {r["asin"]: (r["reviews"], r["avg_rating"]) for r in live_counts.live_counts(store).collect()}

    first = submission(1, 1, "a", "x", 4, day=3)
    assert deliver(first, submission(2, 2, "a", "y", 1), submission(3, 3, None, "z")) == {"a": (2, 2.5)}
    # The first again, an older version of it, and a newer one of the second, for another book.
    moved = {"a": (1, 4.0), "b": (1, 5.0)}
    assert deliver(first, submission(4, 1, "b", "x", 2, day=1), submission(5, 2, "b", "y", 5, day=1)) == moved
    # A batch that is run again under its number is left out.
    live_counts._add_changes(store)(spark.createDataFrame([("a", 1, 5)], live_counts.BOOK_COUNTS), 1)
    assert {r["asin"]: (r["reviews"], r["avg_rating"]) for r in live_counts.live_counts(store).collect()} == moved
