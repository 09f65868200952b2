"""Keep the review store and what is counted from it up to date, batch by batch.

A batch of submissions reads only the buckets that hold its reviews and writes
only the reviews it changes, which readers put in place of older versions. Term counts follow by signed differences: the words of a review's new
text are added to its book, those of its old text taken from the book that it
was under. No stored text is counted again, and tf-idf starts from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from shelfwise.buckets import BucketStore
from shelfwise.operators import catalog, text
from shelfwise.schemas import REVIEWS
from shelfwise.storage import new_run_dir, stored

#: A stored review with the submission that last changed it; both are null for an imported review.
STORED_REVIEW = StructType(list(REVIEWS.fields)).add("submitted_at", "timestamp").add("submission_id", "long")
#: A book's words and their occurrences, packed. Corrections have rows of their own.
TERM_COUNTS = StructType().add("asin", "string").add("words", "string").add("times", ArrayType(LongType()))
#: After so many batches, the changes are put into the buckets.
MOST_ADDITIONS = 32


def _latest_versions(reviews: DataFrame, changes: DataFrame | None) -> DataFrame:
    if changes is None:
        return reviews
    newest_first = Window.partitionBy("id").orderBy(F.desc("submitted_at"), F.desc("submission_id"))
    latest = changes.withColumn("_place", F.rank().over(newest_first)).where("_place = 1").drop("_place")
    return reviews.join(changes.select("id"), "id", "left_anti").unionByName(latest)


def _corrected_counts(counts: DataFrame, corrections: DataFrame | None) -> DataFrame:
    return text.unpacked_counts(counts) if corrections is None else text.summed_counts(counts.unionByName(corrections))


def review_store(spark: SparkSession, path: str, buckets: int = 32) -> BucketStore:
    """The store of reviews, by id, and of the words of each book's reviews, by asin."""
    return BucketStore(spark, path, {"reviews": ("id", STORED_REVIEW), "term_counts": ("asin", TERM_COUNTS)}, buckets,
                       {"reviews": _latest_versions, "term_counts": _corrected_counts})


def import_reviews(store: BucketStore, reviews: DataFrame) -> None:
    """Fill a new store with ``reviews``, copies collapsed, and count their words once. Does nothing the second time."""
    if store.has("import"):
        return
    rows = reviews.select(*REVIEWS.fieldNames()).distinct().withColumns(
        {"submitted_at": F.lit(None).cast("timestamp"), "submission_id": F.lit(None).cast("long")})
    store.write("import", reviews=(rows, None), term_counts=(lambda written: text.packed_term_counts(written["reviews"]), None))


def changed_reviews(current: DataFrame, submissions: DataFrame) -> DataFrame:
    """``(id, old, new)``: stored reviews that ``submissions`` change, old null for a new review.

    The latest valid submission of an id wins, ties to the larger submission
    id, also over one that an earlier batch brought; a repeated delivery
    therefore changes nothing. ``helpful`` stays, ``reviewTime`` follows the new time.
    """
    valid = submissions.where(catalog.review_submission_reason(submissions).isNull())
    order = F.struct("submitted_at", "submission_id")
    latest = valid.groupBy("id").agg(F.max_by(F.struct(*catalog.REVIEW_VALUES), order).alias("value"), F.max(order).alias("at"))
    current = current.join(latest.select("id"), "id", "left_semi")
    joined = latest.join(current.select("id", F.struct(*STORED_REVIEW.fieldNames()).alias("old")), "id", "left")
    newer = F.col("old.submission_id").isNull() | (F.col("at") > F.struct("old.submitted_at", "old.submission_id"))
    own = {"id": F.col("id"), "helpful": F.col("old.helpful"), "reviewTime": catalog.review_time_text(F.col("value.unixReviewTime")),
           "submitted_at": F.col("at.submitted_at"), "submission_id": F.col("at.submission_id")}
    new = F.struct(*[own.get(c, F.col(f"value.{c}")).alias(c) for c in STORED_REVIEW.fieldNames()])
    return joined.where(newer).select("id", "old", new.alias("new"))


def count_differences(changes: DataFrame) -> DataFrame:
    """``(asin, word, occurrences)``: by how much each book's use of each word changes, zero left out."""
    def words(side: str, sign: int) -> DataFrame:
        rows = changes.where(F.col(side).isNotNull()).select(f"{side}.asin", f"{side}.reviewText")
        return text.tokenize(rows).withColumn("occurrences", F.lit(sign).cast("long"))

    both = words("new", 1).unionByName(words("old", -1))
    return both.groupBy("asin", "word").agg(F.sum("occurrences").alias("occurrences")).where("occurrences <> 0")


def apply_submissions(store: BucketStore, batch: str, submissions: DataFrame) -> None:
    """Upsert ``submissions`` into the store as ``batch`` and correct the term counts.

    A batch already recorded is not applied again. An empty or wholly invalid
    batch is recorded and changes nothing.
    """
    if store.has(batch):
        return
    work = new_run_dir(store.spark, "changes")
    current = store.read("reviews", store.touched(submissions, "reviews"))
    changes = stored(changed_reviews(current, submissions), f"{work}/reviews")
    store.add(batch, reviews=changes.select("new.*"), term_counts=text.packed_counts(count_differences(changes)))
    if store.additions() >= MOST_ADDITIONS:
        store.write(f"{batch}, put into buckets", reviews=(store.read("reviews"), None),
                    term_counts=(text.packed_counts(store.read("term_counts")), None))
