"""Catalogue search, filtering, ranking, additions and enrichment.

Matching rules:

* search texts match as literal substrings after Unicode lower-casing of both
  sides; no wildcards and no trimming;
* a category matches an element of any category path exactly;
* the genre of a document is the last element of its first category path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.catalog import genre
from shelfwise.operators.reviews import distinct_reviews, is_star_rating, review_stats
from shelfwise.operators.text import top_ranked


def _contains_ignoring_case(value: Column, q: str) -> Column:
    return F.lower(value).contains(F.lower(F.lit(q)))


def search_by_title(books: DataFrame, q: str) -> DataFrame:
    """Documents whose title contains ``q``, ignoring case; null titles never match."""
    return books.where(_contains_ignoring_case(F.col("title"), q)).select("_id", "asin", "title")


def search_by_author(books: DataFrame, details: DataFrame, q: str) -> DataFrame:
    """Documents whose book has a scraped author entry containing ``q``, ignoring case.

    The matching details are reduced to their asins and semi-joined, so a
    document appears once however many entries match.
    """
    hits = details.where(_contains_ignoring_case(F.col("author_names"), q)).select("asin")
    return books.join(hits, "asin", "left_semi").select("_id", "asin", "title")


def filter_by_category(books: DataFrame, category: str) -> DataFrame:
    """Documents carrying ``category`` at any level of any category path."""
    has = F.exists("categories", lambda path: F.array_contains(path, F.lit(category)))
    return books.where(F.coalesce(has, F.lit(False))).select("_id", "asin", "title")


def rating_summary(reviews: DataFrame) -> DataFrame:
    """``(asin, review_count, avg_rating)`` over distinct rated reviews per asin."""
    rated = distinct_reviews(reviews, "asin", "overall").where(
        F.col("asin").isNotNull() & F.col("overall").isNotNull()
    )
    return rated.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("overall").alias("avg_rating")
    )


def filter_by_rating(books: DataFrame, reviews: DataFrame, lo: float, hi: float) -> DataFrame:
    """Documents whose book's mean rating lies in ``[lo, hi]``."""
    kept = rating_summary(reviews).where(F.col("avg_rating").between(lo, hi))
    return books.join(kept, "asin").select("_id", "asin", "title", "avg_rating", "review_count")


def sort_by_reviews(books: DataFrame, reviews: DataFrame, by: str = "count", k: int = 20) -> DataFrame:
    """Top ``k`` catalogue books by review count or by mean rating, unreviewed last."""
    if by not in ("count", "rating"):
        raise ValueError("by must be 'count' or 'rating'")
    candidates = books.select("asin").where(F.col("asin").isNotNull()).distinct()
    stats = review_stats(reviews).select("asin", "review_count", "avg_rating")
    ranked = candidates.join(stats, "asin", "left").select(
        "asin", F.coalesce("review_count", F.lit(0)).alias("review_count"), "avg_rating"
    )
    measure = F.desc_nulls_last("review_count" if by == "count" else "avg_rating")
    top = top_ranked(ranked, [measure, F.asc("asin")], k)
    return top.select(F.col("rank").cast("int"), "asin", "review_count", "avg_rating")


def sort_by_genre(books: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` documents by genre (binary order, nulls last), then asin and _id."""
    with_genre = books.select("_id", "asin", genre(F.col("categories")).alias("genre"))
    top = top_ranked(with_genre, [F.asc_nulls_last("genre"), F.asc("asin"), F.asc("_id")], k)
    return top.select(F.col("rank").cast("int"), "_id", "asin", "genre")


# A valid asin: ten characters from 0-9 and A-Z, as given.
ASIN_PATTERN = r"^[0-9A-Z]{10}\z"


def book_submission_reason(new_books: DataFrame) -> Column:
    """Why a submitted book is rejected, or null if it is valid."""
    asin_ok = F.coalesce(F.col("asin").rlike(ASIN_PATTERN), F.lit(False))
    title_ok = F.coalesce(F.col("title").rlike(r"\S"), F.lit(False))
    price_ok = F.col("price").isNull() | (F.col("price") > 0)
    return (
        F.when(~asin_ok, F.lit("bad_asin"))
        .when(~title_ok, F.lit("missing_title"))
        .when(~price_ok, F.lit("bad_price"))
    )


def rejected_book_submissions(new_books: DataFrame) -> DataFrame:
    """Submissions that fail validation, with their reason (the quarantine)."""
    return new_books.withColumn("reason", book_submission_reason(new_books)).where(
        F.col("reason").isNotNull()
    )


BOOK_COLUMNS = ["asin", "submission_id", "title", "author_names", "price", "categories", "description"]


def books_to_add(books: DataFrame, new_books: DataFrame) -> DataFrame:
    """Valid submitted books whose asin is not in the catalogue, earliest submission per asin.

    Running again after the added rows have been appended adds nothing.
    """
    valid = new_books.where(book_submission_reason(new_books).isNull()).select(
        *BOOK_COLUMNS, "submitted_at"
    )
    order_key = F.struct(F.col("submitted_at"), F.col("submission_id"))
    winners = valid.groupBy("asin").agg(F.min_by(F.struct(*BOOK_COLUMNS), order_key).alias("w"))
    fresh = winners.select("w.*").join(books.select("asin"), "asin", "left_anti")
    return fresh.select(*BOOK_COLUMNS)


def append_books(books: DataFrame, added: DataFrame) -> DataFrame:
    """The catalogue with ``added`` appended as new documents (``_id`` from the submission)."""
    new_docs = added.select(
        F.concat(F.lit("sub-"), F.col("submission_id").cast("string")).alias("_id"),
        "asin", "categories", "description", "title", F.col("price").cast("double").alias("price"),
    )
    return books.unionByName(new_docs, allowMissingColumns=True)


REVIEW_VALUES = ["asin", "overall", "reviewText", "reviewerID", "reviewerName", "summary", "unixReviewTime"]


def review_submission_reason(new_reviews: DataFrame) -> Column:
    return (
        F.when(F.col("asin").isNull(), F.lit("missing_asin"))
        .when(~F.coalesce(is_star_rating(F.col("overall")), F.lit(False)), F.lit("bad_rating"))
    )


def rejected_review_submissions(new_reviews: DataFrame) -> DataFrame:
    return new_reviews.withColumn("reason", review_submission_reason(new_reviews)).where(
        F.col("reason").isNotNull()
    )


def reviews_to_add(reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Valid submissions whose review id is new; earliest submission per id wins."""
    valid = new_reviews.where(review_submission_reason(new_reviews).isNull())
    order_key = F.struct(F.col("submitted_at"), F.col("submission_id"))
    winners = valid.groupBy("id").agg(F.min_by(F.struct(*REVIEW_VALUES), order_key).alias("w"))
    fresh = winners.select("id", "w.*").join(reviews.select("id"), "id", "left_anti")
    return fresh.select("id", *REVIEW_VALUES)


def latest_review_submissions(new_reviews: DataFrame) -> DataFrame:
    """The current version of each submitted review id: latest valid submission wins.

    Ties on ``submitted_at`` go to the larger ``submission_id``. An aggregate
    (``max_by``) rather than a window, so it combines map-side.
    """
    valid = new_reviews.where(review_submission_reason(new_reviews).isNull())
    order_key = F.struct(F.col("submitted_at"), F.col("submission_id"))
    latest = valid.groupBy("id").agg(F.max_by(F.struct(*REVIEW_VALUES), order_key).alias("w"))
    return latest.select("id", "w.*")


def review_time_text(unix_seconds: Column) -> Column:
    """``"MM D, YYYY"`` (month two digits, day unpadded) of epoch seconds in UTC."""
    d = F.date_from_unix_date(F.floor(unix_seconds / F.lit(86400)).cast("int"))
    return F.when(unix_seconds.isNotNull(), F.date_format(d, "MM d, yyyy"))


def merge_review_submissions(reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """The review store with submissions upserted, one row per id.

    The winning submission sets the review's values; ``helpful`` is kept from
    the stored review (null for new ids) and ``reviewTime`` is derived from
    the winner's time. Replaying the same batch gives the same store.

    One full outer join on id: the deduplicated store and the per-id winners
    are both already partitioned by id, so the join adds no shuffle.
    """
    store = reviews.dropDuplicates(["id"]).alias("s")
    latest = latest_review_submissions(new_reviews).alias("l")
    joined = store.join(latest, F.col("s.id") == F.col("l.id"), "full_outer")
    submitted = F.col("l.id").isNotNull()

    def pick(name: str) -> Column:
        return F.when(submitted, F.col(f"l.{name}")).otherwise(F.col(f"s.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("l.id"), F.col("s.id")).alias("id"),
        pick("asin"),
        F.col("s.helpful").alias("helpful"),
        pick("overall"),
        pick("reviewText"),
        F.when(submitted, review_time_text(F.col("l.unixReviewTime")))
        .otherwise(F.col("s.reviewTime")).alias("reviewTime"),
        pick("reviewerID"),
        pick("reviewerName"),
        pick("summary"),
        pick("unixReviewTime"),
    )


def books_missing_details(books: DataFrame, details: DataFrame) -> DataFrame:
    """Documents with a null title and no scraped details row: the scraping work list."""
    return (
        books.where(F.col("title").isNull())
        .join(details.select("asin"), "asin", "left_anti")
        .select("_id", "asin")
    )


def latest_details(details: DataFrame) -> DataFrame:
    """One details row per asin: the greatest id as text."""
    picked = details.groupBy("asin").agg(
        F.max_by(F.struct("book_title", "author_names"), F.col("id")).alias("d")
    )
    return picked.select("asin", "d.book_title", "d.author_names")


def backfill_details(books: DataFrame, details: DataFrame) -> DataFrame:
    """Each document with a missing title filled from details and author names added."""
    chosen = latest_details(details)
    return books.select("_id", "asin", "title").join(chosen, "asin", "left").select(
        "_id", "asin", F.coalesce("title", "book_title").alias("title"), "author_names"
    )


def grown_catalogue(books: DataFrame, added: DataFrame, details: DataFrame) -> DataFrame:
    """The catalogue with ``added`` appended and, where missing, titles and author names filled from ``details``."""
    own = added.select("asin", F.col("author_names").alias("own_names"))
    grown = append_books(books, added).join(own, "asin", "left").join(latest_details(details), "asin", "left")
    return grown.withColumn("title", F.coalesce("title", "book_title")).withColumn(
        "author_names", F.coalesce("own_names", "author_names")).drop("own_names", "book_title")


def site_books(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per book with what the site searches, filters and sorts by.

    Of several documents of a book, the one with the greatest ``_id`` counts.
    ``reviews`` holds one row per review id.
    """
    shown = ["title", "author_names", "categories", "price"]
    latest = books.groupBy("asin").agg(F.max_by(F.struct(*shown), "_id").alias("book")).select("asin", "book.*")
    rated = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating"))
    return latest.join(rated, "asin", "left").select(
        "asin", "title", "author_names", "categories", genre(F.col("categories")).alias("genre"), "price",
        F.coalesce("reviews", F.lit(0)).alias("review_count"), "avg_rating")


def with_genre(books: DataFrame) -> DataFrame:
    return books.withColumn("genre", genre(F.col("categories")))


__all__ = [
    "search_by_title", "search_by_author", "filter_by_category", "filter_by_rating",
    "sort_by_reviews", "sort_by_genre", "books_to_add", "append_books",
    "rejected_book_submissions", "reviews_to_add", "rejected_review_submissions",
    "latest_review_submissions", "merge_review_submissions", "books_missing_details",
    "latest_details", "backfill_details", "grown_catalogue", "site_books", "with_genre",
]
