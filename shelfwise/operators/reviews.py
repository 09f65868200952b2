"""Per-book, per-reviewer and per-month review statistics.

Reviews may be imported more than once; rows with the same id are exact
copies. ``distinct_reviews`` projects the needed columns first and then keeps
one row per id, so the deduplicating shuffle moves only narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.time import utc_date_of_seconds


def distinct_reviews(reviews: DataFrame, *cols: str) -> DataFrame:
    """One row per review id with ``id`` and ``cols``: copies are equal in every column, so they collapse."""
    wanted = ["id"] + [c for c in cols if c != "id"]
    return reviews.select(*wanted).distinct()


def is_star_rating(overall) -> F.Column:
    return overall.between(1, 5)


def review_stats(reviews: DataFrame) -> DataFrame:
    """``(asin, review_count, rated_count, avg_rating)`` per non-null asin."""
    distinct = distinct_reviews(reviews, "asin", "overall").where(F.col("asin").isNotNull())
    return distinct.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("overall").alias("rated_count"),
        F.avg("overall").alias("avg_rating"),
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews at each star rating per non-null asin; ``unrated`` holds the rest."""
    distinct = distinct_reviews(reviews, "asin", "overall").where(F.col("asin").isNotNull())
    stars = [
        F.count(F.when(F.col("overall") == s, 1)).alias(f"stars_{s}") for s in range(1, 6)
    ]
    unrated = F.count(F.when(~F.coalesce(is_star_rating(F.col("overall")), F.lit(False)), 1))
    return distinct.groupBy("asin").agg(*stars, unrated.alias("unrated"))


# "[yes, total]": two non-negative integers in brackets, a comma and optional spaces.
HELPFUL_PATTERN = r"^\[(\d+) *, *(\d+)\]\z"


def helpfulness(reviews: DataFrame) -> DataFrame:
    """Helpful-vote totals and share per non-null asin from the vote strings."""
    distinct = distinct_reviews(reviews, "asin", "helpful").where(F.col("asin").isNotNull())
    parsed = F.coalesce(F.col("helpful").rlike(HELPFUL_PATTERN), F.lit(False))
    yes = F.when(parsed, F.regexp_extract("helpful", HELPFUL_PATTERN, 1).try_cast("bigint"))
    total = F.when(parsed, F.regexp_extract("helpful", HELPFUL_PATTERN, 2).try_cast("bigint"))
    ok = yes.isNotNull() & total.isNotNull()
    per_book = distinct.select("asin", F.when(ok, yes).alias("y"), F.when(ok, total).alias("t")).groupBy("asin").agg(
        F.coalesce(F.sum("y"), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("total_votes"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("unparsed"),
    )
    share = F.try_divide(F.col("helpful_votes"), F.nullif(F.col("total_votes"), F.lit(0)))
    return per_book.select(
        "asin", "helpful_votes", "total_votes", share.cast("double").alias("helpful_share"), "unparsed"
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews, distinct books, mean rating and active period."""
    distinct = distinct_reviews(reviews, "reviewerID", "asin", "overall", "unixReviewTime")
    return distinct.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("books"),
        F.avg("overall").alias("avg_rating"),
        F.timestamp_seconds(F.min("unixReviewTime")).alias("first_review"),
        F.timestamp_seconds(F.max("unixReviewTime")).alias("last_review"),
    )


def monthly_volume(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar month of the review time: reviews, books and mean rating."""
    distinct = distinct_reviews(reviews, "asin", "overall", "unixReviewTime")
    month = F.date_format(utc_date_of_seconds(F.col("unixReviewTime")), "yyyy-MM")
    return distinct.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("books"),
        F.avg("overall").alias("avg_rating"),
    )


def rating_outliers(reviews: DataFrame, star_ratings: DataFrame, least: int = 3, limit: float = 3.29) -> DataFrame:
    """Months in which a book's mean rating departs from all its earlier ratings by over ``limit`` standard errors.

    Ratings are counted per book and month before the running sums, so the
    window sees one row per month however many ratings a book has. Months are
    in UTC; ``rated_at`` holds UTC without a time zone.
    """
    month = lambda date: F.date_format(date, "yyyy-MM").alias("month")
    written = distinct_reviews(reviews, "asin", "overall", "unixReviewTime").select(
        "asin", "overall", month(utc_date_of_seconds(F.col("unixReviewTime"))))
    given = star_ratings.select("rating_id", "asin", "overall", "rated_at").distinct().select(
        "asin", "overall", month(F.col("rated_at").cast("date")))
    ratings = written.unionByName(given).where(
        F.col("asin").isNotNull() & F.col("month").isNotNull() & is_star_rating(F.col("overall")))
    monthly = ratings.groupBy("asin", "month").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("overall").alias("stars"),
        F.sum(F.col("overall") * F.col("overall")).alias("squares"))
    earlier = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select("*", *[F.sum(c).over(earlier).alias(f"past_{c}") for c in ("ratings", "stars", "squares")])
    both = lambda c: F.col(c) + F.col(f"past_{c}")
    # Whole numbers up to the root: a spread of exactly zero is recognised as such.
    spread = F.sqrt(both("ratings") * both("squares") - both("stars") * both("stars")) / both("ratings")
    error = spread * F.sqrt(1 / F.col("ratings") + 1 / F.col("past_ratings"))
    compared = monthly.where((F.col("ratings") >= least) & (F.col("past_ratings") > 0)).select(
        "asin", "month", "ratings", (F.col("stars") / F.col("ratings")).alias("avg_rating"), "past_ratings",
        (F.col("past_stars") / F.col("past_ratings")).alias("past_avg"), error.alias("error"))
    deviation = F.try_divide(F.col("avg_rating") - F.col("past_avg"), F.col("error"))
    return compared.withColumn("deviation", deviation).where(F.abs("deviation") > limit).drop("error")


def duplicate_ids(reviews: DataFrame) -> DataFrame:
    """``(id, copies)`` for every id imported more than once."""
    return (
        reviews.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
