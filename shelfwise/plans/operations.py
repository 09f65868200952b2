"""Operational reports across the ingest paths and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_spaces
from shelfwise.functions.time import utc_date_of_seconds
from shelfwise.operators import catalog
from shelfwise.operators.reviews import distinct_reviews, rating_outliers
from shelfwise.plans import ingest, weblog
from shelfwise.sources.tables import load_table


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows set aside by each ingest path, per source and reason.

    Sources: raw review export lines, metadata dump lines, submitted books,
    submitted reviews and web log records (one row per distinct id). Only
    sources and reasons with at least one row appear.
    """
    export = ingest.load_review_export(spark, root).where("bad").select(
        F.lit("review_export_lines").alias("source"), F.lit("malformed_line").alias("reason"))
    dump = ingest.load_metadata_dump(spark, root).where("bad").select(
        F.lit("metadata_lines").alias("source"), F.lit("unparseable_line").alias("reason"))
    books = catalog.rejected_book_submissions(load_table(spark, root, "new_books")).select(
        F.lit("new_books").alias("source"), "reason")
    reviews = catalog.rejected_review_submissions(load_table(spark, root, "new_reviews")).select(
        F.lit("new_reviews").alias("source"), "reason")
    log = weblog.request_log_validation(spark, root).where(~F.col("valid")).select(
        F.lit("request_log").alias("source"), "reason")
    rejected = export.unionByName(dump).unionByName(books).unionByName(reviews).unionByName(log)
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def book_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per book and UTC month of the review time: distinct reviews and mean rating.

    Shows books whose reception changes; rows without a time or a book are left out.
    """
    reviews = distinct_reviews(load_table(spark, root, "reviews"), "asin", "overall", "unixReviewTime")
    dated = reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    month = F.date_format(utc_date_of_seconds(F.col("unixReviewTime")), "yyyy-MM").alias("month")
    return dated.groupBy("asin", month).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating")
    )


BOOK_RATING_TREND_SQL = """
WITH r AS (SELECT DISTINCT id, asin, overall, unixReviewTime FROM reviews
           WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL)
SELECT asin, strftime(make_timestamp(unixReviewTime * 1000000::BIGINT), '%Y-%m') AS month,
       count(*) AS reviews, avg(overall) AS avg_rating
FROM r GROUP BY 1, 2"""


def book_rating_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a book's mean rating departs sharply from its own history, for moderation.

    Pools reviews and star ratings. The limit of 3.29 standard errors is
    passed by chance about once in a thousand months.
    """
    return rating_outliers(load_table(spark, root, "reviews"), load_table(spark, root, "star_ratings"))


BOOK_RATING_OUTLIERS_SQL = """
WITH r AS (SELECT asin, overall, strftime(make_timestamp(unixReviewTime * 1000000::BIGINT), '%Y-%m') AS month
           FROM (SELECT DISTINCT id, asin, overall, unixReviewTime FROM reviews)
           UNION ALL SELECT asin, overall, strftime(rated_at, '%Y-%m')
           FROM (SELECT DISTINCT rating_id, asin, overall, rated_at FROM star_ratings)),
ok AS (SELECT * FROM r WHERE asin IS NOT NULL AND month IS NOT NULL AND overall BETWEEN 1 AND 5),
m AS (SELECT asin, month, count(*) AS ratings, avg(overall) AS avg_rating FROM ok GROUP BY asin, month),
h AS (SELECT m.asin, m.month, m.ratings, m.avg_rating, count(*) FILTER (WHERE ok.month < m.month) AS past_ratings,
             avg(ok.overall) FILTER (WHERE ok.month < m.month) AS past_avg, stddev_pop(ok.overall) AS s
      FROM m JOIN ok ON ok.asin = m.asin AND ok.month <= m.month GROUP BY ALL),
d AS (SELECT * EXCLUDE (s), CASE WHEN s > 0 THEN
             (avg_rating - past_avg) / (s * sqrt(1 / ratings + 1 / past_ratings)) END AS deviation
      FROM h WHERE ratings >= 3 AND past_ratings > 0)
SELECT * FROM d WHERE abs(deviation) > 3.29"""


def reviewer_duplicate_texts(spark: SparkSession, root: str, min_books: int = 2) -> DataFrame:
    """Reviewers who post the same review text under several books: a spam signal.

    Texts compare after trimming, collapsing white space and lower-casing;
    empty texts are ignored. One row per (reviewer, text) used for at least
    ``min_books`` distinct books, with the number of books and reviews.
    """
    reviews = distinct_reviews(load_table(spark, root, "reviews"), "reviewerID", "asin", "reviewText")
    keyed = reviews.select(
        "reviewerID", "asin", "id", normalize_spaces(F.col("reviewText")).alias("text")
    ).where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & F.col("text").isNotNull())
    grouped = keyed.groupBy("reviewerID", "text").agg(
        F.count_distinct("asin").alias("books"), F.count(F.lit(1)).alias("reviews"))
    return grouped.where(F.col("books") >= min_books)


REVIEWER_DUPLICATE_TEXTS_SQL = r"""
WITH r AS (SELECT DISTINCT id, reviewerID, asin, reviewText FROM reviews),
k AS (SELECT reviewerID, asin, id,
             nullif(lower(trim(regexp_replace(reviewText, '[ \t\n\r\f\x0B]+', ' ', 'g'))), '') AS text
      FROM r)
SELECT reviewerID, text, count(DISTINCT asin) AS books, count(*) AS reviews
FROM k WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND text IS NOT NULL
GROUP BY reviewerID, text HAVING count(DISTINCT asin) >= 2"""
