"""Review statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import reviews as ops
from shelfwise.sources.tables import load_table
from shelfwise.storage import new_run_dir, publish

DISTINCT_REVIEWS_SQL = "distinct_reviews AS (SELECT DISTINCT * FROM reviews)"


def review_stats_per_book(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews, rated reviews and mean rating per reviewed book."""
    return ops.review_stats(load_table(spark, root, "reviews"))


REVIEW_STATS_PER_BOOK_SQL = "WITH " + DISTINCT_REVIEWS_SQL + """
SELECT asin, count(*) AS review_count, count(overall) AS rated_count, avg(overall) AS avg_rating
FROM distinct_reviews WHERE asin IS NOT NULL GROUP BY asin"""


def rating_distribution_per_book(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_distribution(load_table(spark, root, "reviews"))


RATING_DISTRIBUTION_PER_BOOK_SQL = "WITH " + DISTINCT_REVIEWS_SQL + """
SELECT asin,
  count(*) FILTER (WHERE overall = 1) AS stars_1, count(*) FILTER (WHERE overall = 2) AS stars_2,
  count(*) FILTER (WHERE overall = 3) AS stars_3, count(*) FILTER (WHERE overall = 4) AS stars_4,
  count(*) FILTER (WHERE overall = 5) AS stars_5,
  count(*) FILTER (WHERE overall IS NULL OR overall NOT BETWEEN 1 AND 5) AS unrated
FROM distinct_reviews WHERE asin IS NOT NULL GROUP BY asin"""


def helpfulness_per_book(spark: SparkSession, root: str) -> DataFrame:
    return ops.helpfulness(load_table(spark, root, "reviews"))


HELPFULNESS_PER_BOOK_SQL = "WITH " + DISTINCT_REVIEWS_SQL + r""",
parsed AS (
  SELECT asin,
    CASE WHEN regexp_full_match(helpful, '\[(\d+) *, *(\d+)\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[(\d+) *, *(\d+)\]', 1) AS BIGINT) END AS y,
    CASE WHEN regexp_full_match(helpful, '\[(\d+) *, *(\d+)\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[(\d+) *, *(\d+)\]', 2) AS BIGINT) END AS t
  FROM distinct_reviews WHERE asin IS NOT NULL)
SELECT asin, CAST(coalesce(sum(y) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(t) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL), 0) AS BIGINT) AS total_votes,
       CAST(sum(y) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL) AS DOUBLE)
         / nullif(sum(t) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL), 0) AS helpful_share,
       count(*) FILTER (WHERE y IS NULL OR t IS NULL) AS unparsed
FROM parsed GROUP BY asin"""


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.reviewer_activity(load_table(spark, root, "reviews"))


REVIEWER_ACTIVITY_SQL = "WITH " + DISTINCT_REVIEWS_SQL + """
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS books, avg(overall) AS avg_rating,
       make_timestamp(min(unixReviewTime) * 1000000::BIGINT) AS first_review,
       make_timestamp(max(unixReviewTime) * 1000000::BIGINT) AS last_review
FROM distinct_reviews GROUP BY reviewerID"""


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_volume(load_table(spark, root, "reviews"))


MONTHLY_REVIEW_VOLUME_SQL = "WITH " + DISTINCT_REVIEWS_SQL + """
SELECT strftime(make_timestamp(unixReviewTime * 1000000::BIGINT), '%Y-%m') AS month,
       count(*) AS reviews, count(DISTINCT asin) AS books, avg(overall) AS avg_rating
FROM distinct_reviews GROUP BY 1"""


def duplicate_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review ids imported more than once, with their number of copies; the table without copies is stored."""
    publish(spark, new_run_dir(spark, "distinct-reviews"), reviews=deduplicated_reviews(spark, root))
    return ops.duplicate_ids(load_table(spark, root, "reviews").select("id"))


DUPLICATE_REVIEW_ROWS_SQL = """
SELECT id, count(*) AS copies FROM reviews GROUP BY id HAVING count(*) >= 2"""


def deduplicated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The review table with one row per id (copies are equal in every column)."""
    return load_table(spark, root, "reviews").distinct()


def review_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` reviews by id (nulls last) with all ten declared columns."""
    from shelfwise.schemas import REVIEWS
    reviews = load_table(spark, root, "reviews")
    typed = reviews.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEWS.fields])
    return typed.orderBy(F.asc_nulls_last("id")).limit(n)


REVIEW_PREVIEW_SQL = """
SELECT * FROM reviews ORDER BY id NULLS LAST LIMIT 20"""
