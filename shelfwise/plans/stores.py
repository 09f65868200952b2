"""Stores kept in buckets: reviews with their term counts, updated batch by batch, and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.buckets import BucketStore
from shelfwise.operators import increments, pages, search_index, text
from shelfwise.plans.analytics import TOKENS_SQL, shared_term_counts
from shelfwise.plans.catalog import MERGED_STORE_SQL, SEARCH_BOOKS_BY_TITLE_SQL
from shelfwise.schemas import REVIEWS
from shelfwise.sources.tables import load_table
from shelfwise.storage import new_run_dir


def updated_review_store(spark: SparkSession, path: str, root: str, period: str = "month") -> BucketStore:
    """The store at ``path`` with the reviews imported and the submissions of each ``period`` applied as one batch.

    Batches that the store has already are skipped, so a repeated run only adds what is new.
    """
    store = increments.review_store(spark, path)
    increments.import_reviews(store, load_table(spark, root, "reviews"))
    submitted = load_table(spark, root, "new_reviews")
    start = F.date_trunc(period, "submitted_at")
    for (first,) in sorted(submitted.select(start).distinct().collect(), key=str):
        increments.apply_submissions(store, f"{period} {first}", submitted.where(start.eqNullSafe(F.lit(first))))
    return store


def update_review_store(spark: SparkSession, root: str) -> DataFrame:
    """All reviews after the submissions were applied month by month, each month writing only what it changes."""
    store = updated_review_store(spark, new_run_dir(spark, "review-store"), root)
    return store.read("reviews").select(*REVIEWS.fieldNames())


UPDATE_REVIEW_STORE_SQL = "WITH " + MERGED_STORE_SQL + "\nSELECT * FROM merged"


def update_book_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """tf-idf of each book's reviews after the submissions, from term counts corrected batch by batch."""
    store = updated_review_store(spark, new_run_dir(spark, "review-store"), root)
    return text.tfidf(text.unpacked_counts(text.packed_counts(store.read("term_counts")).checkpoint()))


UPDATE_BOOK_TFIDF_SQL = (
    "WITH " + MERGED_STORE_SQL + "," + TOKENS_SQL.replace("FROM reviews WHERE", "FROM merged WHERE")
    + "\nSELECT asin, word, doc_length, tf, idf, tf * idf AS tfidf FROM scores"
)


def search_indexed_titles(spark: SparkSession, root: str, query: str = "lun") -> DataFrame:
    """Catalogue documents whose title holds ``query``, found through an index of three-character runs."""
    index = search_index.title_index(spark, new_run_dir(spark, "title-index"))
    search_index.index_titles(index, "catalogue", load_table(spark, root, "books"))
    return search_index.search_titles(index, query)


SEARCH_INDEXED_TITLES_SQL = SEARCH_BOOKS_BY_TITLE_SQL


def search_indexed_reviews(spark: SparkSession, root: str, query: str = "zenul annear", k: int = 10) -> DataFrame:
    """The ``k`` books whose reviews fit ``query`` best, found through an index of review words."""
    index = search_index.review_index(spark, new_run_dir(spark, "review-index"))
    search_index.index_review_words(index, "reviews", shared_term_counts(spark, root))
    return search_index.search_reviews(index, query, k)


def refreshed_page_details(spark: SparkSession, path: str, root: str) -> BucketStore:
    """The details at ``path`` after the stored pages were read month by month, as they were fetched."""
    store = pages.page_details(spark, path)
    fetched = load_table(spark, root, "book_pages")
    month = F.date_trunc("month", "fetched_at")
    for (first,) in sorted(fetched.select(month).distinct().collect(), key=str):
        pages.refresh_details(store, f"month {first}", fetched.where(month.eqNullSafe(F.lit(first))))
    return store


def refresh_page_details(spark: SparkSession, root: str) -> DataFrame:
    """Title and author of every stored product page, each month's pages parsed only where they are new or changed."""
    store = refreshed_page_details(spark, new_run_dir(spark, "page-details"), root)
    return store.read("details").drop("digest")
