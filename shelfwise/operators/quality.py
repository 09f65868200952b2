"""Data-quality checks over the imported stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_spaces
from shelfwise.operators.reviews import distinct_reviews


def orphan_reviews(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct reviews whose asin is null or names no catalogue book."""
    distinct = distinct_reviews(reviews, "asin")
    catalogue = books.select("asin").where(F.col("asin").isNotNull())
    # A left anti join keeps null asins: they equal nothing.
    return distinct.join(catalogue, "asin", "left_anti").select("id", "asin")


def books_without_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct catalogue asins that no review row names."""
    reviewed = reviews.select("asin").where(F.col("asin").isNotNull())
    return (
        books.select("asin").where(F.col("asin").isNotNull()).distinct()
        .join(reviewed, "asin", "left_anti")
    )


def duplicate_book_documents(books: DataFrame) -> DataFrame:
    """Asins described by two or more documents and how their prices differ."""
    usable = F.when(~F.isnan("price"), F.col("price"))
    return (
        books.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct(usable).alias("prices"),
            F.min(usable).alias("min_price"),
            F.max(usable).alias("max_price"),
        )
        .where(F.col("documents") >= 2)
    )


def metadata_quality(books: DataFrame) -> DataFrame:
    """One row of missing and invalid value counts over all documents."""
    def rows(cond):
        return F.count(F.when(cond, 1))
    p = F.col("price")
    return books.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("asin").alias("distinct_asins"),
        rows(F.col("title").isNull()).alias("null_title"),
        rows(p.isNull()).alias("null_price"),
        rows(F.isnan(p)).alias("nan_price"),
        rows(~F.isnan(p) & (p <= 0)).alias("nonpositive_price"),
        rows(F.coalesce(F.size("categories") <= 0, F.lit(True))).alias("no_categories"),
        rows(F.col("related").isNull()).alias("null_related"),
        rows(F.col("description").isNull()).alias("null_description"),
        rows(F.col("salesRank").isNull()).alias("null_sales_rank"),
    )


def details_conflicts(details: DataFrame) -> DataFrame:
    """Asins whose repeated scrapes disagree on normalized title or authors."""
    normalized = details.select(
        "asin",
        normalize_spaces(F.col("book_title")).alias("t"),
        normalize_spaces(F.col("author_names")).alias("a"),
    )
    per_asin = normalized.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("t").alias("titles"),
        F.count_distinct("a").alias("authors"),
    )
    return per_asin.where((F.col("rows") >= 2) & ((F.col("titles") > 1) | (F.col("authors") > 1)))
