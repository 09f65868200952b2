"""Correlation of two numeric measures, and the price / review-length inputs.

Pearson's r is computed from one aggregate pass with Spark's numerically
stable central moments (``covar_pop``, ``var_pop``), which merge partial
results across tasks. Raw power sums cancel catastrophically for large
values, and ``corr`` raises on a constant column under ANSI mode, so neither
is used. r is null when there are fewer than two observations or either
variance is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.catalog import float_price, is_clean_price
from shelfwise.functions.text import single_space_length


def pearson_columns(x: Column, y: Column) -> list[Column]:
    """Aggregate expressions giving ``n`` and ``r`` of complete (x, y) pairs.

    Usable inside ``groupBy().agg`` for a per-group correlation; rows where
    either value is null are ignored.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    n = F.count(xs)
    cov = F.covar_pop(xs, ys)
    vx = F.var_pop(xs)
    vy = F.var_pop(ys)
    r = F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return [n.alias("n"), r.alias("r")]


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(n, r)``: Pearson correlation of columns ``x`` and ``y``."""
    return df.agg(*pearson_columns(F.col(x), F.col(y)))


def moment_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of n, Σx, Σy, Σxy, Σx² and Σy² over complete pairs."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).alias("sum_x"),
        F.sum(yd).alias("sum_y"),
        F.sum(xd * yd).alias("sum_xy"),
        F.sum(xd * xd).alias("sum_xx"),
        F.sum(yd * yd).alias("sum_yy"),
    )


def clean_prices(books: DataFrame) -> DataFrame:
    """``(_id, asin, price float)``: documents with a usable price.

    asin and price are selected by name; price is narrowed to a 32-bit float
    and kept if above zero and not NaN. Non-numeric prices become null and
    drop out instead of failing. Documents sharing an asin stay separate rows.
    """
    priced = books.select("_id", "asin", float_price(F.col("price")).alias("price"))
    return priced.where(F.col("asin").isNotNull() & is_clean_price(F.col("price")))


def average_review_length(reviews: DataFrame) -> DataFrame:
    """``(asin, reviews, avg_length)``: mean single-space length per book.

    Every row counts, repeated rows included; the null asin is its own group.
    """
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(single_space_length(F.col("reviewText"))).alias("avg_length"),
    )


def price_length_pairs(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(asin, x, y)``: each priced document joined to its book's mean review length.

    The reviews are aggregated to one row per book before the join, so the
    join input is bounded by the number of books, not reviews.
    """
    prices = clean_prices(books).select("asin", F.col("price").cast("double").alias("x"))
    lengths = average_review_length(reviews).select("asin", F.col("avg_length").alias("y"))
    return prices.join(lengths, "asin", "inner")


def price_length_correlation(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row ``(n, r)``: correlation of price with mean review length across documents."""
    return pearson(price_length_pairs(books, reviews), "x", "y")


def price_length_moment_sums(books: DataFrame, reviews: DataFrame) -> DataFrame:
    return moment_sums(price_length_pairs(books, reviews), "x", "y")
