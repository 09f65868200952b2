"""Catalogue-wide summaries: genres, authors, price bands, related products,
sales ranks and the title word index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.catalog import clean_price, genre
from shelfwise.functions.text import WHITESPACE_RUN
from shelfwise.operators.reviews import distinct_reviews
from shelfwise.operators.stats import pearson_columns
from shelfwise.operators.text import top_per_group


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` treating null as a value (null is a group of its own)."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), how).drop("_k")


def genre_review_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre: distinct books, their distinct reviews, mean rating and mean clean price."""
    docs = books.select("asin", genre(F.col("categories")).alias("genre"),
                        clean_price(F.col("price")).alias("price"))
    genre_books = docs.select("genre", "asin").where(F.col("asin").isNotNull()).distinct()
    rated = distinct_reviews(reviews, "asin", "overall")
    per_genre_reviews = genre_books.join(rated, "asin").groupBy("genre").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating")
    )
    per_genre_docs = docs.groupBy("genre").agg(
        F.count_distinct("asin").alias("books"), F.avg("price").alias("avg_price")
    )
    joined = _null_safe_join(per_genre_docs, per_genre_reviews, "genre")
    return joined.select(
        "genre", "books", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating", "avg_price"
    )


def price_rating_correlation_by_genre(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre: Pearson correlation of clean price with the book's mean rating."""
    docs = books.select("asin", genre(F.col("categories")).alias("genre"),
                        clean_price(F.col("price")).cast("double").alias("x")).where(F.col("x").isNotNull())
    ratings = (
        distinct_reviews(reviews, "asin", "overall")
        .where(F.col("overall").isNotNull() & F.col("asin").isNotNull())
        .groupBy("asin").agg(F.avg("overall").alias("y"))
    )
    return docs.join(ratings, "asin").groupBy("genre").agg(*pearson_columns(F.col("x"), F.col("y")))


# Between author names: commas, semicolons, ampersands and the word "and" between spaces.
AUTHOR_SEPARATORS = "[,;&]| and "


def author_names(names) -> F.Column:
    """Normalized author names of an ``author_names`` string, empty ones dropped."""
    text = F.regexp_replace(F.lower(names), WHITESPACE_RUN, " ")
    pieces = F.transform(F.split(text, AUTHOR_SEPARATORS, -1), lambda p: F.trim(F.regexp_replace(F.trim(p), "^by ", "")))
    return F.filter(pieces, lambda p: p != F.lit(""))


def author_catalogue(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per normalized author: books, distinct reviews of those books and mean rating."""
    author_books = details.select(
        F.explode(author_names(F.col("author_names"))).alias("author"), "asin"
    ).where(F.col("asin").isNotNull()).distinct()
    rated = distinct_reviews(reviews, "asin", "overall")
    per_author_reviews = author_books.join(rated, "asin").groupBy("author").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating")
    )
    per_author_books = author_books.groupBy("author").agg(F.count(F.lit(1)).alias("books"))
    joined = per_author_books.join(per_author_reviews, "author", "left")
    return joined.select("author", "books", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating")


def price_band(price) -> F.Column:
    p = price
    return (
        F.when(p.isNull(), "unknown")
        .when(F.isnan(p) | (p < 0), "invalid")
        .when(p == 0, "free")
        .when(p < 1, "under_1")
        .when(p < 3, "1_to_3")
        .when(p < 5, "3_to_5")
        .when(p < 10, "5_to_10")
        .otherwise("10_plus")
    )


def price_band_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per price band: documents, distinct reviews of their books and mean rating."""
    docs = books.select("asin", price_band(F.col("price")).alias("band"))
    band_asins = docs.where(F.col("asin").isNotNull()).select("band", "asin").distinct()
    rated = distinct_reviews(reviews, "asin", "overall")
    per_band_reviews = band_asins.join(rated, "asin").groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating")
    )
    per_band_docs = docs.groupBy("band").agg(F.count(F.lit(1)).alias("documents"))
    joined = per_band_docs.join(per_band_reviews, "band", "left")
    return joined.select("band", "documents", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating")


RELATIONS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")


def related_edges(books: DataFrame, relations=RELATIONS) -> DataFrame:
    """Distinct ``(asin, relation, related_asin)`` edges from the related lists."""
    tagged = F.array(*[
        F.struct(F.lit(r).alias("relation"), F.col("related").getField(r).alias("targets"))
        for r in relations
    ])
    per_relation = books.select("asin", F.explode(tagged).alias("rel")).select(
        "asin", "rel.relation", F.explode("rel.targets").alias("related_asin")
    )
    return per_relation.where(F.col("related_asin").isNotNull()).distinct()


def related_book_edges(books: DataFrame) -> DataFrame:
    """Typed edges flagged with whether the related asin is in the catalogue."""
    edges = related_edges(books)
    catalogue = books.select(F.col("asin").alias("related_asin")).where(
        F.col("related_asin").isNotNull()
    ).distinct().withColumn("in_catalogue", F.lit(True))
    return edges.join(catalogue, "related_asin", "left").select(
        "asin", "relation", "related_asin", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")
    )


def sales_rank_leaders(books: DataFrame, k: int = 10) -> DataFrame:
    """Per sales-rank store, the ``k`` best ranked books."""
    entries = books.select("asin", F.explode("salesRank").alias("store", "rank")).where(
        F.col("rank").isNotNull()
    )
    best = entries.groupBy("store", "asin").agg(F.min("rank").alias("sales_rank"))
    ranked = top_per_group(best, ["store"], [F.asc("sales_rank"), F.asc("asin")], k)
    return ranked.select("store", F.col("rank").cast("int").alias("position"), "asin", "sales_rank")


# Title words: runs of Unicode letters or decimal digits.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def title_words(title) -> F.Column:
    return F.filter(F.split(F.lower(title), NON_WORD, -1), lambda w: w != F.lit(""))


def title_word_index(books: DataFrame, details: DataFrame) -> DataFrame:
    """``(word, asins)``: sorted distinct asins having a title with the word."""
    titles = books.select("asin", F.col("title")).unionByName(
        details.select("asin", F.col("book_title").alias("title"))
    ).where(F.col("title").isNotNull() & F.col("asin").isNotNull())
    pairs = titles.select(F.explode(title_words(F.col("title"))).alias("word"), "asin").distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("asin")).alias("asins"))
