"""Stored indexes for the site's searches, so that a search reads what matches instead of all titles or reviews.

Titles are indexed by every three characters in a row. A title that holds a
search text holds all its triples, so only documents under each of them are
looked at. Review words are indexed with the books that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.buckets import BucketStore
from shelfwise.functions.text import whitespace_tokens
from shelfwise.operators import text
from shelfwise.storage import new_run_dir, stored

TITLES = StructType().add("_id", "string").add("asin", "string").add("title", "string")
TITLE_TRIPLES = StructType().add("triple", "string").add("_id", "string")
POSTINGS = StructType().add("word", "string").add("asin", "string").add("occurrences", "long").add("doc_length", "long")
CORPUS = StructType().add("name", "string").add("n_documents", "long")


def title_index(spark: SparkSession, path: str, buckets: int = 32) -> BucketStore:
    return BucketStore(spark, path, {"titles": ("_id", TITLES), "title_triples": ("triple", TITLE_TRIPLES)}, buckets)


def triples(value: Column) -> Column:
    """The distinct runs of three characters of ``value`` in lower case; none if it is shorter or null."""
    lower = F.lower(value)
    starts = F.when(F.length(lower) >= 3, F.sequence(F.lit(1), F.length(lower) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(lower, start, F.lit(3))))


def _title_triples(titles: DataFrame) -> DataFrame:
    return titles.select(F.explode(triples(F.col("title"))).alias("triple"), "_id")


def index_titles(index: BucketStore, batch: str, books: DataFrame) -> None:
    """Add new ``books`` to the index as ``batch`` and replace those whose ``_id`` it has; copies count once.

    Only buckets of these documents and of their triples, old and new, are
    written. A batch recorded before is not applied again.
    """
    if index.has(batch):
        return
    work = new_run_dir(index.spark, "titles")
    new = stored(books.select(*TITLES.fieldNames()).distinct(), f"{work}/new")
    touched = index.touched(new, "titles")
    current = index.read("titles", touched)
    old = current.join(new.select("_id"), "_id", "left_semi")
    before, after = stored(_title_triples(old), f"{work}/before"), stored(_title_triples(new).distinct(), f"{work}/after")
    changed = index.touched(before.unionByName(after), "title_triples")
    kept = index.read("title_triples", changed).join(before, ["triple", "_id"], "left_anti")
    index.write(batch, titles=(current.join(new.select("_id"), "_id", "left_anti").unionByName(new), touched),
                title_triples=(kept.unionByName(after), changed))


def search_titles(index: BucketStore, query: str) -> DataFrame:
    """``(_id, asin, title)`` of the documents whose title holds ``query``, ignoring case; null titles never do.

    A query of fewer than three characters has no triple and reads all titles.
    """
    holds = F.contains(F.lower("title"), F.lower(F.lit(query)))
    wanted = index.spark.range(1).select(F.explode(triples(F.lit(query))).alias("triple"))
    found = [row["triple"] for row in wanted.collect()]
    if not found:
        return index.read("titles").where(holds)
    matching = index.read("title_triples", index.touched(wanted, "title_triples")).where(F.col("triple").isin(found))
    matching = stored(matching.groupBy("_id").count().where(F.col("count") == len(found)).select("_id"),
                      new_run_dir(index.spark, "matches"))
    return index.read("titles", index.touched(matching, "titles")).join(matching, "_id", "left_semi").where(holds)


def review_index(spark: SparkSession, path: str, buckets: int = 32) -> BucketStore:
    return BucketStore(spark, path, {"postings": ("word", POSTINGS), "corpus": ("name", CORPUS)}, buckets)


def index_review_words(index: BucketStore, batch: str, counts: DataFrame) -> None:
    """Store term counts ``(asin, word, occurrences)`` by word, with each book's length and the number of books."""
    if index.has(batch):
        return
    postings = counts
    if "doc_length" not in counts.columns:
        lengths = text.document_lengths(counts).withColumnRenamed("asin", "book")
        postings = counts.join(lengths, F.col("asin").eqNullSafe(F.col("book")))
    index.write(batch, postings=(postings, None),
                corpus=(text.document_count(counts).withColumn("name", F.lit("reviews")), None))


def search_reviews(index: BucketStore, query: str, k: int = 10) -> DataFrame:
    """``(rank, asin, score)`` of the ``k`` books with the highest summed tf-idf of the words of ``query``.

    Only the buckets of these words are read; a word's document frequency is the number of its postings.
    """
    wanted = index.spark.range(1).select(F.explode(F.array_distinct(whitespace_tokens(F.lit(query)))).alias("word")).where("word <> ''")
    words = [row["word"] for row in wanted.collect()]
    found = index.read("postings", index.touched(wanted, "postings")).where(F.col("word").isin(words))
    n = index.read("corpus").select("n_documents").first()[0]
    idf = found.groupBy("word").agg(F.log(F.lit(n) / F.count(F.lit(1))).alias("idf"))
    scores = found.where(F.col("asin").isNotNull()).join(F.broadcast(idf), "word").groupBy("asin").agg(
        F.sum(F.col("occurrences") / F.col("doc_length") * F.col("idf")).alias("score")).where("score > 0")
    top = text.top_ranked(scores, [F.desc("score"), F.asc("asin")], k)
    return top.select(F.col("rank").cast("int"), "asin", "score")
