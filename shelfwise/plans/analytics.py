"""The two review analytics - tf-idf of pooled book reviews and the
price / review-length correlation - and their building blocks as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import whitespace_tokens
from shelfwise.operators import stats, text
from shelfwise.sources.tables import load_table
from shelfwise.storage import shared_root


def _reviews(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load_table(spark, root, "reviews").select(*cols)


def review_texts(spark: SparkSession, root: str) -> DataFrame:
    """The text of all reviews, in parts of bounded size.

    Files say little about the text in them, as repeated texts are stored once.
    Rebalancing gives a large table more parts, not larger ones, so that
    counting the words of a part takes bounded memory.
    """
    return _reviews(spark, root, "asin", "reviewText").hint("rebalance")


def _book_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.pooled_term_counts(_reviews(spark, root, "asin", "reviewText"))


def shared_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts and document lengths materialized once in the shared checkpoint folder.

    tf, document lengths, document frequencies and N all read the counts;
    without this each would scan and tokenize the review text again (the
    branches differ after filter pushdown, so no exchange is reused). The
    counts are far smaller than the text, and a checkpoint on shared storage
    survives the loss of an executor.
    """
    shared_root(spark)
    return text.stored_term_counts(_reviews(spark, root, "asin", "reviewText"))


# The whitespace tokenizer in SQL: every piece of the text between maximal
# runs of the six ASCII white-space characters, empty pieces included.
TOKENS_SQL = r"""
tokens AS (
  SELECT asin, unnest(regexp_split_to_array(reviewText, '[ \t\n\r\f\x0B]+')) AS word
  FROM reviews WHERE reviewText IS NOT NULL
),
term_counts AS (SELECT asin, word, count(*) AS occurrences FROM tokens GROUP BY asin, word),
doc_len AS (SELECT asin, sum(occurrences) AS doc_length FROM term_counts GROUP BY asin),
n_docs AS (SELECT count(*) AS n FROM doc_len),
df AS (SELECT word, count(*) AS document_frequency FROM term_counts GROUP BY word),
scores AS (
  SELECT t.asin, t.word, CAST(d.doc_length AS BIGINT) AS doc_length,
         t.occurrences / d.doc_length AS tf,
         ln((SELECT n FROM n_docs) / f.document_frequency) AS idf
  FROM term_counts t JOIN doc_len d ON t.asin = d.asin JOIN df f ON t.word = f.word
  WHERE t.asin IS NOT NULL
)"""


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct token over all review text."""
    return text.word_counts(text.tokenize(review_texts(spark, root)))


CORPUS_WORD_COUNTS_SQL = "WITH" + TOKENS_SQL + """
SELECT word, count(*) AS occurrences FROM tokens GROUP BY word"""


def book_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token within each book's pooled reviews, null book included."""
    return _book_term_counts(spark, root)


BOOK_TERM_COUNTS_SQL = "WITH" + TOKENS_SQL + """
SELECT asin, word, occurrences FROM term_counts"""


def reviewed_book_count(spark: SparkSession, root: str) -> DataFrame:
    """N of the tf-idf corpus: distinct asin values (null as one) with a token."""
    return text.document_count(_book_term_counts(spark, root))


REVIEWED_BOOK_COUNT_SQL = "WITH" + TOKENS_SQL + """
SELECT n AS n_documents FROM n_docs"""


def book_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of each word in its book's tokens."""
    return text.term_frequency(shared_term_counts(spark, root))


BOOK_TERM_FREQUENCY_SQL = "WITH" + TOKENS_SQL + """
SELECT t.asin, t.word, CAST(d.doc_length AS BIGINT) AS doc_length, t.occurrences,
       t.occurrences / d.doc_length AS tf
FROM term_counts t JOIN doc_len d ON t.asin = d.asin WHERE t.asin IS NOT NULL"""


def word_idf(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and unsmoothed idf of every word, one row per word."""
    return text.inverse_document_frequency(shared_term_counts(spark, root))


WORD_IDF_SQL = "WITH" + TOKENS_SQL + """
SELECT word, document_frequency, ln((SELECT n FROM n_docs) / document_frequency) AS idf FROM df"""


def book_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """tf-idf of each word of each book's pooled reviews.

    Columns ``asin, word, doc_length, tf, idf, tfidf``;
    :func:`shelfwise.plans.jobs.tfidf_book_reviews` writes them as a CSV
    folder with a download copy.
    """
    return text.tfidf(shared_term_counts(spark, root))


BOOK_TFIDF_SQL = "WITH" + TOKENS_SQL + """
SELECT asin, word, doc_length, tf, idf, tf * idf AS tfidf FROM scores"""


def most_frequent_book_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` (book, word) pairs by occurrences, ties by asin then word."""
    counts = _book_term_counts(spark, root).where(F.col("asin").isNotNull())
    top = text.top_ranked(counts, [F.desc("occurrences"), F.asc("asin"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int"), "asin", "word", "occurrences")


MOST_FREQUENT_BOOK_TERMS_SQL = "WITH" + TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, asin, word) AS INT) AS rank,
       asin, word, occurrences
FROM term_counts WHERE asin IS NOT NULL ORDER BY rank LIMIT 20"""


def rarest_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` words by idf, each word once, ties by word."""
    idf = word_idf(spark, root)
    top = text.top_ranked(idf, [F.desc("idf"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int"), "word", "idf")


RAREST_TERMS_SQL = "WITH" + TOKENS_SQL + """,
idf AS (SELECT word, ln((SELECT n FROM n_docs) / document_frequency) AS idf FROM df)
SELECT CAST(row_number() OVER (ORDER BY idf DESC, word) AS INT) AS rank, word, idf
FROM idf ORDER BY rank LIMIT 20"""


def least_relevant_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` lowest tf-idf (book, word) pairs, ascending: the least distinctive words."""
    scores = book_tfidf(spark, root)
    top = text.top_ranked(scores, [F.asc("tfidf"), F.asc("asin"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int"), "asin", "word", "tfidf")


LEAST_RELEVANT_TERMS_SQL = "WITH" + TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY tf * idf, asin, word) AS INT) AS rank,
       asin, word, tf * idf AS tfidf
FROM scores ORDER BY rank LIMIT 20"""


def book_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest tf-idf words of each book."""
    scores = book_tfidf(spark, root)
    ranked = text.top_per_group(scores, ["asin"], [F.desc("tfidf"), F.asc("word")], k)
    return ranked.select("asin", F.col("rank").cast("int"), "word", "tfidf")


BOOK_KEYWORDS_SQL = "WITH" + TOKENS_SQL + """,
ranked AS (
  SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY tf * idf DESC, word) AS INT) AS rank,
         word, tf * idf AS tfidf
  FROM scores)
SELECT * FROM ranked WHERE rank <= 10"""


def review_text_search(spark: SparkSession, root: str, query: str = "zenul annear", k: int = 10) -> DataFrame:
    """Books ranked by the summed tf-idf of the query's words in their reviews.

    The query is tokenized like the reviews; duplicate and empty tokens are
    dropped and words compare exactly. All reviews are counted for each query;
    for many searches keep an index (``stores.search_indexed_reviews``).
    """
    query_words = (
        spark.range(1)
        .select(F.explode(F.array_distinct(whitespace_tokens(F.lit(query)))).alias("word"))
        .where(F.col("word") != "")
    )
    # The query's words are a handful of rows, so they are broadcast.
    scores = book_tfidf(spark, root).join(F.broadcast(query_words), "word", "left_semi")
    per_book = scores.groupBy("asin").agg(F.sum("tfidf").alias("score")).where(F.col("score") > 0)
    top = text.top_ranked(per_book, [F.desc("score"), F.asc("asin")], k)
    return top.select(F.col("rank").cast("int"), "asin", "score")


def price_review_length_pearson(spark: SparkSession, root: str) -> DataFrame:
    """One row ``(n, r)``: price against mean single-space review length, per document."""
    books = load_table(spark, root, "books")
    return stats.price_length_correlation(books, _reviews(spark, root, "asin", "reviewText"))


PRICE_LENGTH_PAIRS_SQL = """
prices AS (
  SELECT asin, CAST(CAST(price AS FLOAT) AS DOUBLE) AS x FROM books
  WHERE asin IS NOT NULL AND CAST(price AS FLOAT) > 0 AND NOT isnan(CAST(price AS FLOAT))
),
lengths AS (
  SELECT asin, avg(len(string_split(coalesce(reviewText, ' '), ' '))) AS y
  FROM reviews GROUP BY asin
),
pairs AS (SELECT p.x, l.y FROM prices p JOIN lengths l ON p.asin = l.asin)"""

PRICE_REVIEW_LENGTH_PEARSON_SQL = "WITH" + PRICE_LENGTH_PAIRS_SQL + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM pairs"""


def price_length_moment_sums(spark: SparkSession, root: str) -> DataFrame:
    books = load_table(spark, root, "books")
    return stats.price_length_moment_sums(books, _reviews(spark, root, "asin", "reviewText"))


PRICE_LENGTH_MOMENT_SUMS_SQL = "WITH" + PRICE_LENGTH_PAIRS_SQL + """
SELECT count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy,
       sum(x * x) AS sum_xx, sum(y * y) AS sum_yy
FROM pairs"""


def clean_book_prices(spark: SparkSession, root: str) -> DataFrame:
    return stats.clean_prices(load_table(spark, root, "books"))


CLEAN_BOOK_PRICES_SQL = """
SELECT _id, asin, CAST(price AS FLOAT) AS price FROM books
WHERE asin IS NOT NULL AND CAST(price AS FLOAT) > 0 AND NOT isnan(CAST(price AS FLOAT))"""


def book_review_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean single-space review length per asin value, null as its own group."""
    return stats.average_review_length(_reviews(spark, root, "asin", "reviewText"))


BOOK_REVIEW_LENGTH_SQL = """
SELECT asin, count(*) AS reviews, avg(len(string_split(coalesce(reviewText, ' '), ' '))) AS avg_length
FROM reviews GROUP BY asin"""
