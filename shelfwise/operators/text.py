"""Term statistics of pooled review text: counts, tf, idf and tf-idf.

A *document* is one book (one value of the document column, null included as
its own value) with the tokens of all its reviews pooled. Everything derives
from one aggregate, the term counts ``(doc, word, occurrences)``:

* document length = sum of the book's occurrences (aggregate, then join);
* document frequency = number of term-count rows of a word (aggregate);
* N = number of documents, attached as a one-row scalar subquery.

Aggregating and joining instead of windowing keeps a hot book or a common word
from landing all its rows in one task: partial aggregation collapses them
before the shuffle, and words in many books get their frequency by broadcast.
Build the counts once and pass them to several operators; the identical
exchange is reused within one plan, and :func:`stored_term_counts` keeps them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import token_count, whitespace_tokens


def tokenize(reviews: DataFrame, doc: str = "asin", text: str = "reviewText") -> DataFrame:
    """One row ``(doc, word)`` per token; a null text yields no row."""
    return reviews.select(F.col(doc), F.explode(whitespace_tokens(F.col(text))).alias("word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of every distinct word over the whole corpus."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def term_counts(tokens: DataFrame, doc: str = "asin") -> DataFrame:
    """Occurrences of each word within each document (null document included)."""
    return tokens.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def _texts_by_document(reviews: DataFrame, doc: str, text: str, measured: DataFrame | None,
                       part_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """Texts dealt out by document, in parts of about ``part_bytes``, and those of documents larger than a part."""
    size = F.sum(F.octet_length(text))
    sizes = (reviews if measured is None else measured).groupBy(doc).agg(size.alias("size"))
    # One entry for every ``part_bytes`` of text at most.
    found = sizes.agg(F.sum("size").alias("total"),
                      F.collect_list(F.when(F.col("size") > part_bytes, F.struct(doc))).alias("large")).first()
    least = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, math.ceil((found["total"] or 0) / part_bytes))
    names = [row[0] for row in found["large"]]
    if not names:
        return reviews.repartition(parts, doc), None
    is_large = F.coalesce(F.col(doc).isin([name for name in names if name is not None]), F.lit(None in names))
    return reviews.where(~is_large).repartition(parts, doc), reviews.where(is_large).repartition(parts)


def pooled_term_counts(reviews: DataFrame, doc: str = "asin", text: str = "reviewText",
                       measured: DataFrame | None = None, part_bytes: int = 8 << 20) -> DataFrame:
    """:func:`term_counts` of many texts: the texts are shuffled, not their far larger word counts.

    Tasks get more numerous with the text, not larger. Documents larger than a
    task's share are counted by all tasks. ``measured`` may name a cheaper
    table that holds at least the texts of ``reviews``, to take sizes from.
    """
    ordinary, large = _texts_by_document(reviews.select(doc, text), doc, text, measured, part_bytes)
    counts = term_counts(tokenize(ordinary, doc, text), doc)
    return counts if large is None else counts.unionByName(term_counts(tokenize(large, doc, text), doc))


def packed_counts(counts: DataFrame, doc: str = "asin") -> DataFrame:
    """``(doc, doc_length, words, times)``: term counts with one row per document.

    Its words, which hold no white space, are one text, and their occurrences one array.
    """
    return counts.groupBy(doc).agg(
        F.sum("occurrences").alias("doc_length"), F.collect_list(F.struct("word", "occurrences")).alias("terms")
    ).select(doc, "doc_length", F.array_join("terms.word", " ").alias("words"), F.col("terms.occurrences").alias("times"))


def unpacked_counts(packed: DataFrame) -> DataFrame:
    """Term counts from rows with ``words`` and ``times``, their other columns kept."""
    terms = F.arrays_zip(F.split("words", " ", -1).alias("word"), F.col("times").alias("occurrences"))
    return packed.select(*[c for c in packed.columns if c not in ("words", "times")], F.inline(terms).alias("word", "occurrences"))


def summed_counts(packed: DataFrame, doc: str = "asin", part_bytes: int = 8 << 20) -> DataFrame:
    """Term counts added up from several packed rows per document, some of them corrections; zeros are left out."""
    parts = [part for part in _texts_by_document(packed, doc, "words", None, part_bytes) if part is not None]
    summed = [unpacked_counts(part).groupBy(doc, "word").agg(F.sum("occurrences").alias("occurrences")) for part in parts]
    return (summed[0] if len(summed) == 1 else summed[0].unionByName(summed[1])).where("occurrences > 0")


def packed_term_counts(reviews: DataFrame, doc: str = "asin", text: str = "reviewText",
                       measured: DataFrame | None = None, part_bytes: int = 8 << 20) -> DataFrame:
    """:func:`pooled_term_counts`, packed; documents larger than a part have a row per word."""
    ordinary, large = _texts_by_document(reviews.select(doc, text), doc, text, measured, part_bytes)
    packed = packed_counts(term_counts(tokenize(ordinary, doc, text), doc), doc)
    if large is not None:
        lengths = large.groupBy(F.col(doc).alias("_doc")).agg(F.sum(token_count(F.col(text))).alias("doc_length"))
        counts = term_counts(tokenize(large, doc, text), doc).join(F.broadcast(lengths), F.col(doc).eqNullSafe(F.col("_doc")))
        packed = packed.unionByName(counts.select(doc, "doc_length", F.col("word").alias("words"), F.array("occurrences").alias("times")))
    return packed


def stored_term_counts(reviews: DataFrame, doc: str = "asin", text: str = "reviewText",
                       measured: DataFrame | None = None, part_bytes: int = 8 << 20) -> DataFrame:
    """:func:`pooled_term_counts` with each document's ``doc_length``, checkpointed in packed form."""
    return unpacked_counts(packed_term_counts(reviews, doc, text, measured, part_bytes).checkpoint())


def document_lengths(counts: DataFrame, doc: str = "asin") -> DataFrame:
    """Total tokens per document, null document included."""
    return counts.groupBy(doc).agg(F.sum("occurrences").alias("doc_length"))


def document_count(counts: DataFrame, doc: str = "asin") -> DataFrame:
    """One row ``n_documents``: distinct documents with at least one token, null as one."""
    return document_lengths(counts, doc).agg(F.count(F.lit(1)).alias("n_documents"))


def _n_documents(counts: DataFrame, doc: str) -> Column:
    return document_count(counts, doc).scalar()


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents containing each word."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("document_frequency"))


def inverse_document_frequency(counts: DataFrame, doc: str = "asin") -> DataFrame:
    """``(word, document_frequency, idf)`` with idf = ln(N / df), unsmoothed.

    One row per word. A word found in every document has idf 0.
    """
    n = _n_documents(counts, doc)
    return document_frequency(counts).select(
        "word", "document_frequency",
        F.log(n / F.col("document_frequency")).alias("idf"),
    )


def term_frequency(counts: DataFrame, doc: str = "asin") -> DataFrame:
    """``(doc, word, doc_length, occurrences, tf)`` for non-null documents; tf sums to 1."""
    known = counts.where(F.col(doc).isNotNull())
    if "doc_length" not in counts.columns:
        known = known.join(document_lengths(known, doc), doc)
    return known.select(
        doc, "word", "doc_length", "occurrences",
        (F.col("occurrences") / F.col("doc_length")).alias("tf"),
    )


def tfidf(counts: DataFrame, doc: str = "asin", most_common: int = 1 << 17) -> DataFrame:
    """``(doc, word, doc_length, tf, idf, tfidf)`` per non-null document and word.

    N and the document frequencies count the null document, whose own rows are
    dropped last, after they have been counted. Words in more than a
    ``most_common``-th of all rows, so fewer words than that, are broadcast;
    only the rows of rarer words are shuffled.
    """
    idf = inverse_document_frequency(counts, doc)
    is_common = F.col("document_frequency") * most_common > counts.agg(F.count(F.lit(1))).scalar()
    common = F.broadcast(idf.where(is_common).select("word", "idf"))
    tf = term_frequency(counts, doc)
    rare = tf.join(common, "word", "left_anti").join(idf.where(~is_common).select("word", "idf"), "word")
    return tf.join(common, "word").unionByName(rare).select(
        doc, "word", "doc_length", "tf", "idf",
        (F.col("tf") * F.col("idf")).alias("tfidf"),
    )


def review_tfidf(reviews: DataFrame, doc: str = "asin", text: str = "reviewText") -> DataFrame:
    """tf-idf of every word of every book's pooled reviews, straight from the reviews."""
    return tfidf(term_counts(tokenize(reviews, doc, text), doc), doc)


def top_ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps k rows and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(_global_order(order)))


def _global_order(order: list[Column]):
    from pyspark.sql import Window
    # Runs over at most k rows after the limit.
    return Window.orderBy(*order)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based ``rank``.

    A window ranks each group, and the limit prunes it. Spark plans the
    filter on ``row_number`` as a group limit before the shuffle, so each task
    passes on at most k rows per group.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
