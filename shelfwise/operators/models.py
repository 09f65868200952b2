"""Learned models over the reviews, with Spark ML.

* :func:`rating_model` - the words of a review's text and summary most
  associated with the rating, then multinomial logistic regression.
* :func:`recommend_books` - alternating least squares on the ratings; each
  reviewer gets the best-scored books they have not reviewed.
* :func:`word_vectors` - word2vec over the token sequences of the reviews.
* :func:`cluster_books` - k-means of the books' normalized tf-idf vectors.
* :func:`book_topics` - LDA topics over the books' pooled term counts.

Book vectors are built from the long-form term tables the tf-idf jobs produce:
words hash (or index) into a fixed number of dimensions, the entries of one
book are gathered into one sparse vector, so a book's vector never exceeds the
dimension count however many reviews it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ChiSqSelector, CountVectorizer, RegexTokenizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.functions.text import WHITESPACE_RUN
from shelfwise.storage import new_run_dir, stored


# ---------------------------------------------------------------- sparse vectors

def sparse_vectors(entries: DataFrame, key: str, index: str, value: str, size: int) -> DataFrame:
    """``(key, entries, features)``: one sparse vector per key with a value above zero, from long-form ``(key, index, value)``.

    Values with the same index are summed first, so a vector holds at most
    ``size`` of them; ``entries`` counts the rows that went in. The vectors are
    stored in the layout in which Spark keeps its vector type and read back as
    such, so no value passes through Python.
    """
    summed = entries.repartition(key).groupBy(key, index).agg(F.sum(value).alias("_v"), F.count(F.lit(1)).alias("_n"))
    filled = F.collect_list(F.when(F.col("_v") > 0, F.struct(F.col(index).alias("i"), F.col("_v").alias("v"))))
    gathered = summed.groupBy(key).agg(F.sum("_n").alias("entries"), F.sort_array(filled).alias("_e")).where(F.size("_e") > 0)
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                      F.col("_e.i").alias("indices"), F.col("_e.v").alias("values"))
    path = new_run_dir(entries.sparkSession, "vectors")
    gathered.select(key, "entries", vector.alias("features")).write.parquet(path)
    schema = StructType([gathered.schema[key], gathered.schema["entries"], StructField("features", VectorUDT())])
    return entries.sparkSession.read.schema(schema).parquet(path)


def hashed_index(word, dims: int):
    return F.pmod(F.xxhash64(word), F.lit(dims)).cast("int")


# ---------------------------------------------------------------- dense ids

def dense_ids(values: DataFrame, col: str, id_col: str, ordered: bool = False) -> DataFrame:
    """``(col, id_col)``: consecutive integer ids 0..n-1 for the distinct values of ``col``, on request in their order.

    Each partition numbers its rows; the row count of every partition (one
    row per partition, a bounded table) gives the offsets. No value list
    ever passes through the driver. The map is checkpointed so that ids stay
    fixed if a task is recomputed.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = (distinct.orderBy(col) if ordered else distinct).select(
        col, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    ).checkpoint()
    per_part = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_first"))
    offsets = per_part.select(
        "_p", "_first",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return numbered.join(F.broadcast(offsets), "_p").select(
        col, (F.coalesce("_off", F.lit(0)) + F.col("_m") - F.col("_first")).cast("int").alias(id_col)
    )


# ---------------------------------------------------------------- rating model

def rating_pipeline(min_docs: int = 10, features: int = 300, reg: float = 0.05,
                    max_iter: int = 40) -> Pipeline:
    """Lower-cased word presence, the ``features`` words most associated with the
    rating (chi-squared), then multinomial logistic regression.

    Selecting few words keeps the weak per-word signal from being drowned by
    thousands of noise words.
    """
    tokens = RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=WHITESPACE_RUN, gaps=True,
                            toLowercase=True, minTokenLength=1)
    presence = CountVectorizer(inputCol="tokens", outputCol="tf", minDF=min_docs, binary=True)
    select = ChiSqSelector(numTopFeatures=features, featuresCol="tf", outputCol="features", labelCol="label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[tokens, presence, select, lr])


def review_documents(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with text: ``(id, overall, doc)``, doc = text and summary."""
    distinct = reviews.select("id", "overall", "reviewText", "summary").dropDuplicates(["id"])
    return distinct.where(F.col("reviewText").isNotNull()).select(
        "id", "overall", F.concat_ws(" ", "reviewText", F.coalesce("summary", F.lit(""))).alias("doc")
    )


def rating_model(docs: DataFrame, holdout_mod: int = 5) -> tuple[PipelineModel, DataFrame]:
    """Train on labelled reviews whose id is not divisible by ``holdout_mod``; score all.

    Returns the fitted pipeline and ``(id, overall, predicted, held_out)``.
    """
    held_out = (F.col("id") % holdout_mod) == 0
    labelled = F.coalesce(F.col("overall").between(1, 5), F.lit(False))
    train = docs.where(labelled & ~held_out).select("doc", (F.col("overall") - 1).cast("double").alias("label"))
    model = rating_pipeline().fit(train)
    scored = model.transform(docs).select(
        "id", "overall", (F.col("prediction") + 1).cast("int").alias("predicted"), held_out.alias("held_out")
    )
    return model, scored


def rating_quality(scored: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Held-out accuracy and mean absolute error, next to the most-common-rating baseline."""
    labelled = scored.where(F.coalesce(F.col("overall").between(1, 5), F.lit(False)))
    train = labelled.where(~F.col("held_out"))
    mode = train.groupBy("overall").count().orderBy(F.desc("count"), F.asc("overall")).limit(1)
    test = labelled.where("held_out").join(F.broadcast(mode.select(F.col("overall").alias("mode"))), how="left")
    return test.agg(
        F.count(F.lit(1)).alias("held_out_reviews"),
        F.avg((F.col("predicted") == F.col("overall")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("predicted") - F.col("overall"))).alias("mae"),
        F.avg((F.col("mode") == F.col("overall")).cast("double")).alias("baseline_accuracy"),
        F.avg(F.abs(F.col("mode") - F.col("overall"))).alias("baseline_mae"),
    )


# ---------------------------------------------------------------- recommendations

def ratings_table(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a reviewer, a book and a 1-5 rating."""
    distinct = reviews.select("id", "reviewerID", "asin", "overall").dropDuplicates(["id"])
    return distinct.where(
        F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & F.col("overall").between(1, 5)
    )


def recommend_books(ratings: DataFrame, reviews: DataFrame, k: int = 10, holdout_mod: int = 10, rank: int = 12,
                    reg: float = 0.1, max_iter: int = 12, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """``(reviewerID, rank, asin, score)`` for every reviewer, and the held-out pair scores.

    ALS is trained on ratings whose id is not divisible by ``holdout_mod``.
    A reviewer's candidates are the rated books of which ``reviews`` has no
    review of theirs, rated or not. Whoever the model leaves with fewer than
    ``k`` of them gets the books with the best smoothed mean ratings besides.
    """
    users = dense_ids(ratings, "reviewerID", "user")
    items = dense_ids(ratings, "asin", "item")
    coded = ratings.join(users, "reviewerID").join(items, "asin")
    train = coded.where((F.col("id") % holdout_mod) != 0)
    als = ALS(userCol="user", itemCol="item", ratingCol="overall", rank=rank, regParam=reg,
              maxIter=max_iter, seed=seed, coldStartStrategy="nan", nonnegative=False)
    model = als.fit(train.select("user", "item", F.col("overall").cast("float").alias("overall")))

    # Books reviewed without a usable rating are known to the reviewer too.
    reviewed = reviews.select("reviewerID", "asin").join(users, "reviewerID").join(items, "asin").select(
        "user", "item").distinct()
    # Dropping reviewed books shortens a list by their number at most, so a list of k more than that leaves k.
    # Reviewers share a length with those up to twice as active: all lists together grow with the reviews.
    lengths = reviewed.groupBy("user").agg(
        F.pow(2, F.ceil(F.log2(F.count(F.lit(1)) + k))).cast("int").alias("length")).checkpoint()
    learned = None
    for row in lengths.select("length").distinct().collect():  # powers of two: a few dozen at most
        group = lengths.where(F.col("length") == row["length"]).select("user")
        lists = model.recommendForUserSubset(group, row["length"]).select("user", F.explode("recommendations").alias("r"))
        lists = lists.select("user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score"))
        learned = lists if learned is None else learned.unionByName(lists)
    if learned is None:
        learned = reviewed.withColumn("score", F.lit(0.0))
    learned = learned.join(reviewed, ["user", "item"], "left_anti").checkpoint()

    found = learned.groupBy("user").agg(F.count(F.lit(1)).alias("found"))
    short = lengths.join(found, "user", "left").where(F.coalesce("found", F.lit(0)) < k)
    longest = short.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]
    places = short.select("user", "found", F.explode(F.sequence(F.lit(1), "length")).alias("place"))
    popular = popular_books(coded, train).orderBy(F.desc("pop"), F.asc("item")).limit(longest).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("pop"), F.asc("item"))))
    # Behind all learned books, if there are any.
    added = places.join(popular, "place").select(
        "user", "item", F.when(F.col("found").isNull(), F.col("pop")).otherwise(F.col("pop") - 1e6).alias("score"))
    candidates = learned.unionByName(added.join(reviewed, ["user", "item"], "left_anti"))
    best = candidates.groupBy("user", "item").agg(F.max("score").alias("score")).join(items, "item")
    w = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("asin"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    recs = ranked.join(users, "user").select("reviewerID", F.col("rank").cast("int"), "asin", "score")

    held = coded.where((F.col("id") % holdout_mod) == 0)
    held_scores = model.transform(held.select("id", "user", "item", "overall")).select(
        "id", "user", "overall", F.col("prediction").cast("double").alias("score")
    )
    return recs, held_scores


def popular_books(coded: DataFrame, train: DataFrame) -> DataFrame:
    """``(item, pop)``: each book's mean rating in ``train``, shrunk towards the mean of all."""
    mean = train.agg(F.avg("overall")).scalar()
    rated = train.groupBy("item").agg(
        ((F.sum("overall") + F.lit(5.0) * mean) / (F.count(F.lit(1)) + F.lit(5.0))).alias("pop"))
    return coded.select("item").distinct().join(rated, "item", "left").select("item", F.coalesce("pop", mean).alias("pop"))


def holdout_concordance(held_scores: DataFrame) -> DataFrame:
    """Share of same-reviewer held-out pairs with different ratings ordered correctly by score.

    One row ``pairs, concordance``. Scores are sorted per reviewer and ratings
    counted on the way, so no pair is formed.
    """
    stars = range(1, 6)
    scored = held_scores.where(~F.isnan("score")).groupBy("user", "score").agg(
        *[F.count_if(F.col("overall") == r).alias(f"n{r}") for r in stars])
    lower = Window.partitionBy("user").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("user")

    def with_fewer_stars(window) -> F.Column:
        """Pairs of this row's ratings with smaller ones in ``window``."""
        return sum((F.col(f"n{r}") * F.coalesce(F.sum(f"n{q}").over(window), F.lit(0))
                    for r in stars for q in range(1, r)), F.lit(0))

    counted = scored.select(with_fewer_stars(everything).alias("pairs"), with_fewer_stars(lower).alias("ordered"))
    return counted.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
                       F.try_divide(F.sum("ordered"), F.sum("pairs")).alias("concordance"))


def recommendation_hits(recs: DataFrame, liked: DataFrame, ratings: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """One row ``hits, random_hits``: books of ``liked (reviewerID, asin)`` among the recommended ones.

    Only liked books that could be recommended count: rated by someone, not
    reviewed by this reviewer. ``random_hits`` is what ``k`` candidates drawn
    at random per reviewer would hold on average.
    """
    pair = ["reviewerID", "asin"]
    books = ratings.select("asin").distinct()
    reviewed = reviews.select(*pair).distinct().join(books, "asin", "left_semi")
    sizes = ratings.select("reviewerID").distinct().join(
        reviewed.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviewed")), "reviewerID")
    candidates = books.agg(F.count(F.lit(1))).scalar() - F.col("reviewed")
    relevant = liked.select(*pair).distinct().join(books, "asin", "left_semi").join(reviewed, pair, "left_anti")
    relevant = relevant.join(sizes, "reviewerID").join(recs.select(*pair, F.lit(1).alias("hit")), pair, "left")
    return relevant.agg(F.count("hit").alias("hits"),
                        F.sum(F.least(F.lit(1.0), F.lit(float(k)) / candidates)).alias("random_hits"))


# ---------------------------------------------------------------- embeddings

def word_vectors(reviews: DataFrame, size: int = 64, min_count: int = 5, window: int = 5,
                 partitions: int | None = None, seed: int = 11) -> DataFrame:
    """``(word, occurrences, vector)`` from word2vec over lower-cased review tokens."""
    tokens = reviews.select(
        F.filter(F.transform(F.split(F.col("reviewText"), WHITESPACE_RUN, -1), lambda t: F.lower(t)),
                 lambda t: t != F.lit("")).alias("tokens")
    ).where(F.size("tokens") > 0)
    n = partitions or reviews.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, numPartitions=n,
                   maxIter=1, seed=seed, inputCol="tokens", outputCol="v")
    model = w2v.fit(tokens)
    counts = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return model.getVectors().join(counts, "word").select(
        "word", "occurrences", vector_to_array("vector").alias("vector")
    )


# ---------------------------------------------------------------- clusters and topics

def cluster_books(scores: DataFrame, k: int = 8, dims: int = 1 << 16, seed: int = 3,
                  max_iter: int = 30) -> DataFrame:
    """``(asin, cluster, words)``: cosine k-means of hashed tf-idf vectors."""
    entries = scores.select("asin", hashed_index(F.col("word"), dims).alias("i"), F.col("tfidf").alias("v"))
    vectors = sparse_vectors(entries, "asin", "i", "v", dims)
    # Random seeding: k-means|| favours far-off books and leaves singleton clusters.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="random", distanceMeasure="cosine",
                   featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("asin", F.col("cluster").cast("int"), F.col("entries").alias("words"))


def topic_vocabulary(counts: DataFrame, size: int = 4000, max_share: float = 0.5,
                     min_docs: int = 3) -> DataFrame:
    """``(word, i)``: the ``size`` words in the most books, skipping words in over ``max_share`` of them."""
    n_docs = counts.select("asin").distinct().count()
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    kept = df.where((F.col("word") != "") & (F.col("df") >= min_docs) & (F.col("df") <= max_share * n_docs))
    top = kept.orderBy(F.desc("df"), F.asc("word")).limit(size)
    # At most ``size`` rows: numbering them in one task is bounded.
    return top.select("word", (F.row_number().over(Window.orderBy(F.desc("df"), F.asc("word"))) - 1).alias("i"))


def _book_mixtures(likely: np.ndarray, times: np.ndarray, prior: float, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """The topic mixtures that explain some books' words best, and how often each topic used each word.

    ``likely`` has, for each book and word, the word's probability in each topic; ``times`` how often the book has it.
    """
    mixtures = np.full((len(likely), 1, likely.shape[2]), 1 / likely.shape[2])
    for _ in range(rounds):
        shares = times / (likely @ mixtures.transpose(0, 2, 1))[:, :, 0]
        mixtures = mixtures * (shares[:, None, :] @ likely) + prior
        mixtures /= mixtures.sum(axis=2, keepdims=True)
    return mixtures[:, 0], likely * mixtures * (times / (likely @ mixtures.transpose(0, 2, 1))[:, :, 0])[:, :, None]


def _mixtures(batches: Iterator[pa.RecordBatch], likely: np.ndarray, prior: float, together: int = 64) -> Iterator[tuple]:
    """``(asins, words, mixtures, uses)`` of up to ``together`` books at a time, in batches of ``(asin, words, times)``.

    Books of about equal length are computed together, the shorter ones filled up with a word used zero times.
    """
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        words, times = (batch.column(c).flatten().to_numpy() for c in (1, 2))
        order = np.argsort(sizes, kind="stable")
        for books in np.split(order, range(together, len(order), together)):
            places = np.arange(sizes[books].max(initial=0))
            used = places < sizes[books, None]
            at = np.where(used, starts[books, None] + places, 0)
            yield batch.column(0).take(pa.array(books)), words[at], *_book_mixtures(likely[words[at]], times[at] * used, prior)


def learn_topics(books: DataFrame, vocabulary: int, k: int, max_iter: int, prior: float, word_prior: float = 0.1,
                 seed: int = 5) -> np.ndarray:
    """Each word's probability in each of ``k`` topics, by expectation maximization over ``books (asin, words, times)``.

    Every iteration passes over all books where they are stored. Tasks get the
    ``vocabulary`` times ``k`` probabilities and return as many expected uses,
    which are added up before they reach the driver.
    """
    uses = np.random.default_rng(seed).gamma(1.0, size=(vocabulary, k))
    for _ in range(max_iter):
        likely = (uses + word_prior) / (uses + word_prior).sum(axis=0)

        def expect(batches: Iterator[pa.RecordBatch], likely: np.ndarray = likely) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(likely)
            for _, words, _, used in _mixtures(batches, likely, prior):
                for topic in range(k):
                    total[:, topic] += np.bincount(words.ravel(), used[:, :, topic].ravel(), vocabulary)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "uses"])

        cells = books.mapInArrow(expect, "cell int, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.zeros(vocabulary * k)
        uses[cells["cell"].to_numpy()] = cells["uses"].to_numpy()
        uses = uses.reshape(vocabulary, k)
    return (uses + word_prior) / (uses + word_prior).sum(axis=0)


def book_topics(counts: DataFrame, k: int = 10, vocabulary: int = 4000, max_iter: int = 30,
                seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """LDA over books' lower-cased term counts: per-book mixtures and per-topic top words.

    A book without any word of the vocabulary leans to no topic: its mixture
    is even and its top topic is null.
    """
    spark = counts.sparkSession
    counts = stored(counts, new_run_dir(spark, "topic-counts"))
    vocab = stored(topic_vocabulary(counts, vocabulary), new_run_dir(spark, "topic-vocabulary"))
    entries = F.collect_list(F.struct("i", F.col("occurrences").cast("double").alias("times")))
    books = stored(counts.where("asin is not null").join(F.broadcast(vocab), "word").groupBy("asin").agg(entries.alias("e")).select(
        "asin", F.col("e.i").alias("words"), F.col("e.times").alias("times")), new_run_dir(spark, "topic-books"))
    prior = 50 / k
    likely = learn_topics(books, vocabulary, k, max_iter, prior, seed=seed)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asins, _, found, _ in _mixtures(batches, likely, prior):
            yield pa.RecordBatch.from_arrays([asins, pa.array(list(found), pa.list_(pa.float64()))], ["asin", "topic_mixture"])

    mixtures = books.mapInArrow(describe, "asin string, topic_mixture array<double>").withColumn(
        "top_topic", (F.array_position("topic_mixture", F.array_max("topic_mixture")) - 1).cast("int"))
    even = F.array_repeat(F.lit(1.0 / k), k)
    mixtures = counts.select("asin").distinct().join(mixtures, "asin", "left").select(
        "asin", F.coalesce("topic_mixture", even).alias("topic_mixture"), "top_topic")
    best = [(topic, int(i), float(likely[i, topic])) for topic in range(k) for i in np.argsort(-likely[:, topic])[:10]]
    topics = spark.createDataFrame(best, "topic int, i int, weight double").join(F.broadcast(vocab), "i").select(
        "topic", "word", "weight")
    return mixtures, topics
