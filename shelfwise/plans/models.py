"""Model jobs: rating prediction, recommendations, word vectors, book clusters and topics.

Each run saves its fitted model and its quality figures below a fresh folder
under the cluster's shared checkpoint root (``*_to`` variants take the folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import models, text
from shelfwise.plans.analytics import book_tfidf
from shelfwise.sources.tables import load_table, spread
from shelfwise.storage import new_run_dir


def rating_from_text_model_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    reviews = spread(load_table(spark, root, "reviews").select("id", "overall", "reviewText", "summary"))
    docs = models.review_documents(reviews)
    model, scored = models.rating_model(docs)
    model.write().save(f"{out_dir}/model")
    scored = scored.checkpoint()
    models.rating_quality(scored).write.json(f"{out_dir}/metrics")
    return scored.select("id", "predicted", "held_out")


def rating_from_text_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted star rating of every review with text, learned from text and summary.

    Reviews whose id is divisible by 5 are held out of training; held-out
    accuracy and mean absolute error, with the most-common-rating baseline,
    are saved next to the model.
    """
    return rating_from_text_model_to(spark, root, new_run_dir(spark, "rating-model"))


def book_recommendations_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    reviews = load_table(spark, root, "reviews")
    ratings = models.ratings_table(reviews)
    recs, held = models.recommend_books(ratings, reviews)
    recs = recs.checkpoint()
    models.holdout_concordance(held).write.json(f"{out_dir}/metrics")
    liked = load_table(spark, root, "star_ratings").where("overall IN (4, 5)")
    models.recommendation_hits(recs, liked, ratings, reviews).write.json(f"{out_dir}/hits")
    return recs


def book_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unreviewed books per reviewer from a matrix-factorization model of all ratings.

    Two reports are saved with the run: how often held-out ratings are in the
    order of their scores, and how many recommended books their reviewers
    later gave four or five stars, next to the average of random lists.
    """
    return book_recommendations_to(spark, root, new_run_dir(spark, "recommendations"))


def word_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Dense vectors of review words (word2vec) with their occurrence counts."""
    reviews = spread(load_table(spark, root, "reviews").select("reviewText"))
    return models.word_vectors(reviews)


def book_clusters_by_reviews(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Books grouped into ``k`` clusters by the tf-idf vectors of their pooled reviews."""
    return models.cluster_books(book_tfidf(spark, root), k)


def review_topics_to(spark: SparkSession, root: str, out_dir: str, k: int = 10) -> DataFrame:
    reviews = spread(load_table(spark, root, "reviews").select("asin", "reviewText"))
    lowered = reviews.where(F.col("asin").isNotNull()).select("asin", F.lower("reviewText").alias("reviewText"))
    counts = text.term_counts(text.tokenize(lowered))
    mixtures, topics = models.book_topics(counts, k)
    topics.write.parquet(f"{out_dir}/topics")
    return mixtures


def review_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each book's mixture over topics learned (LDA) from its pooled, lower-cased reviews."""
    return review_topics_to(spark, root, new_run_dir(spark, "review-topics"))
