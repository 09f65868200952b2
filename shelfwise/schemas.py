"""Declared schemas of the site's datasets."""

from pyspark.sql import types as T

# The ten positional columns of a review, in export order.
REVIEW_COLUMNS = (
    "id", "asin", "helpful", "overall", "reviewText", "reviewTime",
    "reviewerID", "reviewerName", "summary", "unixReviewTime",
)

REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("overall", T.IntegerType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.IntegerType()),
])

STRING_LIST = T.ArrayType(T.StringType())

RELATED = T.StructType([
    T.StructField("also_bought", STRING_LIST),
    T.StructField("also_viewed", STRING_LIST),
    T.StructField("bought_together", STRING_LIST),
    T.StructField("buy_after_viewing", STRING_LIST),
])

BOOKS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("categories", T.ArrayType(STRING_LIST)),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("related", RELATED),
    T.StructField("brand", T.StringType()),
    T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
])

BOOK_DETAILS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("author_names", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("response", T.StringType()),
])

NEW_REVIEWS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.IntegerType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.IntegerType()),
])
