"""Ingest jobs: raw exports and dumps parsed into typed tables, and table copies
written in exchange formats that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import BOOKS, REVIEWS
from shelfwise.sources import delimited, documents
from shelfwise.sources.tables import load_table
from shelfwise.storage import new_run_dir, publish


def load_review_export(spark: SparkSession, root: str) -> DataFrame:
    """Raw tab-delimited export lines typed as reviews; malformed lines flagged ``bad`` and set aside."""
    lines = load_table(spark, root, "review_export_lines")
    parsed = delimited.parse_review_lines(lines).select(
        "line_id", "file", "bad", "raw", *[f.name for f in REVIEWS.fields]
    )
    publish(spark, new_run_dir(spark, "review-export"), quarantine=quarantined_export_lines(parsed))
    return parsed


LOAD_REVIEW_EXPORT_SQL = r"""
WITH f AS (SELECT line_id, file, line, string_split(line, chr(9)) AS x FROM review_export_lines),
n AS (SELECT line_id, file, line,
        [CASE WHEN v = 'null' OR v = '' THEN NULL ELSE v END FOR v IN x] AS v, len(x) AS k FROM f),
c AS (SELECT *, k = 10
        AND (v[1] IS NULL OR (regexp_full_match(v[1], '-?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL))
        AND (v[4] IS NULL OR (regexp_full_match(v[4], '-?[0-9]+') AND TRY_CAST(v[4] AS INT) IS NOT NULL))
        AND (v[10] IS NULL OR (regexp_full_match(v[10], '-?[0-9]+') AND TRY_CAST(v[10] AS INT) IS NOT NULL)) AS ok
      FROM n)
SELECT line_id, file, NOT ok AS bad, line AS raw,
  CASE WHEN ok THEN CAST(v[1] AS BIGINT) END AS id, CASE WHEN ok THEN v[2] END AS asin,
  CASE WHEN ok THEN v[3] END AS helpful, CASE WHEN ok THEN CAST(v[4] AS INT) END AS overall,
  CASE WHEN ok THEN v[5] END AS reviewText, CASE WHEN ok THEN v[6] END AS reviewTime,
  CASE WHEN ok THEN v[7] END AS reviewerID, CASE WHEN ok THEN v[8] END AS reviewerName,
  CASE WHEN ok THEN v[9] END AS summary, CASE WHEN ok THEN CAST(v[10] AS INT) END AS unixReviewTime
FROM c"""


def load_review_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """The same parse over a folder of raw part files: every part read once, markers skipped."""
    return delimited.parse_review_lines(delimited.read_raw_parts(spark, path))


def quarantined_export_lines(parsed: DataFrame) -> DataFrame:
    """Malformed export lines with their file, for inspection and repair."""
    return parsed.where("bad").select(*[c for c in ("line_id", "file", "raw") if c in parsed.columns])


def load_metadata_dump(spark: SparkSession, root: str) -> DataFrame:
    """Loose-JSON metadata lines parsed into typed documents; unparseable lines flagged ``bad`` and set aside."""
    lines = load_table(spark, root, "metadata_lines")
    parsed = documents.parse_loose_documents(lines)
    rejected = lines.join(parsed.where("bad").select("line_no"), "line_no", "left_semi")
    publish(spark, new_run_dir(spark, "metadata-dump"), quarantine=rejected)
    return parsed.select(
        "line_no", "bad", "asin", "title", "price", "imUrl", "description",
        "categories", "also_bought", "salesRank",
    )


def snapshot_reviews_to(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Write reviews as tab-separated parts at ``path`` and read them back."""
    delimited.write_round_trip(reviews.select(*[f.name for f in REVIEWS.fields]), path, sep="\t")
    return delimited.read_tsv(spark, path, REVIEWS)


def import_reviews_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the reviews table to a folder of tab-separated parts; returns the read-back rows.

    For a relational source, read the table with
    :func:`shelfwise.sources.jdbc.read_table_in_ranges` (parallel ranges of id)
    and pass it to :func:`snapshot_reviews_to`;
    :func:`shelfwise.sources.jdbc.import_tables` does both for a list of tables.
    """
    reviews = load_table(spark, root, "reviews")
    return snapshot_reviews_to(spark, reviews, new_run_dir(spark, "reviews-snapshot") + "/reviews")


IMPORT_REVIEWS_SNAPSHOT_SQL = "SELECT * FROM reviews"


def export_book_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue as JSON lines and return the documents read back with their schema."""
    path = new_run_dir(spark, "books-export") + "/books"
    books = load_table(spark, root, "books").select(*[f.name for f in BOOKS.fields])
    documents.export_documents(books, path)
    return documents.read_json_lines(spark, path, BOOKS)


EXPORT_BOOK_METADATA_SQL = """
SELECT _id, asin, categories, description, title, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       imUrl, related, brand, salesRank
FROM books"""
