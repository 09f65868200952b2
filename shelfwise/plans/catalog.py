"""Catalogue jobs: search, filter, rank, add, enrich and summarize the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, insights, pages, quality
from shelfwise.sources.tables import load_table
from shelfwise.storage import commit_run, new_output_run, new_run_dir, publish, stored

# Genre of a document in SQL: last element of its first category path.
GENRE_SQL = "categories[1][-1]"
CLEAN_PRICE_SQL = (
    "CASE WHEN CAST(price AS FLOAT) > 0 AND NOT isnan(CAST(price AS FLOAT)) "
    "THEN CAST(price AS FLOAT) END"
)


def _books(spark, root):
    return load_table(spark, root, "books")


def search_books_by_title(spark: SparkSession, root: str, q: str = "lun") -> DataFrame:
    return catalog.search_by_title(_books(spark, root), q)


SEARCH_BOOKS_BY_TITLE_SQL = """
SELECT _id, asin, title FROM books WHERE contains(lower(title), lower('lun'))"""


def search_books_by_author(spark: SparkSession, root: str, q: str = "vik") -> DataFrame:
    return catalog.search_by_author(_books(spark, root), load_table(spark, root, "book_details"), q)


SEARCH_BOOKS_BY_AUTHOR_SQL = """
SELECT _id, asin, title FROM books b
WHERE EXISTS (SELECT 1 FROM book_details d
              WHERE d.asin = b.asin AND contains(lower(d.author_names), lower('vik')))"""


def filter_books_by_category(spark: SparkSession, root: str, category: str = "Romance") -> DataFrame:
    return catalog.filter_by_category(_books(spark, root), category)


FILTER_BOOKS_BY_CATEGORY_SQL = """
SELECT _id, asin, title FROM books
WHERE coalesce(len(list_filter(categories, lambda p: list_contains(p, 'Romance'))) > 0, false)"""


def filter_books_by_rating(spark: SparkSession, root: str, lo: float = 4.0, hi: float = 5.0) -> DataFrame:
    return catalog.filter_by_rating(_books(spark, root), load_table(spark, root, "reviews"), lo, hi)


FILTER_BOOKS_BY_RATING_SQL = """
WITH r AS (SELECT DISTINCT id, asin, overall FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL),
s AS (SELECT asin, avg(overall) AS avg_rating, count(*) AS review_count FROM r GROUP BY asin)
SELECT b._id, b.asin, b.title, s.avg_rating, s.review_count
FROM books b JOIN s ON b.asin = s.asin WHERE s.avg_rating BETWEEN 4.0 AND 5.0"""


def sort_books_by_reviews(spark: SparkSession, root: str, by: str = "count", k: int = 20) -> DataFrame:
    return catalog.sort_by_reviews(_books(spark, root), load_table(spark, root, "reviews"), by, k)


SORT_BOOKS_BY_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT id, asin, overall FROM reviews),
s AS (SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating FROM r GROUP BY asin),
c AS (SELECT DISTINCT asin FROM books WHERE asin IS NOT NULL),
j AS (SELECT c.asin, coalesce(s.review_count, 0) AS review_count, s.avg_rating
      FROM c LEFT JOIN s ON c.asin = s.asin)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, asin) AS INT) AS rank, *
FROM j ORDER BY rank LIMIT 20"""


def sort_books_by_genre(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return catalog.sort_by_genre(_books(spark, root), k)


SORT_BOOKS_BY_GENRE_SQL = f"""
WITH g AS (SELECT _id, asin, {GENRE_SQL} AS genre FROM books)
SELECT CAST(row_number() OVER (ORDER BY genre NULLS LAST, asin, _id) AS INT) AS rank, _id, asin, genre
FROM g ORDER BY rank LIMIT 20"""


def add_books(spark: SparkSession, root: str) -> DataFrame:
    """Submitted books appended to the catalogue: valid, earliest per asin, asin not yet catalogued.

    Stores the grown catalogue and the rejected submissions with the added books.
    """
    return add_books_to(spark, root, new_run_dir(spark, "catalogue"))


def add_books_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    books, submitted = _books(spark, root), load_table(spark, root, "new_books")
    added = publish(spark, f"{out_dir}/added", books=catalog.books_to_add(books, submitted))["books"]
    publish(spark, out_dir, books=catalog.append_books(books, added), quarantine=catalog.rejected_book_submissions(submitted))
    return added


ADD_BOOKS_SQL = r"""
WITH v AS (
  SELECT * FROM new_books
  WHERE regexp_full_match(asin, '[0-9A-Z]{10}') AND regexp_matches(title, '\S')
    AND (price IS NULL OR price > 0)),
w AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY submitted_at, submission_id) AS rn FROM v)
SELECT asin, submission_id, title, author_names, price, categories, description
FROM w WHERE rn = 1 AND asin NOT IN (SELECT asin FROM books WHERE asin IS NOT NULL)"""


def add_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Submitted reviews inserted into the store: valid, earliest per new id.

    Stores the grown review table and the rejected submissions with the added reviews.
    """
    return add_reviews_to(spark, root, new_run_dir(spark, "reviews"))


def add_reviews_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    reviews, submitted = load_table(spark, root, "reviews"), load_table(spark, root, "new_reviews")
    added = publish(spark, f"{out_dir}/added", reviews=catalog.reviews_to_add(reviews, submitted))["reviews"]
    publish(spark, out_dir, reviews=reviews.unionByName(added, allowMissingColumns=True),
            quarantine=catalog.rejected_review_submissions(submitted))
    return added


ADD_REVIEWS_SQL = """
WITH v AS (SELECT * FROM new_reviews WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at, submission_id) AS rn FROM v)
SELECT id, asin, overall, reviewText, reviewerID, reviewerName, summary, unixReviewTime
FROM w WHERE rn = 1 AND id NOT IN (SELECT id FROM reviews)"""


def merge_review_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The review store after upserting the submissions, one row per id, as stored; invalid ones are set aside."""
    submitted = load_table(spark, root, "new_reviews")
    merged = catalog.merge_review_submissions(load_table(spark, root, "reviews"), submitted)
    return publish(spark, new_run_dir(spark, "merged-reviews"), reviews=merged,
                   quarantine=catalog.rejected_review_submissions(submitted))["reviews"]


MERGED_STORE_SQL = """
store AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT * FROM new_reviews WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, submission_id DESC) AS rn FROM v),
latest AS (SELECT * FROM w WHERE rn = 1),
merged AS (
  SELECT id, asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime
  FROM store WHERE id NOT IN (SELECT id FROM latest)
  UNION ALL
  SELECT l.id, l.asin, s.helpful, l.overall, l.reviewText,
         CASE WHEN l.unixReviewTime IS NOT NULL THEN
           strftime(make_timestamp(l.unixReviewTime * 1000000::BIGINT), '%m ')
           || CAST(day(make_timestamp(l.unixReviewTime * 1000000::BIGINT)) AS VARCHAR)
           || strftime(make_timestamp(l.unixReviewTime * 1000000::BIGINT), ', %Y') END,
         l.reviewerID, l.reviewerName, l.summary, l.unixReviewTime
  FROM latest l LEFT JOIN store s ON l.id = s.id)"""

MERGE_REVIEW_SUBMISSIONS_SQL = "WITH " + MERGED_STORE_SQL + "\nSELECT * FROM merged"


def books_missing_details(spark: SparkSession, root: str) -> DataFrame:
    return catalog.books_missing_details(_books(spark, root), load_table(spark, root, "book_details"))


BOOKS_MISSING_DETAILS_SQL = """
SELECT _id, asin FROM books b
WHERE title IS NULL AND NOT EXISTS (SELECT 1 FROM book_details d WHERE d.asin = b.asin)"""


def backfill_book_details(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue document with its title filled in and its authors, as stored."""
    enriched = catalog.backfill_details(_books(spark, root), load_table(spark, root, "book_details"))
    return publish(spark, new_run_dir(spark, "enriched-books"), books=enriched)["books"]


BACKFILL_BOOK_DETAILS_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY id DESC) AS rn FROM book_details),
d AS (SELECT asin, book_title, author_names FROM ranked WHERE rn = 1)
SELECT b._id, b.asin, coalesce(b.title, d.book_title) AS title, d.author_names
FROM books b LEFT JOIN d ON b.asin = d.asin"""


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reviews(load_table(spark, root, "reviews"), _books(spark, root))


ORPHAN_REVIEWS_SQL = """
SELECT DISTINCT id, asin FROM reviews r
WHERE asin IS NULL OR NOT EXISTS (SELECT 1 FROM books b WHERE b.asin = r.asin)"""


def books_without_reviews(spark: SparkSession, root: str) -> DataFrame:
    return quality.books_without_reviews(_books(spark, root), load_table(spark, root, "reviews"))


BOOKS_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT asin FROM books b
WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.asin = b.asin)"""


def duplicate_book_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_book_documents(_books(spark, root))


DUPLICATE_BOOK_DOCUMENTS_SQL = """
SELECT asin, count(*) AS documents,
       count(DISTINCT price) FILTER (WHERE NOT isnan(price)) AS prices,
       min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
       max(price) FILTER (WHERE NOT isnan(price)) AS max_price
FROM books GROUP BY asin HAVING count(*) >= 2"""


def metadata_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.metadata_quality(_books(spark, root))


METADATA_QUALITY_REPORT_SQL = """
SELECT count(*) AS documents, count(DISTINCT asin) AS distinct_asins,
  count(*) FILTER (WHERE title IS NULL) AS null_title,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE isnan(price)) AS nan_price,
  count(*) FILTER (WHERE NOT isnan(price) AND price <= 0) AS nonpositive_price,
  count(*) FILTER (WHERE categories IS NULL OR len(categories) = 0) AS no_categories,
  count(*) FILTER (WHERE related IS NULL) AS null_related,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE salesRank IS NULL) AS null_sales_rank
FROM books"""


def book_details_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.details_conflicts(load_table(spark, root, "book_details"))


BOOK_DETAILS_CONFLICTS_SQL = r"""
WITH n AS (
  SELECT asin,
    nullif(lower(trim(regexp_replace(book_title, '[ \t\n\r\f\x0B]+', ' ', 'g'))), '') AS t,
    nullif(lower(trim(regexp_replace(author_names, '[ \t\n\r\f\x0B]+', ' ', 'g'))), '') AS a
  FROM book_details)
SELECT asin, count(*) AS rows, count(DISTINCT t) AS titles, count(DISTINCT a) AS authors
FROM n GROUP BY asin HAVING count(*) >= 2 AND (count(DISTINCT t) > 1 OR count(DISTINCT a) > 1)"""


def genre_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.genre_review_summary(_books(spark, root), load_table(spark, root, "reviews"))


GENRE_REVIEW_SUMMARY_SQL = f"""
WITH d AS (SELECT asin, {GENRE_SQL} AS genre, {CLEAN_PRICE_SQL} AS price FROM books),
gb AS (SELECT DISTINCT genre, asin FROM d WHERE asin IS NOT NULL),
r AS (SELECT DISTINCT id, asin, overall FROM reviews),
gr AS (SELECT gb.genre, count(*) AS reviews, avg(overall) AS avg_rating
       FROM gb JOIN r ON gb.asin = r.asin GROUP BY gb.genre),
gd AS (SELECT genre, count(DISTINCT asin) AS books, avg(price) AS avg_price FROM d GROUP BY genre)
SELECT gd.genre, gd.books, coalesce(gr.reviews, 0) AS reviews, gr.avg_rating, gd.avg_price
FROM gd LEFT JOIN gr ON gd.genre IS NOT DISTINCT FROM gr.genre"""


def price_rating_correlation_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_rating_correlation_by_genre(_books(spark, root), load_table(spark, root, "reviews"))


PRICE_RATING_CORRELATION_BY_GENRE_SQL = f"""
WITH d AS (SELECT asin, {GENRE_SQL} AS genre, CAST({CLEAN_PRICE_SQL} AS DOUBLE) AS x FROM books),
r AS (SELECT DISTINCT id, asin, overall FROM reviews WHERE overall IS NOT NULL AND asin IS NOT NULL),
y AS (SELECT asin, avg(overall) AS y FROM r GROUP BY asin),
o AS (SELECT d.genre, d.x, y.y FROM d JOIN y ON d.asin = y.asin WHERE d.x IS NOT NULL)
SELECT genre, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
       THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM o GROUP BY genre"""


def author_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return insights.author_catalogue(load_table(spark, root, "book_details"), load_table(spark, root, "reviews"))


AUTHOR_CATALOGUE_SQL = r"""
WITH pieces AS (
  SELECT asin, unnest(regexp_split_to_array(regexp_replace(lower(author_names), '[ \t\n\r\f\x0B]+', ' ', 'g'),
                                            '[,;&]| and ')) AS p
  FROM book_details),
names AS (SELECT DISTINCT trim(regexp_replace(trim(p), '^by ', '')) AS author, asin FROM pieces),
ab AS (SELECT * FROM names WHERE author <> '' AND asin IS NOT NULL),
r AS (SELECT DISTINCT id, asin, overall FROM reviews),
ar AS (SELECT ab.author, count(*) AS reviews, avg(overall) AS avg_rating FROM ab JOIN r ON ab.asin = r.asin GROUP BY ab.author),
bk AS (SELECT author, count(*) AS books FROM ab GROUP BY author)
SELECT bk.author, bk.books, coalesce(ar.reviews, 0) AS reviews, ar.avg_rating
FROM bk LEFT JOIN ar ON bk.author = ar.author"""


def price_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_band_summary(_books(spark, root), load_table(spark, root, "reviews"))


PRICE_BAND_SUMMARY_SQL = """
WITH d AS (
  SELECT asin, CASE WHEN price IS NULL THEN 'unknown' WHEN isnan(price) OR price < 0 THEN 'invalid'
    WHEN price = 0 THEN 'free' WHEN price < 1 THEN 'under_1' WHEN price < 3 THEN '1_to_3'
    WHEN price < 5 THEN '3_to_5' WHEN price < 10 THEN '5_to_10' ELSE '10_plus' END AS band
  FROM books),
ba AS (SELECT DISTINCT band, asin FROM d WHERE asin IS NOT NULL),
r AS (SELECT DISTINCT id, asin, overall FROM reviews),
br AS (SELECT ba.band, count(*) AS reviews, avg(overall) AS avg_rating FROM ba JOIN r ON ba.asin = r.asin GROUP BY ba.band),
bd AS (SELECT band, count(*) AS documents FROM d GROUP BY band)
SELECT bd.band, bd.documents, coalesce(br.reviews, 0) AS reviews, br.avg_rating
FROM bd LEFT JOIN br ON bd.band = br.band"""


def related_book_edges(spark: SparkSession, root: str) -> DataFrame:
    return insights.related_book_edges(_books(spark, root))


RELATED_BOOK_EDGES_SQL = """
WITH e AS (
  SELECT asin, 'also_bought' AS relation, unnest(related.also_bought) AS related_asin FROM books
  UNION ALL SELECT asin, 'also_viewed', unnest(related.also_viewed) FROM books
  UNION ALL SELECT asin, 'bought_together', unnest(related.bought_together) FROM books
  UNION ALL SELECT asin, 'buy_after_viewing', unnest(related.buy_after_viewing) FROM books),
de AS (SELECT DISTINCT * FROM e WHERE related_asin IS NOT NULL)
SELECT asin, relation, related_asin,
       related_asin IN (SELECT asin FROM books WHERE asin IS NOT NULL) AS in_catalogue
FROM de"""


def sales_rank_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return insights.sales_rank_leaders(_books(spark, root), k)


SALES_RANK_LEADERS_SQL = """
WITH e AS (SELECT asin, unnest(map_keys(salesRank)) AS store, unnest(map_values(salesRank)) AS rank FROM books),
b AS (SELECT store, asin, min(rank) AS sales_rank FROM e WHERE rank IS NOT NULL GROUP BY store, asin),
r AS (SELECT store, CAST(row_number() OVER (PARTITION BY store ORDER BY sales_rank, asin) AS INT) AS position,
             asin, sales_rank FROM b)
SELECT * FROM r WHERE position <= 10"""


def title_word_index(spark: SparkSession, root: str) -> DataFrame:
    """The books of every title word, stored as a table for title search."""
    index = insights.title_word_index(_books(spark, root), load_table(spark, root, "book_details"))
    return publish(spark, new_run_dir(spark, "title-words"), words=index)["words"]


TITLE_WORD_INDEX_SQL = r"""
WITH t AS (
  SELECT asin, title FROM books WHERE title IS NOT NULL AND asin IS NOT NULL
  UNION ALL SELECT asin, book_title FROM book_details WHERE book_title IS NOT NULL AND asin IS NOT NULL),
w AS (SELECT DISTINCT unnest(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+')) AS word, asin FROM t)
SELECT word, list_sort(list(asin)) AS asins FROM w WHERE word <> '' GROUP BY word"""


def extract_details_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Title and author of every stored product page; also stored as details for backfilling."""
    return extract_details_to(spark, root, new_run_dir(spark, "page-details"))


def extract_details_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    stored_pages = load_table(spark, root, "book_pages")
    found = publish(spark, f"{out_dir}/extracted", pages=pages.extract_details(stored_pages))["pages"]
    publish(spark, out_dir, book_details=pages.as_book_details(found, stored_pages))
    return found


def refresh_site_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The table on which the site searches, filters and sorts books, after all submissions and scraped details.

    Stores the grown catalogue, the merged reviews and the rejected submissions
    with it as one run: readers see all of it or the previous version.
    """
    return refresh_site_catalogue_to(spark, root, new_run_dir(spark, "site"))


def refresh_site_catalogue_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    books, new_books = _books(spark, root), load_table(spark, root, "new_books")
    new_reviews = load_table(spark, root, "new_reviews")
    run_dir = new_output_run(out_dir)
    added = stored(catalog.books_to_add(books, new_books), f"{run_dir}/added_books")
    grown = stored(catalog.grown_catalogue(books, added, load_table(spark, root, "book_details")), f"{run_dir}/books")
    merged = catalog.merge_review_submissions(load_table(spark, root, "reviews"), new_reviews)
    merged = stored(merged, f"{run_dir}/reviews")
    stored(catalog.rejected_book_submissions(new_books), f"{run_dir}/rejected_books")
    stored(catalog.rejected_review_submissions(new_reviews), f"{run_dir}/rejected_reviews")
    site = stored(catalog.site_books(grown, merged), f"{run_dir}/site_books")
    commit_run(spark, out_dir, run_dir)
    return site


REFRESH_SITE_CATALOGUE_SQL = f"""
WITH {MERGED_STORE_SQL},
added AS ({ADD_BOOKS_SQL}),
c AS (SELECT _id, asin, title, NULL AS author_names, categories, price FROM books
      UNION ALL SELECT 'sub-' || submission_id, asin, title, author_names, categories, price FROM added),
d AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY id DESC) AS rn FROM book_details),
o AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY _id DESC) AS rn FROM c),
s AS (SELECT asin, count(*) AS n, avg(overall) AS avg_rating FROM merged GROUP BY asin)
SELECT o.asin, coalesce(o.title, d.book_title) AS title, coalesce(o.author_names, d.author_names) AS author_names,
       o.categories, o.{GENRE_SQL} AS genre, o.price, coalesce(s.n, 0) AS review_count, s.avg_rating
FROM o LEFT JOIN d ON o.asin = d.asin AND d.rn = 1 LEFT JOIN s ON o.asin = s.asin WHERE o.rn = 1"""
