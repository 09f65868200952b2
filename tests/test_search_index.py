"""Searches through stored indexes find what a scan finds, also after titles changed."""

from shelfwise.operators import search_index
from shelfwise.plans import analytics, stores

# Titles made up for the tests.
BOOKS = [("1", "a", "The Lunar Sea"), ("2", "b", "LUNCH, again"), ("3", None, None), ("4", "d", "nul"), ("5", "e", "İlun é"), ("6", "f", ""),
         ("2", "b", "LUNCH, again")]
QUERIES = ["lun", "LUN", "un", "", "lunar sea", "%", "lunch lun", "é", "again!", "aaaa"]


def scan(books, query):
    return sorted({(i, t) for i, _, t in books if t is not None and query.lower() in t.lower()})


def search(index, query):
    return sorted((r["_id"], r["title"]) for r in search_index.search_titles(index, query).collect())


def test_indexed_titles_equal_a_scan_and_follow_changes(spark, tmp_dir):
    schema = "_id string, asin string, title string"
    index = search_index.title_index(spark, tmp_dir, buckets=4)
    search_index.index_titles(index, "first", spark.createDataFrame(BOOKS, schema))
    for query in QUERIES:
        assert search(index, query) == scan(BOOKS, query), query
    changes = [("1", "a", "The Solar Sea"), ("3", "c", "Lunatic"), ("7", "g", "A lunar month")]
    search_index.index_titles(index, "second", spark.createDataFrame(changes, schema))
    search_index.index_titles(index, "second", spark.createDataFrame([("8", "h", "lun")], schema))  # recorded before
    now = [b for b in BOOKS if b[0] not in "13"] + changes
    for query in ("lun", "lunar", "solar"):
        assert search(index, query) == scan(now, query), query


def test_indexed_reviews_rank_like_the_full_computation(spark, sf001):
    for query in ("zenul annear", "", "no-such-word"):
        found = [(r["rank"], r["asin"], round(r["score"], 9)) for r in stores.search_indexed_reviews(spark, sf001, query).collect()]
        assert found == [(r["rank"], r["asin"], round(r["score"], 9)) for r in analytics.review_text_search(spark, sf001, query).collect()]
