"""Jobs behind the site's pages, on small tables made up for each test."""

import re

from pyspark.sql import functions as F

from shelfwise.functions.time import event_time
from shelfwise.operators import insights, reviews, weblog
from shelfwise.plans import catalog
from shelfwise.storage import current_run


def test_a_search_finds_literal_text_in_any_case(spark):
    paths = ["/search?q=LUN", "/search?q=un", "/search?q=%25", "/search?q=100%", "/search?q=lun&by=author", "/search?by=author&q=Ann+Lee",
             "/search?q=lunar+cat", "/search?q=lunar+cat", "/search?q=+", "/search?x=1", "/books/lunar", "/search?q=zz"]
    log = spark.createDataFrame([(n, p) for n, p in enumerate(paths)] + [(11, "/search?q=zz")], "id long, path string")
    books = spark.createDataFrame([("b1", "Lunar  Cats"), ("b2", "50% off"), ("b3", None)], "asin string, title string")
    details = spark.createDataFrame([("b1", "by Ann LEE"), ("gone", "lun")], "asin string, author_names string")
    got = weblog.searches_without_results(log, books, details)
    assert sorted(map(tuple, got.collect())) == [("100%", False, 1), ("lun", True, 1), ("lunar cat", False, 2), ("zz", False, 1)]


def test_a_sudden_change_of_ratings_stands_out(spark):
    month = 31 * 86400
    good, bad = [(n, "a", 5 - n % 2, 0) for n in range(40)], [(100 + n, "a", 1, 2 * month) for n in range(5)]
    steady = [(200 + n, "b", 5, n % 3 * month) for n in range(30)]  # never varies
    table = lambda rows: spark.createDataFrame(rows, "id long, asin string, overall int, unixReviewTime int")
    stars = spark.sql("SELECT 1L AS rating_id, TIMESTAMP_NTZ'1970-01-01' AS rated_at, 'a' AS asin, 9 AS overall")
    got = reviews.rating_outliers(table(good + bad + bad + steady), stars).collect()
    assert [(r.asin, r.month, r.ratings, r.avg_rating, r.past_ratings, r.past_avg) for r in got] == [("a", "1970-03", 5, 1.0, 40, 4.5)]
    turned = reviews.rating_outliers(table([(i, a, 6 - o, t) for i, a, o, t in good + bad]), stars).collect()
    assert abs(turned[0].deviation + got[0].deviation) < 1e-9 and got[0].deviation < -3.29


def test_author_names_split_in_any_case(spark):
    names = ["A. Lee AND  Bo Ray", "by Cy, and Di & Ed;", "and", None, "Sandy"]
    table = spark.createDataFrame([(n,) for n in names], "names string")
    got = [r[0] for r in table.select(insights.author_names(table["names"])).collect()]
    assert got == [["a. lee", "bo ray"], ["cy", "di", "ed"], ["and"], None, ["sandy"]]


def test_a_site_refresh_is_one_repeatable_version(spark, sf001, tmp_dir):
    first = sorted(map(str, catalog.refresh_site_catalogue_to(spark, sf001, tmp_dir).collect()))
    before = current_run(spark, tmp_dir)
    assert sorted(map(str, catalog.refresh_site_catalogue_to(spark, sf001, tmp_dir).collect())) == first
    run = current_run(spark, tmp_dir)
    assert run != before
    read = lambda name: spark.read.parquet(f"{run}/{name}")
    assert read("site_books").count() == len(first) == read("books").select("asin").distinct().count()
    assert read("reviews").count() == read("reviews").select("id").distinct().count()
    assert read("rejected_books").where("reason is null").count() == read("rejected_reviews").where("reason is null").count() == 0


def test_the_newest_page_fills_in_details(spark, sf001, tmp_dir):
    catalog.extract_details_to(spark, sf001, tmp_dir)
    details = spark.read.parquet(f"{current_run(spark, tmp_dir)}/book_details")
    pages = spark.read.parquet(f"{sf001}/book_pages.parquet")
    newest = details.groupBy("asin").agg(F.max("id").alias("id")).join(
        pages.groupBy("asin").agg(F.date_format(F.max("fetched_at"), "yyyyMMddHHmmss").alias("fetched")), "asin")
    assert details.count() == pages.count()
    assert newest.where("not startswith(id, fetched)").count() == 0


def test_log_times_have_four_forms(spark):
    # The last five, made up for the test, are in none of them.
    texts = ["2024-01-02 03:04:05", "2024-01-02T03:04:05.000Z", "1704164645000", "Tue Jan 2 03:04:05 2024",
             " 2024-01-02 03:04:05", "2024-01-02T03:04:05Z", "2024-01-02", "2024-13-02 03:04:05", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in table.select(F.unix_seconds(event_time(table["t"]))).collect()]
    assert got == [1704164645] * 4 + [None] * 5
