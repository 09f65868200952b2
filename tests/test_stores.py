"""Jobs that change a store write it, set invalid input aside, and can be repeated; streams read table folders."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import catalog, models, streams
from shelfwise.schemas import REQUEST_LOG
from shelfwise.sources.documents import parse_loose_documents
from shelfwise.sources.tables import load_table, stream_table
from shelfwise.storage import current_run


def split_tables(spark, root, out, *names):
    for name in names:
        load_table(spark, root, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_of_parts_like_a_file(spark, sf001, tmp_dir):
    parts = split_tables(spark, sf001, f"{tmp_dir}/tables", "request_log", "new_reviews", "reviews")
    for job in (streams.ingest_request_log_in, streams.dedup_request_log_in, streams.request_counts_per_minute_in,
                streams.error_rate_alerts_in, streams.review_submissions_in, streams.live_review_counts_in):
        name = job.__name__
        assert rows(job(spark, parts, f"{tmp_dir}/{name}-parts")) == rows(job(spark, sf001, f"{tmp_dir}/{name}-file")), name


def test_a_part_added_after_a_restart_counts_once(spark, sf001, tmp_dir):
    parts = split_tables(spark, sf001, f"{tmp_dir}/tables", "request_log")
    first = streams.ingest_request_log_in(spark, parts, f"{tmp_dir}/work").count()
    load_table(spark, sf001, "request_log").limit(10).write.mode("append").parquet(f"{parts}/request_log.parquet")
    assert streams.ingest_request_log_in(spark, parts, f"{tmp_dir}/work").count() == first + 10


def test_a_missing_table_raises(spark, tmp_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_table(spark, tmp_dir, "request_log", REQUEST_LOG)


@pytest.mark.parametrize("job, table, store", [
    (catalog.add_books_to, "new_books", "books"), (catalog.add_reviews_to, "new_reviews", "reviews")])
def test_additions_are_stored_and_repeatable(spark, sf001, tmp_dir, job, table, store):
    before = load_table(spark, sf001, store).count()
    for _ in range(2):
        added = job(spark, sf001, tmp_dir)
        run = current_run(spark, tmp_dir)
        assert added.count() > 0
        assert spark.read.parquet(f"{run}/{store}").count() == before + added.count()
        assert spark.read.parquet(f"{run}/quarantine").where("reason is null").count() == 0
        assert len(glob.glob(f"{run}/quarantine/*.parquet")) > 0


def test_an_asin_has_exactly_ten_characters(spark):
    from shelfwise.operators.catalog import ASIN_PATTERN
    # Made up for the test; the second ends in a newline.
    asins = spark.createDataFrame([("B000000001",), ("B000000001\n",), ("b000000001",)], "asin string")
    assert [r[0] for r in asins.select(F.col("asin").rlike(ASIN_PATTERN)).collect()] == [True, False, False]


def test_loose_documents_keep_strings_and_hold_one_object(spark):
    # Lines made up for the test.
    lines = ["{'asin': 'a', 'title': 'Extras: None, sorry', 'price': None}", "{'asin': 'a'} {'asin': 'b'}",
             "{'asin': 'a'} junk }", "{'asin': 'a', 'title': \"It's {odd}\"}", "{'asin': 'a'", "", None]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    got = {r["line_no"]: (r["bad"], r["title"]) for r in parse_loose_documents(table).collect()}
    assert got == {0: (False, "Extras: None, sorry"), 1: (True, None), 2: (True, None), 3: (False, "It's {odd}"),
                   4: (True, None), 5: (True, None), 6: (True, None)}


def test_no_recommended_book_was_reviewed(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = models.book_recommendations(spark, root)
    reviewed = load_table(spark, root, "reviews").select("reviewerID", "asin")
    assert found.count() > 0 and found.join(reviewed, ["reviewerID", "asin"], "left_semi").count() == 0
