"""Operational reports agree with the jobs they summarize."""

from pyspark.sql import functions as F

from shelfwise.operators import catalog
from shelfwise.plans import ingest, operations, weblog
from shelfwise.sources.tables import load_table


def test_quarantine_summary_matches_sources(spark, sf001):
    got = {(r.source, r.reason): r.rows for r in operations.quarantine_summary(spark, sf001).collect()}
    assert got.get(("review_export_lines", "malformed_line"), 0) == \
        ingest.load_review_export(spark, sf001).where("bad").count()
    assert got.get(("metadata_lines", "unparseable_line"), 0) == \
        ingest.load_metadata_dump(spark, sf001).where("bad").count()
    books = catalog.rejected_book_submissions(load_table(spark, sf001, "new_books"))
    assert sum(v for (s, _), v in got.items() if s == "new_books") == books.count()
    log = weblog.request_log_validation(spark, sf001).where(~F.col("valid"))
    assert sum(v for (s, _), v in got.items() if s == "request_log") == log.count()
    assert all(v > 0 for v in got.values())
