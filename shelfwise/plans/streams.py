"""Streaming jobs run over a folder of tables until the available input is done.

Each run writes below a fresh folder under the cluster's shared checkpoint
root and returns what its sink holds afterwards. The ``*_in`` variants take
explicit folders, so a scheduler can rerun a job on the same checkpoint and
sink: a restart resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.catalog import MERGED_STORE_SQL
from shelfwise.plans.weblog import EVENT_TIME_SQL
from shelfwise.schemas import NEW_REVIEWS, REQUEST_LOG
from shelfwise.sources.tables import load_table, stream_table
from shelfwise.storage import new_run_dir, publish
from shelfwise.streaming import live_counts
from shelfwise.streaming import request_log as rl
from shelfwise.streaming import submissions as sub
from shelfwise.streaming.common import run_available


def _log_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "request_log", REQUEST_LOG)


def ingest_request_log_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    run_available(rl.start_ingest(_log_stream(spark, root), f"{work}/log", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/log")


def ingest_request_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The log store after ingesting every record, each with its parsed event time."""
    return ingest_request_log_in(spark, root, new_run_dir(spark, "request-log-ingest"))


def dedup_request_log_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    run_available(rl.start_dedup(_log_stream(spark, root), f"{work}/log", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/log")


def request_log_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated log store: one row per record id."""
    return dedup_request_log_in(spark, root, new_run_dir(spark, "request-log-dedup"))


def request_counts_per_minute_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    run_available(rl.start_window_counts(_log_stream(spark, root), 1, f"{work}/counts", f"{work}/checkpoint"))
    return rl.current_window_counts(spark, f"{work}/counts").select(
        "window_start", "window_end", "requests", "errors"
    )


def request_counts_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests and 4xx/5xx responses per minute of event time, from the log stream."""
    return request_counts_per_minute_in(spark, root, new_run_dir(spark, "request-counts"))


def error_rate_alerts_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    run_available(rl.start_error_alerts(
        _log_stream(spark, root), f"{work}/counts", f"{work}/checkpoint", alerts_dir=f"{work}/alerts"
    ))
    return rl.current_alerts(spark, f"{work}/counts")


def error_rate_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with at least 20 requests and over 5% server errors."""
    return error_rate_alerts_in(spark, root, new_run_dir(spark, "error-alerts"))


def _submission_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "new_reviews", NEW_REVIEWS)


def review_submissions_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    run_available(sub.start_submission_log(
        _submission_stream(spark, root), f"{work}/changes", f"{work}/quarantine", f"{work}/checkpoint"
    ))
    changes = sub.submitted_changes(spark, f"{work}/changes")
    store = sub.current_store(load_table(spark, root, "reviews"), changes)
    return publish(spark, f"{work}/store", reviews=store)["reviews"]


def review_submission_stream(spark: SparkSession, root: str) -> DataFrame:
    """The review store after streaming every submission in as an upsert."""
    return review_submissions_in(spark, root, new_run_dir(spark, "review-submissions"))


def live_review_counts_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    store = live_counts.book_counts(spark, f"{work}/counts")
    run_available(live_counts.start_live_counts(_submission_stream(spark, root), store, f"{work}/checkpoint"))
    return live_counts.live_counts(store)


def live_review_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per book: current submitted reviews and their mean rating, kept as submissions stream in."""
    return live_review_counts_in(spark, root, new_run_dir(spark, "live-review-counts"))


INGEST_REQUEST_LOG_STREAM_SQL = f"SELECT *, {EVENT_TIME_SQL} AS event_time FROM request_log"

REQUEST_LOG_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM request_log"

_WINDOWS_SQL = f"""
log AS (SELECT DISTINCT *, {EVENT_TIME_SQL} AS event_time FROM request_log),
t AS (SELECT * FROM log WHERE event_time IS NOT NULL)"""

REQUEST_COUNTS_PER_MINUTE_STREAM_SQL = "WITH " + _WINDOWS_SQL + """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE regexp_matches(response, '^[45]')) AS errors
FROM t GROUP BY 1, 2"""

ERROR_RATE_ALERT_STREAM_SQL = "WITH " + _WINDOWS_SQL + """,
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS requests,
             count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors FROM t GROUP BY 1)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, requests, server_errors,
       server_errors / requests AS error_share
FROM w WHERE requests >= 20 AND server_errors / requests > 0.05"""

REVIEW_SUBMISSION_STREAM_SQL = "WITH " + MERGED_STORE_SQL + "\nSELECT * FROM merged"

LIVE_REVIEW_COUNTS_STREAM_SQL = """
WITH v AS (SELECT * FROM new_reviews WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, submission_id DESC) AS rn FROM v)
SELECT asin, count(*) AS reviews, avg(overall) AS avg_rating FROM w WHERE rn = 1 GROUP BY asin"""
