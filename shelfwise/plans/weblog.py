"""Batch reports over the web server's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import weblog
from shelfwise.sources.tables import load_table
from shelfwise.storage import new_run_dir, publish

# Event time in SQL: the log's four timestamp forms, read as UTC; else null.
EVENT_TIME_SQL = r"""CASE
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
    THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')
  WHEN regexp_full_match(timestamp, '\d{10,16}')
    THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000)
  WHEN regexp_full_match(timestamp, '[A-Za-z]{3} +[A-Za-z]{3} +\d{1,2} \d{2}:\d{2}:\d{2} \d{4}')
    THEN try_strptime(regexp_replace(timestamp, ' +', ' ', 'g'), '%a %b %d %H:%M:%S %Y')
END"""

DISTINCT_LOG_SQL = f"log AS (SELECT DISTINCT *, {EVENT_TIME_SQL} AS event_time FROM request_log)"


def _log(spark, root):
    return load_table(spark, root, "request_log")


def request_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record typed, with ``valid`` and the quarantine ``reason``.

    Stores the valid records as the clean log and the others in quarantine.
    """
    out_dir = new_run_dir(spark, "request-log-validation")
    checked = publish(spark, f"{out_dir}/checked", records=weblog.validate(_log(spark, root)))["records"]
    publish(spark, out_dir, clean=checked.where("valid").drop("valid", "reason"), quarantine=checked.where("not valid"))
    return checked


REQUEST_LOG_VALIDATION_SQL = "WITH " + DISTINCT_LOG_SQL + r"""
SELECT id, event_time, request, path,
  CASE WHEN event_time IS NOT NULL AND regexp_full_match(response, '[0-9]{3}') THEN CAST(response AS INT) END AS response_code,
  event_time IS NOT NULL AND coalesce(regexp_full_match(response, '[0-9]{3}'), false) AS valid,
  CASE WHEN event_time IS NULL THEN 'bad_timestamp'
       WHEN NOT coalesce(regexp_full_match(response, '[0-9]{3}'), false) THEN 'bad_response' END AS reason
FROM log"""


def request_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return weblog.daily_status(_log(spark, root))


REQUEST_STATUS_DAILY_SQL = "WITH " + DISTINCT_LOG_SQL + """
SELECT CAST(event_time AS DATE) AS day, request, response, count(*) AS requests
FROM log GROUP BY 1, 2, 3"""


def book_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblog.book_requests(_log(spark, root))


BOOK_REQUEST_COUNTS_SQL = r"""
WITH log AS (SELECT DISTINCT id, path, response FROM request_log),
b AS (SELECT regexp_replace(path, '\?.*$', '') AS bare, response FROM log)
SELECT regexp_extract(bare, '^/books/([^/]+)(/.*)?$', 1) AS asin, count(*) AS requests,
       count(*) FILTER (WHERE response = '404') AS not_found
FROM b WHERE regexp_matches(bare, '^/books/([^/]+)(/.*)?$') GROUP BY 1"""


def top_search_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return weblog.top_search_terms(_log(spark, root), k)


SEARCHES_SQL = r"""
WITH log AS (SELECT DISTINCT id, path FROM request_log WHERE starts_with(path, '/search?')),
qs AS (SELECT id, regexp_extract(path, '^/search\?(.*)$', 1) AS q FROM log),
p AS (SELECT id,
        lower(trim(regexp_replace(url_decode(replace(regexp_extract(q, '(?:^|&)q=([^&]*)', 1), '+', ' ')),
                                  '[ \t\n\r\f\x0B]+', ' ', 'g'))) AS query,
        regexp_matches(q, '(?:^|&)q=') AS has_q,
        regexp_matches(q, '(?:^|&)by=author(?:&|$)') AS by_author
      FROM qs)"""

TOP_SEARCH_TERMS_SQL = SEARCHES_SQL + """,
c AS (SELECT query, count(*) AS searches, count(*) FILTER (WHERE by_author) AS author_searches
      FROM p WHERE has_q AND query <> '' GROUP BY query)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, query) AS INT) AS rank, *
FROM c ORDER BY rank LIMIT 20"""


def searches_without_results(spark: SparkSession, root: str) -> DataFrame:
    """Search texts that find no catalogue book, with how often they were sent: books that readers want."""
    return weblog.searches_without_results(_log(spark, root), load_table(spark, root, "books"),
                                           load_table(spark, root, "book_details"))


SEARCHES_WITHOUT_RESULTS_SQL = SEARCHES_SQL + """,
names AS (SELECT false AS by_author, lower(title) AS name FROM books
          UNION SELECT true, lower(author_names) FROM book_details WHERE asin IN (SELECT asin FROM books))
SELECT query, by_author, count(*) AS searches FROM p
WHERE has_q AND query <> ''
  AND NOT EXISTS (SELECT 1 FROM names n WHERE n.by_author = p.by_author AND contains(n.name, p.query))
GROUP BY query, by_author"""


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival-lateness bucket and the largest lateness in whole seconds."""
    return weblog.lateness_report(_log(spark, root))


LATE_REQUEST_REPORT_SQL = "WITH " + DISTINCT_LOG_SQL + """,
t AS (SELECT id, event_time FROM log WHERE event_time IS NOT NULL),
l AS (SELECT id, greatest(epoch_us(max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                          - epoch_us(event_time), 0) / 1e6 AS s FROM t),
b AS (SELECT CASE WHEN coalesce(s, 0) <= 0 THEN 'on_time' WHEN s < 60 THEN 'under_1m' WHEN s < 3600 THEN 'under_1h'
                  WHEN s < 86400 THEN 'under_1d' ELSE '1d_or_more' END AS bucket, coalesce(s, 0) AS s FROM l)
SELECT bucket, count(*) AS records, CAST(floor(max(s)) AS BIGINT) AS max_lateness_s FROM b GROUP BY bucket"""
