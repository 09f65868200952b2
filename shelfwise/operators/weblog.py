"""Reports over the web server's request log.

Records may be delivered more than once (same id, equal in every column), so
every report first keeps one row per id. Timestamps are parsed from the log's
mixed formats as UTC (see :mod:`shelfwise.functions.time`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import WHITESPACE_RUN
from shelfwise.functions.time import event_time, utc_date_of_timestamp


def distinct_records(log: DataFrame, *cols: str) -> DataFrame:
    wanted = ["id"] + [c for c in cols if c != "id"]
    return log.select(*wanted).dropDuplicates(["id"])


def with_event_time(log: DataFrame) -> DataFrame:
    return log.withColumn("event_time", event_time(F.col("timestamp")))


def validate(log: DataFrame) -> DataFrame:
    """One row per id with typed fields, ``valid`` and the rejection ``reason``."""
    records = with_event_time(distinct_records(log, "timestamp", "request", "path", "response"))
    good_response = F.coalesce(F.col("response").rlike(r"^[0-9]{3}\z"), F.lit(False))
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(~good_response, F.lit("bad_response"))
    )
    checked = records.withColumn("reason", reason)
    return checked.select(
        "id", "event_time", "request", "path",
        F.when(F.col("reason").isNull(), F.col("response").cast("int")).alias("response_code"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def daily_status(log: DataFrame) -> DataFrame:
    """Requests per UTC day, method and response code."""
    records = with_event_time(distinct_records(log, "timestamp", "request", "response"))
    day = utc_date_of_timestamp(F.col("event_time")).alias("day")
    return records.groupBy(day, "request", "response").agg(F.count(F.lit(1)).alias("requests"))


def path_without_query(path: Column) -> Column:
    return F.regexp_replace(path, r"\?.*$", "")


BOOK_PATH = r"^/books/([^/]+)(/.*)?$"


def book_requests(log: DataFrame) -> DataFrame:
    """Page requests and not-found responses per book named in the path."""
    records = distinct_records(log, "path", "response")
    bare = path_without_query(F.col("path"))
    asin = F.when(bare.rlike(BOOK_PATH), F.regexp_extract(bare, BOOK_PATH, 1))
    return (
        records.select(asin.alias("asin"), "response")
        .where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("response") == "404", 1)).alias("not_found"),
        )
    )


def _query_param(query: Column, name: str) -> Column:
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def search_queries(log: DataFrame) -> DataFrame:
    """``(id, query, by_author)`` for each distinct search record with a usable q."""
    records = distinct_records(log, "path").where(F.col("path").startswith("/search?"))
    query_string = F.regexp_extract(F.col("path"), r"(?s)^/search\?(.*)$", 1)
    # A percent sign that starts no escape stands for itself.
    decoded = F.try_url_decode(F.regexp_replace(_query_param(query_string, "q"), "%(?![0-9A-Fa-f]{2})", "%25"))
    cleaned = F.lower(F.trim(F.regexp_replace(decoded, WHITESPACE_RUN, " ")))
    by_author = F.coalesce(query_string.rlike(r"(?:^|&)by=author(?:&|$)"), F.lit(False))
    return (
        records.select("id", cleaned.alias("query"), by_author.alias("by_author"))
        .where(F.col("query").isNotNull() & (F.col("query") != ""))
    )


def top_search_terms(log: DataFrame, k: int = 20) -> DataFrame:
    from shelfwise.operators.text import top_ranked
    per_query = search_queries(log).groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("by_author"), 1)).alias("author_searches"),
    )
    top = top_ranked(per_query, [F.desc("searches"), F.asc("query")], k)
    return top.select(F.col("rank").cast("int"), "query", "searches", "author_searches")


def _pieces(text: Column, length: int) -> Column:
    """Every substring of ``length`` characters; a shorter text is its only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (length - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.substring(text, at, F.lit(length)))


def searches_without_results(log: DataFrame, books: DataFrame, details: DataFrame) -> DataFrame:
    """``(query, by_author, searches)`` for each search text that no title, or no author entry, contains.

    A name that contains a query also contains the query's rarest piece of
    three characters, so queries and names meet in a join on that piece and
    only those that share it are compared.
    """
    kind = ["by_author", "piece"]
    asked = search_queries(log).groupBy("query", "by_author").agg(F.count(F.lit(1)).alias("searches"))
    titles = books.select(F.lit(False).alias("by_author"), F.lower("title").alias("name"))
    authors = details.join(books.select("asin"), "asin", "left_semi").select(
        F.lit(True).alias("by_author"), F.lower("author_names").alias("name"))
    names = titles.unionByName(authors).where("name is not null").distinct()
    # Queries of one or two characters are pieces themselves.
    pieces = F.array_distinct(F.concat(*[_pieces(F.col("name"), n) for n in (1, 2, 3)]))
    held = names.select("by_author", "name", F.explode(pieces).alias("piece"))
    wanted = asked.select("query", "by_author", F.explode(F.array_distinct(_pieces(F.col("query"), 3))).alias("piece"))
    common = held.join(wanted.select(*kind), kind, "left_semi").groupBy(*kind).agg(F.count(F.lit(1)).alias("names"))
    rarest = wanted.join(common, kind, "left").groupBy("query", "by_author").agg(
        F.min_by("piece", F.struct(F.coalesce("names", F.lit(0)), "piece")).alias("piece"))
    found = rarest.join(held, kind).where(F.col("name").contains(F.col("query"))).select("query", "by_author")
    return asked.join(found, ["query", "by_author"], "left_anti").select("query", "by_author", "searches")


LATENESS_BUCKETS = ("on_time", "under_1m", "under_1h", "under_1d", "1d_or_more")


def arrival_lateness(log: DataFrame, ranges: int | None = None) -> DataFrame:
    """``(id, event_time, lateness_s)``: how far behind earlier arrivals a record is.

    Arrival order is id order. Lateness is the largest event time among
    records with a smaller id minus the record's own, floored at zero.

    The running maximum avoids a global single-task window: ids are cut into
    ``ranges`` contiguous ranges of about equal size (from approximate
    quantiles; the cut points are a bounded list). Each range computes its own
    running maximum in parallel, and the maximum of all earlier ranges - one
    row per range - is broadcast back.
    """
    records = with_event_time(distinct_records(log, "timestamp")).where(
        F.col("event_time").isNotNull()
    ).select("id", "event_time")
    n = ranges or int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(records.approxQuantile("id", [i / n for i in range(1, n)], 0.001)))
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    range_no = F.size(F.filter(cut_array, lambda c: c < F.col("id").cast("double")))
    ranged = records.withColumn("range_no", range_no)
    before_in_range = Window.partitionBy("range_no").orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("prev_local", F.max("event_time").over(before_in_range))
    range_max = ranged.groupBy("range_no").agg(F.max("event_time").alias("range_max"))
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded table, safe to order in one task and broadcast.
    prefix = range_max.select("range_no", F.max("range_max").over(earlier).alias("prev_ranges"))
    joined = local.join(F.broadcast(prefix), "range_no")
    prev = F.greatest("prev_local", "prev_ranges")
    gap_us = F.unix_micros(prev) - F.unix_micros(F.col("event_time"))
    lateness = F.when(gap_us > 0, gap_us / F.lit(1_000_000.0)).otherwise(F.lit(0.0))
    return joined.select("id", "event_time", lateness.alias("lateness_s"))


def lateness_report(log: DataFrame) -> DataFrame:
    """Records per lateness bucket and the largest lateness in whole seconds."""
    s = F.col("lateness_s")
    bucket = (
        F.when(s <= 0, "on_time").when(s < 60, "under_1m").when(s < 3600, "under_1h")
        .when(s < 86400, "under_1d").otherwise("1d_or_more")
    )
    return (
        arrival_lateness(log)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("records"), F.floor(F.max(s)).cast("bigint").alias("max_lateness_s"))
    )
