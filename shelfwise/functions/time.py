"""Parse the web log's mixed timestamp formats to instants, always as UTC.

Accepted forms: ``YYYY-MM-DD HH:MM:SS``, ISO ``YYYY-MM-DDTHH:MM:SS.fffZ``,
epoch milliseconds and the ctime-like ``Www Mmm DD HH:MM:SS YYYY``. Anything
else (and null) gives null. An explicit ``+00:00`` offset is appended before
parsing, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC = " +00:00"


def event_time(s: Column) -> Column:
    plain = F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
        F.try_to_timestamp(F.concat(s, F.lit(_UTC)), F.lit("yyyy-MM-dd HH:mm:ss XXX")),
    )
    iso = F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"),
        F.try_to_timestamp(
            F.regexp_replace(s, "Z$", " +00:00"),
            F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS XXX"),
        ),
    )
    epoch_ms = F.when(s.rlike(r"^\d{10,16}\z"), F.timestamp_millis(s.try_cast("bigint")))
    # Day names cannot be parsed by Spark's datetime patterns, so drop the first word.
    ctime_body = F.regexp_replace(F.regexp_replace(s, r"^[A-Za-z]{3} +", ""), " +", " ")
    ctime = F.when(
        s.rlike(r"^[A-Za-z]{3} +[A-Za-z]{3} +\d{1,2} \d{2}:\d{2}:\d{2} \d{4}\z"),
        F.try_to_timestamp(F.concat(ctime_body, F.lit(_UTC)), F.lit("MMM d HH:mm:ss yyyy XXX")),
    )
    return F.coalesce(plain, iso, epoch_ms, ctime)


def utc_date_of_seconds(seconds: Column) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    return utc_date_of_seconds(F.unix_seconds(ts))
