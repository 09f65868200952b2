"""Streaming jobs over the web server's request log.

* ``start_ingest``   appends every record as delivered, plus its parsed event time;
* ``start_dedup``    appends each record id once, however often it is delivered;
* ``start_window_counts`` keeps per-window request and error counts, counting each
  id once and every record however late it arrives; each micro-batch appends
  only the windows it changed (update mode) and readers take the newest row
  per window;
* ``start_error_alerts`` does the same over five-minute windows and emits the
  alerts each batch raises.

The dedup and window jobs remember every id seen (stream-stream exactness
without a watermark), so their state grows with the number of distinct ids;
on a cluster, run them with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.time import event_time
from shelfwise.streaming.common import batch_writer, latest_per_key


def with_event_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn("event_time", event_time(F.col("timestamp")))


def start_ingest(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each record, values unchanged plus ``event_time``, to a parquet folder.

    The file sink commits each batch in its own log, so a restart from the
    same checkpoint neither repeats nor drops a batch; readers of the folder
    see only committed files.
    """
    writer = (
        with_event_time(stream).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_dedup(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each record id once to a parquet folder, whatever the deliveries."""
    writer = (
        stream.dropDuplicates(["id"]).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def window_counts(stream: DataFrame, minutes: int) -> DataFrame:
    """Per tumbling window of event time: distinct ids, 4xx/5xx and 5xx responses.

    Records without an event time are left out; no watermark, so a record
    counts however late it arrives.
    """
    timed = with_event_time(stream.dropDuplicates(["id"])).where(F.col("event_time").isNotNull())
    window = F.window("event_time", f"{minutes} minute" if minutes == 1 else f"{minutes} minutes")
    return timed.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("response").rlike("^[45]"), 1)).alias("errors"),
        F.count(F.when(F.col("response").startswith("5"), 1)).alias("server_errors"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", "errors", "server_errors",
    )


WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("server_errors", T.LongType()),
])


def start_window_counts(
    stream: DataFrame, minutes: int, store_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the window table in ``store_dir``: each micro-batch appends the windows it changed.

    Update mode emits only changed windows, so a trigger's output does not
    grow with the age of the log; :func:`current_window_counts` reads the
    newest row per window.
    """
    writer = (
        window_counts(stream, minutes).writeStream.outputMode("update")
        .foreachBatch(batch_writer(store_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_window_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    return latest_per_key(spark, store_dir, WINDOW_COUNTS, "window_start")


def error_alerts(window_table: DataFrame, min_requests: int = 20, max_share: float = 0.05) -> DataFrame:
    """Windows with at least ``min_requests`` and a server-error share above ``max_share``."""
    share = F.col("server_errors") / F.col("requests")
    return window_table.select(
        "window_start", "window_end", "requests", "server_errors", share.alias("error_share")
    ).where((F.col("requests") >= min_requests) & (F.col("error_share") > max_share))


def _alert_writer(store_dir: str, alerts_dir: str, min_requests: int, max_share: float):
    counts_to_store = batch_writer(store_dir)
    alerts_to_store = batch_writer(alerts_dir)

    def write(changed: DataFrame, batch_id: int) -> None:
        counts_to_store(changed, batch_id)
        # Alerts raised by this batch's changes, for whoever watches the sink.
        alerts_to_store(error_alerts(changed, min_requests, max_share), batch_id)
    return write


def start_error_alerts(
    stream: DataFrame, store_dir: str, checkpoint_dir: str, minutes: int = 5,
    min_requests: int = 20, max_share: float = 0.05, available_now: bool = True,
    alerts_dir: str | None = None,
) -> StreamingQuery:
    """Five-minute window counts in update mode; every batch also emits the alerts its changes raise."""
    writer = (
        window_counts(stream, minutes).writeStream.outputMode("update")
        .foreachBatch(_alert_writer(store_dir, alerts_dir or f"{store_dir}_alerts", min_requests, max_share))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_alerts(spark: SparkSession, store_dir: str, min_requests: int = 20,
                   max_share: float = 0.05) -> DataFrame:
    """Windows whose current counts qualify as alerts."""
    return error_alerts(current_window_counts(spark, store_dir), min_requests, max_share)
