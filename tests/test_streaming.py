"""Streaming jobs resume from their checkpoint without repeating or losing input."""

import os
import shutil

from shelfwise.plans import streams
from shelfwise.sources.tables import load_table


def _copy_tables(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(f"{src}/{n}.parquet", f"{dst}/{n}.parquet")


def test_ingest_restart_adds_no_duplicates(spark, sf001, tmp_dir):
    first = streams.ingest_request_log_in(spark, sf001, tmp_dir).count()
    again = streams.ingest_request_log_in(spark, sf001, tmp_dir).count()
    assert first == again == load_table(spark, sf001, "request_log").count()


def test_dedup_restart_keeps_one_row_per_id(spark, sf001, tmp_dir):
    from shelfwise.schemas import REQUEST_LOG
    from shelfwise.streaming import request_log as rl
    from shelfwise.streaming.common import read_stream, run_available

    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    os.makedirs(src)
    shutil.copy(f"{sf001}/request_log.parquet", f"{src}/part-0.parquet")

    def run():
        stream = read_stream(spark, src, REQUEST_LOG)
        run_available(rl.start_dedup(stream, f"{work}/log", f"{work}/checkpoint"))
        return spark.read.parquet(f"{work}/log")

    run()
    # The whole log is delivered a second time, as a new file, after a restart.
    shutil.copy(f"{sf001}/request_log.parquet", f"{src}/part-1.parquet")
    out = run()
    ids = load_table(spark, sf001, "request_log").select("id").distinct().count()
    assert out.count() == ids and out.select("id").distinct().count() == ids


def test_window_counts_restart_does_not_double_count(spark, sf001, tmp_dir):
    first = {tuple(r) for r in streams.request_counts_per_minute_in(spark, sf001, tmp_dir).collect()}
    again = {tuple(r) for r in streams.request_counts_per_minute_in(spark, sf001, tmp_dir).collect()}
    assert first == again and first


def test_submission_stream_equals_batch_merge(spark, sf001, tmp_dir):
    from shelfwise.plans import catalog
    streamed = streams.review_submissions_in(spark, sf001, tmp_dir)
    batch = catalog.merge_review_submissions(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_window_counts_survive_redelivery_after_restart(spark, sf001, tmp_dir):
    from shelfwise.schemas import REQUEST_LOG
    from shelfwise.streaming import request_log as rl
    from shelfwise.streaming.common import read_stream, run_available

    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    os.makedirs(src)
    shutil.copy(f"{sf001}/request_log.parquet", f"{src}/part-0.parquet")

    def run():
        stream = read_stream(spark, src, REQUEST_LOG)
        run_available(rl.start_window_counts(stream, 1, f"{work}/counts", f"{work}/checkpoint"))
        return {tuple(r) for r in rl.current_window_counts(spark, f"{work}/counts").collect()}

    first = run()
    # The whole log arrives again, as a new file, after a restart: no count may change.
    shutil.copy(f"{sf001}/request_log.parquet", f"{src}/part-1.parquet")
    assert run() == first


def test_window_counts_over_two_arrivals_equal_one(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from shelfwise.schemas import REQUEST_LOG
    from shelfwise.streaming import request_log as rl
    from shelfwise.streaming.common import read_stream, run_available

    log = load_table(spark, sf001, "request_log")
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    # The log arrives in two parts: odd ids first, then even ids, across a restart.
    log.where(F.col("id") % 2 == 1).write.parquet(f"{src}/a")
    for part in ("a", "b"):
        if part == "b":
            log.where(F.col("id") % 2 == 0).write.parquet(f"{src}/b")
        stream = read_stream(spark, f"{src}/*", REQUEST_LOG)
        run_available(rl.start_window_counts(stream, 1, f"{work}/counts", f"{work}/checkpoint"))
    streamed = {tuple(r) for r in rl.current_window_counts(spark, f"{work}/counts").collect()}
    whole = {tuple(r) for r in streams.request_counts_per_minute_in(spark, sf001, f"{tmp_dir}/whole").collect()}
    assert {(a, b, c, d) for a, b, c, d, _ in streamed} == whole
