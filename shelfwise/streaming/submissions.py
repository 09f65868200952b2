"""Stream reviews submitted or edited through the site into the review store.

Each micro-batch appends its valid submissions to a change log and its
invalid ones to a quarantine, one partition per batch id (a replayed batch
rewrites its own partition, so nothing is applied twice). The current store is
resolved at read time: base reviews plus the change log, the latest valid
submission per id winning - the same rule as the batch merge, so the
streamed store equals the batch result whatever order submissions arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import catalog
from shelfwise.schemas import NEW_REVIEWS
from shelfwise.streaming.common import all_batches, write_batch_partition


def _apply_batch(changes_dir: str, quarantine_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", catalog.review_submission_reason(batch))
        checked.persist()
        write_batch_partition(checked.where(F.col("reason").isNull()).drop("reason"), changes_dir, batch_id)
        write_batch_partition(checked.where(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        checked.unpersist()
    return apply


def start_submission_log(stream: DataFrame, changes_dir: str, quarantine_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each batch's valid submissions to the change log, invalid ones to quarantine."""
    writer = (
        stream.writeStream.foreachBatch(_apply_batch(changes_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def submitted_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    return all_batches(spark, changes_dir, NEW_REVIEWS)


def current_store(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """The review store: base reviews with the change log upserted."""
    return catalog.merge_review_submissions(reviews, changes)

