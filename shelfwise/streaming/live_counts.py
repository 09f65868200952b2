"""Per-book review counts that follow submissions as they stream in.

The stream keeps the current version of each submitted review as state. When a
newer valid version arrives, it emits what changes: one review less for the
book that the old version was under, one more for that of the new. A
micro-batch adds up its changes per book and rewrites only the buckets of those
books, so its work grows with the batch, not with all submissions so far. After
a restart the batch that was under way runs again from the same state, and is
left out if it was already recorded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shelfwise.buckets import BucketStore
from shelfwise.operators import catalog
from shelfwise.storage import new_run_dir, stored

BOOK_COUNTS = StructType().add("asin", "string").add("reviews", "long").add("stars", "long")
#: The current version of a review: when it was submitted (microseconds), the submission, its book and rating.
VERSION = "at long, submission_id long, asin string, overall int"


def book_counts(spark: SparkSession, path: str, buckets: int = 32) -> BucketStore:
    return BucketStore(spark, path, {"book_counts": ("asin", BOOK_COUNTS)}, buckets)


def _newer_version(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest version of one review; yield what its change adds to and takes from books."""
    old = tuple(state.get) if state.exists else None
    newest = old
    for part in versions:
        rows = part[["at", "submission_id", "asin", "overall"]].itertuples(index=False, name=None)
        newest = max([*rows, *([newest] if newest else [])], key=lambda version: version[:2])
    if newest == old:
        return
    state.update(newest)
    changes = [(newest[2], 1, newest[3])] + ([(old[2], -1, -old[3])] if old else [])
    yield pd.DataFrame(changes, columns=BOOK_COUNTS.fieldNames())


def _add_changes(store: BucketStore):
    def add(changes: DataFrame, batch_id: int) -> None:
        batch = f"stream-{batch_id}"
        # Written first and always: the state of the stream must be computed once and only once per batch.
        per_book = changes.groupBy("asin").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"))
        per_book = stored(per_book, new_run_dir(store.spark, "book-changes"))
        if store.has(batch):
            return
        touched = store.touched(per_book, "book_counts")
        totals = store.read("book_counts", touched).unionByName(per_book).groupBy("asin").agg(
            F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"))
        store.write(batch, book_counts=(totals.where("reviews > 0"), touched))
    return add


def start_live_counts(submissions: DataFrame, store: BucketStore, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``store`` up to date with a stream of ``submissions``; invalid ones are left out."""
    valid = submissions.where(catalog.review_submission_reason(submissions).isNull())
    versions = valid.select("id", F.unix_micros("submitted_at").alias("at"), "submission_id", "asin", "overall")
    changes = versions.groupBy("id").applyInPandasWithState(
        _newer_version, BOOK_COUNTS, VERSION, "update", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").foreachBatch(_add_changes(store)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_counts(store: BucketStore) -> DataFrame:
    """``(asin, reviews, avg_rating)`` of every book that has a submitted review."""
    return store.read("book_counts").select("asin", "reviews", (F.col("stars") / F.col("reviews")).alias("avg_rating"))
