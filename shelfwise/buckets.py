"""Tables kept in buckets, of which a batch of changes writes only those it touches.

A table is split by a hash of its key. A batch reads the buckets of its own
keys, writes their new contents to a folder of its own, and is then recorded
in one step, for all its tables at once. Readers take each bucket from the last
recorded batch that wrote it, so they never see half a batch, and nothing is
overwritten or deleted: folders that no bucket refers to any more are left to
the deployment's retention. A batch that was recorded before is not applied
again, so a job can be repeated after any failure. One writer at a time.

A table with a way to combine its rows can also be given only the changes. They
are kept beside the buckets that they belong to and combined by the readers, so
a batch that touches every bucket still writes no more than it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.storage import new_output_run

COMMITS = "number long, batch string, table string, bucket int, folder string, added boolean"


class BucketStore:
    """Tables below ``path``, given as name to ``(key column, schema)``, in ``buckets`` buckets each.

    ``combined`` has, for tables that take changes, a function of the rows in
    the buckets and the changes added since (None: none) to the table's contents.
    The number of buckets must stay what it was when the store was first written.
    """

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, tuple[str, StructType]], buckets: int = 32,
                 combined: dict[str, Callable[[DataFrame, DataFrame | None], DataFrame]] | None = None):
        self.spark, self.path, self.tables, self.buckets = spark, path.rstrip("/"), tables, buckets
        self.combined = combined or {}

    def _commits(self) -> DataFrame:
        # An empty first part makes the folder readable before the first batch.
        self.spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{self.path}/_commits")
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/_commits")

    def has(self, batch: str) -> bool:
        """Whether ``batch`` is recorded."""
        return bool(self._commits().where(F.col("batch") == batch).take(1))

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, changes: DataFrame, name: str) -> list[int]:
        """The buckets of table ``name`` that hold the keys of ``changes``."""
        return [row[0] for row in changes.select(self.bucket(F.col(self.tables[name][0]))).distinct().collect()]

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Table ``name`` as of the last recorded batch, or only the given ``buckets`` of it."""
        wanted = F.col("table") == name
        if buckets is not None:
            wanted &= F.col("bucket").isin(buckets)
        commits = self._commits().where(wanted).withColumn("added", F.coalesce("added", F.lit(False)))
        newest = commits.groupBy("bucket").agg(F.coalesce(F.max(F.when(~F.col("added"), F.col("number"))), F.lit(0)).alias("newest"))
        current = commits.join(newest, "bucket").where("number >= newest and folder is not null").select("added", "folder", "bucket").collect()
        whole, added = ([f"{row['folder']}/bucket={row['bucket']}" for row in current if row["added"] == kind] for kind in (False, True))
        schema = self.tables[name][1]
        rows = self.spark.read.schema(schema).parquet(*whole) if whole else self.spark.createDataFrame([], schema)
        if name not in self.combined:
            return rows
        return self.combined[name](rows, self.spark.read.schema(schema).parquet(*added) if added else None)

    def additions(self) -> int:
        """How many batches of changes were added since a table was last written whole."""
        last = F.max(F.when(~F.coalesce("added", F.lit(False)), F.col("number")))
        commits = self._commits().where("table is not null")
        return commits.where(F.col("number") > commits.agg(F.coalesce(last, F.lit(0))).scalar()).select("number").distinct().count()

    def add(self, batch: str, **changes: DataFrame) -> None:
        """Record ``batch``: for each table, changes to be combined with what is there."""
        self.write(batch, added=True, **{name: (table, []) for name, table in changes.items()})

    def write(self, batch: str, added: bool = False,
              **changed: tuple[DataFrame | Callable[[dict[str, DataFrame]], DataFrame], list[int] | None]) -> None:
        """Record ``batch``: for each table, the whole new contents of the buckets it touches (None: all).

        Contents may be given as a function of the tables that this call wrote before.
        """
        folder, rows, done = new_output_run(self.path), [], {}
        number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
        for name, (table, touched) in changed.items():
            key, schema = self.tables[name]
            table = table(done) if callable(table) else table
            rebuilt = table.select(*schema.fieldNames()).withColumn("bucket", self.bucket(F.col(key)))
            # Rebalancing gives a bucket one file, and one that holds a very frequent key several.
            # Sorted, a search for a few keys skips most of a file.
            rebuilt.hint("rebalance", "bucket").sortWithinPartitions("bucket", key).write.partitionBy("bucket").parquet(f"{folder}/{name}")
            done[name] = self.spark.read.schema(rebuilt.schema).parquet(f"{folder}/{name}")
            filled = {row[0] for row in done[name].select("bucket").distinct().collect()}
            for bucket in filled if added else range(self.buckets) if touched is None else touched:
                rows.append((number, batch, name, bucket, f"{folder}/{name}" if bucket in filled else None, added))
        self.spark.createDataFrame(rows or [(number, batch, None, None, None, added)], COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits")
