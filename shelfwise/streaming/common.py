"""Stream sources, batch sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream with a fixed schema.

    ``glob`` narrows the files read (for a folder holding several datasets);
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``, replacing any earlier try.

    Dynamic partition overwrite makes a replayed batch idempotent: after a
    restart the same batch id rewrites the same partition.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def all_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row appended by :func:`write_batch_partition` (empty if nothing was written)."""
    try:
        with_batch = StructType(list(schema.fields)).add("batch_id", "long")
        return spark.read.schema(with_batch).parquet(path).drop("batch_id")
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch as partition ``batch_id``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, path, batch_id)
    return write


def latest_per_key(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The newest row of every ``key`` among the partitions written by :func:`batch_writer`.

    Update-mode streams write only the rows that changed in a micro-batch;
    the current table is the row of each key from the highest batch id.
    """
    rows = spark.read.schema(StructType(list(schema.fields)).add("batch_id", "long")).parquet(path)
    cols = [f.name for f in schema.fields]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return newest.select("r.*")
