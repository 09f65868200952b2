"""Load the site's tables from a folder holding one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``.

    Parquet keeps column pruning and filter pushdown: every job selects only
    the columns it needs, so the scan reads only those.
    """
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` as a stream of the files it consists of, those added later included.

    The table may be one parquet file or a folder of part files. Raises if it
    does not exist.
    """
    load_table(spark, root, name)
    # Only a pattern is accepted for a file as well as for a folder; this one matches just the table.
    return spark.readStream.schema(schema).parquet(f"{table_path(root, name)[:-1]}[t]")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields too few tasks.

    A small table stored as one parquet row group is read by one task, which
    then tokenizes every text alone. Below the session's default parallelism
    the rows are spread evenly; a table of at least that many files (any large
    input) is returned unchanged, adding no shuffle. Only file names are
    looked at, so building the plan runs nothing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= target:
        return df
    return df.repartition(target)
