"""Shared working folders for jobs that write intermediate or final output.

A job that must write (a checkpoint, a streaming sink, a staged copy) puts its
files below the folder the cluster names in ``spark.checkpoint.dir``. That
folder is on shared storage, so the files survive the loss of an executor.
Each run takes a new uniquely named sub-folder, so concurrent runs never
collide and no job ever has to clear a folder it did not create.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, configuring it if unset.

    ``spark.checkpoint.dir`` is read from the session. Only a local master may
    go without it: its executors share the machine, so a folder under
    ``spark.sql.warehouse.dir`` serves. On a cluster this raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and not re.match(r"local(\[[^-]*\])?$", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_shelfwise_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder path under the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def new_output_run(out_dir: str) -> str:
    """A fresh folder for one run's output below ``out_dir``."""
    return f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"


def commit_run(spark: SparkSession, out_dir: str, run_dir: str) -> None:
    """Record ``run_dir`` as the current output of ``out_dir``.

    Called only after every write of the run has succeeded, so readers never
    see a partial result. The record is an append to ``out_dir/_commits``;
    nothing is overwritten or deleted, and earlier runs stay until the
    caller's retention removes them.
    """
    from pyspark.sql import functions as F
    row = spark.range(1).select(
        F.lit(run_dir).alias("run_dir"), F.current_timestamp().alias("committed_at")
    )
    row.write.mode("append").parquet(f"{out_dir.rstrip('/')}/_commits")


def current_run(spark: SparkSession, out_dir: str) -> str:
    """The folder of the latest committed run of ``out_dir``."""
    commits = spark.read.parquet(f"{out_dir.rstrip('/')}/_commits")
    return commits.orderBy(commits.committed_at.desc()).first()["run_dir"]


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to the new folder ``path`` and read back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def publish(spark: SparkSession, out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write ``tables`` as one run of ``out_dir``, record it as current, and return them read back.

    A rerun writes a run of its own and replaces the current one whole, so
    repeating a job never applies its input twice.
    """
    run_dir = new_output_run(out_dir)
    written = {name: stored(table, f"{run_dir}/{name}") for name, table in tables.items()}
    commit_run(spark, out_dir, run_dir)
    return written
