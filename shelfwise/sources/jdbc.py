"""Relational tables through Spark's JDBC source.

* :func:`read_table_in_ranges` reads a table in parallel ranges of a numeric
  key: the key's bounds are fetched first (one tiny query), then
  ``numPartitions`` tasks each read one range.
* :func:`import_tables` copies tables to folders of tab-separated parts in the
  round-trip dialect, which read back unchanged with
  :func:`shelfwise.sources.delimited.read_tsv`.
* :func:`load_table_keyed` appends rows to a table whose primary key is
  ``key``: duplicates within the batch collapse and keys already stored are
  skipped, so the key stays unique and a repeated load adds nothing.

The caller supplies the URL, driver and credentials in ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.delimited import write_round_trip


def read_table_in_ranges(
    spark: SparkSession, url: str, table: str, key: str = "id",
    num_partitions: int | None = None, properties: dict | None = None,
) -> DataFrame:
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    n = num_partitions or spark.sparkContext.defaultParallelism
    # Rows with a null key fall into the first range, so none are lost.
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, n), properties=props,
    )


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict | None = None) -> list[str]:
    """Names of the base tables in ``schema``, from the standard information schema."""
    query = (
        "(SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE') t"
    )
    return [r[0] for r in spark.read.jdbc(url, query, properties=dict(properties or {})).collect()]


def import_tables(
    spark: SparkSession, url: str, out_dir: str, tables: list[str], key: str = "id",
    num_partitions: int | None = None, properties: dict | None = None, mode: str = "errorifexists",
) -> dict[str, str]:
    """Copy each table to ``out_dir/<table>`` as tab-separated parts; returns the folders."""
    written = {}
    for table in tables:
        df = read_table_in_ranges(spark, url, table, key, num_partitions, properties)
        target = f"{out_dir.rstrip('/')}/{table}"
        write_round_trip(df, target, sep="\t", mode=mode)
        written[table] = target
    return written


def load_table_keyed(
    df: DataFrame, url: str, table: str, key: str = "id", properties: dict | None = None,
    table_exists: bool = True,
) -> None:
    """Append ``df`` to ``table`` keeping ``key`` unique; rows with a null key are not loaded."""
    spark = df.sparkSession
    props = dict(properties or {})
    fresh = df.where(df[key].isNotNull()).dropDuplicates([key])
    if table_exists:
        stored = read_table_in_ranges(spark, url, table, key, properties=props).select(key)
        fresh = fresh.join(stored, key, "left_anti")
    fresh.write.mode("append").jdbc(url, table, properties=props)


def load_csv_to_table(
    spark: SparkSession, path: str, schema, url: str, table: str, key: str = "id",
    properties: dict | None = None, sep: str = "\t",
) -> None:
    """Bulk-load a folder of delimited parts (round-trip dialect) into ``table``, key kept unique."""
    from shelfwise.sources.delimited import read_round_trip
    load_table_keyed(read_round_trip(spark, path, schema, sep=sep), url, table, key, properties)
