"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import written


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (null is a value), in ``order``.

    Rows are range-partitioned and sorted, so a group that holds most rows
    spans many tasks. A row's number is its place within its partition plus
    the rows of its group in earlier partitions; only one row per partition
    and group takes part in that sum. Rows equal in ``order`` follow each
    other in any order. An existing column ``name`` is replaced.
    """
    ranged = df.drop(name).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = written(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    pieces = ranged.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = ranged.join(pieces, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return numbered.select(*[ranged[c] for c in ranged.columns if c != "_at"],
                           (F.col("_at") - F.col("_first") + F.col("_before")).alias(name))
