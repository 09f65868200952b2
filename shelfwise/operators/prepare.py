"""Preparation steps of the analytics, as small reusable transformations.

These are the cleaning rules the two review analytics apply: drop or keep
columns by name, drop incomplete rows, fill missing text, narrow prices to
32-bit floats, keep positive values, stack part tables and take distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.catalog import float_price


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the frame does not have are ignored."""
    return df.drop(*cols)


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep only the columns named in ``mapping`` (old -> new), renamed."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row if any listed column is null."""
    return df.dropna(subset=cols)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls per column, e.g. ``{"reviewText": " "}`` as the correlation job does."""
    return df.fillna(values)


def cast_price(df: DataFrame, col: str = "price") -> DataFrame:
    """Narrow a price to a 32-bit float; text that is not a number becomes null."""
    return df.withColumn(col, float_price(F.col(col)))


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is above zero; NaN (which Spark orders above all numbers) is dropped."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~F.isnan(c) & (c > 0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack same-schema tables by column name, keeping duplicates."""
    frames = list(dfs)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of ``cols``; null is one value."""
    return df.select(*cols).distinct()


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def log_ratio(n: Column, df: Column) -> Column:
    """Natural logarithm of ``n / df`` (the unsmoothed idf)."""
    return F.log(n / df)


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """``(n, r)`` from one row of n, Σx, Σy, Σxy, Σx², Σy² (as :func:`stats.moment_sums` gives).

    r = (nΣxy − ΣxΣy) / √((nΣx² − (Σx)²)(nΣy² − (Σy)²)), null when either
    factor is not positive. The sums lose precision for large values; the
    correlation jobs use central moments instead and keep this for sums
    produced elsewhere.
    """
    n = F.col("n").cast("double")
    num = n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")
    vx = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    vy = n * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")
    r = F.when((vx > 0) & (vy > 0), num / F.sqrt(vx * vy))
    return sums.select("n", r.alias("r"))
