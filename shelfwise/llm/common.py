"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import new_run_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the columns they need instead of computing them
    again, and a lost executor costs one stage, not the whole lineage.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def per_text(handle: Callable[[str], tuple], fields: list[tuple[str, pa.DataType]]):
    """An Arrow map function: first column is the text, the others pass through.

    ``handle`` gets each text (null: empty) and returns one value per field.
    Texts are converted one at a time, so a batch needs little more memory
    than its Arrow buffers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [handle(text.as_py() or "") for text in batch.column(0)]
            made = list(zip(*rows, strict=True)) if rows else [[] for _ in fields]
            arrays = batch.columns[1:] + [pa.array(v, t) for v, (_, t) in zip(made, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names[1:] + [name for name, _ in fields])
    return run


def added_lines(parts: DataFrame) -> list[np.ndarray]:
    """The arrays of ``parts (line int, total array)`` added up entry by entry for each line, in order of lines.

    Lets tasks each hand on one large array, a line of it at a time: a line's
    arrays are added as a stream, and only the sums come to the driver.
    """
    def add(line: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = 0, None
        for batch in batches:
            arrays, kind = batch.column("total"), batch.schema
            total = total + arrays.flatten().to_numpy().reshape(len(arrays), -1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"line": [line[0].as_py()], "total": [total]}, schema=kind)

    lines = parts.groupBy("line").applyInArrow(add, parts.schema).collect()
    return [np.array(row["total"]) for row in sorted(lines, key=lambda row: row["line"])]
