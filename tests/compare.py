"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TABLES = (
    "reviews", "books", "book_details", "request_log", "book_pages",
    "metadata_lines", "review_export_lines", "new_books", "new_reviews", "star_ratings",
)


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def round_floats(row, digits=6):
    return tuple(round(x, digits) if isinstance(x, float) else x for x in row)


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    rel_ = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    want = [tuple(_norm(x) for x in r) for r in rel_.fetchall()]
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    got.sort(key=lambda r: _key(round_floats(r)))
    want.sort(key=lambda r: _key(round_floats(r)))
    for g, w in zip(got, want):
        if not _close(g, w, rel):
            return False, f"first difference: {g} != {w}"
    return True, "ok"
