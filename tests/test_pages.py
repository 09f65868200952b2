"""Details extracted from stored pages."""

import datetime as dt
import re

from pyspark.sql import functions as F
from shelfwise.plans import catalog, stores

_ENTITY = re.compile(r"&(amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'"}


def _decode(s):
    def one(m):
        e = m.group(1)
        if e in _NAMED:
            return _NAMED[e]
        return chr(int(e[2:], 16)) if e[1] in "xX" else chr(int(e[1:]))
    return _ENTITY.sub(one, s)


def _clean(s):
    if s is None:
        return None
    return _decode(s).strip(" \t\n\r\f\x0b") or None


def _plain_python(html):
    t = re.search(r"(?is)<title\b[^>]*>(.*?)</title\s*>", html)
    title = _clean(t.group(1)) if t else None
    author = None
    m = re.search(r"""(?is)<meta\b[^>]*\bname\s*=\s*(?:"author"|'author')[^>]*>""", html)
    if m:
        c = re.search(r"""(?is)\bcontent\s*=\s*(?:"([^"]*)"|'([^']*)')""", m.group(0))
        if c:
            author = _clean(c.group(1) if c.group(1) is not None else c.group(2))
    if author is None:
        c = re.search(r"""(?is)<[a-z][a-z0-9]*\b[^>]*\bclass\s*=\s*(?:"author"|'author')[^>]*>(.*?)</""", html)
        if c:
            author = _clean(c.group(1))
    return title, author


def test_sample_pages_match_plain_python(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/book_pages.parquet").collect()
    got = {r.page_id: (r.title, r.author) for r in catalog.extract_details_from_pages(spark, sf001).collect()}
    assert got == {p.page_id: _plain_python(p.html) for p in pages}


def test_refreshed_details_equal_a_full_extraction(spark, sf001):
    full = catalog.extract_details_from_pages(spark, sf001)
    assert sorted(map(str, stores.refresh_page_details(spark, sf001).collect())) == sorted(map(str, full.collect()))
