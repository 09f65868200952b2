"""Graph and similarity jobs against brute-force computations on the sample tables."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import graph
from shelfwise.plans import graphs


def _lists(books, relation):
    out = []
    for asin, related in zip(books.asin, books.related):
        if related is not None and related.get(relation) is not None:
            out += [(asin, x) for x in related[relation] if x is not None]
    return out


def test_pagerank_matches_power_iteration(spark, sf001):
    books = pd.read_parquet(f"{sf001}/books.parquet")
    edges = {(s, d) for s, d in _lists(books, "also_bought") if s != d}
    nodes = sorted(set(books.asin.dropna()) | {d for _, d in _lists(books, "also_bought")})
    idx = {n: i for i, n in enumerate(nodes)}
    v = len(nodes)
    out = np.zeros(v)
    for s, _ in edges:
        out[idx[s]] += 1
    rank = np.full(v, 1 / v)
    for _ in range(500):
        contrib = np.zeros(v)
        for s, d in edges:
            contrib[idx[d]] += rank[idx[s]] / out[idx[s]]
        rank = 0.15 / v + 0.85 * (contrib + rank[out == 0].sum() / v)
    got = {r.asin: r.pagerank for r in graphs.related_books_pagerank(spark, sf001).collect()}
    assert len(got) == v
    assert max(abs(got[n] - rank[idx[n]]) / rank[idx[n]] for n in nodes) < 1e-4


def test_components_match_union_find(spark, sf001):
    books = pd.read_parquet(f"{sf001}/books.parquet")
    pairs = _lists(books, "bought_together")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = set(books.asin.dropna()) | {d for _, d in pairs}
    for n in nodes:
        find(n)
    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(m), len(m)) for m in groups.values() for n in m}
    got = {r.asin: (r.component, r.size) for r in graphs.related_books_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_keeps_long_names_out_of_its_iterations(spark):
    name = lambda i: F.concat(*[F.sha2(F.concat(i.cast("string"), F.lit(part)), 512) for part in "abcdefgh"])
    edges = spark.range(600).select(name(F.col("id") % 200).alias("src"), name(F.col("id") * 7 % 190).alias("dst")).where("src <> dst").distinct()
    nodes = spark.range(200).select(name(F.col("id")).alias("asin"))
    kept = lambda: sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    before = kept()
    ranks = graph.pagerank(nodes, edges).collect()
    assert len(ranks) == 200 and abs(sum(row["pagerank"] for row in ranks) - 1) < 1e-6
    assert kept() - before < 5 * 200 * 1024
