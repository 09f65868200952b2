"""Graph jobs over the catalogue's related-product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import graph
from shelfwise.sources.tables import load_table


def related_books_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) over the also-bought graph."""
    books = load_table(spark, root, "books").select("asin", "related")
    return graph.pagerank(graph.list_nodes(books, "also_bought"), graph.list_edges(books, "also_bought"))


def related_books_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected bought-together graph."""
    books = load_table(spark, root, "books").select("asin", "related")
    return graph.connected_components(
        graph.list_nodes(books, "bought_together"), graph.list_edges(books, "bought_together")
    )


# Components in SQL: every node reachable from a start node, walked
# recursively over undirected edges; the component is the smallest reachable
# asin. Quadratic in component size, fine for checking small tables.
RELATED_BOOKS_COMPONENTS_SQL = """
WITH RECURSIVE
pairs AS (
  SELECT asin AS src, unnest(related.bought_together) AS dst FROM books WHERE asin IS NOT NULL),
edges AS (
  SELECT src, dst FROM pairs WHERE dst IS NOT NULL AND src <> dst
  UNION SELECT dst, src FROM pairs WHERE dst IS NOT NULL AND src <> dst),
nodes AS (
  SELECT asin AS node FROM books WHERE asin IS NOT NULL
  UNION SELECT dst FROM pairs WHERE dst IS NOT NULL),
walk(start, node) AS (
  SELECT node, node FROM nodes
  UNION SELECT w.start, e.dst FROM walk w JOIN edges e ON w.node = e.src),
comp AS (SELECT start AS asin, min(node) AS component FROM walk GROUP BY start)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
