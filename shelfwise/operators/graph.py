"""Graph analytics over the catalogue's related-product lists, as DataFrame iterations.

Every iteration is a join and an aggregation; the result of each is
checkpointed to the cluster's shared checkpoint folder, which cuts the
lineage (plans stay small, and a lost executor costs one iteration, not all).
The edges, the same in every iteration, are partitioned by source once and
cached, so iterations shuffle only per-node values. Only one number per
iteration - the largest change - reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.models import dense_ids
from shelfwise.storage import shared_root


def list_edges(books: DataFrame, relation: str) -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs from one related list, self-loops dropped."""
    pairs = books.select(F.col("asin").alias("src"), F.explode(F.col("related").getField(relation)).alias("dst"))
    return pairs.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    ).distinct()


def list_nodes(books: DataFrame, relation: str) -> DataFrame:
    """Every distinct asin of the catalogue or of any list of ``relation``."""
    listed = books.select(F.explode(F.col("related").getField(relation)).alias("asin"))
    return books.select("asin").unionByName(listed).where(F.col("asin").isNotNull()).distinct()


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 200) -> DataFrame:
    """``(asin, pagerank)`` at the fixed point; ranks sum to 1.

    rank(v) = (1 - d) / V + d * (sum over in-edges of rank(u) / out(u) + dangling / V),
    where ``dangling`` is the rank held by nodes without out-edges. Iterates
    until no rank changes by more than ``tol`` relative to itself.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    parts = _partitions(spark)
    # Every iteration shuffles up to one value per edge: numbers take half the room of names.
    names = dense_ids(nodes, "asin", "node").checkpoint()
    v = names.count()
    edges = edges.join(names.select(F.col("asin").alias("src"), F.col("node").alias("from")), "src").join(
        names.select(F.col("asin").alias("dst"), F.col("node").alias("to")), "dst").select(
        F.col("from").alias("src"), F.col("to").alias("dst"))
    nodes = names.select(F.col("node").alias("asin"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    # Edges are hash-partitioned by source once and cached (a cached relation
    # keeps its partitioning, a checkpointed one does not), so the
    # per-iteration join moves only the ranks, never the edges. A lost cache
    # block is recomputed from the short edge lineage.
    weighted = (
        edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out")).alias("w"))
        .repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    )
    has_out = out_deg.select(F.col("src").alias("asin"), F.lit(True).alias("has_out"))
    ranks = nodes.select("asin", F.lit(1.0 / v).alias("rank")).join(has_out, "asin", "left").select(
        "asin", "rank", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).repartition(parts, "asin").checkpoint()
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = weighted.join(ranks.select(F.col("asin").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("c")
        )
        new_rank = F.lit((1 - damping) / v) + F.lit(damping) * (
            F.coalesce("c", F.lit(0.0)) + dangling / F.lit(v)
        )
        new = ranks.join(contrib.withColumnRenamed("dst", "asin"), "asin", "left").select(
            "asin", new_rank.alias("rank"), "has_out", F.col("rank").alias("old")
        ).checkpoint()
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0] or 0.0
        ranks = new.drop("old")
        if change < tol:
            break
    else:
        raise ValueError(f"ranks still change by {change} after {max_iter} rounds")
    weighted.unpersist()
    return ranks.withColumnRenamed("asin", "node").join(names, "node").select("asin", F.col("rank").alias("pagerank"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """``(asin, component, size)``: component = smallest asin of the node's component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only decrease and always name a node of the same
    component, and jumping shortens chains, so rounds grow with the log of
    the component diameter rather than the diameter itself.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    parts = _partitions(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = both.distinct().repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    labels = nodes.select("asin", F.col("asin").alias("label")).repartition(parts, "asin").checkpoint()
    for _ in range(max_iter):
        neighbour_min = undirected.join(labels.select(F.col("asin").alias("src"), "label"), "src").groupBy("dst").agg(
            F.min("label").alias("nl")
        )
        stepped = labels.join(neighbour_min.withColumnRenamed("dst", "asin"), "asin", "left").select(
            "asin", F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("old")
        )
        jumped = stepped.join(
            labels.select(F.col("asin").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("asin", F.least("label", F.coalesce("ll", "label")).alias("label"), "old").checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    else:
        raise ValueError(f"components still change after {max_iter} rounds")
    undirected.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("asin", F.col("label").alias("component"), "size")
