"""Near-duplicate documents by the distance of their SimHash fingerprints.

Meet-in-the-middle ball hashing: two fingerprints within ``d`` bits of each
other have a common variant that is within half of ``d`` bits of both. Every
fingerprint therefore emits all its variants within half the radius, and
fingerprints that meet at a variant are compared.

A 64-bit fingerprint has 2,081 variants within two bits. Sending each through
the shuffle would move thousands of bytes per document, so a fingerprint is
sent once to every *region* (leading bits of a variant) that its variants
fall into, and the variants of a region are enumerated where they meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import written
from shelfwise.llm.components import connected_components

BITS = 64
#: Shingles hashed, and variants enumerated, at a time: these bound a task's memory.
SHINGLE_BLOCK = 1 << 16
VARIANT_BLOCK = 1 << 22


def fingerprint(text: str, width: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles are ``width`` words joined by spaces, repeats
    included. A text of fewer words is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[at: at + SHINGLE_BLOCK], ends[at: at + SHINGLE_BLOCK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py() or "", width) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fp"])
    return run


@cache
def _masks(bits: int, flips: int) -> np.ndarray:
    """Every number of ``bits`` bits with exactly ``flips`` of them set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(bits), flips)], np.uint64)


def _meet(fps: np.ndarray, region: int, bits: int, radius: int) -> Iterator[np.ndarray]:
    """Pairs of ``fps`` that share a variant whose ``bits`` leading bits are ``region``."""
    half, free = (radius + 1) // 2, BITS - bits
    used = np.bitwise_count((fps >> np.uint64(free)) ^ np.uint64(region)) if bits else np.zeros(len(fps), np.uint8)
    fps, used = fps[used <= half], used[used <= half]
    if len(fps) < 2:
        return
    sizes = [sum(math.comb(free, f) for f in range(half - u + 1)) for u in range(half + 1)]
    if free > half and sum(sizes[u] * int((used == u).sum()) for u in range(half + 1)) > VARIANT_BLOCK:
        yield from _meet(fps, 2 * region, bits + 1, radius)
        yield from _meet(fps, 2 * region + 1, bits + 1, radius)
        return
    low = np.uint64((1 << free) - 1)
    variants, owners, flips = [], [], []
    for u in range(half + 1):
        at = np.flatnonzero(used == u)
        base = (fps[at] & low) | np.uint64(region << free)
        for f in range(half - u + 1):
            masks = _masks(free, f)
            variants.append((base[:, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(at, len(masks)))
            flips.append(np.full(len(at) * len(masks), u + f, np.int64))
    variants = np.concatenate(variants)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    place = np.searchsorted(shared, variants)
    hit = shared[np.minimum(place, len(shared) - 1)] == variants
    place, owners, flips = place[hit], np.concatenate(owners)[hit], np.concatenate(flips)[hit]
    # Of those that meet at a variant, the one nearest to it is compared with all others.
    centre = np.full(len(shared), np.iinfo(np.int64).max)
    np.minimum.at(centre, place, flips * len(fps) + owners)
    centre = centre[place] % len(fps)
    pairs = np.unique(np.stack([owners, centre], 1)[owners != centre], axis=0)
    pairs = fps[pairs]
    yield pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= radius]


def _forest(pairs: np.ndarray) -> np.ndarray:
    """At most one link per fingerprint that joins the same fingerprints as ``pairs``."""
    nodes, flat = np.unique(pairs, return_inverse=True)
    a, b = flat.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return np.stack([nodes, nodes[root]], 1)[root != np.arange(len(nodes))]
        root = new


def _region_links(bits: int, radius: int):
    def run(table: pa.Table) -> pa.Table:
        fps = np.unique(table.column("fp").to_numpy().view(np.uint64))
        found = list(_meet(fps, table.column("region")[0].as_py(), bits, radius))
        links = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
        links = _forest(links).view(np.int64) if len(links) else links.view(np.int64)
        return pa.table({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})
    return run


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fp`` within ``radius`` bits, directly or by steps.

    Everything within half the radius of one variant lies within the radius
    of its nearest fingerprint, so each meeting yields a star instead of all
    pairs; the components are those of all pairs.
    """
    # More regions for more fingerprints: a region then holds about as many variants at every size.
    bits = min(max(8, math.ceil(math.log2(max(fps.count(), 1))) - 7), BITS // 2)
    half = (radius + 1) // 2
    moves = [int(m) for f in range(half + 1) for m in _masks(bits, f)]
    home = F.shiftrightunsigned("fp", BITS - bits)
    sent = fps.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in moves])).alias("move"), home.alias("home"))
    sent = sent.select("fp", F.col("home").bitwiseXOR(F.col("move")).alias("region"))
    return sent.groupBy("region").applyInArrow(_region_links(bits, radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Exact copies share a fingerprint and are compared once. Null
    and blank texts have fingerprint zero and are linked like any other. A
    repeated row is returned as often as it occurs; an empty table gives an
    empty result. Other columns of ``docs`` are ignored.
    """
    prints = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprints(width), docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("fp")).schema)
    prints = written(prints, "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), radius))
    classes = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    classes = written(classes, "fingerprint-classes")
    first = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                       radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id, a missing id counting as smallest.

    Rows are numbered first, so exactly one stays even where ids repeat or are missing.
    Null and blank texts are near-duplicates of each other; an empty table stays empty.
    """
    numbered = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    keyed = numbered.select(F.struct(F.col("doc").getField(id_col).alias("id"), "row").alias("key"),
                            F.col("doc").getField(text_col).alias("text"))
    groups = near_duplicates(keyed, "key", "text", width, radius)
    kept = groups.where(F.col("key") == F.col("component_id")).select("key.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
