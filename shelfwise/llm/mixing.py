"""Mix sources to target weights by entropy balancing.

The mix takes each document at a rate between 0 and a largest number of
copies. Among all rates that give every source its target number of words,
entropy balancing picks those nearest to taking every document equally often.
Its dual is convex, with one multiplier per source: a document's rate is tilted
exponentially by the source's multiplier times the document's size, so long
documents, which do most for the target, bend furthest. Newton steps on the
multipliers sum over all documents until the targets are met. Rates then
become whole copies, decided row by row from a hash and a limit per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import word_count, written

#: Multipliers are searched between plus and minus this bound; a step that leaves the known bracket halves it instead.
LARGEST_TILT = 1000.0
#: Newton steps end at this relative miss, which rounding to whole documents exceeds by far, or after so many steps.
TOLERANCE, MOST_STEPS = 1e-6, 40
#: The order in which documents get another copy has 42 bits; the limit is found LEVEL bits at a time.
ORDER_BITS, LEVEL = 42, 14
#: Documents that may be added to each source to fill what is missing after the limit.
FILLERS = 3


def source_targets(docs: DataFrame, source: str, size: str, weights: list[float], share: float,
                   most: int) -> DataFrame:
    """``(source, source_size, target)`` for each source of ``docs``.

    Sources in code-point order, null last, take ``weights`` in turn,
    repeating. They divide ``share`` times all words by weight. A target
    stops at ``most`` times its source's size; the excess goes to the other
    sources by weight until none is above its limit.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limits in the order of limit per weight. Below the first that does not
    # reach it, all stop at their limits; it and all above share the rest by weight.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - filled) / sharing
    levels = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source", "source_size",
        F.when(F.col("reached").isNull(), F.col("limit")).otherwise(
            F.least("limit", F.col("reached") * F.col("weight"))).alias("target"))


def _rate(size: Column, most: int) -> Column:
    """How often a document of ``size`` is taken under its source's ``mean_size``, ``tilt`` and ``full``."""
    share = F.when(F.col("mean_size") > 0, size / F.col("mean_size")).otherwise(0.0)
    # Without a tilt every document is taken once (half of the time if ``most`` is 1).
    tilted = F.lit(float(most)) / (1 + max(most - 1, 1) * F.exp(-F.col("tilt") * share))
    return F.when(F.col("full") & (size > 0), float(most)).otherwise(tilted)


def balanced_tilts(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with each source's ``mean_size``, ``tilt`` and ``full`` (every document as often as allowed).

    ``sizes (source, size, rows)`` counts documents of equal size, so a step
    sums over all documents without reading them again.
    """
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("mean_size"))
    state = _joined(targets, means).withColumns({
        "full": F.col("target") >= F.col("source_size") * F.lit(most * (1 - 1e-12)), "tilt": F.lit(0.0),
        "lower": F.lit(-LARGEST_TILT), "upper": F.lit(LARGEST_TILT)})
    state = written(state, "tilts")
    for _ in range(MOST_STEPS):
        rate, size = _rate(F.col("size"), most), F.col("size") * F.col("rows")
        bend = F.when(F.col("mean_size") > 0, F.col("size") / F.col("mean_size")).otherwise(0.0) * rate * (1 - rate / most)
        sums = _joined(sizes, state).groupBy("source").agg(F.sum(size * rate).alias("taken"), F.sum(size * bend).alias("slope"))
        missing = F.col("target") - F.col("taken")
        moved = _joined(state, sums).withColumns({
            "lower": F.when(missing > 0, F.col("tilt")).otherwise(F.col("lower")),
            "upper": F.when(missing < 0, F.col("tilt")).otherwise(F.col("upper"))})
        newton = F.col("tilt") + F.try_divide(missing, F.col("slope"))
        inside = F.coalesce((newton > F.col("lower")) & (newton < F.col("upper")), F.lit(False))
        miss = F.when(F.col("full"), 0.0).otherwise(F.abs(missing) / F.greatest("target", F.lit(1.0)))
        moved = written(moved.select(*state.columns, miss.alias("miss"), F.when(miss <= TOLERANCE, F.col("tilt")).when(
            inside, newton).otherwise((F.col("lower") + F.col("upper")) / 2).alias("next")), "tilts")
        state = moved.withColumn("tilt", F.col("next")).drop("miss", "next")
        if (moved.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.drop("lower", "upper")


def _joined(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns of ``right`` for its source; a missing source is a source of its own."""
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("other_source")), "left").drop("other_source")


def _order(size: Column, draw: Column, most: int) -> Column:
    """Where a document stands in the order in which another copy is given: uniform, earlier by the fraction of its rate."""
    rate = _rate(size, most)
    uniform = F.shiftrightunsigned(draw, 12) / F.lit(2.0**52)
    return F.floor((uniform - (rate - F.floor(rate)) + 1) * F.lit(2.0 ** (ORDER_BITS - 1))).cast("long")


def _limits(documents: DataFrame, state: DataFrame, most: int) -> DataFrame:
    """``state`` with ``limit`` and ``fillers``: documents whose order is below the limit or among the fillers get one more.

    In that order as many are taken as fit into what whole rates leave
    missing; after them the largest that still fit, and the smallest left if
    that comes nearer. A source so misses its target by half of its smallest
    document left, or little more.
    """
    sized = _joined(documents, state)
    rate = _rate(F.col("size"), most)
    sized = written(sized.select("source", "size", F.floor(rate).alias("whole"), _order(F.col("size"), F.col("draw"), most).alias("order")), "orders")
    taken = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("whole")).alias("taken"))
    open_ = sized.where(F.col("whole") < most).drop("whole")
    state = _joined(state, taken).withColumns({"rest": F.col("target") - F.col("taken"), "limit": F.lit(0).cast("long")}).drop("taken")
    for shift in range(ORDER_BITS - LEVEL, -1, -LEVEL):
        here = _joined(open_, state.select("source", "rest", "limit")).where(
            F.shiftright("order", shift + LEVEL) == F.col("limit"))
        bins = here.groupBy("source", "rest", F.shiftright("order", shift).alias("bin")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        fits = bins.withColumn("upto", upto).withColumn("fits", F.col("upto") <= F.col("rest"))
        found = fits.groupBy("source").agg(F.coalesce(F.min(F.when(~F.col("fits"), F.col("bin"))), F.max("bin") + 1).alias("bin"),
                                           F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0)).alias("words"))
        state = written(_joined(state, found).withColumns({
            "limit": F.coalesce("bin", F.shiftleft("limit", LEVEL)), "rest": F.col("rest") - F.coalesce("words", F.lit(0))}).drop(
            "bin", "words"), "limits")
    state = state.withColumn("fillers", F.array().cast("array<long>"))
    for step in range(FILLERS + 1):
        left = _joined(open_, state.select("source", "rest", "limit", "fillers")).where(
            (F.col("order") >= F.col("limit")) & (F.col("size") > 0) & ~F.array_contains("fillers", F.col("order")))
        # The last may exceed the target, if that is nearer to it than nothing.
        fits, best = (F.col("size") <= F.col("rest"), F.max) if step < FILLERS else (F.col("size") < 2 * F.col("rest"), F.min)
        best = left.where(fits).groupBy("source").agg(best(F.struct("size", "order")).alias("best"))
        state = written(_joined(state, best).withColumns({
            "rest": F.col("rest") - F.coalesce("best.size", F.lit(0)),
            "fillers": F.when(F.col("best").isNull(), F.col("fillers")).otherwise(F.array_append("fillers", F.col("best.order")))}).drop(
            "best"), "limits")
    return state.drop("rest")


def mix_sources(docs: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``rate`` and ``copies``: how often the mix takes each row.

    A source's words miss its target by about half of a short document of it,
    and no document is taken more than ``most`` times. ``key`` and ``size`` decide
    with the source's limit, so reruns agree; rows equal in both get equal
    copies. Whole rows are neither sorted nor written: the sources' figures are joined
    to them. A null source is a source of its own; documents without words
    count as size 0. An empty table stays empty, and columns named like the
    new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "rate", "copies")]
    packed = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
                         F.xxhash64(key, size).alias("draw"))
    documents = written(packed.select("source", "size", "draw"), "sizes")
    targets = written(source_targets(documents, "source", "size", list(weights), share, most), "targets")
    sizes = written(documents.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")), "size-counts")
    plan = _limits(documents, balanced_tilts(sizes, targets, most), most)
    order, rate = _order(F.col("size"), F.col("draw"), most), _rate(F.col("size"), most)
    more = (F.floor(rate) < most) & ((order < F.col("limit")) | F.array_contains("fillers", order))
    return _joined(packed, plan).select(
        *[F.col("row").getField(c).alias(c) for c in kept], "source_size", "target", rate.alias("rate"),
        (F.floor(rate) + more.cast("int")).cast("int").alias("copies"))


def take_mix(docs: DataFrame, source: str = "source", text_col: str = "text", key: str = "doc_id",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it, its columns unchanged.

    Id and text together tell rows apart. Null texts, sources and ids, repeated rows and an empty table are treated as there.
    """
    packed = docs.select(F.xxhash64(key, text_col).alias("key"), F.col(source).alias("source"),
                         word_count(F.col(text_col)).alias("size"), F.struct("*").alias("row"))
    mixed = mix_sources(packed, "source", "size", "key", weights, share, most).where("copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
