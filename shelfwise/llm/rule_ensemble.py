"""A learned quality score made of a few weighted rules.

Shallow trees fitted to labelled documents propose rules: each path from a
root is a conjunction of limits on text statistics. A logistic model with a
lasso penalty weighs the rules and drops most of them. What remains is a
short list of conditions that compiles into one Spark column expression, so
scoring needs no model at run time and every score can be explained.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import per_text, written
from shelfwise.llm.text_facts import TextFacts

COUNTS = ("n_words", "word_chars", "n_symbols", "dup_line_chars", "n_repeat_words", "n_letter_words", "n_upper_words",
          "n_marked_words")
#: The statistics that rules may use: rates, so that a long text is judged like a short one.
STATISTICS = ("word_length", "symbol_rate", "repeat_rate", "letter_rate", "upper_rate", "marked_rate", "dup_line_rate")
#: Labelled documents that a fit uses; more labels than this barely change limits on a few statistics.
MOST_LABELLED = 40_000

#: Labelled rows are few and short, so a handful of tasks serves each step of a fit.
FIT_PARTITIONS = 4

Condition = tuple[int, bool, float]  # statistic, whether at most, limit


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the columns of STATISTICS as doubles; all are 0 for a text without words."""
    fields = [(name, pa.int64()) for name in COUNTS]
    others = [c for c in docs.columns if c not in (text_col, *COUNTS, *STATISTICS)]
    schema = docs.select(*others, *[F.lit(0).cast("long").alias(c) for c in COUNTS]).schema
    counted = docs.select(text_col, *others).mapInArrow(
        per_text(lambda text: tuple(getattr(facts, c) for facts in [TextFacts(text)] for c in COUNTS), fields), schema)
    rate = lambda column: F.coalesce(F.try_divide(F.col(column).cast("double"), F.col("n_words")), F.lit(0.0))
    return counted.select(
        *others, rate("word_chars").alias("word_length"),
        rate("n_symbols").alias("symbol_rate"), rate("n_repeat_words").alias("repeat_rate"),
        rate("n_letter_words").alias("letter_rate"), rate("n_upper_words").alias("upper_rate"),
        rate("n_marked_words").alias("marked_rate"),
        F.coalesce(F.try_divide(F.col("dup_line_chars"), F.col("word_chars")), F.lit(0.0)).alias("dup_line_rate"))


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """Every distinct path, of any length, in the printed form of an ensemble of trees.

    A path keeps its tightest limit on each side of a statistic.
    """
    paths, path = {}, []
    for line in description.splitlines():
        if "Tree " in line:
            path = []
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent = len(found[1])
        path = [step for step in path if step[0] < indent]
        path.append((indent, (int(found[3]), found[4] == "<=", float(found[5]))))
        tightest: dict[tuple[int, bool], float] = {}
        for _, (at, most, limit) in path:
            known = tightest.get((at, most), limit)
            tightest[at, most] = min(known, limit) if most else max(known, limit)
        paths[tuple((at, most, limit) for (at, most), limit in sorted(tightest.items()))] = True
    return list(paths)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over named statistics."""

    statistics: tuple[str, ...]
    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def holds(self, rule: tuple[Condition, ...]) -> Column:
        tests = [F.col(self.statistics[at]) <= limit if most else F.col(self.statistics[at]) > limit
                 for at, most, limit in rule]
        return reduce(lambda a, b: a & b, tests)

    def score(self) -> Column:
        """The probability of label 1, between 0 and 1."""
        votes = [F.when(self.holds(rule), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(add, votes, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """One line per rule, the weightiest first."""
        text = lambda rule: " and ".join(f"{self.statistics[a]} {'<=' if m else '>'} {v:g}" for a, m, v in rule)
        return [f"{weight:+.3f} if {text(rule)}" for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]


def fit_rules(labelled: DataFrame, label: str, statistics: tuple[str, ...] = STATISTICS, trees: int = 12,
              depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit a rule ensemble to ``labelled``, whose ``label`` is 0 or 1.

    Rows without a label are left out. If the rest all have one label, or
    there are none, the ensemble has no rules and scores that label's share.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *statistics)
    rows = rows.repartition(FIT_PARTITIONS).persist()
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if n == 0 or ones in (0, n):
        rows.unpersist()
        return RuleEnsemble(tuple(statistics), (), 0.0 if n == 0 else 20.0 if ones else -20.0)
    vectors = VectorAssembler(inputCols=list(statistics), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed,
                                    minInstancesPerNode=5).fit(vectors)
    proposed = tree_paths(forest.toDebugString)
    plain = RuleEnsemble(tuple(statistics), tuple((rule, 0.0) for rule in proposed), 0.0)
    names = [f"rule_{n}" for n in range(len(proposed))]
    holds = rows.select("label", *[plain.holds(r).cast("double").alias(c) for r, c in zip(proposed, names, strict=True)])
    votes = VectorAssembler(inputCols=names, outputCol="features").transform(holds).select("label", "features").persist()
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=30, tol=1e-4, standardization=False).fit(votes)
    votes.unpersist()
    rows.unpersist()
    weighted = tuple((r, float(w)) for r, w in zip(proposed, model.coefficients.toArray(), strict=True) if abs(w) > 1e-9)
    return RuleEnsemble(tuple(statistics), weighted, float(model.intercept))


def score_documents(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text",
                    most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``id_col`` and ``score`` for each row of ``docs``, learned from ``labels (id_col, label)``.

    At most ``most_labelled`` labelled documents, picked by a hash of their
    id, take part in the fit; every document is scored on its whole text.
    Null and empty texts are scored like texts without words. A null label is
    no label. Repeated rows get equal scores; an empty table stays empty.
    """
    facts = written(text_statistics(docs.select(id_col, text_col), text_col), "text-statistics")
    chosen = labels.where(F.col(label).isNotNull()).select(id_col, F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(most_labelled)
    rules = fit_rules(facts.join(F.broadcast(chosen), id_col), "_label")
    return facts.select(id_col, rules.score().alias("score"))
