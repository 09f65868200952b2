"""Quality rules applied as a short-circuit cascade.

A document is rejected by the first rule it breaks, so the verdict does not
depend on the order of the rules, but the work does. Rules are timed on a
sample and ordered by rejections per second of work; a document that a cheap
rule rejects never reaches the costly ones.
"""

from __future__ import annotations

from collections.abc import Callable
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfwise.llm.common import per_text
from shelfwise.llm.text_facts import TextFacts

Rule = Callable[[TextFacts], bool]

#: Rules that reject a text, as functions of its statistics. Limits are wide: a clean text keeps clear of all of them.
RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > 3 * t.n_words,
    "duplicate_lines": lambda t: 10 * t.dup_line_chars > 3 * len(t.text),
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
    "without_letters": lambda t: 10 * t.n_letter_words < 7 * t.n_words,
    "capitals": lambda t: 10 * t.n_upper_words > 5 * t.n_words,
}
#: Texts on which rules are timed; the order they give changes the work, never a verdict.
SAMPLE_ROWS = 300


def cascade_order(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of ``rules``, those with most rejections per second of work first."""
    texts = [row[0] or "" for row in docs.select(text_col).take(sample_rows)]

    def rejections_per_second(name: str) -> float:
        start = perf_counter()
        rejected = sum(rules[name](TextFacts(text)) for text in texts)
        return (rejected + 1) / (perf_counter() - start + 1e-9)

    return sorted(rules, key=rejections_per_second, reverse=True)


def judge(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES,
          facts: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without its text, with ``kept`` and the named ``facts`` of each text.

    ``kept`` is false if any rule rejects the text. A null text counts as
    empty, which has too few words. Every row is judged on its own: repeated
    rows get equal verdicts and an empty table stays empty. Columns named
    like the new ones are replaced.
    """
    order = [rules[name] for name in cascade_order(docs, text_col, rules)]

    def verdict(text: str) -> tuple:
        known = TextFacts(text)
        return (not any(rule(known) for rule in order), *(getattr(known, fact) for fact in facts))

    others = [c for c in docs.columns if c not in (text_col, "kept", *facts)]
    narrow = docs.select(text_col, *others)
    schema = docs.select(*others, F.lit(True).alias("kept"), *[F.lit(0).cast("long").alias(f) for f in facts]).schema
    fields = [("kept", pa.bool_()), *((fact, pa.int64()) for fact in facts)]
    return narrow.mapInArrow(per_text(verdict, fields), schema)


def keep_good(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    Only texts go to Python, and only verdicts come back. A null text has too
    few words; repeated rows stay or go together, and an empty table stays empty.
    """
    order = [rules[name] for name in cascade_order(docs, text_col, rules)]

    @arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        facts = (TextFacts(text.as_py() or "") for text in texts)
        return pa.array([not any(rule(known) for rule in order) for known in facts], pa.bool_())

    return docs.where(good(F.col(text_col)))
