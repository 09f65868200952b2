"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of ordinary prose are tokens of their own. Which strings of
the vocabulary encode alone as one token is proved once, by encoding each;
texts are then split into pre-tokens, those strings count as one each, and
merges are worked out only for the rest.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.common import per_text

#: How a byte-level vocabulary splits text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these ranges may be classed differently by the libraries' Unicode versions.
UNSETTLED = regex.compile(r"[^\u0000-ԯ‐-⁞₠-₿←-⏿、-〩ぁ-ゖァ-ヺ一-龥가-힣]")
#: Merged pre-tokens remembered by a task before it starts afresh.
REMEMBERED = 500_000


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """The strings that the tokenizer with this definition encodes alone as a single token."""
    tokenizer = Tokenizer.from_str(vocabulary)
    symbols = _byte_of_symbol()
    strings = []
    for token in json.loads(vocabulary)["model"]["vocab"]:
        try:
            strings.append(bytes(symbols[s] for s in token).decode())
        except (KeyError, UnicodeDecodeError):
            continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    pattern = regex.compile(PRE_TOKENS)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1 and pattern.fullmatch(s))


class TokenCounter:
    """Counts the tokens of texts as the tokenizer does, without begin, end or other added tokens."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        definition = json.loads(vocabulary)
        symbols = _byte_of_symbol()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.whole = whole
        special = [t["content"] for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        ranks = {bytes(symbols[s] for s in t): n for t, n in definition["model"]["vocab"].items() if t not in special}
        self.merge = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.find = regex.compile(PRE_TOKENS).findall
        self.known: dict[str, int] = {}

    def _merged(self, piece: str) -> int:
        if piece not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = len(self.merge.encode_ordinary(piece))
        return self.known[piece]

    def count(self, text: str) -> int:
        if UNSETTLED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts, total = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            total = len(parts) - 1
        whole = self.whole
        for part in parts:
            for piece, times in Counter(self.find(part)).items():
                total += times if piece in whole else times * self._merged(piece)
        return total


def _counter(vocabulary: str, whole: frozenset[str], limit: int) -> Callable[[str], tuple]:
    made: list[TokenCounter] = []

    def count(text: str) -> tuple:
        if not made:
            made.append(TokenCounter(vocabulary, whole))
        tokens = made[0].count(text)
        return len(text.encode("utf-8", "surrogatepass")), tokens, tokens > limit
    return count


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None, text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary_file`` is a byte-level BPE definition in JSON; it defaults to
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. It is read
    where the job is started and shipped with the work. Texts are counted
    whole; a null text counts as empty, with no tokens. Special strings inside
    a text are single tokens. Repeated rows are counted each, an empty table
    stays empty, and columns named like the new ones are replaced.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    shipped = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))
    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())]

    def run(batches):
        yield from per_text(_counter(*shipped.value, limit), fields)(batches)

    others = [c for c in docs.columns if c not in (text_col, *(name for name, _ in fields))]
    schema = docs.select(*others, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit(True).alias("over_limit")).schema
    return docs.select(text_col, *others).mapInArrow(run, schema)
