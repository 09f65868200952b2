"""Align the tokens of two vocabularies over a corpus: which token of one covers the bytes of which token of the other.

Both tokenizers encode each text; where tokens of both end at the same byte,
the text is cut into groups. Two tokens are linked wherever their byte ranges
overlap, and links are counted over the whole corpus. Most groups hold one
token of each vocabulary with the same bytes. For those the partner is known
beforehand from an array over the first vocabulary, so they are counted in an
array as long as that vocabulary; only other links are counted as pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.common import added_lines, written
from shelfwise.llm.token_counts import PRE_TOKENS, UNSETTLED

#: Characters of text that are aligned at a time.
BLOCK = 1_000_000
#: Pairs whose counts are sent to every task; a pair is among them if its count is above one in so many of all links.
SHARED_PAIRS = 500_000
#: Entries of a count array that travel as one row.
LINE = 4096
#: A place where neither tokenizer has a token across: before spaces that follow another character and end in one.
CUT = re.compile(r"\S(?= +[^ ])")
#: White space that makes some space of a text no such place.
ODD = re.compile(r"\s(?: |\Z)")


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary definition; added tokens stand for no bytes of a text."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    symbols = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    definition = json.loads(vocabulary)
    added = {token["id"] for token in definition["added_tokens"]}
    ids = definition["model"]["vocab"]
    found = [b""] * (max(*ids.values(), *added, 0) + 1)
    for token, number in ids.items():
        if number not in added:
            found[number] = bytes(symbols[s] for s in token)
    return found


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentence-piece model. Raises if a piece could hold the end of one word and a space."""
    found = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            found.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            found.append(b"")
        else:
            if re.search("[^▁]▁", piece):
                raise ValueError(f"piece {piece!r} spans words")
            found.append(piece.replace("▁", " ").encode())
    return found


def same_bytes(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """For each id of ``first`` the id of ``second`` with the same bytes, or -1.

    Of several, the last is meant: single bytes come before the pieces that are used instead.
    """
    ids = {token: number for number, token in enumerate(second) if token}
    return np.array([ids.get(token, -1) for token in first], np.int64)


def blocks(text: str) -> Iterator[str]:
    """``text`` in pieces of about BLOCK characters, each without the space before it."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + BLOCK)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end + 1


def words(text: str) -> list[str]:
    """``text`` cut at its spaces, without the space before each piece, wherever both tokenizers have a boundary."""
    parts = text.split(" ")
    if not ODD.search(text):
        return parts
    starts = [0] + [n for n in range(1, len(parts)) if parts[n - 1] and not parts[n - 1][-1].isspace()
                    and (parts[n] or n < len(parts) - 1)]
    return [" ".join(parts[a:b]) for a, b in zip(starts, starts[1:] + [len(parts)], strict=True)]


class Aligner:
    """Aligns blocks of texts under two vocabularies."""

    def __init__(self, vocabulary: str, model: bytes, same: np.ndarray):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = byte_level_tokens(vocabulary), piece_tokens(self.pieces)
        ranks = {token: number for number, token in enumerate(self.tokens[0]) if token}
        self.quick = tiktoken.Encoding("first", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.lengths = [np.array([len(token) for token in tokens], np.int64) for tokens in self.tokens]
        self.same = same
        # How an id is written inside its group, and at the end of its side of it.
        self.written = [f"{n}{end}" for tokens, last in zip(self.tokens, "|;", strict=True) for end in f",{last}"
                        for n in range(len(tokens))]

    def _first(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part with the space before it under the first vocabulary."""
        if not UNSETTLED.search(" ".join(parts)):
            return [self.quick.encode_ordinary(" " + part) for part in parts]
        return [self.tokenizer.encode(" " + part, add_special_tokens=False).ids if UNSETTLED.search(part)
                else self.quick.encode_ordinary(" " + part) for part in parts]

    def _encoded(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of each part, with the space before it, under both vocabularies, and whether their bytes are the part's."""
        ids = self._first(parts), self.pieces.encode(parts, num_threads=1)
        joined = [b"".join(map(tokens.__getitem__, chain.from_iterable(found))) for tokens, found in zip(self.tokens, ids, strict=True)]
        right = np.ones(len(parts), np.bool_)
        if not joined[0] == joined[1] == " ".join(["", *parts]).encode():
            for n, part in enumerate(parts):
                sides = {b"".join(map(tokens.__getitem__, found[n])) for tokens, found in zip(self.tokens, ids, strict=True)}
                if sides != {b" " + part.encode()}:
                    right[n], ids[0][n], ids[1][n] = False, [], []
        return *ids, right

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: whether it has tokens, its counts of tokens of both sides, groups and links, its groups as
        written, and its distinct links with their counts.
        """
        places: dict[str, int] = {}
        numbers = [np.array([places.setdefault(word, len(places)) for word in words(text)]) for text in texts]
        first, second, right = self._encoded(list(places))
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second)]
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self.lengths, ids, strict=True)]
        bounds = [np.cumsum([0, *map(len, side)]) for side in (first, second)]
        edge = np.r_[0, ends[0]][bounds[0]]
        groups = np.intersect1d(*ends, assume_unique=True)
        # No token ends inside a stretch between neighbouring ends, so each stretch is one overlap of two tokens.
        stretches = np.union1d(*ends)
        links = ids[0][np.searchsorted(ends[0], stretches)] * len(self.tokens[1]) + ids[1][np.searchsorted(ends[1], stretches)]
        link_bounds = np.searchsorted(stretches, edge, side="right")
        counts = np.stack([np.diff(bounds[0]), np.diff(bounds[1]), np.diff(np.searchsorted(groups, edge, side="right")),
                           np.diff(link_bounds)])
        shown = self._shown(ids, ends, groups, bounds[0] + bounds[1])
        for number in numbers:
            used, times = np.unique(number, return_counts=True)
            sizes = counts[3][used]
            at = np.repeat(link_bounds[used] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            distinct, place = np.unique(links[at], return_inverse=True)
            yield (bool(right[used].all()), counts[:, used] @ times, "".join(map(shown.__getitem__, number.tolist())),
                   distinct, np.bincount(place, np.repeat(times, sizes), len(distinct)).astype(np.int64))

    def _shown(self, ids: list[np.ndarray], ends: list[np.ndarray], groups: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The groups of each part as text: ids of the first side, a bar, those of the second, a semicolon."""
        entries, order, base = [], [], 0
        for side in range(2):
            last = np.isin(ends[side], groups, assume_unique=True)
            size = len(self.tokens[side])
            entries.append(base + ids[side] + size * last)
            order.append(2 * np.searchsorted(groups, ends[side]) + side)
            base += 2 * size
        sorted_entries = np.concatenate(entries)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        text = list(map(self.written.__getitem__, sorted_entries))
        return ["".join(text[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def _runs(texts: pa.Array) -> Iterator[range]:
    """Neighbouring rows with about BLOCK characters together; a longer text stands alone."""
    start, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > BLOCK:
            yield range(start, row)
            start, size = row, 0
        size += length
    if start < len(texts):
        yield range(start, len(texts))


def _aligned_text(found: list[tuple]) -> tuple:
    """What :meth:`Aligner.align` found in the blocks of one text, as one row of the stored alignment."""
    if not found or not all(block[0] for block in found):
        return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
    digest = hashlib.sha256(found[0][2][:-1].encode())
    for block in found[1:]:
        digest.update(f";{block[2][:-1]}".encode())
    links, times = found[0][3:]
    if len(found) > 1:
        links, place = np.unique(np.concatenate([block[3] for block in found]), return_inverse=True)
        times = np.bincount(place, np.concatenate([block[4] for block in found])).astype(np.int64)
    return *sum(block[1] for block in found).tolist(), digest.hexdigest(), links, times


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)], dtype=np.int32), pa.array(flat, kind))


def _align_batches(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    size = len(aligner.tokens[1])
    for batch in batches:
        for run in _runs(batch.column(0)):
            pieces = [(row, piece) for row in run for piece in blocks(batch.column(0)[row].as_py() or "")]
            found: dict[int, list[tuple]] = {row: [] for row in run}
            for pack in [pieces] if len(run) > 1 else [[piece] for piece in pieces]:
                for (row, _), block in zip(pack, aligner.align([piece for _, piece in pack]), strict=True):
                    found[row].append(block)
            rows = [_aligned_text(found.pop(row)) for row in run]
            known = [aligner.same[links // size] == links % size for *_, links, _ in rows]
            columns = [pa.array(values) for values in zip(*[row[:5] for row in rows], strict=True)]
            columns += [_lists([links[k] // size for (*_, links, _), k in zip(rows, known, strict=True)], pa.int32()),
                        _lists([times[k] for (*_, times), k in zip(rows, known, strict=True)], pa.int32()),
                        _lists([links[~k] for (*_, links, _), k in zip(rows, known, strict=True)], pa.int64()),
                        _lists([times[~k] for (*_, times), k in zip(rows, known, strict=True)], pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(run.start, len(run)), *columns], ["row", *ALIGNED])


#: What is stored of each text between the passes: its counts and digest, the ids of known partners, and other pairs.
ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
           "known": "array<int>", "known_times": "array<int>", "pairs": "array<long>", "pair_times": "array<int>"}


def _known_counts(known: DataFrame, size: int) -> np.ndarray:
    """How often each id of the first vocabulary is linked to its known partner, over ``known (known, known_times)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // LINE) * LINE, np.int64)
        for batch in batches:
            ids, times = (column.flatten().to_numpy() for column in batch.columns)
            total += np.bincount(ids, times, len(total)).astype(np.int64)
        lines = total.reshape(-1, LINE)
        yield pa.RecordBatch.from_pydict({"line": np.arange(len(lines), dtype=np.int32), "total": list(lines)})

    return np.concatenate(added_lines(known.mapInArrow(run, "line int, total array<long>")))[:size]


def _pair_counts(pairs: DataFrame) -> DataFrame:
    """``(pair, total)`` over ``pairs (pairs, pair_times)``; each task adds up what it can first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = (column.flatten().to_numpy() for column in batch.columns)
            distinct, place = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_pydict({"pair": distinct, "total": np.bincount(place, times, len(distinct)).astype(np.int64)})

    return pairs.mapInArrow(run, "pair long, total long").groupBy("pair").agg(F.sum("total").alias("total"))


def _sums_by_row(values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """The sum of ``values`` over each of the ``lists`` that they fill."""
    ends = np.r_[0, np.cumsum(values)]
    return np.diff(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


def align_tokens(docs: DataFrame, text_col: str = "text", vocabulary_file: str | None = None,
                 model_file: str | None = None, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """``docs`` without its text, with how its tokens under two vocabularies are linked.

    ``vocabulary_file`` is a byte-level BPE definition in JSON (A), which
    encodes the text with a space before it, ``model_file`` a sentence-piece
    model (B), which adds that space; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR. Added:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of both, groups
      between bytes where tokens of both end, and overlapping pairs of tokens;
    * ``n_best``: links to the A token that their B token is linked to most
      often in all of ``docs`` (or one of several such);
    * ``count_sum``: the sum over links of how often their pair is linked in ``docs``;
    * ``groups_sha256``: digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer does not keep byte for
    byte, has no tokens: all counts are 0 and the digest is empty. Repeated
    rows count each, an empty table stays empty, and columns named like the
    new ones are replaced. Counts of up to ``shared_pairs`` frequent pairs are
    sent to every task; the others, each with few links, are joined.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(vocabulary_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    first = byte_level_tokens(vocabulary)
    second = piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=model))
    same = same_bytes(first, second)
    context = docs.sparkSession.sparkContext
    shipped = context.broadcast((vocabulary, model, same))

    new = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    others = [c for c in docs.columns if c not in (text_col, *new)]
    texts = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("row"))
    schema = texts.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in ALIGNED.items()]).schema
    aligned = texts.mapInArrow(lambda batches: _align_batches(batches, Aligner(*shipped.value)), schema)
    aligned = written(aligned.withColumn("at", F.monotonically_increasing_id()), "aligned")

    known = _known_counts(aligned.select("known", "known_times"), len(first))
    counts = written(_pair_counts(aligned.select("pairs", "pair_times")), "pairs")
    best = np.zeros(len(second), np.int64)
    np.maximum.at(best, same[same >= 0], known[same >= 0])
    for row in counts.groupBy((F.col("pair") % len(second)).alias("b")).agg(F.max("total").alias("most")).collect():
        best[row["b"]] = max(best[row["b"]], row["most"])
    links = int(known.sum()) + (counts.agg(F.sum("total")).first()[0] or 0)
    least = links // shared_pairs
    frequent = counts.where(F.col("total") > least).orderBy("pair").toArrow()
    totals = context.broadcast((frequent["pair"].to_numpy(), frequent["total"].to_numpy(), known, best, same))
    kept = aligned.columns[:6] + ["at"]
    measured = aligned.mapInArrow(lambda batches: _measure(batches, kept, *totals.value),
                                  aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema)
    if least:
        rest = _rest_of_links(aligned, totals, counts, docs.sparkSession.createDataFrame(
            [(b, int(most)) for b, most in enumerate(best)], "b int, most long"), len(second))
        measured = measured.join(rest, "at", "left").withColumns({
            name: F.col(name) + F.coalesce(F.col(f"rest_{name}"), F.lit(0)) for name in ("n_best", "count_sum")})
    return measured.select(*[F.col("row").getField(c).alias(c) for c in others], *new)


def _frequent(pairs: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each of ``found`` in the sorted ``pairs``, and whether it is there."""
    if not len(pairs):
        return np.zeros(len(found), np.int64), np.zeros(len(found), np.bool_)
    place = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
    return place, pairs[place] == found


def _measure(batches: Iterator[pa.RecordBatch], kept: list[str], pairs: np.ndarray, total: np.ndarray, known: np.ndarray,
             best: np.ndarray, same: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``n_best`` and ``count_sum`` of each stored text over its links to known partners and its frequent pairs."""
    total = np.r_[total, 0]
    for batch in batches:
        ids, times = (batch.column(name).flatten().to_numpy() for name in ("known", "known_times"))
        n_best = _sums_by_row(times * (known[ids] == best[same[ids]]), batch.column("known"))
        count_sum = _sums_by_row(times * known[ids], batch.column("known"))
        found, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "pair_times"))
        place, there = _frequent(pairs, found)
        n_best += _sums_by_row(times * (there & (total[place] == best[found % len(best)])), batch.column("pairs"))
        count_sum += _sums_by_row(times * there * total[place], batch.column("pairs"))
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], pa.array(n_best), pa.array(count_sum)],
                                         [*kept, "n_best", "count_sum"])


def _rest_of_links(aligned: DataFrame, totals, counts: DataFrame, best: DataFrame, size: int) -> DataFrame:
    """``(at, rest_n_best, rest_count_sum)`` of the stored texts over the pairs that are not among the frequent ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            found, times = lists.flatten().to_numpy(), batch.column("pair_times").flatten().to_numpy()
            rest = ~_frequent(totals.value[0], found)[1]
            at = np.repeat(batch.column("at").to_numpy(), np.diff(lists.offsets.to_numpy()))
            yield pa.RecordBatch.from_pydict({"at": at[rest], "pair": found[rest], "times": times[rest].astype(np.int64)})

    links = aligned.select("at", "pairs", "pair_times").mapInArrow(run, "at long, pair long, times long")
    judged = counts.join(F.broadcast(best), F.col("pair") % size == F.col("b"))
    return links.join(judged, "pair").groupBy("at").agg(
        F.sum(F.when(F.col("total") == F.col("most"), F.col("times")).otherwise(0)).alias("rest_n_best"),
        F.sum(F.col("times") * F.col("total")).alias("rest_count_sum"))
