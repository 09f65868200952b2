"""Documents that hold or paraphrase passages of a benchmark.

Latent semantic retrieval: a randomised singular value decomposition of
tf-idf passages gives every word a short vector, and a passage the sum of its
words' vectors. Every window of every document is compared with all benchmark
passages by cosine; near ones are checked word by word. A leak has most words
of the passage's answer and a long common subsequence with the passage, so
copies and paraphrases count and texts on the same subject do not.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import added_lines, per_text, written

#: Words share this many slots by hash; slot SLOTS stands for no word. This bounds every matrix below.
SLOTS = 1 << 15
DIMENSIONS = 64
#: Windows start at every block of this many words.
BLOCK = 8
#: A window is one block longer than the longest passage of a length class, so that a passage fits whichever its start.
CLASSES = (16, 24, 32, 40, 48, 64)
#: Longer benchmark items are cut into passages of this many words, one every STRIDE words: an excerpt as long as a passage
#: then lacks at most STRIDE / 2 words of one, too few to hide its answer.
PASSAGE, STRIDE = 64, 8
#: Items of fewer than LEAST words say too little for a paraphrase to be told and must stand word for word in a text. Those of
#: fewer than PHRASE words occur everywhere by chance: they must be the whole text.
LEAST, PHRASE = 8, 4
#: Slots whose sums over all documents are added up together.
LINE = 1 << 10
#: Passages compared at a time, and blocks of words held as vectors at a time.
PASSAGE_BLOCK, WORD_BLOCK = 20_000, 1 << 13
SEPARATORS = bytes(32 if chr(b) in "\t\n\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def word_codes(text: str) -> np.ndarray:
    """The words of ``text`` as 31-bit codes: in lower case, split at white space and ASCII punctuation."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).view(np.int32) & 0x7FFFFFFF


def _split(codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a batch in one array, and where each text's codes start, with the end of the last."""
    offsets = codes.offsets.to_numpy()
    return codes.flatten().to_numpy(), offsets - offsets[0]


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each slot occurs; slot SLOTS counts the texts."""
    counts, seen = np.zeros(SLOTS + 1, np.int64), np.zeros(SLOTS + 1, np.bool_)
    for batch in batches:
        codes, starts = _split(batch.column(0))
        for start, end in zip(starts, starts[1:], strict=False):
            slots = codes[start:end] % SLOTS
            seen[slots] = True
            counts += seen
            seen[slots] = False
        counts[SLOTS] += len(batch)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "texts"])


def inverse_frequencies(coded: DataFrame) -> np.ndarray:
    """The weight of each slot, from the number of all texts in ``coded (codes)`` that use it."""
    rows = coded.select("codes").mapInArrow(_text_counts, "slot long, texts long")
    counted = rows.groupBy("slot").agg(F.sum("texts").alias("texts")).collect()  # one row per slot at most
    counts = np.zeros(SLOTS + 1)
    for slot, texts in counted:
        counts[slot] = texts
    weights = np.log((counts[SLOTS] + 1) / (counts + 1))
    weights[SLOTS] = 0
    return weights.astype(np.float32)


def _passages(batches: Iterator[pa.RecordBatch], weights: np.ndarray, together: int = 1 << 11) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages as rows of distinct slots, padded with slot SLOTS, and what scales each to unit length."""
    for batch in batches:
        codes, starts = _split(batch.column(0))
        sizes = np.diff(starts)
        first = np.concatenate(([0], np.cumsum(-(-sizes // PASSAGE))))
        slots = np.full(first[-1] * PASSAGE, SLOTS, np.int32)
        slots[np.arange(len(codes)) + np.repeat(first[:-1] * PASSAGE - starts[:-1], sizes)] = codes % SLOTS
        for at in range(0, len(slots), together * PASSAGE):
            rows = np.sort(slots[at: at + together * PASSAGE].reshape(-1, PASSAGE), axis=1)
            rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = SLOTS
            yield rows, 1 / np.sqrt((weights[rows] ** 2).sum(axis=1, keepdims=True) + 1e-9)


def _sum_over(coded: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
              weights: np.ndarray) -> np.ndarray:
    """What ``add(total, passages, scales)`` adds up over the passages of all texts of ``coded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for rows, scales in _passages(batches, weights):
            add(total, rows, scales)
        lines = [total[at: at + LINE].ravel() for at in range(0, len(total), LINE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines, pa.list_(pa.float64()))], ["line", "total"])

    lines = added_lines(coded.select("codes").mapInArrow(run, "line int, total array<double>"))
    return np.concatenate(lines).reshape(shape) if lines else np.zeros(shape)


def word_vectors(coded: DataFrame, weights: np.ndarray, seed: int = 7) -> np.ndarray:
    """The latent vector of each slot, as long as its weight, by randomised SVD of the tf-idf passages of all texts.

    One pass adds each passage, with a random sign, to one of DIMENSIONS
    random sums, which span the space of the leading singular vectors; a second
    pass finds their directions and lengths within it. Directions get equal
    weight, and so do words of equal frequency, or common words would drown the
    telling ones.
    """
    draw = np.random.default_rng(seed)
    factors = draw.integers(1, 1 << 62, SLOTS + 1) | 1

    def mix(total: np.ndarray, rows: np.ndarray, scales: np.ndarray) -> None:
        drawn = factors[rows].sum(axis=1, keepdims=True) >> 20  # equal passages share sum and sign, wherever they are
        np.add.at(total.reshape(-1), rows * DIMENSIONS + drawn % DIMENSIONS, np.where(drawn >> 8 & 1, scales, -scales))

    start = draw.standard_normal((SLOTS + 1, DIMENSIONS))
    sums = _sum_over(coded, start.shape, mix, weights) * weights[:, None]
    basis, _ = np.linalg.qr(sums + 1e-6 * start)
    shipped = coded.sparkSession.sparkContext.broadcast((basis * weights[:, None]).astype(np.float32))

    def square(total: np.ndarray, rows: np.ndarray, scales: np.ndarray) -> None:
        projected = sum(shipped.value[column] for column in rows.T) * scales
        total += projected.T @ projected

    lengths, turn = np.linalg.eigh(_sum_over(coded, (DIMENSIONS, DIMENSIONS), square, weights))
    vectors = basis @ (turn / np.sqrt(np.maximum(lengths, 1e-6 * max(lengths[-1], 1e-6))))
    vectors *= weights[:, None] / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12)
    return vectors.astype(np.float32)


@dataclass(frozen=True)
class Passage:
    """A benchmark passage: its item, its words, and the words that carry its answer."""

    item: int
    words: tuple[int, ...]
    answer: frozenset[int]


def common_length(words: list[int], places: dict[int, int], size: int) -> int:
    """Length of the longest common subsequence of ``words`` and a passage of ``size`` words.

    ``places`` has, for each of the passage's words, a bit mask of its positions.
    """
    full = (1 << size) - 1
    row = full
    for word in words:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return size - row.bit_count()


def _places(words: tuple[int, ...]) -> dict[int, int]:
    places: dict[int, int] = {}
    for at, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << at
    return places


def _run_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` words of ``codes``, equal for equal runs."""
    runs = np.lib.stride_tricks.sliding_window_view(codes, length)
    keys = np.zeros(len(runs), np.int64)
    for column in runs.T:
        keys = keys * 1_000_003 + column
    return keys


class Searcher:
    """Finds benchmark passages in texts."""

    def __init__(self, passages: list[Passage], vectors: np.ndarray, cosine: float, common: float, answer: float):
        self.vectors, self.cosine, self.common, self.answer = vectors, cosine, common, answer
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for p in passages:
            if len(p.words) < LEAST:
                self.short.setdefault(len(p.words), {}).setdefault(p.words, []).append(p.item)
        self.classes, telling, self.needed = [], [], []
        for shorter, longest in zip((LEAST - 1, *CLASSES), CLASSES, strict=False):
            chosen = [p for p in passages if shorter < len(p.words) <= longest]
            if chosen:
                sums = np.stack([vectors[np.array(p.words) % SLOTS].sum(axis=0) for p in chosen])
                sums /= np.linalg.norm(sums, axis=1, keepdims=True) + 1e-12
                self.classes.append((longest // BLOCK + 1, chosen, [_places(p.words) for p in chosen], sums.T.copy()))
                telling.append(np.isin(np.arange(SLOTS + 1), [word % SLOTS for p in chosen for word in p.answer]))
                self.needed.append(answer * min(len(p.answer) for p in chosen))
        #: For each slot and class, whether a word of the slot is in an answer.
        self.telling = np.array(telling, np.int32).T.copy()

    def near(self, blocks: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per class, the first blocks of windows and the passages they are near.

        ``blocks`` has a block's slots a row; ``ends`` has, for each block, where its text ends, and its windows with it.
        Windows with too few words of any answer are not compared.
        """
        reach = max(length for length, *_ in self.classes)
        for at in range(0, len(blocks), WORD_BLOCK):
            part = blocks[at: at + WORD_BLOCK + reach]
            sums = np.zeros((len(part) + 1, self.vectors.shape[1]), np.float32)
            np.cumsum(sum(self.vectors[column] for column in part.T), axis=0, out=sums[1:])
            answers = np.zeros((len(part) + 1, len(self.classes)), np.int32)
            np.cumsum(sum(self.telling[column] for column in part.T), axis=0, out=answers[1:])
            starts = min(WORD_BLOCK, len(blocks) - at)
            left = ends[at: at + starts] - at
            for which, (length, _, _, passages) in enumerate(self.classes):
                stops = np.minimum(np.arange(length, length + starts), left)
                chosen = np.flatnonzero(answers[stops, which] - answers[:starts, which] >= self.needed[which])
                windows = sums[stops[chosen]] - sums[chosen]
                limits = self.cosine * np.linalg.norm(windows, axis=1, keepdims=True)
                windows, near = np.divmod(np.flatnonzero(windows @ passages > np.maximum(limits, 1e-6)), passages.shape[1])
                yield which, at + chosen[windows], near

    def verbatim(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each text and short item that it holds word for word, and the word where the item begins."""
        for length, items in self.short.items():
            if len(codes) < length:
                continue
            wanted = _run_keys(np.array(list(items), codes.dtype).ravel(), length)[::length]
            begins = np.flatnonzero(np.isin(_run_keys(codes, length), wanted))
            texts = np.searchsorted(starts, begins, side="right") - 1
            left = starts[texts + 1] - begins
            inside = left >= length if length >= PHRASE else (left == length) & (begins == starts[texts])
            for text, begin in zip(texts[inside].tolist(), begins[inside].tolist(), strict=True):
                for item in items.get(tuple(codes[begin: begin + length].tolist()), ()):
                    yield text, item, begin - int(starts[text])

    def search(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """For each text and item it leaks: both, the share of the passage in common, and the word where it begins."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, start in self.verbatim(codes, starts):
            found[text, item] = max(found.get((text, item), (0.0, 0)), (1.0, -start))
        if self.classes and len(codes):
            self.similar(codes, starts, found)
        for (text, item), (share, start) in found.items():
            yield text, item, share, -start

    def similar(self, codes: np.ndarray, starts: np.ndarray, found: dict[tuple[int, int], tuple[float, int]]) -> None:
        """Add to ``found`` what the texts have in common with the passages that they are near."""
        sizes = np.diff(starts)
        first = np.concatenate(([0], np.cumsum(-(-sizes // BLOCK))))
        slots = np.full(first[-1] * BLOCK, SLOTS, np.int64)
        slots[np.arange(len(codes)) + np.repeat(first[:-1] * BLOCK - starts[:-1], sizes)] = codes % SLOTS
        for which, near_blocks, near_passages in self.near(slots.reshape(-1, BLOCK), np.repeat(first[1:], np.diff(first))):
            length, passages, places, _ = self.classes[which]
            texts = np.searchsorted(first, near_blocks, side="right") - 1
            places_in_text = (near_blocks - first[texts]) * BLOCK
            begins = starts[texts] + places_in_text
            ends = np.minimum(begins + length * BLOCK, starts[texts + 1])
            hits = (x.tolist() for x in (texts, places_in_text, begins, ends, near_passages))
            for text, start, begin, end, at in zip(*hits, strict=True):
                window, passage = codes[begin:end].tolist(), passages[at]
                if len(passage.answer.intersection(window)) < self.answer * len(passage.answer):
                    continue
                share = common_length(window, places[at], len(passage.words)) / len(passage.words)
                if share >= self.common:
                    found[text, passage.item] = max(found.get((text, passage.item), (0.0, 0)), (share, -start))


def benchmark_passages(benchmark: DataFrame, answer: bool, weights: np.ndarray) -> Iterator[list[Passage]]:
    """The passages of ``benchmark (item, text, answer)`` in blocks of bounded size.

    An item's passages share a block, so that it is reported once, unless they fill more than one.
    If no answers are given, the rarest fifth of a passage's words stands for
    its answer: that is where texts on one subject differ.
    """
    block: list[Passage] = []
    for row in benchmark.where("item is not null").toLocalIterator():
        words = word_codes(row["text"] or "").tolist()
        given = frozenset(word_codes(row["answer"] or "").tolist()) if answer else frozenset()
        # The last passage of a long item reaches back, so that none is short.
        last = max(0, len(words) - PASSAGE)
        if block and len(block) + last // STRIDE + 2 > PASSAGE_BLOCK:
            yield block
            block = []
        for at in (*range(0, last, STRIDE), last):
            part = words[at: at + PASSAGE]
            rarest = sorted(set(part), key=lambda w: (-weights[w % SLOTS], w))[: max(1, len(part) // 5)]
            if part:
                block.append(Passage(row["item"], tuple(part), given & frozenset(part) or frozenset(rarest)))
            if len(block) == PASSAGE_BLOCK:
                yield block
                block = []
    if block:
        yield block


def _search(shipped, limits: tuple[float, float, float], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shipped.value, *limits)
        for batch in batches:
            hits = list(searcher.search(*_split(batch.column(1))))
            texts, items, shares, starts = zip(*hits, strict=True) if hits else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(shares, pa.float64()), pa.array(starts, pa.int64())], names)
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
               cosine: float = 0.35, common: float = 0.7, answer: float = 0.6) -> DataFrame:
    """``id_col, item_id, share, start`` for each document and each benchmark item that it leaks.

    ``share`` is the largest part of a passage of the item that the document
    has in the same order, at least ``common``; ``start`` is a word within
    one block before it. Whole documents are searched. Null and empty texts
    leak nothing, items of fewer than LEAST words must stand in a document
    word for word (below PHRASE words: be all of it), repeated documents are
    reported each, and an empty table on either side gives an
    empty result.
    """
    context = docs.sparkSession.sparkContext
    coder = per_text(lambda text: (word_codes(text),), [("codes", pa.list_(pa.int32()))])
    key = docs.select(F.col(id_col).alias("id"), F.array().cast("array<int>").alias("codes")).schema
    coded = written(docs.select(F.col(text_col), F.col(id_col).alias("id")).mapInArrow(coder, key), "word-codes")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"),
                             (F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("answer"))
    weights = inverse_frequencies(coded)
    vectors = word_vectors(coded, weights)
    schema = docs.select(F.col(id_col), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share"),
                         F.lit(0).cast("long").alias("start")).schema
    leaks = docs.sparkSession.createDataFrame([], schema)
    for passages in benchmark_passages(items, answer_col is not None, weights):
        found = _search(context.broadcast((passages, vectors)), (cosine, common, answer), schema.names)
        leaks = leaks.unionByName(coded.select("id", "codes").mapInArrow(found, schema))
    return leaks


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no item of ``benchmark``, unchanged.

    Rows are told apart by id and text, so a leak takes no other row with it where ids repeat or are missing.
    Null and empty texts stay, and so does every row if either table is empty.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    leaks = find_leaks(docs.select(key.alias("key"), F.col(text_col).alias("text")), benchmark, "key", "text")
    leaking = written(leaks.select("key").distinct(), "leaking")
    return docs.select(F.struct("*").alias("doc"), key.alias("key")).join(leaking, "key", "left_anti").select("doc.*")
