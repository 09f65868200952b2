"""Find secrets in texts: by patterns of known forms, and by a small character network for all others.

Every long unbroken run of letters, digits and a few marks is a candidate. A
one-dimensional convolutional network reads its characters and those around it
and tells how likely it is a credential. It learns from labelled findings;
its output is calibrated, and each shape of candidate gets a threshold that finds
the wanted share of secrets set aside for that, and more where no harmless run is near.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known forms: a value given to a secret's name, an access key id, a long hexadecimal string.
PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Shortest value that counts when assigned to a secret's name.
SHORTEST_VALUE = 6
#: What the network judges: 16 or more characters that credentials consist of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}")

#: Characters seen at once: some before the candidate, a stretch of it, some after. Longer candidates take several windows.
BEFORE, INSIDE, AFTER = 20, 64, 8
WIDTH = BEFORE + INSIDE + AFTER
#: Codes of a window: printable ASCII, any other character, nothing; each of them outside and inside the candidate.
CODES = 97
#: Neighbouring characters that a filter reads, and the number of filters.
SPAN, FILTERS = 4, 16
#: Labelled findings that take part in learning at most, and documents that they are drawn from, about.
MOST_FINDINGS, SAMPLED_DOCS = 8_000, 20_000
#: Share of secrets set aside that a threshold must find.
RECALL = 0.98
#: Windows judged at a time.
BLOCK = 2_048


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the known forms in ``text``, by start and then by kind."""
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= SHORTEST_VALUE:
                found.append((match.start(), place, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def windows(text: str, start: int, end: int) -> Iterator[tuple[str, str, str]]:
    """The characters before, in and after each stretch of the candidate ``text[start:end]``; stretches overlap by half."""
    for at in range(start, max(end - INSIDE // 2, start + 1), INSIDE // 2):
        stop = min(at + INSIDE, end)
        yield text[max(at - BEFORE, 0): at], text[at:stop], text[stop: stop + AFTER]


def encoded(views: list[tuple[str, str, str]]) -> np.ndarray:
    """``views (before, inside, after)`` as rows of codes; those inside the candidate are CODES higher."""
    lines = [before.rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + after.ljust(AFTER, "\0") for before, inside, after in views]
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WIDTH)
    codes = np.where((points >= 32) & (points < 127), points - 32, np.where(points == 0, CODES - 1, CODES - 2)).astype(np.int64)
    sizes = np.array([len(inside) for _, inside, _ in views])
    place = np.arange(WIDTH) - BEFORE
    return codes + CODES * ((place >= 0) & (place < sizes[:, None]))


def shape(token: str) -> int:
    """0: letters and marks only; 1: digits among hexadecimal characters; 2: digits among others."""
    if not re.search("[0-9]", token):
        return 0
    return 1 if re.fullmatch("[0-9a-fA-F]+", token) else 2


@dataclass
class Network:
    """Filters over neighbouring characters, their mean inside and outside the candidate, and a logistic unit."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    #: Slope and offset that turn the logistic unit's input into a calibrated probability.
    slope: float = 1.0
    offset: float = 0.0
    #: The least probability of a secret, by shape.
    thresholds: list[float] = field(default_factory=lambda: [0.5] * 3)

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = WIDTH - SPAN + 1
        active = np.maximum(sum(self.filters[k][codes[:, k: k + length]] for k in range(SPAN)) + self.bias, 0)
        inside = codes[:, :length] >= CODES
        shares = np.stack([inside, ~inside], axis=1).astype(np.float32)
        shares /= np.maximum(shares.sum(axis=2, keepdims=True), 1)
        return active, shares, (shares @ active).reshape(len(codes), -1)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        pooled = self._pooled(codes)[2]
        return pooled @ self.weights[:-1] + self.weights[-1]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        parts = [self.raw(codes[n: n + BLOCK]) for n in range(0, len(codes), BLOCK)]
        return _logistic(self.slope * np.concatenate(parts) + self.offset) if parts else np.empty(0)

    def gradients(self, codes: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean logistic loss for the filters, their bias and the weights."""
        active, shares, pooled = self._pooled(codes)
        miss = (_logistic(pooled @ self.weights[:-1] + self.weights[-1]) - secret) / len(codes)
        back = (miss[:, None] * self.weights[:-1]).reshape(len(codes), 2, FILTERS)
        moved = ((shares.transpose(0, 2, 1) @ back) * (active > 0)).reshape(-1, FILTERS).astype(np.float32)
        length = active.shape[1]
        filters = np.zeros_like(self.filters)
        for k in range(SPAN):
            marks = np.zeros((2 * CODES, len(moved)), np.float32)
            marks[codes[:, k: k + length].ravel(), np.arange(len(moved))] = 1
            filters[k] = marks @ moved
        return [filters, moved.sum(axis=0), np.r_[pooled.T @ miss, miss.sum()]]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(views: list[tuple[str, str, str]], secret: list[bool], recall: float = RECALL, steps: int = 200, seed: int = 7) -> Network:
    """A network fitted to labelled windows; a quarter of them is kept aside to calibrate it and to set thresholds.

    With labels of one kind only, every candidate gets that kind's side of the thresholds.
    """
    draw = np.random.default_rng(seed)
    codes, labels = encoded(views), np.array(secret, np.float64)
    order = draw.permutation(len(codes))
    aside, used = order[: len(codes) // 4], order[len(codes) // 4:]
    model = Network(draw.normal(0, 0.1, (SPAN, 2 * CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                    draw.normal(0, 0.3, 2 * FILTERS + 1))
    values = [model.filters, model.bias, model.weights]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        batch = draw.choice(used, min(128, len(used)), replace=False)
        for value, slope, (mean, square) in zip(values, model.gradients(codes[batch], labels[batch]), moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    raw = np.concatenate([model.raw(codes[aside[n: n + BLOCK]]) for n in range(0, len(aside), BLOCK)] or [np.empty(0)])
    model.slope, model.offset = _calibrated(raw, labels[aside])
    shapes, chances = np.array([shape(views[n][1]) for n in aside]), _logistic(model.slope * raw + model.offset)
    for kind in range(3):
        known = np.sort(chances[(labels[aside] == 1) & (shapes == kind)])
        if len(known):
            highest = known[int((1 - recall) * len(known))]
            harmless = chances[(labels[aside] == 0) & (shapes == kind) & (chances < highest)]
            model.thresholds[kind] = float((highest + harmless.max(initial=0.0)) / 2)
    return model


def _calibrated(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and offset under which logistic probabilities of ``raw`` fit ``labels`` best, drawn slightly to 1 and 0."""
    inputs, fit = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        chance = _logistic(inputs @ fit)
        slope = inputs.T @ (chance - labels) + 1e-2 * (fit - [1.0, 0.0])
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(fit[0]), 1e-3), float(fit[1])


#: Characters of credentials as services issue them: hexadecimal, capitals and digits, letters and digits, base 64.
ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-")


def _credential(draw: np.random.Generator) -> str:
    """A random string in a form that credentials have, some with a prefix as in ``xy_live_...``."""
    token = "".join(draw.choice(list(ALPHABETS[draw.integers(len(ALPHABETS))]), draw.integers(20, INSIDE)))
    prefix = "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), draw.integers(2, 5)))
    return token if draw.random() < 0.6 else f"{prefix}{draw.choice(['_', '-', '_live_', '_test_'])}{token}"


def _harmless(draw: np.random.Generator, vocabulary: list[str]) -> str:
    """A long run that is no credential: words run together as in names, paths and hosts, or a long number."""
    if draw.random() < 0.3:
        return "".join(draw.choice(list("0123456789"), draw.integers(16, 24)))
    parts = list(draw.choice(vocabulary, draw.integers(3, 7)))
    if draw.random() < 0.5:
        parts.insert(draw.integers(1, len(parts)), str(draw.integers(1, 3000)))
    if draw.random() < 0.4:
        parts = [part.upper() if draw.random() < 0.8 else part.title() for part in parts]
    return draw.choice(["-", "_", "/", ".", ""]).join(parts)


def examples(findings: list[tuple[str, str, str, bool]], seed: int = 7) -> tuple[list[tuple[str, str, str]], list[bool]]:
    """Labelled windows to learn from: ``findings (before, inside, after, is_secret)`` and as many made ones.

    Findings alone show few forms of secrets, and those in few surroundings.
    So random credentials and harmless runs are put where other findings stood.
    """
    draw = np.random.default_rng(seed)
    views, secret = [tuple(f[:3]) for f in findings], [bool(f[3]) for f in findings]
    places = [f[:3] for f in findings if not f[3]] or [("", "", "")]
    vocabulary = sorted({w for f in places for w in re.findall("[A-Za-z]{3,10}", " ".join(f))}) or ["file", "name", "page"]
    for n in range(max(len(findings), 2_000)):
        before, _, after = places[draw.integers(len(places))]
        token = _credential(draw) if n % 2 else _harmless(draw, vocabulary)
        views.append((before, token[:INSIDE], (token[INSIDE:] + after)[:AFTER]))
        secret.append(bool(n % 2))
    return views, secret


def trusted(findings: list[tuple[str, str, str, bool]]) -> list[tuple[str, str, str, bool]]:
    """``findings`` as labelled by the known forms, without those that may be secrets of a form they do not know.

    A network that has only seen made examples judges the ones labelled harmless.
    """
    if not findings:
        return findings
    views, secret = examples(findings)
    model = train(views[len(findings):], secret[len(findings):], steps=100)
    chances = model.probability(encoded(views[: len(findings)]))
    return [finding for finding, chance in zip(findings, chances, strict=True) if finding[3] or chance < 0.5]


def labelled_findings(docs: DataFrame, text_col: str = "text", most: int = MOST_FINDINGS, sampled_docs: int = SAMPLED_DOCS) -> DataFrame:
    """``(before, inside, after, is_secret)``: candidates of ``docs`` as labelled by the known forms.

    A bounded sample: of about ``sampled_docs`` documents, picked by a hash of
    their text, up to ``most`` candidates are taken, again by hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                known = known_spans(text)
                for match in CANDIDATE.finditer(text):
                    view = next(windows(text, *match.span()))
                    rows.append((*view, any(a < match.end() and match.start() < b for _, a, b in known)))
            columns = zip(*rows, strict=True) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    kinds, names = [pa.string()] * 3 + [pa.bool_()], ["before", "inside", "after", "is_secret"]
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text") != "")
    part = int(2**20 * min(1.0, sampled_docs / max(docs.count(), 1)))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < part)
    found = sample.mapInArrow(run, "before string, inside string, after string, is_secret boolean")
    return found.orderBy(F.xxhash64(*names), *names).limit(most)


def find_secrets(docs: DataFrame, text_col: str = "text", findings: DataFrame | None = None) -> DataFrame:
    """``docs`` without its text, with ``findings``: ``(kind, start, end, probability)`` of each secret, by place.

    Kinds are those of PATTERNS and, for secrets that only the network sees,
    ``learned``; offsets count code points, the end exclusive. Known forms are
    always reported; ``probability`` is what the network says of the
    candidate there, null if there is none. ``findings (before, inside, after,
    is_secret)`` are labelled windows to learn from, by default
    :func:`trusted` ones of :func:`labelled_findings`. A null or empty text holds no secret, repeated
    rows are searched each, an empty table stays empty, and a column named
    ``findings`` is replaced.
    """
    if findings is None:
        labelled = trusted([tuple(row) for row in labelled_findings(docs, text_col).collect()])
    else:
        labelled = [tuple(row) for row in findings.select("before", "inside", "after", "is_secret").collect()]
    model = train(*examples(labelled))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_findings(text.as_py() or "", shipped.value) for text in batch.column(0)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "findings"])

    others = [c for c in docs.columns if c not in (text_col, "findings")]
    empty = F.array().cast("array<struct<kind:string,start:long,end:long,probability:double>>").alias("findings")
    return docs.select(text_col, *others).mapInArrow(run, docs.select(*others, empty).schema)


def _findings(text: str, model: Network) -> list[dict]:
    known = [{"kind": kind, "start": start, "end": end, "probability": None} for kind, start, end in known_spans(text)]
    learned = []
    for match in CANDIDATE.finditer(text):
        chance = _chance(text, *match.span(), model)
        here = [f for f in known if f["start"] < match.end() and match.start() < f["end"]]
        for finding in here:
            finding["probability"] = max(chance, finding["probability"] or 0.0)
        if not here and chance >= model.thresholds[shape(match[0])]:
            learned.append({"kind": "learned", "start": match.start(), "end": match.end(), "probability": chance})
    return sorted(known + learned, key=lambda f: f["start"])


def _chance(text: str, start: int, end: int, model: Network) -> float:
    """The probability that the network gives to the likeliest stretch of a candidate."""
    best, views = 0.0, []
    for view in windows(text, start, end):
        views.append(view)
        if len(views) == BLOCK:
            best, views = max(best, model.probability(encoded(views)).max()), []
    return float(max(best, model.probability(encoded(views)).max())) if views else float(best)
