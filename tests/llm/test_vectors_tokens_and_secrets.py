"""Whitened vectors, aligned tokens and secrets against plain versions, on small rows made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import queries, secrets, token_alignment, whitening
from shelfwise.storage import new_run_dir


def saved(spark, name, rows, schema):
    """A folder holding one table of these rows."""
    folder = new_run_dir(spark, "tables")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("values", [
    np.arange(1.0, 33) ** 2, np.r_[np.full(5, 7.0), 7 + 1e-9, 7 + 2e-7, np.arange(20.0)], np.zeros(4), np.full(6, 3.0), [2.0],
])
def test_eigenvectors_hold_to_double_precision(values):
    values = np.array(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigen(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * max(values.max(), 1))
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(values.max(), 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-13


def test_whitened_vectors_equal_a_direct_solution(spark):
    draw = random.Random(5)
    good = [[draw.gauss(0, 1 + i) for i in range(12)] for _ in range(80)]
    rows = [(n, v, "x") for n, v in enumerate(good + good[:3])]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [1.0, 2.0]]
    rows += [(1000 + n, v, "x") for n, v in enumerate(odd)] + [(None, good[4], "x")]
    schema = "vec_id long, embedding array<double>, n string"
    found = queries.whitened_embeddings(spark, saved(spark, "embeddings", rows, schema)).collect()
    kept = [(i, v) for i, v, _ in rows if v in good]
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(int) + 100000
    centred = x - x.mean(axis=0)
    variance, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ vectors[:, ::-1][:, :8] / np.sqrt(variance[::-1][:8]))
    assert Counter((r["vec_id"], r["component"]) for r in found) == Counter((i, c) for i, _ in kept for c in range(1, 9))
    place = {i: n for n, (i, _) in enumerate(kept)}
    for r in found:
        row, component = place[r["vec_id"]], r["component"] - 1
        assert abs(abs(r["whitened"]) - expected[row][component]) < 1e-9
        assert r["deviation"] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[row], x.sum(axis=0)))
        assert r["n"] == len(kept) and r["identity_error"] < 1e-9
        assert abs(r["explained"] - variance[::-1][component] / variance.sum()) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = whitening.whiten(same).collect()
    assert len(found) == 4 and {(r["whitened"], r["deviation"], r["identity_error"]) for r in found} == {(0.0, 0, 1.0)}
    assert whitening.whiten(same.limit(0)).collect() == []


ODD_TEXTS = [None, "", " ", "  ", "a", "a b", "a  b ", "trail  ", "  lead", "x\n y", "x \n", "tab\t z\t", "a▁b", "aaa aa a",
             "<s> <|endoftext|> <0x41> <unk>", "漢字 かな 한국어 🙂🙂 עברית ١٢٣", "Ա՘ ꟎", "it's 'sx '' don't  two \n\n end ", "\x00 \x1c \x85 a\x85 b",
             "x" * 3000, "ab, " * 2000, "   z", "ﬁ ½"]


def plainly_aligned(texts):
    """What the alignment of ``texts`` returns, by walking both token lists."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokens = token_alignment.byte_level_tokens(file.read()), token_alignment.piece_tokens(second)
    walked, counts = [], Counter()
    for text in texts:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        joined = [b"".join(side[i] for i in part) for side, part in zip(tokens, ids)]
        if not text or {*joined} != {f" {text}".encode()}:
            walked.append(None)
            continue
        owners = [[n for n, i in enumerate(part) for _ in side[i]] for side, part in zip(tokens, ids)]
        links = sorted(set(zip(*owners)))
        groups, seen = [], set()
        for a, b in links:
            if a not in seen and ("b", b) not in seen:
                groups.append(([], []))
            for side, mark, number in ((0, a, a), (1, ("b", b), b)):
                if mark not in seen:
                    groups[-1][side].append(str(ids[side][number]))
                    seen.add(mark)
        pairs = [(ids[0][a], ids[1][b]) for a, b in links]
        counts.update(pairs)
        walked.append((len(ids[0]), len(ids[1]), len(groups), pairs, ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[p] == best[p[1]] for p in row[3]), sum(counts[p] for p in row[3]),
             hashlib.sha256(row[4].encode()).hexdigest()) for row in walked]


ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("shared_pairs, block", [(500_000, 1_000_000), (30, 1_000_000), (500_000, 40)])
def test_aligned_tokens_equal_a_plain_walk(spark, shared_pairs, block, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_a int")
    found = {r["doc_id"]: tuple(r[c] for c in ALIGNED) for r in token_alignment.align_tokens(docs, shared_pairs=shared_pairs).collect()}
    assert [found[n] for n in range(len(ODD_TEXTS))] == plainly_aligned(ODD_TEXTS)


def test_blocks_and_words_lose_nothing():
    for text in ODD_TEXTS[1:]:
        assert " ".join(token_alignment.words(text)) == text
    long = "one  two\n three " * 50
    assert " ".join(token_alignment.blocks(long)) == long


def test_links_of_repeated_rows_and_empty_tables(spark):
    folder = saved(spark, "documents", [(1, "so it is", "en"), (1, "so it is", "en"), (None, None, None)], "doc_id long, text string, lang string")
    rows = queries.document_token_links(spark, folder).collect()
    assert rows[0].asDict().keys() == {"doc_id", *ALIGNED}
    assert sorted((r["n_links"], r["n_best"], r["count_sum"]) for r in rows) == [(0, 0, 0), (3, 3, 6), (3, 3, 6)]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs).collect() == []


# Made-up credentials in texts made up for the test.
KEY, ACCESS = "Zq81LmX0vTe4YbN7cRk2WdJ5", "AKIA" + "ABCDEFGH12345678"
SECRET_TEXTS = [
    None, "", "no secret here", f"my password = '{KEY}' and {ACCESS}.", "token: abc", "secret:token: abcdefg", "ToKeN=abcdef",
    "toKen=abcdef", "paſſword=abcdef", f"é🙂 {ACCESS}9 " + "0a" * 12, "0a" * 11 + "g", f"AKIAAKIA{'A' * 11}", "api_key='x' apikey:\"abcdef\"",
    "A234567890bcdef" * 3, f"ran {KEY} into",
]


def plain_secrets(text):
    found, text = [], text or ""
    key = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    for match in re.finditer(f"({key})" + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(match.start(), 0, "assign", match.end())] if len(match[2]) > 5 else []
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_known_forms_and_places_equal_a_plain_search(spark):
    filler = [(100 + n, f"the files under reports/summary/of/the/year{n}/part and a long-winded-sentence-{n}", "en") for n in range(60)]
    folder = saved(spark, "documents", [(n, t, "en") for n, t in enumerate(SECRET_TEXTS)] + filler, "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(rows) == len(SECRET_TEXTS) + len(filler)
    for n, text in enumerate(SECRET_TEXTS):
        expected = plain_secrets(text)
        assert rows[n]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [rows[n][f"n_{kind}"] for kind in secrets.PATTERNS] == [sum(e.startswith(kind) for e in expected) for kind in secrets.PATTERNS]
        assert set(expected) <= set(rows[n]["spans"].split(",")) | {""}
    assert rows[len(SECRET_TEXTS) - 1]["spans"] == f"learned:4:{4 + len(KEY)}"
    assert not any(rows[n]["spans"] for n, *_ in filler)


def test_network_finds_secrets_kept_from_it():
    draw = random.Random(2)
    vocabulary = ["report", "summer", "garden", "letter", "window", "number", "yellow", "market"]
    harmless = [("see ", "-".join(draw.choices(vocabulary, k=4))[:64], " for", False) for _ in range(400)]
    model = secrets.train(*secrets.examples(harmless))
    views, secret = secrets.examples(harmless[:40], seed=99)
    limits = np.array([model.thresholds[secrets.shape(view[1])] for view in views])
    flagged, secret = model.probability(secrets.encoded(views)) >= limits, np.array(secret)
    assert flagged[secret].mean() > 0.97 and flagged[~secret].mean() < 0.02


def test_a_long_candidate_is_read_to_its_end():
    text = "word" * 500
    views = list(secrets.windows(text, 0, len(text)))
    assert views[-1][1].endswith(text[-20:]) and all(len(view[1]) <= secrets.INSIDE for view in views)


def test_secrets_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, findings int")
    assert secrets.find_secrets(docs).collect() == []
