"""Quality rules and scores, token counts, page text and leaks on small texts made up for the test."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import decontamination, html_blocks, quality_rules, rule_ensemble, token_counts
from shelfwise.llm.text_facts import TextFacts


def prose(seed, words=120):
    draw = random.Random(seed)
    vocabulary = ["the", "of", "and", "to", "in"] + [f"{a}{b}" for a in ("ran", "mel", "tor", "vis") for b in ("do", "ke", "li", "sa", "nu")]
    return " ".join(draw.choices(vocabulary, k=words))


ODD_TEXTS = [None, "", "   ", "\n\n", "a", "a b a b a b a b", "x y z x y z", "Line one\nLine one\n \nLine one", "#*$ %&|<>",
             "é ü ß", "one\x1ctwo \x0bthree", prose(1), " ".join(["Und"] * 200), prose(2) * 200]


def plain_facts(text):
    words, now = [], ""
    for char in (text or "") + " ":
        if char in " \t\n\v\f\r":
            words += [now] if now else []
            now = ""
        else:
            now += char
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {w: windows.count(w) for w in set(windows)} if len(windows) < 500 else None
    if times is None:
        from collections import Counter
        times = Counter(windows)
    covered = {i + s for i, w in enumerate(windows) if times[w] > 1 for s in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_facts_equal_a_plain_count(spark):
    names = tuple(plain_facts(""))
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(ODD_TEXTS)], "doc_id long, text string, kept string")
    for row in quality_rules.judge(docs, facts=names).collect():
        assert {name: row[name] for name in names} == plain_facts(ODD_TEXTS[row["doc_id"]]), row["doc_id"]
        assert row["kept"] == (not any(rule(TextFacts(ODD_TEXTS[row["doc_id"]] or "")) for rule in quality_rules.RULES.values()))


def test_order_never_changes_a_verdict(spark):
    docs = spark.createDataFrame([(n, prose(n, 30 + n)) for n in range(60)] + [(99, "# | " * 80)], "doc_id long, text string")
    assert sorted(quality_rules.cascade_order(docs)) == sorted(quality_rules.RULES)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(20, 60))
    backwards = dict(reversed(quality_rules.RULES.items()))
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, rules=backwards).collect()} == kept
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_scores_separate_labelled_noise(spark):
    rows = [(n, prose(n), 1) for n in range(300)]
    rows += [(1000 + n, " ".join(w + "%%" for w in prose(n).split()), 0) for n in range(100)] + [(5000, None, None), (5001, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in rule_ensemble.score_documents(docs, labels, "quality").collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(q) for i, _, q in rows if q is not None and i % 4 == 0)
    one_label = rule_ensemble.score_documents(docs, labels.where("quality = 1"), "quality").agg({"score": "min"}).first()[0]
    assert one_label > 0.99


def test_tree_paths_keep_the_tightest_limits():
    printed = ("Model\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 2.0)\n     If (feature 0 <= 1.0)\n      Predict: 0.0\n"
               "     Else (feature 0 > 1.0)\n      Predict: 1.0\n    Else (feature 0 > 2.0)\n     Predict: 1.0\n")
    assert rule_ensemble.tree_paths(printed) == [
        ((0, True, 2.0),), ((0, True, 1.0),), ((0, False, 1.0), (0, True, 2.0)), ((0, False, 2.0),)]


def test_token_counts_equal_the_tokenizer(spark):
    texts = ODD_TEXTS + ["it's 'sx '' don't  two   spaces \n\n end ", "a<|endoftext|>b <|endoftext|>", "12 345 ½ ² x2",
                         "漢字 かな 한국어 🙂🙂 עברית ١٢٣", "é ‍ ﻿", "Ա՘ ꟎"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in token_counts.count_tokens(docs).collect():
        text = texts[row["doc_id"]] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), expected, expected > 512), repr(text[:40])


def test_settled_characters_split_alike():
    import regex
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    find = regex.compile(token_counts.PRE_TOKENS).finditer
    for code in [*range(0x0, 0x3100), *range(0x4E00, 0xD7A4, 7)]:
        text = f"a{chr(code)}1"
        if not token_counts.UNSETTLED.search(text):
            assert [m.span() for m in find(text)] == [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)], hex(code)


ARTICLE = "It is said that the ship was in the harbour for a week and that no one had seen the captain or his crew."
RUSSIAN = "Корабль стоял в гавани целую неделю, и никто за это время не видел ни капитана, ни его людей. " * 3 + "Потом он ушёл."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words", "plain words"),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>Short.<p><b>" + ARTICLE + "<br></b></article><footer>(c)</footer>",
     "A & B\nShort.\n" + ARTICLE),
    ("<body><div class='cookie-notice'>We use it</div><div><p>" + ARTICLE + "</p><p>Yes.</p></div><ul><li><a>One</a><li><a>Two</a></ul>",
     ARTICLE + "\nYes."),
    ("<main><p>a\n &nbsp; b</p><script>if (a < b) '</p>'</script><div id=comments><p>" + ARTICLE + "</p></div></main>", "a b"),
    ("<article><form><p>Name</p></form><p>One<p class=ad>Buy<p>Two</article>", "One\nTwo"),
    ("<p>unclosed <a href='x", "unclosed"),
    ("<article><h1>Soup</h1><p>Two eggs.</p><p><a href=x>More recipes</a></p></article>", "Soup\nTwo eggs.\nMore recipes"),
    ("<article><p>Two eggs.</p><ul><li><a href=x>Soups</a><li><a href=y>Pies</a><li><a href=z>Jams</a></ul></article>", "Two eggs."),
    ("<article><h1><a href=/p>The Ship</a></h1><p>One.</p></article>", "The Ship\nOne."),
    ("<article><h2 id=search>Search</h2><p>One.</p><h2 id=social-impact>Impact</h2></article>", "Search\nOne.\nImpact"),
    ("<article><section id=related-work><p>One.</p></section><div class=related-posts><p>Two.</p></div></article>", "One."),
    ("<article><p>One.</p><ol><li><a href=x>Smith 2001, On ships</a></ol></article>", "One.\nSmith 2001, On ships"),
    ("<article><p>The <span class=search>search</span> ended.<ins class=adsbygoogle>Buy</ins></p></article>", "The search ended."),
    ("<article><p>Let <math><mi>x</mi></math> be one.</p></article>", "Let x be one."),
    ("<article><p>" + RUSSIAN + "</p><p><a href=x>Ещё</a></p></article>", RUSSIAN + "\nЕщё"),
    ("<div><p>" + RUSSIAN + "</p><p><a href=x>Ещё</a></p></div>", RUSSIAN),
    ("<article><p>" + ARTICLE + "</p><p><a href=x>More</a></p><p>The end.</p></article>", ARTICLE + "\nMore\nThe end."),
    ("<head><title>T</title><meta name=a><body><p>" + ARTICLE, ARTICLE),
    ("<head><title>T</title><p>" + ARTICLE, ARTICLE), ("<head><title>T</title>" + ARTICLE, ARTICLE),
    ("<div class='content-sidebar-wrap'><main><p>One.</p></main><div class=sidebar><p>" + ARTICLE + "</p></div></div>", "One."),
    ("<p>Hello</p><div class='layout sidebar-right'><article><p>" + ARTICLE + "</p><p class=ad>Buy</p></article></div>", ARTICLE),
    ("<form><div class=has-sidebar><p>" + ARTICLE + "</p><div class=sidebar>Buy</div></div></form>", ARTICLE),
    ("<article><p>One.</p></article><div class=related><article><p>" + ARTICLE + "</p></article></div>", "One."),
])
def test_main_text(html, text):
    assert html_blocks.main_text(html or "") == text


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(4)
    new = lambda: "".join(draw.choices("abcdefghij", k=6))
    items = [(n, " ".join(new() for _ in range(size))) for n, size in enumerate((9, 20, 33, 64, 150))] + [(7, "too short"), (8, None), (9, "what do two and two make")]
    other = lambda n: " ".join(new() for _ in range(n))
    paraphrase = [w if n % 6 else "other" for n, w in enumerate(items[2][1].split())]
    rows = [(n, f"{other(n * 13)} {text.upper()} {other(50)}") for n, (_, text) in enumerate(items[:5])]
    rows += [(10, f"{other(5000)} {' '.join(paraphrase)}, {other(9)}"), (11, None), (12, ""), (13, "Too short!"), (14, f"{other(30)}: what do two and two make? {other(30)}"),
             (15, "this is too short to tell"), (16, "what do two and two"), (17, "make two")]
    rows += [(100 + n, other(200)) for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(n, n) for n in range(5)} | {(10, 2), (13, 7), (14, 9)}
    assert decontamination.drop_leaking(docs, benchmark).count() == len(rows) - 8
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert decontamination.drop_leaking(unnamed, benchmark).count() == len(rows) - 8
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_word_vectors_are_learned_from_every_document(spark, monkeypatch):
    learned = []
    fit = decontamination.word_vectors
    monkeypatch.setattr(decontamination, "word_vectors", lambda coded, weights: learned.append(coded.count()) or fit(coded, weights))
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('number ', id) AS text")
    benchmark = spark.createDataFrame([(1, "number 7")], "item_id long, text string")
    decontamination.find_leaks(docs, benchmark)
    assert decontamination.drop_leaking(docs, benchmark).count() == 29_999
    assert learned == [30_000, 30_000]


def test_excerpts_of_long_items_are_found_wherever_they_begin(spark):
    draw = random.Random(8)
    new = lambda size: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(size)]
    item = new(200)
    excerpts = [(n, " ".join(new(40) + item[at: at + size] + new(40)))
                for n, (at, size) in enumerate([(32, 64), (96, 64), (39, 64), (92, 64), (28, 70)])]
    docs = spark.createDataFrame(excerpts + [(100 + n, " ".join(new(150))) for n in range(50)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(excerpts)))


def test_a_text_is_judged_without_the_one_after_it():
    vectors = np.eye(decontamination.DIMENSIONS, dtype=np.float32)[np.arange(decontamination.SLOTS + 1) % decontamination.DIMENSIONS]
    vectors[decontamination.SLOTS] = 0
    passage = decontamination.Passage(5, tuple(range(10, 18)), frozenset((10, 11)))
    searcher = decontamination.Searcher([passage], vectors, 0.35, 0.7, 0.6)
    codes = np.array([*passage.words, *[99] * 40, *passage.words])
    assert [hit[:2] for hit in searcher.search(codes, np.array([0, 8, 48, 56]))] == [(0, 5), (2, 5)]


def test_windows_without_answer_words_are_not_compared():
    vectors = np.ones((decontamination.SLOTS + 1, decontamination.DIMENSIONS), np.float32)  # every window is near every passage
    passage = decontamination.Passage(5, tuple(range(10, 18)), frozenset((10, 11)))
    searcher = decontamination.Searcher([passage], vectors, 0.35, 0.7, 0.6)
    blocks = np.full((9, decontamination.BLOCK), 20)
    blocks[4, :2] = 10, 11
    (_, windows, _), = searcher.near(blocks, np.full(9, 9))
    assert windows.tolist() == [2, 3, 4]  # those of three blocks that hold both words
