"""All stages of the corpus pipeline, one after the other, on small tables made up for the test."""

import random

import corpus_pipeline
from shelfwise.storage import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=150):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


def tables(spark, rows, items):
    folder = new_run_dir(spark, "tables")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark):
    item = prose(900, 40)
    clean = [(n, prose(n), "en", f"s{n % 3}", 1) for n in range(60)] + [(60, prose(60), None, None, None)]
    copies = [(100 + n, prose(7), "en", "s1", 1) for n in range(5)]
    bad = [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, "# | " * 90, "en", "s1", 1), (203, f"{prose(901)} {item} {prose(902)}", "en", "s1", 1)]
    folder = tables(spark, clean + copies + bad, [(1, item), (2, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(61))
    result = corpus_pipeline.run(spark, folder).collect()
    taken = [r["doc_id"] for r in result]
    assert set(taken) <= set(range(61)) and max(map(taken.count, taken)) <= 2
    assert 1.45 * 61 <= len(taken) <= 1.55 * 61 and {r["shard"] for r in result} <= set(range(16))


def test_an_empty_table_stays_empty(spark):
    result = corpus_pipeline.run(spark, tables(spark, [], []))
    assert result.count() == 0 and result.columns[-1] == "shard"
