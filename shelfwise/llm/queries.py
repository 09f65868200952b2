"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, root)``, reads its whole table and returns one
row per input row with the figures that its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination, html_blocks, mixing, numbering, quality_rules, rule_ensemble, secrets, sharding, simhash,
    token_alignment, token_counts, warc, whitening,
)
from shelfwise.llm.common import word_count, written
from shelfwise.sources.tables import load_table
from shelfwise.storage import new_run_dir


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(load_table(spark, root, "documents"), width=4, radius=4)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    docs = load_table(spark, root, "documents")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.mix_sources(sizes, weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality statistics and whether the rules keep it."""
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(load_table(spark, root, "documents").select("doc_id", "text"), facts=facts)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *facts, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard once there are 17."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = numbering.number_rows(sharding.assign_shards(docs, "doc_id", 16), "shard", ["doc_id"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(load_table(spark, root, "documents").select("doc_id", "text"), limit=512)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's learned quality score; a quarter of the ids never takes part in learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = load_table(spark, root, "labels").where(~held_out)
    scored = rule_ensemble.score_documents(load_table(spark, root, "documents"), labels, "quality")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text."""
    pages = load_table(spark, root, "pages").select("page_id", "url", "html")
    return html_blocks.extract_text(pages).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as read back from a web archive of all pages: its payload's size and digest, and what it revisits."""
    path = new_run_dir(spark, "archive")
    warc.write_archive(load_table(spark, root, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d*):", 1).try_cast("long")
    return warc.read_archive(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document and each benchmark item that it holds or paraphrases."""
    return decontamination.find_leaks(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the eight principal components of all, scaled to unit variance."""
    return whitening.whiten(load_table(spark, root, "embeddings").select("vec_id", "embedding"), components=8)


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """How each document's tokens under a byte-level and a sentence-piece vocabulary are linked."""
    return token_alignment.align_tokens(load_table(spark, root, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: how many of each known form, a digest of those, and the places of all."""
    found = secrets.find_secrets(load_table(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    places = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    known = F.filter("findings", lambda f: f["kind"] != "learned")
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))
