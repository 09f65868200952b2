"""The queries over whole tables, compared with plain Python on tables with nulls, repeated rows and repeated keys."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from shelfwise.llm import queries
from shelfwise.sources.tables import load_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def docs(spark, root):
    return load_table(spark, root, "documents").collect()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def fingerprint(text):
    found = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[at: at + 4]) for at in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, root, docs):
    prints = {d["text"]: fingerprint(d["text"]) for d in docs}
    smallest = {}
    for d in docs:
        value = prints[d["text"]]
        smallest[value] = min(d["doc_id"], smallest.get(value, d["doc_id"]))
    # Equal ids also join what they stand for.
    ids = defaultdict(set)
    for d in docs:
        ids[d["doc_id"]].add(prints[d["text"]])
    distinct = list(smallest)
    linked = [(a, b) for n, a in enumerate(distinct) for b in distinct[:n] if (a ^ b).bit_count() <= 4]
    linked += [(min(group), other) for group in ids.values() for other in group]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    got = queries.near_duplicate_documents(spark, root).select("doc_id", "fingerprint", "component_id").collect()
    assert in_order(got) == in_order((d["doc_id"], f"{prints[d['text']]:016x}", smallest[prints[d["text"]]]) for d in docs)


def test_source_mix(spark, root, docs):
    sizes = defaultdict(int)
    for d in docs:
        sizes[d["source"]] += len(words(d["text"]))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sources)
    while True:
        rate = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if rate * weights[s] > 2 * sizes[s]}
        if not above:
            break
        targets |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(targets[s] for s in above)
        open_sources -= above
    targets |= {s: rate * weights[s] for s in open_sources}
    rows = queries.source_mix(spark, root).select("doc_id", "size", "source_size", "target", "taken").collect()
    by_target = {s: (sizes[s], round(targets[s], 3)) for s in sources}
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in rows) == Counter(
        (d["doc_id"], len(words(d["text"])), *by_target[d["source"]]) for d in docs)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, largest = Counter(), Counter()
    for r in rows:
        place = r["source_size"], round(r["target"], 3)
        taken[place] += r["taken"]
        largest[place] = max(largest[place], r["size"])
    of_place = Counter(by_target.values())
    assert all(abs(taken[p] - p[1] * of_place[p]) <= largest[p] * of_place[p] for p in taken)
    again = queries.source_mix(spark, root).select("doc_id", "size", "source_size", "target", "taken").collect()
    assert in_order(again) == in_order(rows)


def test_document_quality_scores(spark, root, docs):
    rows = queries.document_quality_scores(spark, root).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d["doc_id"] for d in docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    labels = {r["doc_id"]: r["quality"] for r in load_table(spark, root, "labels").where("quality is not null").collect()}
    judged = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert len(judged) > 50 and sum(judged) >= 0.95 * len(judged)


def test_archived_pages(spark, root):
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in load_table(spark, root, "pages").collect()]
    first, expected = {}, []
    for page, payload in sorted(pages):
        known = first.get(payload)
        first.setdefault(payload, page)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if known is None else "revisit", known))
    got = queries.archived_pages(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert in_order(got.collect()) == in_order(expected)


def test_page_texts(spark, root):
    rows = queries.page_texts(spark, root).collect()
    pages = load_table(spark, root, "pages").collect()
    assert Counter((r["page_id"], r["url"]) for r in rows) == Counter((p["page_id"], p["url"]) for p in pages)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    for line in (line for r in rows for line in r["text"].split("\n") if r["text"]):
        assert line and line == " ".join(line.split(" ")).strip()


def test_quality_verdicts(spark, root, docs):
    def facts(text):
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(found[at: at + 3]) for at in range(len(found) - 2)]
        times = Counter(windows)
        repeated = len({at + n for at, w in enumerate(windows) if times[w] > 1 for n in range(3)})
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                repeated, len(found) < 50 or 100 * repeated > 50 * len(found))

    rows = queries.quality_verdicts(spark, root).collect()
    assert in_order(r[:-1] for r in rows) == in_order((d["doc_id"], *facts(d["text"])) for d in docs)
    assert not any(r["kept"] and r["base_failed"] for r in rows) and any(r["kept"] for r in rows)


def test_document_shards(spark, root, docs):
    rows = queries.document_shards(spark, root).collect()
    stated = [(d["doc_id"], len((d["text"] or "").encode()) + 1, zlib.crc32((d["text"] or "").encode())) for d in docs]
    assert in_order(r[:3] for r in rows) == in_order(stated)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(r["law"] == "key" and r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert len({(r["doc_id"], r["shard"], r["grown_shard"]) for r in rows}) == len({d["doc_id"] for d in docs})


def test_document_token_counts(spark, root, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    counted = [len(e.ids) for e in library.encode_batch([d["text"] or "" for d in docs], add_special_tokens=False)]
    expected = [(d["doc_id"], len((d["text"] or "").encode()), n, n > 512) for d, n in zip(docs, counted, strict=True)]
    got = queries.document_token_counts(spark, root).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert in_order(got) == in_order(expected)
