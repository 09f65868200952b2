"""Near-duplicates, components, numbering, mixing and shards against brute force on small tables."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfwise.llm import mixing, numbering, sharding, simhash
from shelfwise.llm.components import connected_components


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for the test: copies, slight changes, blanks, a long one and other alphabets."""
    draw = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(12)]
    for text in texts[:6]:
        for changes in (0, 1, 2):
            changed = text.split()
            for _ in range(changes):
                changed[draw.randrange(300)] = "new"
            texts.append(" ".join(changed))
    return texts + [None, "", " \t\n", "One", "one", "É a b c", "é a b c", "x y", "a b c d", " ".join(words * 60)]


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    rows = [(n, text, "clash") for n, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(text) for text in odd_texts]
    assert {n: p for n, (p, _) in got.items()} == {n: f"{p:016x}" for n, p in enumerate(prints)}
    links = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {n: c for n, (_, c) in got.items()} == plain_components(links, range(len(prints)))
    assert len(links) > 10


@pytest.mark.parametrize("radius", [3, 4])
def test_ball_hashing_joins_what_the_radius_joins(spark, radius):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, k, replace=False)) for k in (1, 2, 3, 4, 5)], np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.fingerprint_links(table, radius)).collect()}
    signed = prints.view(np.int64).tolist()
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= radius]
    assert {p: roots.get(p, p) for p in signed} == plain_components(links, signed)


def test_small_blocks_find_the_same_pairs(monkeypatch):
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 300, dtype=np.uint64))
    joined = lambda: plain_components(np.concatenate(list(simhash._meet(prints, 0, 0, 4))).tolist(), prints.tolist())
    whole = joined()
    monkeypatch.setattr(simhash, "VARIANT_BLOCK", 5000)
    assert joined() == whole


def test_one_document_stays_per_group(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.keep_one_per_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == groups and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_missing(spark, odd_texts):
    rows = [(1, odd_texts[0]), (1, odd_texts[0]), (1, odd_texts[1]), (None, odd_texts[2]), (None, odd_texts[3]), (5, odd_texts[3])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(odd_texts[:4])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(7, 7), (900, 901), (901, 900)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {n: 0 for n in range(201)} | {900: 900, 901: 900}


def test_numbers_are_gapless_in_order(spark):
    rows = [(n % 3 or None, n * 37 % 101) for n in range(101)] + [(1, 5), (1, 5)]
    numbered = numbering.number_rows(spark.createDataFrame(rows, "g int, k int").repartition(5), "g", ["k"], "n").collect()
    for group in (None, 1, 2):
        own = sorted((r["n"], r["k"]) for r in numbered if r["g"] == group)
        assert [n for n, _ in own] == list(range(len(own)))
        assert [k for _, k in own] == sorted(k for _, k in own)
    assert len(numbered) == len(rows)


def plain_targets(sizes, weights, share, most):
    """Share out by weight and reshare what exceeds a limit until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, free, rest = {}, set(order), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in above}
        rest -= sum(most * sizes[s] for s in above)
        free -= above
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(11)
    rows = [(n, draw.choice(["b", "a", "Z", "é", None, "c"]), draw.choice([0, 1, 5, 40, 41, 300])) for n in range(3000)]
    rows += [(5000 + n, "hot", 100) for n in range(2000)] + [(9000, "empty", 0), (9001, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    wanted = plain_targets(sizes, [5, 2, 1], 1.5, 2)
    taken = {}
    for row in mixed:
        assert 0 <= row["copies"] <= 2 and row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(wanted[row["source"]])
        taken[row["source"]] = taken.get(row["source"], 0) + row["copies"] * row["size"]
    for source, target in wanted.items():
        # Half of the smallest document that the source has left.
        assert abs(target - taken[source]) <= (50 if source == "hot" else 2), source
    rates = {(r["source"], r["size"]): r["rate"] for r in mixed}
    tilt = lambda source, size: np.log(rates[source, size] / (2 - rates[source, size])) / size
    assert all(tilt(s, 40) == pytest.approx(tilt(s, 300)) for s in ("a", "b", None) if 0 < rates[s, 300] < 2)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["copies"] for r in again} == {r["doc_id"]: r["copies"] for r in mixed}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_repeats_whole_rows(spark):
    rows = [(n, "a b c", "s", "extra") for n in range(10)] + [(10, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    assert mixing.take_mix(docs, share=2.0).columns == docs.columns
    assert mixing.take_mix(docs, share=2.0).where("source = 's'").count() == 20


def plain_jump(key, shards):
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_moves_keys_only_into_the_new_shard(spark):
    keys = np.random.default_rng(2).integers(0, 2**64, 4000, dtype=np.uint64)
    now, grown = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert now.tolist() == [plain_jump(int(k), 16) for k in keys]
    assert set(grown[now != grown]) == {16} and 150 < (now != grown).sum() < 330
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    shards = [r["shard"] for r in sharding.assign_shards(docs).orderBy("doc_id").collect()]
    assert shards[1] == shards[2] and all(0 <= s < 16 for s in shards)
