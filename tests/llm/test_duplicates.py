"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tillroll.llm import exact_dedup, shared, simhash
from tillroll.sources.tables import read_table

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots_of(nodes, links):
    """Smallest node of each node's component."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("bound,bits", [(200_000, exact_dedup.FILTER_BITS), (5, 64), (0, 1)])
def test_exact_groups(spark, odd, monkeypatch, bound, bits):
    """Whatever can be broadcast, and however many different keys meet in the filters: none, some, or all."""
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", bits)
    monkeypatch.setattr(shared, "BROADCAST_ROWS", bound)
    docs = read_table(spark, odd, "documents")
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[(r.text or "").translate(ASCII_LOWER)].append(r.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, digest_all=True).collect()} == expected
    short = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in short} == {r[:4] for r in expected}


def test_unique_texts_are_not_hashed(spark):
    """Made-up texts: a length of its own, a prefix of its own, one that differs at the end only, and two copies."""
    texts = ["x", "a" * 99 + "1", "b" * 99 + "1", "a" * 99 + "2", "copy", "COPY"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.group_size, r.text_sha256 is not None) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {0: (1, False), 1: (1, True), 2: (1, False), 3: (1, True), 4: (2, True), 5: (2, True)}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = roots_of(ids, links)
    found = simhash.simhash_groups(docs).collect()
    assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", roots[i]) for i in ids}


@pytest.mark.parametrize("short_run", [24, 2])
def test_all_links_are_found(spark, monkeypatch, short_run):
    """Random fingerprints with planted neighbours at 1 to 5 bits, in dense clusters and chains."""
    monkeypatch.setattr(simhash, "SHORT_RUN", short_run)
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    for size in (1, 2, 3, 4, 5):
        for _ in range(60):
            flipped = sum(1 << b for b in draw.sample(range(64), size))
            prints.append(draw.choice(prints) ^ flipped)
    prints = sorted(set(prints))
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    classes = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fp long, node long").repartition(3)
    found = [(r.a, r.b) for r in simhash.near_links(classes).collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, links))
    assert roots_of(range(len(prints)), found) == roots_of(range(len(prints)), links)


def test_chain_rule_keeps_every_near_pair():
    draw = random.Random(4)
    for _ in range(2_000):
        differing = np.array([sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3)))] * 4, dtype=np.uint64)
        assert simhash.chain_holds(differing, np.arange(4, dtype=np.uint64)).any()


@pytest.mark.parametrize("bound", [200_000, 0])
def test_components_of_chains_stars_and_repeats(spark, monkeypatch, bound):
    monkeypatch.setattr(shared, "BROADCAST_ROWS", bound)
    chain = [(i, i + 1) for i in range(20, 52)]
    links = chain + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 3), (3, 5), (5, 3), (-4, 130), (130, 129)]
    found = shared.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.root for r in found} == {n: r for n, r in roots_of(nodes, links).items() if n != r}
    assert shared.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
