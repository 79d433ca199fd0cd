"""Vector search and URL rules against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import url_filter, vector_search
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("shard,pilot,block", [(100_000, 20_000, 4_096), (90, 100, 2)])
def test_top_k_equals_brute_force(spark, odd, monkeypatch, shard, pilot, block):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "PILOT", pilot)
    monkeypatch.setattr(vector_search, "QUERIES", block)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in read_table(spark, odd, "embeddings").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = set()
    for q in (i for i in vectors if i % 100 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)}
    assert {tuple(r) for r in vector_search.top_k_job(spark, odd).collect()} == expected


def test_ties_and_large_numbers():
    """All vectors equal, then products that doubles can't hold."""
    tree = vector_search.BallTree(np.arange(1_000), np.ones((1_000, 3)))
    best = []
    tree.search(4, np.ones(3), best, 5, -np.inf)
    assert sorted(-i for _, i in best) == [0, 1, 2, 3, 5]
    assert vector_search._number_type([np.array([[2**40]])]) is object
    big = np.array([[2**40, 1], [2**40, 2]], dtype=object)
    best = []
    vector_search.BallTree(np.arange(2), big).search(9, big[0], best, 1, -np.inf)
    assert best == [(2**80 + 2, -1)]


def slow_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = slash + path
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fitting, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_url_rules(spark, odd, broadcast_rows):
    draw = random.Random(5)
    rules = url_filter.RULES + [(f"h{draw.randint(0, 300)}.example.org", f"/{'abc'[i % 3]}" * (i % 4 + 1), "block")
                                for i in range(300)] + [("example.org", "/es/", "allow"), ("example.org", "/es/", "block")]
    made_up = ["HTTP://WWW.Example.NET/en/x?y#z", "x://net/", "x://net", "x://notnet/", "a://b://net/", "x://example.com/de",
               "x://h7.example.org/a/a", "x://?a/net/", "//net/", "x://a.net/\n/en/", None, "", "x://Ünet.NET/"]
    pages = read_table(spark, odd, "pages").select("page_id", "url").unionByName(spark.createDataFrame(
        [(10**6 + i, u) for i, u in enumerate(made_up)] + [(5, f"http://s.h{i}.example.org/a/a/b") for i in range(300)],
        "page_id long, url string"))
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_filter.filter_urls(pages, table, broadcast_rows=broadcast_rows).collect()
    expected = [(r.page_id, *slow_verdict(r.url, rules)) for r in pages.collect()]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_filter_passes_every_listed_key(spark):
    keys = spark.range(500).select(F.col("id").cast("string").alias("key"))
    words = url_filter.bloom_filter(keys, 32)
    asked = spark.range(5_000).select(F.col("id").cast("string").alias("key"))
    passed = F.lit(True)
    for i, bits in enumerate(url_filter._bits(F.col("key"))):
        passed = passed & (F.col(f"w{i}").bitwiseAND(bits) == bits)
    hits = asked.withColumn("block", url_filter._block(F.col("key"), 32)).join(words, "block").where(passed)
    assert hits.join(keys, "key").count() == 500
    assert hits.count() < 700
