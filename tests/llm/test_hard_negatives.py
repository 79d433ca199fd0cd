"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives
from tillroll.llm.vector_search import whole_numbers
from tillroll.sources.tables import read_table


def slow_negatives(rows, every, low=50, high=95):
    """All pairs scored in plain Python; ``rows`` holds (id, label, whole-numbered vector)."""
    found = []
    for anchor, label, query in {(i, l, tuple(v)) for i, l, v in rows if i % every == 0}:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, l) for i, l, v in rows if len(v) == len(query))
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fitting = [s for s in scored if s[2] != label and low * -minus <= 100 * -s[0] <= high * -minus]
            found += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fitting[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard,block,least,codes", [(100_000, 20_000, 10_000, 16), (90, 3, 50, 5)])
def test_equals_brute_force(spark, odd, monkeypatch, shard, block, least, codes):
    for name, value in {"SHARD": shard, "BLOCK": block, "LEAST": least, "CODES": codes}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    table = read_table(spark, odd, "embeddings").withColumn("vector", whole_numbers(F.col("embedding"), 256))
    rows = [(r.vec_id, r.label, r.vector) for r in table.collect() if None not in (r.vec_id, r.label, r.vector)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows, 50)


def test_odd_rows(spark):
    """Made-up ties, repeats, nulls, lengths 0 to 3, products that doubles can't hold, clashing columns."""
    draw = np.random.default_rng(3)
    rows = [(i, "ab"[i % 2], draw.integers(0, 4, 3).tolist()) for i in range(60)]
    rows += [rows[0], rows[7], rows[8], (70, "a", []), (71, "b", []), (80, "a", [3]), (81, "a", [5]), (82, "b", [4])]
    rows += [(90, "a", [2**29, 1]), (91, "a", [2**29, 3]), (92, "b", [2**28 + 1, 0]), (93, "b", [2**28, 1])]
    more = [(100, None, [1, 1, 1]), (110, "a", None), (None, "a", [9, 9, 9])]
    table = spark.createDataFrame(rows + more, "vec_id long, label string, vector array<long>").withColumns(
        {c: F.lit("clash") for c in ("row", "query", "shard", "windows", "size", "anchor")})
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows, 10)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).collect() == []


def test_cells_come_by_falling_bound():
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 50, (2_000, 8)) + 300 * draw.integers(0, 3, (2_000, 1)))
    books = tuple(map(hard_negatives._codebook, hard_negatives._halves(vectors)))
    index = hard_negatives.MultiIndex(np.arange(2_000), np.zeros(2_000, int), vectors, books)
    visits = list(index.visit(vectors[0]))
    bounds = [b for b, _, _ in visits]
    assert bounds == sorted(bounds, reverse=True) and sum(end - start for _, start, end in visits) == 2_000
    assert all((index.vectors[start:end] @ vectors[0]).max() <= b for b, start, end in visits)
    seen, usable = [], np.ones(2_000, bool)
    index.visit = lambda query: (seen.append(v) or v for v in visits)
    (best,) = index.search(vectors[0], usable, [(-math.inf, math.inf)], 5)
    assert [s for s, _ in best] == sorted((vectors @ vectors[0]).astype(int), reverse=True)[:5]
    assert len(seen) < len(visits) / 2
