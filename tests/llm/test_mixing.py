"""The mix of sources against limits and targets worked out by hand."""

import re
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tillroll.llm import mixing
from tillroll.sources.tables import read_table


def slow_targets(sizes, most=3):
    """Targets by source: raise all by weight, and share again what is above a limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = {}, set(order), Fraction(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in above or open_:
            target[s] = Fraction(most * sizes[s]) if above else level * weight[s]
        if not above:
            break
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def check(docs, found):
    sizes, longest, rows = defaultdict(int), defaultdict(int), []
    for r in docs.collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += size
        longest[r.source] = max(longest[r.source], size)
        rows.append((str(r.doc_id), r.source, size))
    target = slow_targets(sizes)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) <= 1e-9 * target[r.source]
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    assert sorted(map(str, rows)) == sorted(str((str(r.doc_id), r.source, r.size)) for r in found)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)


def test_targets_are_met(spark, odd):
    docs = read_table(spark, odd, "documents")
    found = mixing.plan_mix(docs).collect()
    check(docs, found)
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert {tuple(r) for r in mixing.mix_documents_job(spark, odd).collect()} == {
        (r.doc_id, r["size"], r.source_size, r.target, r.taken) for r in found}


def test_small_and_odd_sources(spark):
    """Texts made up for this test: one huge source, tiny ones that reach their limit, none, nulls, repeats."""
    rows = [(i, "w " * (i % 40), "a-large") for i in range(900)] + [(1000 + i, "one two", f"s{i}") for i in range(5)]
    rows += [(2000, None, "empty"), (2001, " \t\n", "empty"), (None, "x\x0by  z", None), (None, "x", None),
             (2002, "same text", "t"), (2002, "same text", "t"), (2003, "long " * 50_000, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string") \
        .withColumns({c: F.lit("clash") for c in ("size", "row_key", "place", "weight", "line", "key", "copies")})
    check(docs, mixing.plan_mix(docs, seed=3).collect())
    assert mixing.plan_mix(docs.where("false")).collect() == []


def test_mixed_documents(spark):
    docs = spark.createDataFrame([(i, f"text number {i}", "ab"[i % 2], i) for i in range(100)],
                                 "doc_id long, text string, source string, row_key long")
    plan = {r.doc_id: r.copies for r in mixing.plan_mix(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    found = defaultdict(int)
    for r in mixed.collect():
        assert r.text == f"text number {r.doc_id}" and r.row_key == r.doc_id
        found[r.doc_id] += 1
    assert found == {i: n for i, n in plan.items() if n}
