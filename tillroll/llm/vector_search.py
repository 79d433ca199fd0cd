"""Exact top-k inner-product search: a ball tree per shard, searched by branch and bound."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.llm.shared import staged
from tillroll.sources.tables import read_table

LEAF = 256
SHARD = 100_000
QUERIES = 4_096
PILOT = 20_000
LONGS = 2**63 - 1


class BallTree:
    """Vectors in nested balls; a node's centre and radius bound the inner products inside it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.points = vectors.astype(np.float64)
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        self._build(0, len(ids))
        self.ids, self.vectors, self.points = ids[self.order], vectors[self.order], None

    def _build(self, start: int, end: int) -> int:
        own = self.order[start:end]
        points = self.points[own]
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        at, radius = len(self.nodes), float(away.max())
        self.nodes.append((start, end, centre, radius, -1, -1))
        if end - start > LEAF and radius > 0:
            one = points[away.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = own[np.argpartition(points @ (other - one), half)]
            left, right = self._build(start, start + half), self._build(start + half, end)
            self.nodes[at] = (start, end, centre, radius, left, right)
        return at

    def search(self, query_id: int, query: np.ndarray, best: list[tuple[int, int]], k: int, floor: float) -> None:
        """Bring ``best`` (score, -id; a heap of k at most) up to date with this tree's vectors.

        Nodes are taken by falling upper bound. The search ends when the next bound is below the
        current kth score, which other shards may have set, or below ``floor``.
        """
        exact, norm = query.astype(np.float64), float(np.sqrt((query.astype(np.float64) ** 2).sum()))

        def bound(node: int) -> float:
            reach = norm * self.nodes[node][3]
            value = float(exact @ self.nodes[node][2])
            return value + reach + 1e-9 * (abs(value) + reach + norm) + 1e-6

        agenda = [(-bound(0), 0)]
        while agenda:
            upper, node = heapq.heappop(agenda)
            kth = best[0][0] if len(best) == k else floor
            if -upper < max(kth, floor):
                return
            start, end, _, _, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(agenda, (-bound(left), left))
                heapq.heappush(agenda, (-bound(right), right))
                continue
            scores = self.vectors[start:end] @ query
            usable = np.flatnonzero((scores >= max(kth, floor)) & (self.ids[start:end] != query_id))
            if len(usable) > k:
                ids = self.ids[start:end][usable]
                usable = usable[np.lexsort((ids, -scores[usable]))[:k]]
            for i in usable:
                found = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _number_type(vectors: list[np.ndarray]) -> type:
    """Doubles where they hold every product sum exactly, else Python's unbounded integers."""
    largest = max((float(np.abs(v).max(initial=0)) for v in vectors if v.size), default=0.0)
    size = max((v.shape[-1] for v in vectors), default=0)
    return np.float64 if largest * largest * max(size, 1) < 2**53 else object


def _search_shards(queries: list[tuple[int, list[int], float | None]], k: int):
    """Search a task's rows shard by shard; each query's kth score carries over from shard to shard."""

    def run(batches):
        by_size: dict[int, list[int]] = {}
        for i, (_, vector, _) in enumerate(queries):
            by_size.setdefault(len(vector), []).append(i)
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def shard(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts)
            ids = table.column(0).to_numpy()
            lists = table.column(1).combine_chunks()
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size, own in by_size.items():
                if not len(at := np.flatnonzero(sizes == size)):
                    continue
                vectors = flat[starts[at][:, None] + np.arange(size)]
                asked = np.array([queries[i][1] for i in own], dtype=np.int64).reshape(len(own), size)
                kind = _number_type([vectors, asked])
                tree = BallTree(ids[at], vectors.astype(kind))
                for i, query in zip(own, asked.astype(kind)):
                    floor = queries[i][2]
                    tree.search(queries[i][0], query, best[i], k, -np.inf if floor is None else floor)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SHARD:
                shard(held)
                held, rows = [], 0
        if rows:
            shard(held)
        found = [(queries[i][0], i, -minus, max(-LONGS, min(LONGS, score)))
                 for i, own in enumerate(best) for score, minus in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
                                         ["query_id", "query", "vec_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors, exactly.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query never finds rows
    of its own id. Queries run in blocks of ``QUERIES``, each sent to all tasks. A first search
    of about ``PILOT`` rows gives every query a kth score that all shards start from.

    Rows with a null id or vector take no part. Vectors of different length have no product.
    Repeated query rows are asked once; repeated vectors each count. Scores beyond 64 bits
    are cut to the largest long.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors = staged(vectors.where(usable).select(F.col("vec_id").cast("long"), "vector"), "vectors")
    queries = queries.where(usable).select(F.col("vec_id").cast("long"), "vector").distinct()
    blocks = -(-queries.count() // QUERIES)
    pilots = vectors.count() // PILOT
    kind = "query_id long, query long, vec_id long, score long"
    results = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        asked = [(r["vec_id"], r["vector"], None) for r in own]
        if pilots > 1:
            pilot = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(pilots)) == 0)
            floors = {r["query"]: r["score"] for r in _ranked(pilot.mapInArrow(_search_shards(asked, k), kind), k)
                      .where(F.col("rank") == k).collect()}
            asked = [(vec_id, vector, floors.get(i)) for i, (vec_id, vector, _) in enumerate(asked)]
        results.append(_ranked(vectors.mapInArrow(_search_shards(asked, k), kind), k)
                       .select("query_id", "rank", "vec_id", "score"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Scale and round down each component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
