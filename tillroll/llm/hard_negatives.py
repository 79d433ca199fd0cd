"""Hard-negative mining: an inverted multi-index searched for windows of scores.

Vectors are cut in half, and a codebook for each half puts them into cells. Shards of vectors
meet blocks of queries in one job; each task searches one shard for one block. A query visits
a shard's cells by falling upper bound of the scores inside, until no better hit can follow.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.shared import staged

# Codes of each half; rows that the codebooks are fitted on, at most about so many.
CODES = 16
SAMPLE = 20_000
# Vectors of a shard and queries of a block, at most about so many; and vectors that are worth a shard of their own.
SHARD = 100_000
BLOCK = 20_000
LEAST = 10_000
HITS = "query long, window int, vec_id long, score long"


def _codebook(points: np.ndarray) -> np.ndarray:
    """Centres of at most ``CODES`` groups of points, by k-means from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(CODES, len(points)), dtype=int)]
    for _ in range(8):
        nearest = _codes(points, centres)
        centres = np.array([points[own].mean(axis=0) if (own := nearest == i).any() else centre
                            for i, centre in enumerate(centres)])
    return centres


def _codes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[-1] // 2
    return vectors[..., :middle], vectors[..., middle:]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles if these hold all their products exactly, else of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    table = column.flatten().to_numpy().reshape(len(column), -1)
    largest = int(np.abs(table.astype(float)).max(initial=0))
    return table.astype(float if largest**2 * max(table.shape[1], 1) < 2**52 else object)


class MultiIndex:
    """Vectors of one length in cells, a pair of half codes each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        codes, self.halves = [], []
        for half, centres in zip(_halves(vectors.astype(float)), books):
            code = _codes(half, centres)
            away = np.sqrt(((half - centres[code]) ** 2).sum(axis=1))
            present = np.unique(code)
            self.halves.append((present, centres[present], np.array([away[code == i].max() for i in present])))
            codes.append(code)
        cell = codes[0] * CODES + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        found, starts = np.unique(cell[order], return_index=True)
        self.cells = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])))

    def visit(self, query: np.ndarray):
        """Yield the cells by falling upper bound: bound, first row, end.

        A half's bound is its product with the code's centre plus what the code's radius can
        add. Both halves' bounds are sorted; a heap holds the pairs that may come next.
        """
        sides = []
        for half, (codes, centres, radii) in zip(_halves(query.astype(float)), self.halves):
            reach = float(np.sqrt(half @ half)) * radii
            bounds = centres @ half + reach
            bounds += 1e-9 * (np.abs(bounds) + 2 * reach) + 1e-6
            order = np.argsort(-bounds)
            sides.append((bounds[order].tolist(), codes[order].tolist()))
        (first, one), (second, other) = sides
        agenda = [(-first[0] - second[0], 0, 0)]
        while agenda:
            bound, i, j = heapq.heappop(agenda)
            if cell := self.cells.get(one[i] * CODES + other[j]):
                yield -bound, *cell
            if j + 1 < len(second):
                heapq.heappush(agenda, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(agenda, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, query: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], k: int):
        """The ``k`` best usable rows with a score in each window (lowest, highest): lists of (score, -id).

        A window is certified, and closed, once no cell left can hold a score above its kth one.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed = [low for low, _ in windows]
        for bound, start, end in self.visit(query):
            open_ = [w for w, low in enumerate(needed) if low <= bound]
            if not open_:
                break
            scores = self.vectors[start:end] @ query
            hits = usable[start:end] & (scores >= min(needed[w] for w in open_)) & (scores <= max(windows[w][1] for w in open_))
            at = np.flatnonzero(hits)
            if not len(at):
                continue
            for w in open_:
                low, high = needed[w], windows[w][1]
                own = at[(scores[at] >= low) & (scores[at] <= high)]
                own = own[np.argsort(-scores[own], kind="stable")][:k]  # Rows of a cell stand by id.
                if len(own):
                    new = [(int(scores[i]), -int(self.ids[start + i])) for i in own]
                    best[w] = heapq.nlargest(k, best[w] + new)
                    if len(best[w]) == k:
                        needed[w] = best[w][-1][0]
        return best


def _search_shard(books: dict, k: int, same_label: bool):
    """Search one shard for one block of queries; both have vectors of one length."""

    def run(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        hits = []
        if len(queries) and len(shard):
            vectors, asked = _matrix(shard["vector"]), _matrix(queries["vector"])
            if object in (vectors.dtype, asked.dtype):
                vectors, asked = vectors.astype(object), asked.astype(object)
            size = vectors.shape[1]
            labels = shard["label"].combine_chunks().dictionary_encode()
            code = {label: i for i, label in enumerate(labels.dictionary.to_pylist())}
            none = np.zeros((1, size))
            index = MultiIndex(shard["vec_id"].to_numpy(), labels.indices.to_numpy(), vectors, books.get(size, _halves(none)))
            columns = (queries[c].to_pylist() for c in ("query", "vec_id", "label", "windows"))
            for query, vec_id, label, windows, vector in zip(*columns, asked):
                usable = index.labels == code.get(label, -1)
                usable = usable & (index.ids != vec_id) if same_label else ~usable
                bounds = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"])
                          for w in windows]
                for w, own in enumerate(index.search(vector, usable, bounds, k)):
                    hits += [(query, w, -minus, score) for score, minus in own]
        columns = zip(*hits) if hits else [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query", "window", "vec_id", "score"])

    return run


def _parts(rows: int, most: int, workers: int) -> int:
    """Parts of at most about ``most`` rows; more, of ``LEAST`` rows at least, if there are workers for them."""
    return max(1, -(-rows // most), min(workers, rows // LEAST))


def _search(vectors: DataFrame, queries: DataFrame, books: dict, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best hits of every query and window in all shards, with their ``rank``.

    Each shard is sent once for each block of queries, and each block once for each shard, so
    a task holds one of both however many there are.
    """
    workers = vectors.sparkSession.sparkContext.defaultParallelism
    shards, blocks = _parts(vectors.count(), SHARD, workers), _parts(queries.count(), BLOCK, 1)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    keys = ["size", "shard", "block"]
    left = queries.select("*", F.size("vector").alias("size"), own("query", blocks).alias("block"), numbers(shards).alias("shard"))
    right = vectors.select("*", F.size("vector").alias("size"), own("row", shards).alias("shard"), numbers(blocks).alias("block"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search_shard(books, k, same_label), HITS)
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fit_codebooks(vectors: DataFrame, rows: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A codebook for both halves, by vector length, from a sample of about ``SAMPLE`` rows.

    The sample decides only how well cells are shaped. Every vector is indexed, and bounds come
    from the vectors really in a cell, so hits are exact whatever the codebooks.
    """
    sample = vectors.select("vector").sample(min(1.0, SAMPLE / max(rows, 1)), seed=7).limit(2 * SAMPLE).toArrow()
    column = sample["vector"].combine_chunks()
    sizes = column.value_lengths().to_numpy()
    return {size: tuple(map(_codebook, _halves(_matrix(column.filter(pa.array(sizes == size))).astype(float))))
            for size in np.unique(sizes).tolist()}


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); ``anchors`` is a
    condition on its rows. Scores are inner products; ties go to the smaller id. An anchor's
    positives are the best ``positives`` other rows of its label. For each of them, the best
    ``negatives`` rows of other labels with a score from ``low_percent`` to ``high_percent`` of the
    positive's are returned: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. All searches are exact.

    Rows with a null id, label or vector take no part. Rows that share the anchor's id are not
    its positives; repeated anchor rows are asked once, other repeated rows each count. Vectors
    of different length have no product. A negative positive score leaves no room for
    negatives. A returned score beyond 64 bits ends the job with an overflow error. Other
    columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    rows = staged(vectors.withColumn("anchor", anchors).where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "vector", "anchor",
        F.monotonically_increasing_id().alias("row")), "vectors")
    books = fit_codebooks(rows, rows.count())
    asked = rows.where("anchor").groupBy("vec_id", "label", "vector").agg(F.min("row").alias("query"))
    asked = staged(asked, "anchors")
    rows = rows.drop("anchor")
    anything = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    found = staged(_search(rows, asked.withColumn("windows", anything), books, positives, True), "positives")
    percent = lambda part: F.col("score").cast("decimal(20,0)") * part / 100
    window = F.struct(F.ceil(percent(low_percent)).cast("long").alias("low"), F.floor(percent(high_percent)).cast("long").alias("high"),
                      F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = found.select("query", "rank", window.alias("window")).where("window.low <= window.high").groupBy("query").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "window"))), lambda x: x["window"]).alias("windows"))
    asked = staged(asked.join(windows, "query"), "windows")
    hits = _search(rows, asked, books, negatives, False)
    return (hits.join(asked.select("query", F.col("vec_id").alias("anchor_id"), "windows"), "query")
            .withColumn("of", F.col("windows")[F.col("window")])
            .select("anchor_id", "of.positive_id", "rank", F.col("vec_id").alias("negative_id"), "of.positive_score",
                    F.col("score").alias("negative_score")))
