"""Embedding whitening: a distributed covariance, and its eigenvectors refined from single precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.shared import staged
from tillroll.llm.vector_search import whole_numbers
from tillroll.sources.tables import read_table

# Rounds of refinement at most. Each squares the error, so two or three do unless eigenvalues lie close together.
ROUNDS = 20
LONGS = 2**63


def _clusters(values: np.ndarray, near: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more eigenvalues that chains of near neighbours connect."""
    order = np.argsort(values)
    apart = np.flatnonzero(~near[order[:-1], order[1:]]) + 1
    return [own for own in np.split(order, apart) if len(own) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from single-precision eigenvectors X. Each round measures in extended precision how
    far X is from orthogonal (R = I - X'X) and from diagonalising the matrix (S = X'AX), and
    adds the first-order correction of both, all by matrix products (Ogita and Aishima): half
    of R, and a turn that divides by the gaps between eigenvalues. Where a gap is no larger than the error, the
    vectors are only made orthogonal, and the small matrix that they span is solved by itself,
    which separates eigenvalues that the whole matrix could not tell apart.
    """
    scale = np.abs(matrix).max(initial=0) or 1
    a = np.asarray(matrix, dtype=np.longdouble) / scale
    size, one = len(a), np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float))
                     * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= max(error, size * np.finfo(np.longdouble).eps)
        middle = (values[None, :] + values[:, None]) / 2
        turn = np.where(near, 0, (s + middle * r) / np.where(near, 1, gaps))
        step = r / 2 + turn
        x = x + x @ step
        for own in _clusters(values, near):
            part = x[:, own].T @ (a - values[own].mean() * one) @ x[:, own]
            part /= np.abs(part).max() or 1
            x[:, own] = x[:, own] @ np.linalg.eigh(part.astype(float))[1]
        if np.abs(step).max(initial=0) < np.finfo(float).eps / 16:
            break
    x = x + x @ (one - x.T @ x) / 2
    x /= np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _matrices(batch: pa.RecordBatch):
    """The batch's vectors as one matrix for each length, with the places of its rows."""
    lists = batch.column("vector")
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, at, flat[starts[at][:, None] + np.arange(size)]


def _sum_rows(vectors: DataFrame, table_of) -> dict[int, np.ndarray]:
    """Add up, for each length of vectors, the small tables that ``table_of(size, vectors)`` makes of a batch.

    A task adds up its own batches; Spark adds up the tasks' rows, entry by entry. What
    reaches the driver is one number for each entry, however many vectors there are.
    """

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, own in _matrices(batch):
                sums[size] = sums.get(size, 0) + table_of(size, own)
        for size, table in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(table), pa.int32()), pa.array(range(len(table)), pa.int32()),
                 pa.array(list(table), pa.list_(pa.float64()))], ["size", "i", "entries"])

    rows = (vectors.mapInArrow(run, "size int, i int, entries array<double>")
            .select("size", "i", F.posexplode("entries").alias("j", "entry"))
            .groupBy("size", "i", "j").agg(F.sum("entry").alias("entry")).toPandas())
    tables = {}
    for size, own in rows.groupby("size"):
        tables[size] = np.zeros((own["i"].max() + 1, own["j"].max() + 1))
        tables[size][own["i"], own["j"]] = own["entry"]
    return tables


class Whitening:
    """Count, sums and leading components of the vectors of one length."""

    def __init__(self, count: int, sums: np.ndarray):
        self.count = count
        self.sums = [int(s) for s in sums]
        self.centre = np.array([round(s / count) for s in self.sums], dtype=np.int64)
        # What the whole-numbered centre leaves of the mean: count times it, exactly.
        self.rest = [s - count * int(c) for s, c in zip(self.sums, self.centre)]
        self.identity_error = None

    def fit(self, products: np.ndarray, components: int) -> None:
        """Take the leading components from the products of the centred vectors, added up."""
        rest = np.array(self.rest, dtype=np.longdouble) / self.count
        covariance = products.astype(np.longdouble) / self.count - np.outer(rest, rest)
        values, vectors = eigenvectors(covariance)
        kept = min(components, len(values))
        total = np.trace(covariance)
        spread = values[:kept] > len(values) * np.finfo(float).eps * max(values.max(initial=0), 0)
        root = np.sqrt(np.where(spread, values[:kept], 1))
        self.spread = spread
        self.axes = (vectors[:, :kept] / root).astype(float)
        self.offset = (rest @ vectors[:, :kept] / root).astype(float)
        self.explained = (values[:kept] / total if total > 0 else np.zeros(kept)).astype(float)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre).astype(float) @ self.axes - self.offset

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance from the mean, times the squared count: exact, null beyond 64 bits."""
        centred = vectors - self.centre
        largest = self.count * (int(np.abs(centred).max(initial=0)) + 1)
        kind = np.int64 if largest * largest * max(len(self.rest), 1) < LONGS else object
        away = self.count * centred.astype(kind) - np.array(self.rest, dtype=kind)
        return [d if d < LONGS else None for d in (away * away).sum(axis=1).tolist()]


def fit_whitening(vectors: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """Fit on each distinct ``vector`` (whole numbers) once; one result for each length of vectors.

    Three passes over the distinct vectors: their mean, the products of the centred entries,
    and the covariance of the whitened vectors, which tells how far they are from white. The
    driver holds as many numbers as a covariance has entries.
    """
    fit_list = staged(vectors.select("vector").distinct(), "fit-list")
    sums = _sum_rows(fit_list, lambda size, own: np.concatenate([[len(own)], own.sum(axis=0, dtype=float)])[None])
    models = {size: Whitening(int(table[0, 0]), table[0, 1:]) for size, table in sums.items() if size}
    centres = {size: model.centre for size, model in models.items()}

    def products(size: int, own: np.ndarray) -> np.ndarray:
        centred = (own - centres[size]).astype(float)
        return centred.T @ centred

    def moments(size: int, own: np.ndarray) -> np.ndarray:
        white = models[size].project(own)
        return np.vstack([white.sum(axis=0), white.T @ white])

    fit_list = fit_list.where(F.size("vector") > 0)
    for size, table in _sum_rows(fit_list, products).items():
        models[size].fit(table, components)
    for size, table in _sum_rows(fit_list, moments).items():
        model = models[size]
        mean, second = table[0] / model.count, table[1:] / model.count
        off = np.abs(second - np.outer(mean, mean) - np.eye(len(mean)))[np.ix_(model.spread, model.spread)]
        model.identity_error = float(off.max()) if off.size else None
    return models


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Centre vectors and scale them along their leading components, so that these have unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, null for a row to leave out).
    Returns one row per vector and component: ``vec_id``, ``component`` from 1, ``n`` (distinct
    vectors fitted on), ``deviation`` (exact squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``.

    Repeated vectors count once in the fit, and every row is returned. Vectors of different
    length are whitened apart; empty ones have no component and no row. A component without
    variance has null in ``whitened``; ``deviation`` is null beyond 64 bits. Sums of products
    are exact up to 2^53, so reruns agree whatever the order of the rows. Null ids stay null.
    """
    usable = vectors.where("vector is not null").select(F.col("vec_id").cast("long"), "vector")
    models = fit_whitening(usable, components)

    def run(batches):
        for batch in batches:
            for size, at, own in _matrices(batch):
                if size not in models:
                    continue
                model = models[size]
                kept = len(model.explained)
                at = pa.array(np.repeat(at, kept))
                white = model.project(own)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(at),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(at), model.count)),
                    pa.array(np.repeat(np.array(model.deviations(own), dtype=object), kept), pa.int64()),
                    pa.array(white.ravel(), mask=np.tile(~model.spread, len(own))),
                    pa.array(np.tile(model.explained, len(own))),
                    pa.array([model.identity_error] * len(at), pa.float64()),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double,"
                                  " explained double, identity_error double")


def whiten_job(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    rows = read_table(spark, root, "embeddings")
    return whiten(rows.select("vec_id", whole_numbers(F.col("embedding"), 256).alias("vector")))
