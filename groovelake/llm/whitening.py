"""Whitening of embeddings by their leading singular vectors, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import materialise, read_table
from groovelake.llm.inner_products import quantised
from groovelake.llm.vectors import matrix, total

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
_SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _apart(x: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``x`` without its parts along orthonormal vectors; taken twice, as the first pass leaves rounding errors."""
    if basis:
        space = np.array(basis)
        for _ in range(2):
            x = x - space.T @ (space @ x)
    return x


def bidiagonalise(normal: Callable[[np.ndarray], np.ndarray], dims: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (columns) of a matrix X of many rows and ``dims`` columns.

    ``normal(y)`` returns X'(Xy), one pass over the rows: each task forms its part of the long vector Xy and multiplies it back.
    A left vector is u = Xw for a short w, so the long vectors are never stored, and with X'u at hand they are
    orthogonalised against all earlier ones without a further pass. All ``dims`` steps are taken: stopping once the leading values
    settle could miss one of two equal values. Where the rows span fewer dimensions, a random direction goes on with the rest."""
    chance = np.random.default_rng(seed)
    right, short, back = [], [], []  # v; w with u = Xw; X'u
    diagonal, above = np.zeros(dims), np.zeros(dims)
    v, beta, scale = None, 0.0, 0.0
    for step in range(dims):
        if v is None:
            v = _apart(chance.standard_normal(dims), right)
            v, beta = v / np.linalg.norm(v), 0.0
        above[step] = beta
        y = v - beta * short[-1] if beta else v
        product = normal(y)
        scale = max(scale, np.linalg.norm(product))
        if short:
            w, b = np.array(short), np.array(back)
            for _ in range(2):
                along = w @ product
                y, product = y - along @ w, product - along @ b
        alpha = np.sqrt(max(y @ product, 0.0))
        right.append(v)
        # Squared lengths carry the rounding errors of the largest ones, so smaller values than this are zero.
        if alpha * alpha <= 1e-14 * dims * scale:
            short.append(np.zeros(dims))
            back.append(np.zeros(dims))
            v = None
            continue
        diagonal[step] = alpha
        short.append(y / alpha)
        back.append(product / alpha)
        rest = _apart(back[-1] - alpha * v, right)
        beta = np.linalg.norm(rest)
        v = rest / beta if beta > 1e-13 * np.sqrt(scale) else None
    values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))[1:]
    return values, np.array(right).T @ turned.T


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, vector of longs) on their leading principal components, each scaled to variance 1.

    Components are fitted to every distinct vector once, so copies do not pull them. A row per vector and component, by falling
    variance: n (distinct vectors), deviation (squared distance from the mean times n squared, exact; NULL where a long is too short for it), whitened,
    explained (the component's share of all variance) and identity_error, the largest entry by which the covariance of the whitened
    vectors differs from the identity.

    Rows whose vector is NULL are left out; shorter vectors end in zeros. Components without variance cannot be scaled and are left out, so equal
    vectors, a single one or none give no rows. Rows that repeat are projected each. Entries must stay below 2^40."""
    spark = vectors.sparkSession
    usable = vectors.where("vector is not null").select(F.col("vec_id").cast("bigint"), "vector")
    fit = materialise(usable.select("vector").distinct(), "distinct-vectors")
    n, dims = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if n < 2 or not dims:
        return spark.createDataFrame([], _SCHEMA)
    sums = total(fit, "vector", dims, lambda x: x.sum(axis=0), "bigint")
    # n * x - sum is a whole number, so centring loses nothing before the one division.
    centred = lambda x: (n * x.astype(np.int64) - sums) / n

    def normal(y: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ y)
        return total(fit, "vector", dims, part)

    values, axes = bidiagonalise(normal, dims)
    kept = min(components, int((values > 1e-6 * values[0]).sum())) if values[0] else 0
    if not kept:
        return spark.createDataFrame([], _SCHEMA)
    axes = axes[:, :kept] / (values[:kept] / np.sqrt(n))
    explained = values[:kept] ** 2 / (values ** 2).sum()

    def outer(x: np.ndarray) -> np.ndarray:
        rows = centred(x) @ axes
        return np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel()])

    moments = total(fit, "vector", dims, outer) / n
    covariance = moments[kept:].reshape(kept, kept) - np.outer(moments[:kept], moments[:kept])
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * matrix(batch.column("vector"), dims, np.int64) - sums
            rows = batch.num_rows
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), rows),
                "n": np.full(rows * kept, n), "deviation": pa.array(np.repeat((apart * apart).sum(axis=1), kept), mask=~np.repeat(fits, kept)),
                "whitened": (apart / n @ axes).ravel(), "explained": np.tile(explained, rows), "identity_error": np.full(rows * kept, error)})

    return usable.mapInArrow(project, _SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened vectors of ``embeddings``, whose entries are taken in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    steps = F.transform(quantised(F.col("embedding"), SCALE), lambda x: x + OFFSET)
    return whiten(vectors.select("vec_id", steps.alias("vector")))
