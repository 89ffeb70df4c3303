"""Vectors in Arrow batches and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without NULL, NaN and infinite components; False for NULL."""
    one = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, lambda x: one(x.cast("double"))), F.lit(False))


def matrix(vectors: pa.Array, dims: int, kind: type = np.float64) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dims), kind)
    out[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def total(df: DataFrame, column: str, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all batches of a vector column.

    A task adds up its own batches, and Spark the tasks, entry by entry; only the sum reaches the caller."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                new = part(matrix(batch.column(column), dims, np.int64 if kind == "bigint" else np.float64))
                own = new if own is None else own + new
        if own is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(own.size, dtype=np.int32), "value": own.ravel()})

    found = df.select(column).mapInArrow(sums, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(found), np.int64 if kind == "bigint" else np.float64)
    for at, value in found:
        out[at] = value
    return out
