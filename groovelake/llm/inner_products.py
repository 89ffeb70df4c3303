"""Exact search for the largest inner products, with vectors in order of length and residual bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovelake.llm.batches import materialise, read_table

K = 10
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
LEADING = 0.25


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Integer components ``floor(scale * x)``; NULL for a vector that is NULL or holds a NULL, NaN or infinite one."""
    x = lambda v: v.cast("double")
    usable = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(x(v)) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda v: F.floor(x(v) * scale)))


def _rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Right singular vectors of all vectors, from the sum of their outer products: dims x dims numbers per task."""

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for part in parts:
            own = _matrix(part["vector"], dims).astype(np.float64)
            total += own.T @ own
        yield pd.DataFrame({"at": np.arange(dims * dims), "total": total.ravel()})

    sums = vectors.select("vector").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.zeros(dims * dims)
    for at, value in sums.collect():
        total[at] = value
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), dims), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _best(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, ids: np.ndarray, least: np.ndarray,
          rotation: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score): the k best of a block for each query, as far as they reach ``least``.

    The leading rotated dimensions give part of each product; by Cauchy and Schwarz the rest is at most
    the product of the residual lengths. Only pairs whose bound reaches ``least`` are multiplied out, in integers."""
    lead = max(1, int(rotation.shape[0] * LEADING))
    q, o = queries @ rotation, others @ rotation
    bound = q[:, :lead] @ o[:, :lead].T + np.outer(np.linalg.norm(q[:, lead:], axis=1), np.linalg.norm(o[:, lead:], axis=1))
    slack = 1e-9 * np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(o, axis=1)) + 1e-6
    out = []
    for row, able in enumerate(bound + slack >= least[:, None]):
        at = np.flatnonzero(able & (ids != query_ids[row]))
        scores = others[at] @ queries[row]
        order = np.lexsort((ids[at], -scores))[:k]
        out += zip([query_ids[row]] * len(order), ids[at][order], scores[order], strict=True)
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, vector of longs) the k other rows with the largest inner
    products: query_id, rank, vec_id and score, ties to the smaller vec_id.

    Vectors are sorted by length into blocks. The first block, with the longest, gives each query a k-th best score. A
    later block meets only the queries that its longest vector could still serve, and within it the residual bound leaves
    few products to form. A block and a set of queries have a fixed size, so memory is bounded.

    Rows with a NULL id or vector take no part; rows that share the query's id are skipped. Equal rows count each. Shorter
    vectors end in zeros. Fewer than k other rows are all returned; an empty table or no query gives no rows.
    Scores must fit a long."""
    schema = "query_id long, vec_id long, score long"
    usable = vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("bigint"), "vector", is_query.alias("query"),
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("length"))
    # Row numbers within sorted partitions: block numbers rise as lengths fall, and no block exceeds its size.
    placed = materialise(usable.orderBy(F.desc("length"), "vec_id").withColumn("row", F.monotonically_increasing_id()), "sorted-vectors")
    blocks = F.floor(F.col("row") / BLOCK_ROWS)
    size = placed.agg(F.max(F.size("vector")), F.min(blocks)).first()
    if not size[0]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims, head = size
    rotation = _rotation(placed, dims)
    placed = placed.withColumn("block", blocks)
    queries = placed.where("query").select("vec_id", "vector", "length", F.pmod(F.xxhash64("row"), F.lit(1 << 20)).alias("part"))
    n_parts = -(-queries.count() // QUERY_ROWS)
    if not n_parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries = queries.withColumn("part", F.col("part") % n_parts)
    longest = placed.groupBy("block").agg(F.max("length").alias("longest"))

    def search(asked: DataFrame, among: DataFrame) -> DataFrame:
        """``asked`` has a row for each query and block that it visits; ``among`` meets every part of the queries."""

        def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if not len(left) or not len(right):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
            found = _best(_matrix(left["vector"], dims), left["vec_id"].to_numpy(), _matrix(right["other"], dims),
                          right["other_id"].to_numpy(), left["least"].to_numpy(), rotation, k)
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

        met = among.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).select(
            F.col("block").alias("in_block"), F.col("part").cast("bigint").alias("by_part"), F.col("vec_id").alias("other_id"), F.col("vector").alias("other"))
        return asked.select("block", F.col("part").cast("bigint"), "vec_id", "vector", "least").groupBy("block", "part").cogroup(
            met.groupBy("in_block", "by_part")).applyInPandas(pair, schema)

    first = materialise(search(queries.withColumns({"block": F.lit(head), "least": F.lit(float("-inf"))}), placed.where(F.col("block") == head)), "top-products")
    reached = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").cast("double").alias("least"))
    bounded = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn(
        "least", F.when(F.col("found") >= k, F.col("least")).otherwise(float("-inf")))
    # Blocks have one row for thousands of vectors; each query visits them in order as far as its bound allows.
    later = bounded.join(longest.where(F.col("block") != head),
                         F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("least"))
    every = first.unionByName(search(later, placed.where(F.col("block") != head)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
