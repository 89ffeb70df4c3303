"""Helpers shared by the corpus operators: scratch tables and bounded Arrow slices."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.session import fresh_folder, shuffles_removed

SLICE_BYTES = 6_000_000
"""Text or array bytes that a Python task works on at once; a longer single row comes alone."""
BLOCKS = 1 << 10
"""Blocks of a bitmap of keys, of 32,768 bits each: 4 MB in all."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared scratch folder and read it back.

    Later reads start from the files: a lost executor costs a re-read, and no step is computed
    twice. So the shuffle files of the steps before go at once."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps a Python worker for later stages, and the worker's C library would keep what it freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose column holds at most ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    values = batch.column(column)
    if pa.types.is_list(values.type):
        size = pc.multiply(pc.list_value_length(values), 8)
    else:
        size = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    return_memory()


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sampled(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, chosen by a hash of the key alone, so that a rerun and
    another table with the same keys choose the same ones."""
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 32)) < int(rows / total * (1 << 32)))


def grouped_order(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The order by group, then value. Groups are row numbers of a slice, which fit 16 bits, so numpy sorts them by radix."""
    order = np.argsort(value)
    return order[np.argsort(group[order].astype(np.uint16), kind="stable")]


def likely_matches(rows: DataFrame, key: str, table: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` is in ``table``, and a few others: an exact join after this one shuffles little else. ``left_anti`` gives the rest.

    Every task gets a bitmap of the hashes of the table's keys. Its size is fixed, so it does not depend on how many they are; the more there
    are, the more other rows pass."""
    hashed = F.xxhash64(key)
    block, bit = F.pmod(hashed, F.lit(BLOCKS)), F.shiftrightunsigned(hashed, 49)
    bitmap = table.select(block.alias("__block"), bit.alias("bit")).groupBy("__block").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmap), (block == F.col("__block")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), how)


def looked_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` by ``key``, shuffling only the rows that probably have a match. Write ``table`` before, as it is read twice."""
    found = likely_matches(rows, key, table).join(table, key, how)
    return found.unionByName(likely_matches(rows, key, table, "left_anti"), allowMissingColumns=True) if how == "left" else found
