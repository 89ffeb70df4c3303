"""Fast estimates for monitoring: distinct counts, heavy hitters and quantiles.

All three are single-pass aggregates with bounded state per task: HyperLogLog sketches,
per-value counters merged map-side, and Greenwald-Khanna quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_k: int = 14, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values.

    Uses the DataSketches HLL sketch with 2^lg_k buckets (relative standard error about
    1.04 / 2^(lg_k/2), 0.8% at the default). Each task builds a sketch of a few kilobytes and
    the driver merges one sketch per task.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(name))


def heavy_hitters(df: DataFrame, col: str, min_share: float, names=("value", "share")) -> DataFrame:
    """Values whose share of all rows is at least ``min_share``, with that share.

    Counts are merged map-side, so each task ships one counter per value it saw and a value
    holding a third of all rows costs one row per task. The shares are exact, which is within
    any error bound an estimate would be allowed.
    """
    value_name, share_name = names
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.groupBy(F.col(col).alias(value_name)).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(total)
        .select(value_name, (F.col("_n") / F.col("_total")).alias(share_name))
        .where(F.col(share_name) >= min_share)
    )


def quantiles(df: DataFrame, col: str, qs, accuracy: int = 10000,
              names=("q", "value")) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy); q = 1.0 is the exact maximum."""
    q_name, v_name = names
    inner = [q for q in qs if q < 1.0]
    aggs = [F.max(col).cast("double").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(col, list(inner), accuracy).alias("_p"))
    row = df.agg(*aggs)
    parts = [
        F.struct(F.lit(float(q)).alias(q_name),
                 (F.col("_max") if q >= 1.0 else F.col("_p")[inner.index(q)].cast("double")).alias(v_name))
        for q in qs
    ]
    return row.select(F.explode(F.array(*parts)).alias("_s")).select(f"_s.{q_name}", f"_s.{v_name}")
