"""Previews and random samples for human inspection.

All of them are top-k plans: ``orderBy`` directly followed by ``limit`` becomes Spark's
``TakeOrderedAndProject``, where every task keeps only its best n rows and the driver merges
at most n rows per task - no full sort and no shuffle of the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.ordering import random_order_key
from groovelake.functions.text import blank


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def preview(df: DataFrame, condition: Column, show, n: int) -> DataFrame:
    """Up to n rows matching a condition, in a total order of the shown columns."""
    cols = [_col(c) for c in show]
    return df.where(condition).select(*cols).orderBy(*[c.asc_nulls_first() for c in cols]).limit(n)


def blank_rows(df: DataFrame, col: str, show, n: int = 50) -> DataFrame:
    """Rows whose text is NULL, empty or only white space."""
    return preview(df, blank(col), show, n)


def present_rows(df: DataFrame, col: str, show, n: int = 25) -> DataFrame:
    """Rows where a column has a value, such as labels with a parent."""
    return preview(df, _col(col).isNotNull(), show, n)


def random_rows(df: DataFrame, condition: Column, show, n: int = 10, seed: int | None = None) -> DataFrame:
    """n candidate rows drawn at random without replacement (fewer if fewer exist).

    Every row gets a hash key from the seed and its position-independent content plus a
    per-row random tie-breaker, so repeated rows are drawn as often as they are stored.
    """
    cols = [_col(c) for c in show]
    key = random_order_key(cols, seed)
    return (
        df.where(condition)
        .select(*cols, key.alias("_key"), F.rand(seed).alias("_tie"))
        .orderBy("_key", "_tie")
        .limit(n)
        .drop("_key", "_tie")
    )


def range_sample(df: DataFrame, col: str, lo, hi, show, n: int = 10, seed: int | None = None) -> DataFrame:
    """n random rows whose column lies in an inclusive range."""
    return random_rows(df, _col(col).between(lo, hi), show, n, seed)


def systematic_sample(df: DataFrame, key: str, modulus: int, show, n: int = 10,
                      seed: int | None = None) -> DataFrame:
    """n random rows among those whose key is a non-NULL multiple of the modulus."""
    k = _col(key)
    return random_rows(df, k.isNotNull() & (F.pmod(k, F.lit(modulus)) == 0), show, n, seed)
