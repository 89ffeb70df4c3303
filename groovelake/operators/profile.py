"""Profiles: counts of rows, keys, NULLs, blanks and repeats.

Each ``m_*`` helper returns an aggregate Column, so a job can fuse any number of metrics over
one table into a single ``agg`` - one scan, one partial aggregation per task and a one-row
result - instead of scanning the table once per metric. The operators below are the common
combinations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.text import blank, whitespace_only


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- aggregate metrics -------------------------------------------------------------------

def m_rows() -> Column:
    """All rows, repeats included."""
    return F.count(F.lit(1))


def m_nulls(c) -> Column:
    """Rows where the column is NULL."""
    return F.count_if(_col(c).isNull())


def m_present(c) -> Column:
    """Rows where the column is not NULL."""
    return F.count_if(_col(c).isNotNull())


def m_blanks(c) -> Column:
    """Rows where the text is NULL or only white space."""
    return F.count_if(blank(c))


def m_filled(c) -> Column:
    """Rows where the text is neither NULL nor only white space."""
    return F.count_if(~blank(c))


def m_whitespace_only(c) -> Column:
    """Rows where the text is non-empty and only white space."""
    return F.count_if(whitespace_only(c))


def m_distinct(c) -> Column:
    """Exact count of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def m_non_positive(c) -> Column:
    """Non-NULL values of zero or less."""
    c = _col(c)
    return F.count_if(c.isNotNull() & (c <= 0))


def m_invalid(c, invalid) -> Column:
    """Non-NULL values for which ``invalid(column)`` holds."""
    c = _col(c)
    return F.count_if(c.isNotNull() & invalid(c))


def m_any_null(cols) -> Column:
    """Rows where at least one of the columns is NULL; each row counted once."""
    return F.count_if(reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols]))


def fused(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """One-row DataFrame of named aggregate metrics computed in a single pass."""
    return df.agg(*[expr.alias(name) for name, expr in metrics.items()])


# ---- operators ---------------------------------------------------------------------------

def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return fused(df, {name: m_rows()})


def key_profile(df: DataFrame, key: str, names=("rows", "distinct_ids", "null_ids")) -> DataFrame:
    """Rows, exact distinct non-NULL keys and NULL keys."""
    rows, distinct, nulls = names
    return fused(df, {rows: m_rows(), distinct: m_distinct(key), nulls: m_nulls(key)})


def null_profile(df: DataFrame, cols, prefix: str = "null_") -> DataFrame:
    return fused(df, {f"{prefix}{c}": m_nulls(c) for c in cols})


def blank_profile(df: DataFrame, cols, prefix: str = "empty_") -> DataFrame:
    return fused(df, {f"{prefix}{c}": m_blanks(c) for c in cols})


def incomplete_edges(df: DataFrame, endpoints, name: str = "edges_with_missing_id") -> DataFrame:
    return fused(df, {name: m_any_null(endpoints)})


def presence_profile(df: DataFrame, id_cols=(), text_cols=(), prefix: str = "with_") -> DataFrame:
    """Rows where optional fields are filled: ids present, text present and not blank.

    A parser that silently drops an optional element shows up here as a count of zero.
    """
    metrics = {"rows": m_rows()}
    metrics.update({f"{prefix}{c}": m_present(c) for c in id_cols})
    metrics.update({f"{prefix}{c}": m_filled(c) for c in text_cols})
    return fused(df, metrics)


def domain_violations(df: DataFrame, col: str, invalid, name: str | None = None) -> DataFrame:
    """Non-NULL values for which ``invalid(column)`` holds, such as ids of zero or less."""
    return fused(df, {name or f"invalid_{col}": m_invalid(col, invalid)})


def key_groups(df: DataFrame, keys) -> DataFrame:
    """Row count per key value (NULL forms its own group). Partial aggregation on each task
    collapses a hot key before the shuffle, so a key holding a third of the rows costs no more
    than any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def entity_profile(df: DataFrame, key: str, row_flags: dict[str, Column] | None = None,
                   names=("rows", "null_ids", "distinct_ids", "dup_ids")) -> DataFrame:
    """Rows, NULL keys, distinct non-NULL keys and non-NULL keys carried by two or more rows,
    plus a count of rows for each named boolean flag, in one shuffle on the key.

    Counting distinct keys and finding repeated keys both need the rows grouped by key; doing
    them separately shuffles the table's key column twice. Here rows are grouped by key once
    (partial aggregation keeps a hot key to one row per task), each flag is summed within its
    key, and a final one-row aggregate adds up the groups. A NULL flag counts as false.
    """
    rows, nulls, distinct, dups = names
    flags = row_flags or {}
    k, n = F.col("_k"), F.col("_n")
    groups = df.groupBy(_col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(flag, F.lit(False))).alias(f"_f{i}") for i, flag in enumerate(flags.values())],
    )
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(rows),
        F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).cast("bigint").alias(nulls),
        F.count_if(k.isNotNull()).alias(distinct),
        F.count_if(k.isNotNull() & (n > 1)).alias(dups),
        *[F.coalesce(F.sum(f"_f{i}"), F.lit(0)).cast("bigint").alias(name) for i, name in enumerate(flags)],
    )


def duplicate_keys(df: DataFrame, keys, name: str = "duplicate_keys") -> DataFrame:
    """Number of key values occurring in more than one row (groups, not surplus rows)."""
    return key_groups(df, keys).agg(F.count_if(F.col("_n") > 1).alias(name))


def duplicate_distribution(df: DataFrame, keys, names=("duplicate_keys", "max_dupes")) -> DataFrame:
    """Repeated key values and the largest repeat; the largest is NULL when nothing repeats."""
    repeated, largest = names
    n = F.col("_n")
    return key_groups(df, keys).agg(
        F.count_if(n > 1).alias(repeated), F.max(F.when(n > 1, n)).alias(largest)
    )


def duplicate_ratio(df: DataFrame, keys, names=("rows", "distinct_pairs", "dup_ratio")) -> DataFrame:
    """Rows, distinct key tuples (a NULL field is a value) and rows per tuple.

    ``count(DISTINCT a, b)`` would skip tuples with a NULL field; counting the struct keeps
    them. The ratio is NULL on an empty table.
    """
    rows, pairs, ratio = names
    agg = df.agg(
        m_rows().alias(rows),
        F.count_distinct(F.struct(*[_col(k) for k in keys])).alias(pairs),
    )
    return agg.withColumn(ratio, F.try_divide(F.col(rows).cast("double"), F.col(pairs)))


def distinct_view(df: DataFrame, columns=None) -> DataFrame:
    """Exact repeated rows removed; every listed column takes part, NULL equal to NULL."""
    return (df.select(*columns) if columns else df).distinct()


def stable_view(df: DataFrame, columns=None) -> DataFrame:
    """Expose a table under a stable projection, shielding readers from physical changes."""
    return df.select(*columns) if columns else df


def column_nulls_long(df: DataFrame, table: str) -> DataFrame:
    """Per column of one table: rows and NULLs, from one fused pass, unpivoted to rows."""
    cols = df.columns
    wide = fused(df, {"n_rows": m_rows(), **{f"c{i}": m_nulls(c) for i, c in enumerate(cols)}})
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                  for i, c in enumerate(cols)])
    ).alias("s")
    return wide.select(F.lit(table).alias("table_name"), "n_rows", stack).select(
        "table_name", "s.column_name", "n_rows", "s.null_count"
    )


def column_blanks_long(df: DataFrame, table: str, text_cols) -> DataFrame:
    """Per text column of one table: blank values and white-space-only values, one pass."""
    metrics = {}
    for i, c in enumerate(text_cols):
        metrics[f"b{i}"] = m_blanks(c)
        metrics[f"w{i}"] = m_whitespace_only(c)
    wide = fused(df, metrics)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("blank_count"),
                           F.col(f"w{i}").alias("whitespace_only"))
                  for i, c in enumerate(text_cols)])
    ).alias("s")
    return wide.select(F.lit(table).alias("table_name"), stack).select(
        "table_name", "s.column_name", "s.blank_count", "s.whitespace_only"
    )
