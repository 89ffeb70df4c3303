"""Reference checks between tables: orphans, broken parents, join sizes and reconciliation.

Design for scale: the child side is first collapsed to one row per key with its row count.
Partial aggregation on each task folds a hot key (a master holding a tenth of all releases)
into one row before anything is shuffled, and NULL keys never enter a shuffle at all - they
are counted in the same pass instead of piling up in the one partition NULL hashes to. The
anti join then sees each key once, and adaptive execution picks broadcast or sort-merge from
the real sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.text import blank

_K = "_key"
_N = "_n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_counts(child: DataFrame, fk) -> DataFrame:
    """Rows per non-NULL key value: (_key, _n)."""
    return (
        child.where(_col(fk).isNotNull())
        .groupBy(_col(fk).alias(_K))
        .agg(F.count(F.lit(1)).alias(_N))
    )


def parent_keys(parent: DataFrame, pk) -> DataFrame:
    """Non-NULL parent key values (repeats do not matter to an anti join)."""
    return parent.select(_col(pk).alias(_K)).where(F.col(_K).isNotNull())


def orphan_key_counts(child: DataFrame, fk, parent: DataFrame, pk) -> DataFrame:
    """(_key, _n) for every non-NULL child key that no parent row carries."""
    return key_counts(child, fk).join(parent_keys(parent, pk), _K, "left_anti")


def reference_profile(child: DataFrame, fk, parent: DataFrame, pk,
                      names=("null_keys", "orphan_rows", "orphan_keys")) -> DataFrame:
    """One row: child rows with a NULL key, orphan rows with a non-NULL key, distinct orphan keys.

    The child is read once: NULL keys form a group of their own, which is one row per task when it is shuffled."""
    known = parent_keys(parent, pk).distinct().withColumn("_known", F.lit(True))
    counts = child.groupBy(_col(fk).alias(_K)).agg(F.count(F.lit(1)).alias(_N)).join(known, _K, "left")
    null, orphan = F.col(_K).isNull(), F.col(_K).isNotNull() & F.col("_known").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col(_N))), F.lit(0)).cast("bigint")
    null_name, rows_name, keys_name = names
    return counts.agg(total(null).alias(null_name), total(orphan).alias(rows_name), F.count_if(orphan).alias(keys_name))


def orphans_nullable(child: DataFrame, fk, parent: DataFrame, pk, name: str = "orphan_rows") -> DataFrame:
    """Child rows whose non-NULL key has no parent; NULL keys are skipped."""
    return orphan_key_counts(child, fk, parent, pk).agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias(name)
    )


def orphans_required(child: DataFrame, fk, parent: DataFrame, pk, name: str = "orphan_rows") -> DataFrame:
    """Child rows with no parent, NULL keys counted as orphans."""
    prof = reference_profile(child, fk, parent, pk)
    return prof.select((F.col("null_keys") + F.col("orphan_rows")).alias(name))


def orphan_profile(child: DataFrame, fk, parent: DataFrame, pk,
                   names=("orphan_rows", "orphan_keys")) -> DataFrame:
    """Orphan rows (non-NULL keys only) and distinct orphan keys."""
    rows_name, keys_name = names
    return orphan_key_counts(child, fk, parent, pk).agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias(rows_name),
        F.count(F.lit(1)).alias(keys_name),
    )


def bridge_profile(bridge: DataFrame, fk: str, text: str, parent: DataFrame, pk: str,
                   names=("rows", "null_keys", "blank_texts", "orphan_rows", "repeated_pairs")) -> DataFrame:
    """One row about a bridge table of keys and texts: rows, NULL keys, blank texts, rows whose key has no parent
    (NULL keys included) and (key, text) pairs in two or more rows.

    The bridge is read and shuffled by its pairs once, and its keys meet those of the parent once. After
    grouping, a NULL or hot key is one row per text, then one row."""
    pairs = bridge.groupBy(_col(fk).alias(_K), _col(text).alias("_text")).agg(F.count(F.lit(1)).alias(_N))
    keys = pairs.groupBy(_K).agg(
        F.sum(_N).alias(_N), F.sum(F.when(blank("_text"), F.col(_N)).otherwise(0)).alias("_blank"), F.count_if(F.col(_N) > 1).alias("_pairs"))
    known = parent_keys(parent, pk).distinct().withColumn("_known", F.lit(True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    n, missing = F.col(_N), F.col("_known").isNull()
    columns = [n, F.when(F.col(_K).isNull(), n), F.col("_blank"), F.when(missing, n), F.col("_pairs")]
    return keys.join(known, _K, "left").agg(*[total(c).alias(name) for c, name in zip(columns, names, strict=True)])


def orphan_rows(child: DataFrame, fk, parent: DataFrame, pk, include_null: bool) -> DataFrame:
    """The child rows themselves whose key has no parent.

    Rows with a NULL key never enter the join: they are orphans (or skipped) by definition, and
    routing them through the shuffle would pile them all into the one partition NULL hashes to.
    """
    present = child.where(_col(fk).isNotNull())
    missing = present.join(parent_keys(parent, pk), _col(fk) == F.col(_K), "left_anti")
    if include_null:
        return missing.unionByName(child.where(_col(fk).isNull()))
    return missing


def top_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str, owner: str,
                k: int = 25, names=("n_rows", "names_sample", "owners_sample")) -> DataFrame:
    """Missing keys ranked by how many child rows point at them, with their names and owners.

    Only the k winning keys are enriched: the ranking runs on per-key counts, and the name and
    owner sets are collected after a broadcast semi join against those k keys, whose size is
    bounded by k. Names: distinct non-NULL values sorted by code point, NULL when none. Owners:
    distinct values ascending, one NULL element last when a NULL owner occurs.
    """
    n_name, names_name, owners_name = names
    ranked = (
        orphan_key_counts(child, fk, parent, pk)
        .orderBy(F.col(_N).desc(), F.col(_K).asc())
        .limit(k)
    )
    picked = child.join(F.broadcast(ranked), _col(fk) == F.col(_K), "inner")
    names_set = F.array_sort(F.collect_set(_col(name)))
    owners_set = F.array_sort(F.collect_set(_col(owner)))
    has_null_owner = F.max(_col(owner).isNull().cast("int")) > 0
    return picked.groupBy(F.col(_K).alias(fk)).agg(
        F.first(_N).alias(n_name),
        F.when(F.size(names_set) > 0, names_set).alias(names_name),
        F.when(has_null_owner, F.concat(owners_set, F.array(F.lit(None).cast(child.schema[owner].dataType))))
        .otherwise(owners_set).alias(owners_name),
    )


def broken_parents(df: DataFrame, id_col: str, parent_col: str, name: str = "broken_parent_refs") -> DataFrame:
    """Distinct non-NULL parent ids that no row of the same table carries as its id."""
    parents = df.select(F.col(parent_col).alias(_K)).where(F.col(_K).isNotNull()).distinct()
    return parents.join(parent_keys(df, id_col), _K, "left_anti").agg(F.count(F.lit(1)).alias(name))


def join_cardinality(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None,
                     name: str = "join_rows") -> DataFrame:
    """Rows an inner equi-join would produce, without producing them.

    Both sides are reduced to counts per key and the products summed, so repeated keys
    multiply exactly as in the join, while a hot key costs one row instead of its square.
    """
    right_key = right_key or left_key
    l_counts = key_counts(left, left_key)
    r_counts = key_counts(right, right_key).withColumnRenamed(_N, "_m")
    return l_counts.join(r_counts, _K).agg(
        F.coalesce(F.sum(F.col(_N) * F.col("_m")), F.lit(0)).cast("bigint").alias(name)
    )


def reconcile_cardinality(detail: DataFrame, key: str, summary: DataFrame,
                          names=("distinct_in_detail", "rows_in_summary")) -> DataFrame:
    """The detail table's distinct non-NULL key count beside the summary's row count."""
    d_name, s_name = names
    return detail.agg(F.count_distinct(key).alias(d_name)).crossJoin(
        summary.agg(F.count(F.lit(1)).alias(s_name))
    )


def reconcile_counts(detail: DataFrame, key: str, id_col: str, summary: DataFrame, stored: str,
                     cap: int | None = None, name: str = "mismatches") -> DataFrame:
    """Summary rows whose stored count differs from the recomputed distinct ids, up to a cap if one is given.

    Keys absent from the detail and NULL stored counts are not mismatches. The cap is applied
    as a limit under the count, so at most ``cap`` mismatching rows are ever collected.
    """
    recomputed = (
        detail.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(_K))
        .agg(F.count_distinct(id_col).alias("_fresh"))
    )
    stored_rows = summary.select(F.col(key).alias(_K), F.col(stored).alias("_stored"))
    bad = (
        stored_rows.join(recomputed, _K)
        .where(F.col("_stored").isNotNull() & (F.col("_stored") != F.col("_fresh")))
    )
    if cap is not None:
        bad = bad.limit(cap)
    return bad.agg(F.count(F.lit(1)).alias(name))
