"""Comparing two runs of a table key by key, as bags of full rows.

Duplicate keys occur in both runs, so rows are never paired one to one. Instead both runs are
unioned with a side marker and grouped by key and row fingerprint (a 128-bit hash of every
column and of which columns are NULL, see ``operators.fingerprint``), which yields each distinct
row with its multiplicity in the old and new run in a single shuffle that moves 16 bytes per row
instead of the row. A second aggregation per key then decides the key's status. Partial aggregation on
each task keeps a hot key from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.operators.fingerprint import fingerprint

STATUSES = ("added", "removed", "changed", "unchanged")


def key_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key value (NULL is one key): key, status, old_rows, new_rows."""
    cols = old.columns
    new = new.select(*cols)
    tagged = old.select(key, fingerprint(old).alias("_fp"), F.lit(1).alias("_o"), F.lit(0).alias("_w")).unionByName(
        new.select(key, fingerprint(new).alias("_fp"), F.lit(0).alias("_o"), F.lit(1).alias("_w"))
    )
    per_row = tagged.groupBy(key, "_fp").agg(F.sum("_o").alias("_no"), F.sum("_w").alias("_nw"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_no").cast("bigint").alias("old_rows"),
        F.sum("_nw").cast("bigint").alias("new_rows"),
        F.max((F.col("_no") != F.col("_nw")).cast("int")).alias("_diff"),
    )
    status = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("_diff") == 1, "changed")
        .otherwise("unchanged")
    )
    return per_key.select(key, status.alias("status"), "old_rows", "new_rows")


def status_counts(changes: DataFrame) -> DataFrame:
    """Keys per status, every status present (zero allowed)."""
    spark = changes.sparkSession
    labels = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = changes.groupBy("status").agg(F.count(F.lit(1)).alias("n_keys"))
    return labels.join(counts, "status", "left").select(
        "status", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys")
    )


def column_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Values that differ between two versions of a table, by key and column: id, column_name, change, old_values and new_values.

    Values are the distinct non-NULL ones of all rows of a key, as text in ascending order, so repeats and the order of rows do not
    matter. Rows without a key are left out. Both versions are grouped by the key together, in one shuffle.
    """
    columns = old.columns
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True))).where(F.col(key).isNotNull())
    values = lambda c, is_new: F.array_sort(F.collect_set(F.when(F.col("_new") == is_new, F.col(c).cast("string"))))
    grouped = both.groupBy(F.col(key).alias("id")).agg(
        F.bool_or(~F.col("_new")).alias("_was"), F.bool_or("_new").alias("_is"),
        *[F.struct(F.lit(c).alias("column_name"), values(c, False).alias("old_values"), values(c, True).alias("new_values")).alias(f"_{i}")
          for i, c in enumerate(columns)])
    change = F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed").otherwise("changed")
    differing = F.filter(F.array(*[f"_{i}" for i in range(len(columns))]), lambda x: x["old_values"] != x["new_values"])
    return grouped.select("id", change.alias("change"), F.explode(differing).alias("_c")).select(
        "id", "_c.column_name", "change", "_c.old_values", "_c.new_values")
