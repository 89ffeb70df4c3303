"""Whole-catalogue profiles and growth monitoring across every table of a run.

Each table is scanned once per job: its metrics are fused into one aggregate and unpivoted to
rows afterwards, and the per-table results (one row each, or one per column) are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from groovelake.operators import integrity as I
from groovelake.operators.fingerprint import distinct_row_count
from groovelake.operators import profile as P
from groovelake.operators import sketches as K
from groovelake.plans import sql_text as q
from groovelake.plans import warehouse as W
from groovelake.schemas import CATALOGUE, ENTITY_KEYS
from groovelake.sources.catalog import Catalogue

PROFILED_TABLES = [
    "artists", "artist_aliases", "artist_memberships", "record_labels", "masters", "releases",
    "releases_prev", "collection_entries", "label_release_counts",
]

# (child table, child column, parent table, parent column) of every reference in the catalogue.
REFERENCES = [
    ("artist_aliases", "artist_id", "artists", "artist_id"),
    ("artist_aliases", "alias_id", "artists", "artist_id"),
    ("artist_memberships", "group_id", "artists", "artist_id"),
    ("artist_memberships", "member_id", "artists", "artist_id"),
    ("record_labels", "parent_label_id", "record_labels", "label_id"),
    ("masters", "main_release_id", "releases", "release_id"),
    ("collection_entries", "release_id", "releases", "release_id"),
    ("releases", "master_id", "masters", "master_id"),
]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_null_profile(spark: SparkSession, run_dir: str, tables=None) -> DataFrame:
    """Rows and NULLs of every column of every catalogue table, one pass per table."""
    cat = Catalogue(spark, run_dir)
    return _union([P.column_nulls_long(cat.table(t), t) for t in tables or PROFILED_TABLES])


def column_blank_profile(spark: SparkSession, run_dir: str, tables=None) -> DataFrame:
    """Blank and white-space-only values of every text column of every catalogue table."""
    cat = Catalogue(spark, run_dir)
    frames = []
    for t in tables or PROFILED_TABLES:
        text_cols = [f.name for f in CATALOGUE[t].fields if isinstance(f.dataType, StringType)]
        frames.append(P.column_blanks_long(cat.table(t), t, text_cols))
    return _union(frames)


def entity_duplicate_keys(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per entity table: repeated keys, surplus rows, largest repeat and exact repeated rows."""
    cat = Catalogue(spark, run_dir)
    frames = []
    for table, key in ENTITY_KEYS.items():
        df = cat.table(table)
        n = F.col("_n")
        groups = P.key_groups(df, [key]).agg(
            F.count_if(n > 1).alias("duplicate_keys"),
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("_rows"),
            F.count(F.lit(1)).alias("_groups"),
            F.max(F.when(n > 1, n)).alias("max_repeat"),
        )
        distinct_rows = distinct_row_count(df, "_distinct")
        frames.append(groups.crossJoin(distinct_rows).select(
            F.lit(table).alias("table_name"), "duplicate_keys",
            (F.col("_rows") - F.col("_groups")).alias("surplus_rows"), "max_repeat",
            (F.col("_rows") - F.col("_distinct")).alias("exact_repeat_rows"),
        ))
    return _union(frames)


ENTITY_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {q.cnt('n > 1')} AS duplicate_keys,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows,
       CAST(max(n) FILTER (WHERE n > 1) AS BIGINT) AS max_repeat,
       (SELECT CAST(count(*) AS BIGINT) FROM {t}) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t}))
         AS exact_repeat_rows
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})"""
    for t, k in ENTITY_KEYS.items()
)


def reference_matrix(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every reference between catalogue tables: NULL keys, orphan rows and orphan keys."""
    cat = Catalogue(spark, run_dir)
    frames = [
        I.reference_profile(cat.table(child), col, cat.table(parent), pcol).select(
            F.lit(f"{child}.{col}").alias("reference"), "null_keys", "orphan_rows", "orphan_keys"
        )
        for child, col, parent, pcol in REFERENCES
    ]
    return _union(frames)


REFERENCE_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS reference, {q.cnt(f'{col} IS NULL')} AS null_keys,
       {q.cnt(f'{col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)')} AS orphan_rows,
       CAST(count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT)
         AS orphan_keys
FROM {c}"""
    for c, col, p, pc in REFERENCES
)


def _text_columns(table: str):
    return [f.name for f in CATALOGUE[table].fields if isinstance(f.dataType, StringType)]


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"{q.cnt(f'{c} IS NULL')} AS null_count FROM {t}"
    for t in PROFILED_TABLES for c in CATALOGUE[t].fieldNames()
)

COLUMN_BLANK_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {q.cnt(q.blank(c))} AS blank_count, "
    f"{q.cnt(f'length({c}) > 0 AND ' + q.blank(c) + f' AND {c} IS NOT NULL')} AS whitespace_only FROM {t}"
    for t in PROFILED_TABLES for c in _text_columns(t)
)


# ---- growth monitoring -------------------------------------------------------------------

def approx_distinct_ids(spark: SparkSession, run_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct keys per entity table (about 0.8% standard error)."""
    cat = Catalogue(spark, run_dir)
    return _union([
        K.approx_distinct(cat.table(t), k, lg_k).select(F.lit(t).alias("table_name"), "approx_distinct")
        for t, k in ENTITY_KEYS.items()
    ])


def approx_label_heavy_hitters(spark: SparkSession, run_dir: str, min_share: float = 0.01) -> DataFrame:
    """Normalised labels holding at least ``min_share`` of all label mentions."""
    bridge = W.build_release_labels(Catalogue(spark, run_dir).releases)
    return K.heavy_hitters(bridge, "label_norm", min_share, names=("label_norm", "share"))


def master_size_quantiles(spark: SparkSession, run_dir: str, qs=(0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """Quantiles of distinct releases per master id, a measure of skew."""
    releases = Catalogue(spark, run_dir).releases
    sizes = (
        releases.where(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(F.count_distinct("release_id").alias("n"))
    )
    return K.quantiles(sizes, "n", qs, names=("q", "releases_per_master"))


APPROX_LABEL_HEAVY_HITTERS_SQL = f"""
SELECT label_norm, count(*) / (SELECT count(*) FROM ({W.RELEASE_LABELS_SQL})) AS share
FROM ({W.RELEASE_LABELS_SQL}) GROUP BY label_norm
HAVING count(*) / (SELECT count(*) FROM ({W.RELEASE_LABELS_SQL})) >= 0.01
"""
