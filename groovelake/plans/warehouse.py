"""Derived warehouse tables of a run: the artist name map and the release bridges.

The bridges turn multi-valued text fields of releases (artists, labels, styles, genres, each a
list joined by ', ') into one row per release and item. They are narrow transformations - a
split and an explode inside each task - followed at most by one ``distinct``; only the label
summary aggregates. The summary counts distinct releases per label through Spark's distinct
aggregation plan, which first shuffles by (label, release) and then merges partial counts per
label, so the hot label found on a tenth of all releases never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.text import list_items, norm
from groovelake.plans import sql_text as q
from groovelake.schemas import WAREHOUSE
from groovelake.session import fresh_folder, join_path
from groovelake.sources.catalog import Catalogue, typed_scan


def explode_list(df: DataFrame, id_col: str, list_col: str, item_name: str) -> DataFrame:
    """One row per (id, item) of a multi-valued text field; rows with a NULL id are dropped.

    A repeated source row and an item listed twice both give repeated output rows.
    """
    return df.where(F.col(id_col).isNotNull()).select(
        id_col, F.explode(list_items(list_col)).alias(item_name)
    )


def build_artist_name_map(artists: DataFrame) -> DataFrame:
    """Distinct (normalised name, artist id) pairs; one name may map to several ids."""
    return (
        artists.where(F.col("artist_id").isNotNull())
        .select(norm("name").alias("norm_name"), "artist_id")
        .where(F.length("norm_name") > 0)
        .distinct()
    )


def build_release_artists(releases: DataFrame) -> DataFrame:
    """Distinct (release id, normalised artist name) pairs."""
    items = explode_list(releases, "release_id", "artists", "_item")
    return items.select("release_id", norm("_item").alias("artist_norm")).distinct()


def build_release_labels(releases: DataFrame) -> DataFrame:
    """Every label mention per release, raw (trimmed) and normalised; repeats are kept."""
    items = explode_list(releases, "release_id", "labels", "label_name")
    return items.select("release_id", "label_name", norm("label_name").alias("label_norm"))


def build_label_release_counts(release_labels: DataFrame) -> DataFrame:
    """Per normalised label: the smallest spelling and the number of distinct releases."""
    return release_labels.groupBy("label_norm").agg(
        F.min("label_name").alias("label_name_sample"),
        F.count_distinct("release_id").alias("n_total_releases"),
    )


def _build_item_bridge(releases: DataFrame, list_col: str, item: str) -> DataFrame:
    items = explode_list(releases, "release_id", list_col, item)
    return items.select("release_id", item, norm(item).alias(f"{item}_norm")).distinct()


def build_release_styles(releases: DataFrame) -> DataFrame:
    """Distinct (release id, style) with the style's normalised form."""
    return _build_item_bridge(releases, "styles", "style")


def build_release_genres(releases: DataFrame) -> DataFrame:
    """Distinct (release id, genre) with the genre's normalised form."""
    return _build_item_bridge(releases, "genres", "genre")


def build_all(artists: DataFrame, releases: DataFrame) -> dict[str, DataFrame]:
    """All six warehouse tables of a run, as lazy DataFrames."""
    labels = build_release_labels(releases)
    return {
        "artist_name_map": build_artist_name_map(artists),
        "release_artists": build_release_artists(releases),
        "release_labels": labels,
        "label_release_counts": build_label_release_counts(labels),
        "release_styles": build_release_styles(releases),
        "release_genres": build_release_genres(releases),
    }


def write_table(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """Write one warehouse table; an existing table is never overwritten."""
    path = join_path(warehouse_dir, name)
    df.select(*WAREHOUSE[name].fieldNames()).write.mode("errorifexists").parquet(path)
    return path


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    return typed_scan(spark, join_path(warehouse_dir, name), WAREHOUSE[name])


def write_warehouse(spark: SparkSession, tables: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Write the given warehouse tables and report the rows each holds when read back.

    The label summary is computed from the label bridge as written, so the bridge is not
    derived twice.
    """
    for name, df in tables.items():
        if name == "label_release_counts" and "release_labels" in tables:
            continue
        write_table(df, warehouse_dir, name)
    if "label_release_counts" in tables and "release_labels" in tables:
        labels = read_table(spark, warehouse_dir, "release_labels")
        write_table(build_label_release_counts(labels), warehouse_dir, "label_release_counts")
    counts = None
    for name in tables:
        one = read_table(spark, warehouse_dir, name).agg(F.count(F.lit(1)).alias("n_rows"))
        one = one.select(F.lit(name).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---- jobs over a run folder --------------------------------------------------------------

def _build_and_store(spark: SparkSession, run_dir: str, name: str, warehouse_dir: str | None) -> DataFrame:
    cat = Catalogue(spark, run_dir)
    tables = build_all(cat.artists, cat.releases)
    warehouse_dir = warehouse_dir or fresh_folder(spark, "warehouse")
    if name == "label_release_counts":
        write_table(tables["release_labels"], warehouse_dir, "release_labels")
        labels = read_table(spark, warehouse_dir, "release_labels")
        write_table(build_label_release_counts(labels), warehouse_dir, name)
    else:
        write_table(tables[name], warehouse_dir, name)
    return read_table(spark, warehouse_dir, name)


def artist_name_map_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the artist name map of a run, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "artist_name_map", warehouse_dir)


def release_artists_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the release-to-artist bridge, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "release_artists", warehouse_dir)


def release_labels_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the label-mention bridge, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "release_labels", warehouse_dir)


def label_release_counts_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the per-label release summary, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "label_release_counts", warehouse_dir)


def release_styles_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the release-to-style bridge, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "release_styles", warehouse_dir)


def release_genres_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the release-to-genre bridge, write it to the warehouse folder, return it."""
    return _build_and_store(spark, run_dir, "release_genres", warehouse_dir)


def warehouse_build_job(spark: SparkSession, run_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and write all six warehouse tables of a run; rows written per table.

    Writing refuses an existing table, so rerunning into the same warehouse folder fails
    instead of mixing two builds.
    """
    cat = Catalogue(spark, run_dir)
    warehouse_dir = warehouse_dir or fresh_folder(spark, "warehouse")
    return write_warehouse(spark, build_all(cat.artists, cat.releases), warehouse_dir)


# ---- reference SQL (DuckDB, over views named after the catalogue tables) -----------------

ARTIST_NAME_MAP_SQL = f"""
SELECT DISTINCT {q.norm('name')} AS norm_name, artist_id
FROM artists
WHERE artist_id IS NOT NULL AND length({q.norm('name')}) > 0
"""

RELEASE_ARTISTS_SQL = f"""
SELECT DISTINCT release_id, {q.norm('item')} AS artist_norm
FROM (SELECT release_id, unnest({q.items('artists')}) AS item FROM releases WHERE release_id IS NOT NULL)
"""

RELEASE_LABELS_SQL = f"""
SELECT release_id, item AS label_name, {q.norm('item')} AS label_norm
FROM (SELECT release_id, unnest({q.items('labels')}) AS item FROM releases WHERE release_id IS NOT NULL)
"""

LABEL_RELEASE_COUNTS_SQL = f"""
SELECT label_norm, min(label_name) AS label_name_sample,
       CAST(count(DISTINCT release_id) AS BIGINT) AS n_total_releases
FROM ({RELEASE_LABELS_SQL}) AS b
GROUP BY label_norm
"""

RELEASE_STYLES_SQL = f"""
SELECT DISTINCT release_id, item AS style, {q.norm('item')} AS style_norm
FROM (SELECT release_id, unnest({q.items('styles')}) AS item FROM releases WHERE release_id IS NOT NULL)
"""

RELEASE_GENRES_SQL = f"""
SELECT DISTINCT release_id, item AS genre, {q.norm('item')} AS genre_norm
FROM (SELECT release_id, unnest({q.items('genres')}) AS item FROM releases WHERE release_id IS NOT NULL)
"""

WAREHOUSE_ROW_COUNTS_SQL = f"""
SELECT 'artist_name_map' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({ARTIST_NAME_MAP_SQL})
UNION ALL SELECT 'release_artists', CAST(count(*) AS BIGINT) FROM ({RELEASE_ARTISTS_SQL})
UNION ALL SELECT 'release_labels', CAST(count(*) AS BIGINT) FROM ({RELEASE_LABELS_SQL})
UNION ALL SELECT 'label_release_counts', CAST(count(*) AS BIGINT) FROM ({LABEL_RELEASE_COUNTS_SQL})
UNION ALL SELECT 'release_styles', CAST(count(*) AS BIGINT) FROM ({RELEASE_STYLES_SQL})
UNION ALL SELECT 'release_genres', CAST(count(*) AS BIGINT) FROM ({RELEASE_GENRES_SQL})
"""
