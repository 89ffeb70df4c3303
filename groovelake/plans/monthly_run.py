"""Publishing a month: clean tables, their warehouse tables and the audit report as one run, and names that follow it.

A month is one commit. Its catalogue tables, the warehouse tables built from them, the rows set aside and the row counts
become readable together, and the active pointer moves past all of them at once, forwards or back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovelake.functions.text import blank
from groovelake.operators import integrity as I
from groovelake.operators import profile as P
from groovelake.operators.fingerprint import fingerprint
from groovelake.plans import audits as A
from groovelake.plans import report as R
from groovelake.plans import warehouse as W
from groovelake.plans.xml_jobs import merge_into_releases, release_xml_ingest
from groovelake.schemas import CATALOGUE, ENTITY_KEYS, WAREHOUSE
from groovelake.session import fresh_folder, join_path
from groovelake.sources.catalog import Catalogue, register_views, require_declared_columns
from groovelake.sources.snapshots import SnapshotStore

MONTHLY_TABLES = ["artists", "artist_aliases", "artist_memberships", "record_labels", "masters", "releases"]
REPORTED_TABLES = ["artists", "artist_aliases", "record_labels", "masters", "releases"]
REPORT_SCHEMA = "check_name string, severity string, value bigint, passed boolean"
COUNTS_SCHEMA = "table_name string, n_in bigint, n_repeats bigint, n_kept bigint, n_quarantined bigint"

# Checks with these endings pass above zero, all others at zero.
EXPECTED = ("rows", "with_parent", "with_sublabels", "master_pairs")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- cleaning ----------------------------------------------------------------------------

def sort_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """The distinct rows of a table with ``_copies`` and, for rows not to be kept, a ``_reason``.

    With a key, one row per key value is kept: of several different ones the first by fingerprint, so a
    rerun keeps the same. Repeats are merged on each task first, and rows without a key are spread over all tasks."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if key is None:
        return distinct.withColumn("_reason", F.lit(None).cast("string"))
    print_ = fingerprint(df)
    place = F.row_number().over(Window.partitionBy(key, F.when(F.col(key).isNull(), print_)).orderBy(print_))
    return distinct.withColumn("_place", place).withColumn(
        "_reason", F.when(F.col(key).isNull(), "no id").when(F.col("_place") > 1, "another row has this id")).drop("_place")


def without_owner(rows: DataFrame, key: str, owners: DataFrame, owner_key: str) -> DataFrame:
    """Give sorted rows whose non-NULL ``key`` is no ``owner_key`` a reason."""
    known = I.parent_keys(owners, owner_key).distinct()
    return rows.join(known, F.col(key) == F.col("_key"), "left").withColumn(
        "_reason", F.when(F.col(key).isNotNull() & F.col("_key").isNull(), f"{key} is unknown").otherwise(F.col("_reason"))).drop("_key")


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], stage: str) -> dict[str, DataFrame]:
    """The tables of a clean run: kept rows under each table's name, the others with their reason under
    ``quarantine_<name>``, and ``row_counts``.

    Each table is sorted once into the folder ``stage``; its counts are observed while it is written."""
    out, counts = {}, []
    for name, df in tables.items():
        rows = sort_rows(df, ENTITY_KEYS.get(name))
        if name == "artist_aliases":
            rows = without_owner(rows, "artist_id", tables["artists"], "artist_id")
        seen, copies, kept = Observation(), F.col("_copies"), F.col("_reason").isNull()
        path = join_path(stage, name)
        rows.observe(seen, F.coalesce(F.sum(copies), F.lit(0)).alias("n_in"), F.count(F.lit(1)).alias("distinct"),
                     F.count_if(kept).alias("kept")).write.mode("errorifexists").parquet(path)
        found = seen.get
        counts.append((name, found["n_in"], found["n_in"] - found["distinct"], found["kept"], found["distinct"] - found["kept"]))
        staged = spark.read.schema(rows.schema).parquet(path)
        out[name] = staged.where(kept).drop("_copies", "_reason")
        out[f"quarantine_{name}"] = staged.where(~kept).withColumnRenamed("_reason", "reason").drop("_copies")
    return out | {"row_counts": spark.createDataFrame(counts, COUNTS_SCHEMA).coalesce(1)}


# ---- the saved report --------------------------------------------------------------------

def _long(table: str, metrics: DataFrame) -> DataFrame:
    """A one-row frame as rows of check name and value."""
    checks = [F.struct(F.lit(f"{table}.{c}").alias("check_name"), F.col(c).cast("bigint").alias("value")) for c in metrics.columns]
    return metrics.select(F.inline(F.array(*checks)))


def _keys(df: DataFrame, key: str) -> DataFrame:
    """Rows, NULL keys and keys in several rows, NULL counting as one key."""
    n = F.col("_n")
    return P.key_groups(df, [key]).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col(key).isNull(), n)), F.lit(0)).alias("null_ids"),
        F.count_if(n > 1).alias("duplicate_ids"))


def run_report(run: Catalogue) -> DataFrame:
    """One row per check of a run and its warehouse tables: check_name, severity, value and passed.

    CRITICAL checks decide whether a run may become active; the others are about the warehouse tables, each of which is read once."""
    critical = _union([
        *[_long(t, _keys(run.table(t), ENTITY_KEYS[t])) for t in ("artists", "masters", "releases")],
        _long("record_labels", P.fused(run.record_labels, {
            "rows": P.m_rows(), "with_parent": P.m_present("parent_label_id"), "with_sublabels": F.count_if(~blank("sublabel_ids_csv"))})),
        _long("artist_aliases", I.orphans_nullable(run.artist_aliases, "artist_id", run.artists, "artist_id", name="orphan_owners")),
        _long("releases", I.join_cardinality(run.releases, run.masters, "master_id", name="master_pairs")),
    ]).withColumn("severity", F.lit(R.CRITICAL))
    expected = reduce(Column.__or__, [F.endswith("check_name", F.lit(end)) for end in EXPECTED])
    bridges = _union([
        _long("name_map_audit", A.name_map_profile(run.artist_name_map, run.artists)),
        _long("release_artists_audit", A.release_bridge_profile(run.release_artists, "artist_norm", run.releases)),
        _long("release_labels_audit", A.release_bridge_profile(run.release_labels, "label_norm", run.releases).drop("duplicate_pairs")),
        _long("style_genre_audit", A.style_genre_profile(run.release_styles, run.release_genres, run.releases)),
    ]).withColumn("severity", F.when(expected, R.INFO).otherwise(R.WARN))
    return critical.unionByName(bridges).select("check_name", "severity", "value", F.when(expected, F.col("value") > 0).otherwise(F.col("value") == 0).alias("passed"))


def read_report(store: SnapshotStore, run_id: str) -> DataFrame | None:
    """The newest saved report of a run, or None."""
    return R.latest_report(store.spark, store.reports_dir(run_id), REPORT_SCHEMA)


# ---- publishing --------------------------------------------------------------------------

def warehouse_of(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse tables of a run's written artists and releases."""
    return W.build_all(written["artists"], written["releases"])


def audit_and_activate(store: SnapshotStore, run_id: str) -> DataFrame:
    """Save the report of a written run and make the run active if no CRITICAL check fails; returns the report as saved.

    A run that already has a report keeps it, so a rerun after a stop goes on where the first one ended."""
    saved = read_report(store, run_id)
    if saved is None:
        R.write_report_csv(run_report(Catalogue(store.spark, store.run_dir(run_id))), store.reports_dir(run_id))
        saved = read_report(store, run_id)
    if run_id not in [row["run_id"] for row in store.pointer_history().collect()] and saved.where((F.col("severity") == R.CRITICAL) & ~F.col("passed")).isEmpty():
        store.activate(run_id)
    return saved


def monthly_run_publish(spark: SparkSession, run_dir: str, lake_root: str | None = None, run_id: str = "next") -> DataFrame:
    """Make a clean run of the current tables and the XML feed, with its warehouse tables and report, and activate it if it passes.

    Returns the run's row counts per table: read, repeated, kept and quarantined. Input that lacks a declared column is refused before
    anything is written. Rerunning a written run returns its counts."""
    store = SnapshotStore(spark, lake_root or fresh_folder(spark, "lake"))
    if not store.run_exists(run_id):
        require_declared_columns(spark, run_dir, [*MONTHLY_TABLES, "release_xml"])
        current = Catalogue(spark, run_dir)
        feed = release_xml_ingest(spark, run_dir, join_path(store.root, "feeds", run_id))
        tables = {t: current.table(t) for t in MONTHLY_TABLES} | {"releases": merge_into_releases(current.releases, feed)}
        store.write_run(run_id, clean_tables(spark, tables, fresh_folder(spark, "monthly-stage")), warehouse_of)
    audit_and_activate(store, run_id)
    return spark.read.schema(COUNTS_SCHEMA).parquet(join_path(store.run_dir(run_id), "row_counts.parquet"))


def publish_report(spark: SparkSession, run_dir: str, lake_root: str | None = None, run_id: str = "candidate") -> DataFrame:
    """Try to publish the tables as they are and return the report saved with the attempt, which names the failed checks."""
    store = SnapshotStore(spark, lake_root or fresh_folder(spark, "lake"))
    require_declared_columns(spark, run_dir, REPORTED_TABLES)
    current = Catalogue(spark, run_dir)
    store.write_run(run_id, {t: current.table(t) for t in REPORTED_TABLES}, warehouse_of)
    return audit_and_activate(store, run_id)


def _active_rows(store: SnapshotStore, name: str) -> DataFrame:
    """Rows of each warehouse table of the run that is active now."""
    return _union([store.read(t).agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name) for t in sorted(WAREHOUSE)])


def run_warehouse_rollback(spark: SparkSession, run_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the previous and the current month with their warehouse tables and roll back: rows of each warehouse table
    read through the active pointer before and after."""
    store = SnapshotStore(spark, lake_root or fresh_folder(spark, "lake"))
    current = Catalogue(spark, run_dir)
    for run_id, releases in (("A", current.releases_prev), ("B", current.releases)):
        store.write_run(run_id, {"artists": current.artists, "releases": releases}, warehouse_of)
        store.activate(run_id)
    newer = _active_rows(store, "newer_rows")
    store.rollback()
    return newer.join(_active_rows(store, "restored_rows"), "table_name")


# ---- names for SQL -----------------------------------------------------------------------

def register_run_views(store: SnapshotStore, run: str = "active") -> list[str]:
    """Register the tables of a run for SQL under their names, with stable and deduplicated views of them.

    ``<table>_v1`` has the documented columns whatever the files hold; the deduplicated views leave out exact repeats. Returns
    the names of those views. With ``store.follow`` they show the active run after every switch."""
    run_id = store.resolve(run)
    tables = {t: store.read(t, run_id) for t in store.tables(run_id)}
    views = {f"{t}_v1": P.stable_view(tables[t], CATALOGUE[t].fieldNames())
             for t in ("artists", "artist_aliases", "artist_memberships", "masters") if t in tables}
    if "artist_memberships" in tables:
        views["artist_memberships_v1_typed_dedup"] = P.distinct_view(views["artist_memberships_v1"])
    if "release_labels" in tables:
        views["release_label_xref_v1_canon"] = P.stable_view(tables["release_labels"], WAREHOUSE["release_labels"].fieldNames())
        views["release_label_xref_v1_dedup"] = P.distinct_view(views["release_label_xref_v1_canon"])
    register_views(tables)
    return register_views(views)


def run_views(spark: SparkSession, run_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish a run, register its views and read each by SQL through its name: rows and columns."""
    store = SnapshotStore(spark, lake_root or fresh_folder(spark, "lake"))
    current = Catalogue(spark, run_dir)
    store.write_run("current", {t: current.table(t) for t in ("artists", "artist_aliases", "artist_memberships", "masters", "releases")}, warehouse_of)
    store.activate("current")
    store.follow(lambda: register_run_views(store))
    return _union([
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}").withColumn(
            "column_names", F.array(*map(F.lit, spark.table(name).columns)))
        for name in register_run_views(store)])


def register_run_series(store: SnapshotStore, table: str) -> str:
    """Register ``<table>_all_runs``: the table's rows of every kept run that has it, with ``run_id`` and ``run_no`` (1 for the oldest).

    A column that a run lacks reads as NULL. With ``store.follow`` each further run shows up under the same name."""
    runs = [r for r in store.runs() if table in store.tables(r)]
    parts = [store.read(table, r).select(F.lit(r).alias("run_id"), F.lit(n).cast("bigint").alias("run_no"), "*") for n, r in enumerate(runs, 1)]
    if parts:
        register_views({f"{table}_all_runs": _union(parts)})
    return f"{table}_all_runs"


def run_series(spark: SparkSession, run_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep three monthly runs of releases, the first in an older layout, and count each column's values run by run through one name."""
    store = SnapshotStore(spark, lake_root or fresh_folder(spark, "lake"))
    current = Catalogue(spark, run_dir)
    store.follow(lambda: register_run_series(store, "releases"))
    feed = release_xml_ingest(spark, run_dir, join_path(store.root, "feeds", "3"))
    for run_id, releases in (("1", current.releases_prev.drop("format_texts", "identifiers_flat")), ("2", current.releases),
                             ("3", merge_into_releases(current.releases, feed))):
        store.write_run(run_id, {"releases": releases})
    columns = CATALOGUE["releases"].fieldNames()
    # Every run has a row, also one without releases, so its counts are there as zeros.
    runs = spark.createDataFrame([(n,) for n, _ in enumerate(store.runs(), 1)], "run_no bigint")
    counted = spark.table("releases_all_runs").groupBy("run_no").agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in columns])
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), zero("n_rows").alias("n_rows"), zero(c).alias("n_values")) for c in columns])
    return F.broadcast(runs).join(counted, "run_no", "left").select("run_no", F.inline(cells))
