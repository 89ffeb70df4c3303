"""Ingesting the monthly XML release feed and merging it into the next run's releases.

The feed is parsed once into a staging table in the shared folder; the typed releases and the
quarantine are both derived from that staging table, so the XML is never parsed twice. Outputs
are committed through ``commit_tables``: a rerun into the same output folder returns the
committed tables instead of writing them again, and a stopped run leaves only an unreferenced
attempt behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators.integrity import orphan_rows
from groovelake.schemas import CATALOGUE
from groovelake.session import fresh_folder, join_path
from groovelake.sources import release_xml as X
from groovelake.sources.catalog import Catalogue
from groovelake.sources.snapshots import SnapshotStore, commit_tables, committed_attempt

TYPED_SCHEMA = (
    "release_id bigint, title string, artists string, labels string, genres string, styles string, "
    "country string, released string, master_id bigint, data_quality string, received_at timestamp_ntz"
)
QUARANTINE_SCHEMA = "record_no bigint, source_file string, received_at timestamp_ntz"


def ingest_feed(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    """Parse a feed of raw records into ``releases`` (newest version per id) and ``quarantine``
    tables under ``out_dir``; returns the folder holding them. Idempotent per ``out_dir``."""
    commit_dir = join_path(out_dir, "_commit")
    done = committed_attempt(spark, commit_dir)
    if done:
        return done
    parsed = X.parse_records(raw)
    stage_path = join_path(out_dir, "staging", uuid.uuid4().hex)
    X.typed_columns(parsed, "source_file", "_good").write.mode("errorifexists").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    tables = {
        "releases": X.newest_per_release(staged.where("_good").drop("_good", "source_file")),
        "quarantine": staged.where(~F.col("_good")).select("record_no", "source_file", "received_at").distinct(),
    }
    return commit_tables(spark, join_path(out_dir, "output"), tables, commit_dir, "xml-ingest")


def _ingest(spark: SparkSession, run_dir: str, out_dir: str | None) -> str:
    raw = Catalogue(spark, run_dir).release_xml
    return ingest_feed(spark, raw, out_dir or fresh_folder(spark, "xml-ingest"))


def release_xml_ingest(spark: SparkSession, run_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated releases from the run's XML feed (newest version per release)."""
    folder = _ingest(spark, run_dir, out_dir)
    return spark.read.schema(TYPED_SCHEMA).parquet(join_path(folder, "releases.parquet"))


def release_xml_quarantine(spark: SparkSession, run_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw XML records that cannot become a typed release row."""
    folder = _ingest(spark, run_dir, out_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(join_path(folder, "quarantine.parquet"))


def release_xml_edges(spark: SparkSession, run_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links from the feed's releases to artists and labels by id, written as tables beside the quarantine; links by id need no name matching."""
    out_dir = out_dir or fresh_folder(spark, "xml-edges")
    commit_dir = join_path(out_dir, "_commit")
    folder = committed_attempt(spark, commit_dir)
    if not folder:
        parsed = X.parse_records(Catalogue(spark, run_dir).release_xml)
        folder = commit_tables(spark, out_dir, {"links": X.release_links(parsed), "quarantine": X.quarantined(parsed)}, commit_dir, "xml-edges", lambda written: {
            "release_artist_edges": written["links"].where("kind = 'artist'").drop("kind", "catno"),
            "release_label_edges": written["links"].where("kind = 'label'").drop("kind")})
    return spark.read.parquet(join_path(folder, "links.parquet"))


def release_version_history(spark: SparkSession, run_dir: str) -> DataFrame:
    """What the feed said about each release, from when until when."""
    return X.version_history(X.typed_releases(X.parse_records(Catalogue(spark, run_dir).release_xml)))


def merge_into_releases(releases: DataFrame, ingested: DataFrame) -> DataFrame:
    """Upsert: drop every releases row whose id was ingested, keep all others as they are
    (repeats and NULL ids included), then add one row per ingested release."""
    kept = orphan_rows(releases, "release_id", ingested, "release_id", include_null=True)
    cols = CATALOGUE["releases"].fieldNames()
    added = ingested.select(*[
        F.col(c) if c in ingested.columns and c != "received_at"
        else F.lit(None).cast(CATALOGUE["releases"][c].dataType).alias(c)
        for c in cols
    ])
    return kept.select(*cols).unionByName(added)


def release_xml_merge(spark: SparkSession, run_dir: str, lake_root: str | None = None,
                      run_id: str = "next") -> DataFrame:
    """The next run's releases: the current releases with the feed's newest versions upserted,
    written as a new run. Rerunning with the same run id returns the run already written."""
    lake_root = lake_root or fresh_folder(spark, "lake")
    store = SnapshotStore(spark, lake_root)
    if not store.run_exists(run_id):
        ingested = release_xml_ingest(spark, run_dir, join_path(lake_root, "feeds", run_id))
        merged = merge_into_releases(Catalogue(spark, run_dir).releases, ingested)
        store.write_run(run_id, {"releases": merged})
    return store.read("releases", run_id)
