"""A user's collection against the catalogue: repairs for lost links, and what an artist's fan still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.text import norm
from groovelake.operators.integrity import orphan_rows
from groovelake.plans import warehouse as W
from groovelake.sources.catalog import Catalogue


def collection_relink(spark: SparkSession, run_dir: str) -> DataFrame:
    """For each collection entry whose release is missing, the releases of equal title, artists and labels, up to case and white space.

    An entry that lacks one of the three has no candidates."""
    cat = Catalogue(spark, run_dir)
    alike = [F.when(F.length(norm(c)) > 0, norm(c)).alias(f"_{c}") for c in ("title", "artists", "labels")]
    keys = ["_title", "_artists", "_labels"]
    lost = orphan_rows(cat.collection_entries, "release_id", cat.releases, "release_id", include_null=True)
    entries = lost.select("instance_id", F.col("release_id").alias("old_release_id"), *alike).dropDuplicates(["instance_id"])
    known = cat.releases.where("release_id is not null").select("release_id", *alike).dropna(subset=keys).distinct()
    found = entries.dropna(subset=keys).join(known, keys).groupBy("instance_id").agg(F.array_sort(F.collect_set("release_id")).alias("candidate_ids"))
    ids = F.coalesce("candidate_ids", F.array().cast("array<bigint>"))
    return entries.join(found, "instance_id", "left").select(
        "instance_id", "old_release_id", F.size(ids).cast("bigint").alias("n_candidates"), ids.alias("candidate_ids"))


def collection_artist_gaps(spark: SparkSession, run_dir: str) -> DataFrame:
    """For each artist in the collection, how many of the artist's works exist and how many are owned in any version.

    A work is a master, or a release without one."""
    cat = Catalogue(spark, run_dir)
    releases = cat.releases.where("release_id is not null")
    masters = releases.groupBy("release_id").agg(F.collect_set("master_id").alias("masters"))
    work = lambda is_master, id_: F.struct(F.lit(is_master).alias("is_master"), id_.alias("id"))
    works = masters.select("release_id", F.explode(F.when(F.size("masters") > 0, F.transform("masters", lambda m: work(True, m))).otherwise(
        F.array(work(False, F.col("release_id"))))).alias("work"))
    owned = cat.collection_entries.where("release_id is not null").select("release_id").distinct().withColumn("owned", F.lit(1))
    per_work = W.build_release_artists(releases).join(works.join(owned, "release_id", "left"), "release_id").groupBy("artist_norm", "work").agg(
        F.count("owned").alias("owned"))
    return per_work.groupBy("artist_norm").agg(F.count(F.lit(1)).alias("n_works"), F.count_if(F.col("owned") > 0).alias("n_owned")).where("n_owned > 0")
