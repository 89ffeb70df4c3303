"""Warehouse builds: invariants of fresh tables, refusal to overwrite, and stability under
repartitioning."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from catalogue_rows import as_bag, data_dir
from groovelake.operators import profile as P
from groovelake.plans import audits, warehouse as W
from groovelake.sources.catalog import Catalogue


def test_fresh_bridges_pass_their_audits(spark):
    folder = data_dir("odd")
    name_map = audits.name_map_audit(spark, folder).first()
    assert name_map["empty_norm_name"] == 0 and name_map["null_artist_id"] == 0
    assert name_map["orphan_mapped_artist_ids"] == 0 and name_map["duplicate_pairs"] == 0
    artists = audits.release_artists_audit(spark, folder).first()
    assert artists["orphan_release_ids"] == 0 and artists["duplicate_pairs"] == 0
    assert artists["empty_artist_norm"] == 0 and artists["null_release_id"] == 0
    styles = audits.style_genre_audit(spark, folder).first()
    assert styles["orphan_style_release_ids"] == 0 and styles["orphan_genre_release_ids"] == 0
    assert styles["empty_style_norm"] == 0 and styles["empty_genre_norm"] == 0


def test_label_counts_recomputed_from_a_fresh_build_reconcile(spark):
    releases = Catalogue(spark, data_dir("odd")).releases
    bridge = W.build_release_labels(releases)
    from groovelake.operators.integrity import reconcile_counts
    fresh = W.build_label_release_counts(bridge)
    assert reconcile_counts(bridge, "label_norm", "release_id", fresh, "n_total_releases").first()[0] == 0


def test_label_mentions_keep_repeats(spark):
    # Made-up releases: one row repeated, one label listed twice.
    releases = spark.createDataFrame(
        [(1, "Self-Released, self-released"), (1, "Self-Released, self-released"), (2, " A\tLabel , "), (None, "X")],
        "release_id bigint, labels string")
    rows = as_bag(W.build_release_labels(releases).collect())
    assert rows == as_bag([(1, "Self-Released", "self-released"), (1, "self-released", "self-released")] * 2
                          + [(2, "A\tLabel", "a label")])
    counts = {r["label_norm"]: (r["label_name_sample"], r["n_total_releases"])
              for r in W.build_label_release_counts(W.build_release_labels(releases)).collect()}
    assert counts == {"self-released": ("Self-Released", 1), "a label": ("A\tLabel", 1)}


def test_distinct_view_is_idempotent(spark):
    members = Catalogue(spark, data_dir("odd")).artist_memberships
    once = P.distinct_view(members)
    assert as_bag(P.distinct_view(once).collect()) == as_bag(once.collect())


def test_builds_do_not_depend_on_partitioning(spark):
    releases = Catalogue(spark, data_dir("odd")).releases
    a = as_bag(W.build_release_genres(releases).collect())
    b = as_bag(W.build_release_genres(releases.repartition(5, "genres")).collect())
    assert a == b


def test_warehouse_rebuild_into_the_same_folder_is_refused(spark, scratch_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "wh-" + uuid.uuid4().hex)
    counts = {r["table_name"]: r["n_rows"] for r in W.warehouse_build_job(spark, folder, target).collect()}
    cat = Catalogue(spark, folder)
    singles = W.build_all(cat.artists, cat.releases)
    assert counts == {name: df.count() for name, df in singles.items()}
    with pytest.raises(AnalysisException):
        W.warehouse_build_job(spark, folder, target)
    assert W.read_table(spark, target, "release_labels").count() == counts["release_labels"]
    assert W.read_table(spark, target, "artist_name_map").where(F.col("artist_id").isNull()).count() == 0
