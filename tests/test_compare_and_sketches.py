"""Snapshot comparison as bags of rows, and the monitoring estimates."""

import pytest
from pyspark.sql import functions as F

from catalogue_rows import data_dir
from groovelake.operators.compare import key_changes, status_counts
from groovelake.plans import monitoring as M
from groovelake.sources.catalog import Catalogue

SCHEMA = "id bigint, v string"


def test_key_changes_compare_bags(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n"), (5, None), (6, "x")], SCHEMA)
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n"), (5, None), (6, "x"), (6, "y")], SCHEMA)
    got = {r["id"]: (r["status"], r["old_rows"], r["new_rows"]) for r in key_changes(old, new, "id").collect()}
    assert got == {
        1: ("changed", 2, 1),      # same row, different multiplicity
        2: ("unchanged", 1, 1),
        3: ("removed", 1, 0),
        4: ("added", 0, 1),
        None: ("unchanged", 1, 1),  # the NULL key is one key
        5: ("unchanged", 1, 1),    # NULL equals NULL inside rows
        6: ("changed", 1, 2),
    }
    counts = {r["status"]: r["n_keys"] for r in status_counts(key_changes(old, new, "id")).collect()}
    assert counts == {"added": 1, "removed": 1, "changed": 2, "unchanged": 3}


def test_status_counts_keep_all_four(spark):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    counts = {r["status"]: r["n_keys"] for r in status_counts(key_changes(df, df, "id")).collect()}
    assert counts == {"added": 0, "removed": 0, "changed": 0, "unchanged": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    folder = data_dir(scale)
    cat = Catalogue(spark, folder)
    got = {r["table_name"]: r["approx_distinct"] for r in M.approx_distinct_ids(spark, folder).collect()}
    from groovelake.schemas import ENTITY_KEYS
    for table, key in ENTITY_KEYS.items():
        exact = cat.table(table).agg(F.count_distinct(key)).first()[0]
        assert abs(got[table] - exact) <= 0.05 * exact


def test_master_size_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    releases = Catalogue(spark, folder).releases
    sizes = sorted(r[1] for r in releases.where("master_id IS NOT NULL").groupBy("master_id")
                   .agg(F.count_distinct("release_id")).collect())
    got = {r["q"]: r["releases_per_master"] for r in M.master_size_quantiles(spark, folder).collect()}
    n = len(sizes)
    assert got[1.0] == max(sizes)
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_threshold(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 2 + [(f"z{i}",) for i in range(148)], "label_norm string")
    from groovelake.operators.sketches import heavy_hitters
    got = {r["value"]: r["share"] for r in heavy_hitters(df, "label_norm", 0.01).collect()}
    assert got == {"a": 0.25, "b": 0.01}
