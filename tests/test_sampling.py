"""Previews and random samples: the right number of rows, every row a candidate, repeated rows
drawn no more often than stored, and different seeds giving different draws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogue_rows import data_dir
from groovelake.functions import blank
from groovelake.plans import audits
from groovelake.sources.catalog import Catalogue


def _is_sub_bag(rows, candidates):
    have = Counter(tuple(r) for r in candidates)
    want = Counter(tuple(r) for r in rows)
    return all(have[k] >= n for k, n in want.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_year_sample(spark, scale):
    folder = data_dir(scale)
    cols = ["master_id", "title", "year", "master_artists"]
    candidates = Catalogue(spark, folder).masters.where(F.col("year").between(1995, 2005)).select(*cols).collect()
    draws = [audits.masters_year_sample(spark, folder, seed=s).collect() for s in (1, 2, 3)]
    for rows in draws:
        assert len(rows) == min(10, len(candidates))
        assert _is_sub_bag(rows, candidates)
    assert len({tuple(sorted(map(repr, d))) for d in draws}) > 1


def test_systematic_sample(spark):
    folder = data_dir("sf0.01")
    cols = ["release_id", "title", "artists", "labels", "country", "released", "data_quality"]
    releases = Catalogue(spark, folder).releases
    for modulus in (100, 100000):
        candidates = releases.where(F.col("release_id") % modulus == 0).select(*cols).collect()
        rows = audits.releases_systematic_sample(spark, folder, modulus=modulus, seed=5).collect()
        assert len(rows) == min(10, len(candidates))
        assert _is_sub_bag(rows, candidates)


def test_previews_are_sub_bags(spark):
    folder = data_dir("odd")
    cat = Catalogue(spark, folder)
    blanks = cat.artists.where(blank("name")).select("artist_id", "name").collect()
    rows = audits.artists_blank_name_rows(spark, folder).collect()
    assert len(rows) == min(50, len(blanks)) and _is_sub_bag(rows, blanks)
    cols = ["label_id", "name", "parent_label_id", "parent_label_name"]
    parents = cat.record_labels.where(F.col("parent_label_id").isNotNull()).select(*cols).collect()
    rows = audits.labels_with_parent_preview(spark, folder).collect()
    assert len(rows) == min(25, len(parents)) and _is_sub_bag(rows, parents)


def test_repeated_rows_drawn_as_often_as_stored(spark):
    # Made-up masters: one row stored three times, nothing else in range.
    df = spark.createDataFrame([(1, "t", 2000, "a")] * 3 + [(2, "u", 1980, "b")],
                               "master_id bigint, title string, year bigint, master_artists string")
    from groovelake.operators.sampling import range_sample
    rows = range_sample(df, "year", 1995, 2005, ["master_id", "title", "year", "master_artists"], 10, seed=9).collect()
    assert [tuple(r) for r in rows] == [(1, "t", 2000, "a")] * 3
