"""Run lifecycle: immutable runs, the publish gate, the active pointer and rollback."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from catalogue_rows import data_dir


def _clean_tables(spark):
    """A small catalogue that passes every critical check (made up for the test)."""
    artists = spark.createDataFrame([(1, "A"), (2, "B")], "artist_id bigint, name string")
    aliases = spark.createDataFrame([(1, 2, "B"), (None, 7, "x")], "artist_id bigint, alias_id bigint, alias_name string")
    labels = spark.createDataFrame(
        [(1, "L", None, "2"), (2, "M", 1, "")], "label_id bigint, name string, parent_label_id bigint, sublabel_ids_csv string")
    masters = spark.createDataFrame([(10, 100, "T")], "master_id bigint, main_release_id bigint, title string")
    releases = spark.createDataFrame([(100, 10, "T"), (101, None, "   ")], "release_id bigint, master_id bigint, title string")
    return {"artists": artists, "artist_aliases": aliases, "record_labels": labels, "masters": masters,
            "releases": releases}


def _complete(spark, tables):
    """Widen each table to its declared schema, missing columns as NULL."""
    from groovelake.schemas import CATALOGUE
    out = {}
    for name, df in tables.items():
        schema = CATALOGUE[name]
        out[name] = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in schema.fields])
    return out


def test_lake_sql_answers_over_a_run(spark):
    from groovelake.plans.audits import release_master_join_size
    from groovelake.sources.catalog import lake_sql
    folder = data_dir("sf0.001")
    got = lake_sql(spark, folder, "SELECT count(*) AS n FROM releases r JOIN masters m ON r.master_id = m.master_id")
    assert got.first()["n"] == release_master_join_size(spark, folder).first()[0]
