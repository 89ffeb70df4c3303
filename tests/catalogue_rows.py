"""Helpers to compare jobs with reference SQL on the test tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "artists", "artist_aliases", "artist_memberships", "record_labels", "masters", "releases",
    "releases_prev", "collection_entries", "release_xml", "label_release_counts",
]


def data_dir(scale: str) -> str:
    """A folder of catalogue tables: sf0.001, sf0.01, sf0.1 or odd, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    return v


def as_bag(rows):
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, folder: str, sql: str):
    got = as_bag(spark_df.collect())
    want = as_bag(duckdb_rows(folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
