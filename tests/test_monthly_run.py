"""Monthly runs on a small hand-worked catalogue: cleaning, the gate, the saved report, rollback and names for SQL."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from groovelake.plans import monthly_run as M
from groovelake.schemas import CATALOGUE
from groovelake.sources.catalog import ColumnsMissingError

# Made-up rows: (id, further columns by name).
ROWS = {
    "artists": [dict(artist_id=1, name="Ann"), dict(artist_id=1, name="Ann"), dict(artist_id=1, name="Anne"), dict(artist_id=2, name="Bo"),
                dict(name="Nobody"), dict(name="Nobody"), dict(name="Nobody else")],
    "artist_aliases": [dict(artist_id=1, alias_id=2), dict(artist_id=1, alias_id=2), dict(artist_id=9, alias_id=2), dict(alias_id=2)],
    "artist_memberships": [dict(group_id=1, member_id=2), dict(group_id=1, member_id=2), dict(group_id=1)],
    "record_labels": [dict(label_id=1, name="L", sublabel_ids_csv="2"), dict(label_id=2, name="M", parent_label_id=1)],
    "masters": [dict(master_id=10, title="T")],
    "releases": [dict(release_id=100, master_id=10, artists="Ann, Bo", labels="L, L", styles="Dub"), dict(release_id=101, title="old"), dict(release_id=101, title="old")],
    "releases_prev": [dict(release_id=100, artists="Ann")],
    "release_xml": [dict(source_file="f", record_no=1, record='<release id="101"><title>new</title><artists><artist><name>Bo</name></artist></artists></release>')],
}


@pytest.fixture(scope="module")
def run_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    for table, rows in ROWS.items():
        schema = CATALOGUE[table]
        df = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)
        if table == "release_xml":
            df = df.withColumn("received_at", F.lit("2026-12-01 00:00:00").cast("timestamp_ntz"))
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture
def lake(scratch_dir):
    return os.path.join(scratch_dir, "lake-" + uuid.uuid4().hex)


def test_missing_column_stops_before_any_write(spark, run_dir, lake, tmp_path):
    for table in ROWS:
        df = spark.read.parquet(f"{run_dir}/{table}.parquet")
        (df.drop("title") if table == "masters" else df).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ColumnsMissingError, match="masters.title"):
        M.monthly_run_publish(spark, str(tmp_path), lake)
    assert not os.path.exists(lake)


def test_series_reads_missing_columns_as_null(spark, run_dir, lake):
    rows = {(r.run_no, r.column_name): (r.n_rows, r.n_values) for r in M.run_series(spark, run_dir, lake).collect()}
    assert len(rows) == 54
    assert [rows[n, "release_id"] for n in (1, 2, 3)] == [(1, 1), (3, 3), (2, 2)]
    assert [rows[n, "title"] for n in (1, 2, 3)] == [(1, 0), (3, 2), (2, 1)]
    assert rows[1, "format_texts"] == (1, 0)
