"""Masters dated later than their earliest release, on a small hand-built run."""

import os
import uuid

from groovelake.plans import analytics
from groovelake.schemas import CATALOGUE


def _run(spark, scratch_dir, tables):
    folder = os.path.join(scratch_dir, f"years-{uuid.uuid4().hex}")
    for table, rows in tables.items():
        schema = CATALOGUE[table]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_master_year_rules(spark, scratch_dir):
    masters = [
        {"master_id": 1, "year": 1999},
        {"master_id": 1, "year": 1990},     # repeated id with an earlier year
        {"master_id": 1, "year": 1999},     # exact repeat
        {"master_id": 2, "year": 1985},     # matches its first release
        {"master_id": 3, "year": 2001},     # no readable release date
        {"master_id": 4, "year": None},
        {"master_id": None, "year": 2020},
        {"master_id": 5, "year": 2010},     # no releases at all
    ]
    releases = [
        {"release_id": 10, "master_id": 1, "released": "1992-05-01"},
        {"release_id": 11, "master_id": 1, "released": "2004"},
        {"release_id": 11, "master_id": 1, "released": "2004"},
        {"release_id": None, "master_id": 1, "released": "1970"},   # a row without id still dates the master
        {"release_id": 20, "master_id": 2, "released": "1985-01-01"},
        {"release_id": 30, "master_id": 3, "released": "unknown"},
        {"release_id": 31, "master_id": 3, "released": "1850"},     # outside the readable years
        {"release_id": 40, "master_id": 4, "released": "1960"},
        {"release_id": 50, "master_id": None, "released": "1950"},
    ]
    folder = _run(spark, scratch_dir, {"masters": masters, "releases": releases})
    got = sorted(tuple(r) for r in analytics.master_year_consistency(spark, folder).collect())
    assert got == [(1, 1990, 1970, 2), (1, 1999, 1970, 2)]
