"""Catalogue numbers shared across masters, on a small hand-built run."""

import os
import uuid

from groovelake.plans import analytics
from groovelake.schemas import CATALOGUE


def _run(spark, scratch_dir, rows):
    folder = os.path.join(scratch_dir, f"catnos-{uuid.uuid4().hex}")
    schema = CATALOGUE["releases"]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, "releases.parquet"))
    return folder


def test_conflict_rules(spark, scratch_dir):
    rows = [
        {"release_id": 1, "master_id": 10, "labels": "Kafel Tapes, Silent Sound", "label_catnos": "KAF 1, SIL 9"},
        {"release_id": 2, "master_id": 20, "labels": "kafel  tapes", "label_catnos": "kaf 1"},
        {"release_id": 3, "master_id": 10, "labels": "Silent Sound", "label_catnos": "SIL 9"},   # same master only
        {"release_id": 4, "master_id": None, "labels": "Silent Sound", "label_catnos": "SIL 9"},
        {"release_id": 5, "master_id": 30, "labels": "Silent Sound, Other", "label_catnos": "SIL 9"},  # unpaired
        {"release_id": 6, "master_id": 40, "labels": "Kafel Tapes, ", "label_catnos": "KAF 1, X 2"},
        {"release_id": 7, "master_id": 50, "labels": " ", "label_catnos": "X 2"},                # blank label
        {"release_id": None, "master_id": 60, "labels": "Kafel Tapes", "label_catnos": "KAF 1"},
        {"release_id": 8, "master_id": 70, "labels": None, "label_catnos": "KAF 1"},
        {"release_id": 9, "master_id": 80, "labels": "Echo", "label_catnos": "E 1"},
        {"release_id": 9, "master_id": 81, "labels": "Echo", "label_catnos": "E 1"},             # one release id
    ]
    folder = _run(spark, scratch_dir, rows)
    got = sorted(tuple(r) for r in analytics.catalog_number_conflicts(spark, folder).collect())
    assert got == [("kafel tapes", "kaf 1", 3, 3)]
