"""Alias spellings that match none of their artist's names, on a small hand-built run."""

import os
import uuid

from groovelake.plans import analytics
from groovelake.schemas import CATALOGUE


def _run(spark, scratch_dir, artists, aliases):
    folder = os.path.join(scratch_dir, f"drift-{uuid.uuid4().hex}")
    tables = {"artists": artists, "artist_aliases": aliases}
    for table, rows in tables.items():
        schema = CATALOGUE[table]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_drift_rules(spark, scratch_dir):
    artists = [
        {"artist_id": 1, "name": "Løzu Quavéka"},
        {"artist_id": 2, "name": "The  Golden Signals"},
        {"artist_id": 3, "name": "Ember Wolves"},
        {"artist_id": 3, "name": "Ember Wolf"},      # repeated id with a second spelling
        {"artist_id": 4, "name": "  "},              # no usable name
        {"artist_id": None, "name": "Nobody"},
    ]
    aliases = [
        {"artist_id": 10, "alias_id": 1, "alias_name": "Lozu Quaveka"},    # diacritics dropped
        {"artist_id": 11, "alias_id": 1, "alias_name": "lozu  QUAVEKA"},   # same spelling once normalised
        {"artist_id": 11, "alias_id": 1, "alias_name": "Lozu Quaveka"},
        {"artist_id": None, "alias_id": 1, "alias_name": "Lozu Quaveka"},
        {"artist_id": 12, "alias_id": 2, "alias_name": "the golden signals\t"},  # matches
        {"artist_id": 13, "alias_id": 3, "alias_name": "Ember Wolf"},      # matches the second name
        {"artist_id": 14, "alias_id": 3, "alias_name": "Ember Wolfs"},
        {"artist_id": 15, "alias_id": 4, "alias_name": "Anything"},        # artist has no usable name
        {"artist_id": 16, "alias_id": 99, "alias_name": "Ghost"},          # alias id is no artist
        {"artist_id": 17, "alias_id": None, "alias_name": "Loose"},
        {"artist_id": 18, "alias_id": 2, "alias_name": " \n"},             # blank spelling
        {"artist_id": 19, "alias_id": 2, "alias_name": None},
    ]
    folder = _run(spark, scratch_dir, artists, aliases)
    got = sorted(tuple(r) for r in analytics.alias_name_drift(spark, folder).collect())
    assert got == [
        (1, "lozu quaveka", "løzu quavéka", 4, 2),
        (3, "ember wolfs", "ember wolf", 1, 1),
    ]


def test_no_drift_on_empty_tables(spark, scratch_dir):
    folder = _run(spark, scratch_dir, [], [])
    assert analytics.alias_name_drift(spark, folder).count() == 0
