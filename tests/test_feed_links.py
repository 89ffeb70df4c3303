"""Links by id and the version history of the XML feed, on hand-written records."""

import datetime as dt

import pandas as pd

from groovelake.sources import release_xml as X

# Made-up records: (record number, hours after the first, text).
RECORDS = [
    (1, 0, '<release id="5"><title>old</title><artists><artist><id>9</id><name>Gone</name></artist></artists></release>'),
    (2, 2, '<release id="5"><title>new</title><artists><artist><id>1</id><name> A &amp; B </name></artist><artist><id>x</id><name/></artist></artists>'
           '<labels><label name="L" catno="C1" id="3"/><label name="L" catno="C1" id="3"/><label name="M"/></labels></release >'),
    (3, 3, '<release id="5"><title>old</title><artists><artist><id>9</id><name>Gone</name></artist></artists></release>'),
    (4, 3, '<release id="6"><title>t</title></release><?checked yes?>'),
    (5, 4, '<release id="6"><title>t</title></release>\n<!-- sent again -->'),
    (6, 5, '<release id="7"><title>t</title></release><release id="8"/>'),
    (7, 6, '<release id="7"><title>cut'),
]


def parsed(spark, numbers):
    start = dt.datetime(2026, 12, 1)
    rows = [("f.xml", n, start + dt.timedelta(hours=h), text) for n, h, text in RECORDS if n in numbers]
    return X.parse_records(spark.createDataFrame(pd.DataFrame([*rows, rows[0]], columns=["source_file", "record_no", "received_at", "record"])))


def test_links_of_the_newest_version(spark):
    found = sorted(tuple(r) for r in X.release_links(parsed(spark, {1, 2, 4})).collect())
    assert found == [(5, "artist", 1, 1, " A & B ", None), (5, "artist", 2, None, None, None),
                     (5, "label", 1, 3, "L", "C1"), (5, "label", 2, 3, "L", "C1"), (5, "label", 3, None, "M", None)]


def test_any_well_formed_record_is_good(spark):
    assert sorted(r.record_no for r in X.quarantined(parsed(spark, range(8))).collect()) == [6, 7]


def test_versions_join_equal_neighbours_only(spark):
    found = X.version_history(X.typed_releases(parsed(spark, range(8)))).orderBy("release_id", "version").collect()
    at = lambda hour: dt.datetime(2026, 12, 1, hour)
    assert [(r.release_id, r.version, r.valid_from, r.valid_to, r.n_records, r.title) for r in found] == [
        (5, 1, at(0), at(2), 1, "old"), (5, 2, at(2), at(3), 1, "new"), (5, 3, at(3), None, 1, "old"), (6, 1, at(3), None, 2, "t")]
