"""XML feed parsing: good and bad records, newest version per release, and a brute-force
comparison with Python's own XML parser over a whole scale of the feed."""

import datetime as dt
import os
import re
import uuid
import xml.etree.ElementTree as ET

import pandas as pd

from catalogue_rows import data_dir
from groovelake.plans import xml_jobs as XJ
from groovelake.sources import release_xml as X

T0 = dt.datetime(2026, 11, 1, 8, 0, 0)

# Records made up for the test; some are deliberately broken.
RECORDS = [
    (0, '<release id="5" status="Accepted"><title> A &amp; B </title><artists><artist><id>1</id><name>X</name>'
        '</artist><artist><id>2</id><name>Y</name></artist></artists><labels><label name="L1" catno="c" id="3"/>'
        '<label name="L2"/></labels><genres><genre>Rock</genre></genres><released></released>'
        '<master_id is_main_release="true">77</master_id><notes><![CDATA[a <b> & c]]></notes></release>'),
    (1, '<release id="6"><title>&amp River</title></release>'),
    (2, '<release id="7"><title>cut short</title><artists>'),
    (3, '<release status="Draft"><title>no id</title></release>'),
    (4, '<release id="abc"><title>bad id</title></release>'),
    (5, '<release id="8"><title>ok</title><genres></genres><styles><style>S1</style><style>S2</style></styles></release>'),
    (6, '<release id="9"><title>&bogus; entity</title></release>'),
    (7, '<other id="10"><title>wrong root</title></other>'),
    (8, '<release id="5"><title>newer</title></release>'),
    (9, '<release id="5"><title>older</title></release>'),
]


def _raw(spark):
    rows = [("f.xml", n, T0 + dt.timedelta(hours={8: 5, 9: 1}.get(n, 0)), rec) for n, rec in RECORDS]
    rows.append(("f.xml", 8, T0 + dt.timedelta(hours=5), RECORDS[8][1]))   # an exact repeat
    return spark.createDataFrame(pd.DataFrame(rows, columns=["source_file", "record_no", "received_at", "record"]))


def test_good_bad_and_newest(spark):
    parsed = X.parse_records(_raw(spark))
    newest = {r["release_id"]: r for r in X.newest_per_release(X.typed_releases(parsed)).collect()}
    assert set(newest) == {5, 8}
    assert newest[5]["title"] == "newer"
    assert newest[8]["styles"] == "S1, S2" and newest[8]["genres"] is None and newest[8]["artists"] is None
    bad = sorted(r["record_no"] for r in X.quarantined(parsed).collect())
    assert bad == [1, 2, 3, 4, 6, 7]


def test_fields_are_unescaped_and_untouched(spark):
    parsed = X.parse_records(_raw(spark).where("record_no = 0"))
    row = X.typed_releases(parsed).collect()[0]
    assert row["title"] == " A & B "
    assert row["artists"] == "X, Y" and row["labels"] == "L1, L2" and row["genres"] == "Rock"
    assert row["released"] is None and row["master_id"] == 77 and row["styles"] is None


def _brute(folder):
    raw = pd.read_parquet(os.path.join(folder, "release_xml.parquet"))
    good, bad = {}, set()

    def joined(xs):
        xs = [x for x in xs if x is not None]
        return ", ".join(xs) if xs else None

    for r in raw.itertuples():
        try:
            e = ET.fromstring(r.record)
        except ET.ParseError:
            bad.add(r.record_no)
            continue
        rid = e.get("id")
        if e.tag != "release" or rid is None or not re.fullmatch(r"\s*[+-]?\d+\s*", rid) or abs(int(rid)) >= 2**63:
            bad.add(r.record_no)
            continue

        def text(tag):
            el = e.find(tag)
            return None if el is None else (el.text or "")

        m = e.find("master_id")
        row = {
            "release_id": int(rid), "title": text("title"),
            "artists": joined([a.text for a in e.findall("artists/artist/name")]),
            "labels": joined([x.get("name") for x in e.findall("labels/label")]),
            "genres": joined([g.text for g in e.findall("genres/genre")]),
            "styles": joined([s.text for s in e.findall("styles/style")]),
            "country": text("country"), "released": text("released") or None,
            "master_id": int(m.text) if m is not None and m.text and re.fullmatch(r"\s*[+-]?\d+\s*", m.text) else None,
            "data_quality": text("data_quality"), "received_at": r.received_at, "_no": r.record_no,
        }
        old = good.get(row["release_id"])
        if old is None or (row["received_at"], row["_no"]) > (old["received_at"], old["_no"]):
            good[row["release_id"]] = row
    return good, bad


def test_ingest_matches_python_parser(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "xml-" + uuid.uuid4().hex)
    got = {r["release_id"]: r.asDict() for r in XJ.release_xml_ingest(spark, folder, out).collect()}
    bad = {r["record_no"] for r in XJ.release_xml_quarantine(spark, folder, out).collect()}
    want, want_bad = _brute(folder)
    assert bad == want_bad
    assert set(got) == set(want)
    for rid, row in want.items():
        row = {k: v for k, v in row.items() if k != "_no"}
        row["received_at"] = row["received_at"].to_pydatetime()
        assert got[rid] == row, rid


def test_merge_replaces_ingested_ids(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lake = os.path.join(scratch_dir, "lake-" + uuid.uuid4().hex)
    merged = XJ.release_xml_merge(spark, folder, lake)
    ingested = XJ.release_xml_ingest(spark, folder, os.path.join(lake, "feeds", "next"))
    from groovelake.sources.catalog import Catalogue
    releases = Catalogue(spark, folder).releases
    ids = {r[0] for r in ingested.select("release_id").collect()}
    kept = releases.where(~releases.release_id.isin(list(ids)) | releases.release_id.isNull()).count()
    assert merged.count() == kept + len(ids)
    assert merged.columns == releases.columns
    again = XJ.release_xml_merge(spark, folder, lake)
    assert again.count() == merged.count()
