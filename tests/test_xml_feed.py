"""The release stream: a table kept current, also after a half-written batch, and arrivals per day."""

import datetime as dt
import os
import uuid

from groovelake.sources import release_xml as X
from groovelake.streaming import xml_feed as S


def _feed(spark, titles, hour):
    """Records made up for the test, one for each release id."""
    at = dt.datetime(2026, 11, 1, hour)
    rows = [("f.xml", hour * 100 + i, at, f'<release id="{i}"><title>{title}</title></release>') for i, title in titles.items()]
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def _titles(spark, table):
    return {r["release_id"]: r["title"] for r in S.current_releases(spark, table).collect()}


def test_a_half_written_batch_is_replayed(spark, scratch_dir):
    landing, table, progress = (os.path.join(scratch_dir, uuid.uuid4().hex) for _ in range(3))
    first = _feed(spark, {1: "a", 2: "b", 3: "c", 4: "d"}, 8)
    X.newest_versions(X.typed_releases(X.parse_records(first.where("record_no % 2 = 0")))).write.parquet(os.path.join(table, "versions"))
    first.coalesce(1).write.mode("append").parquet(landing)
    S.run_release_upsert(spark, landing, table, progress)
    assert _titles(spark, table) == {1: "a", 2: "b", 3: "c", 4: "d"}
    _feed(spark, {2: "newer", 5: "e"}, 9).coalesce(1).write.mode("append").parquet(landing)
    S.run_release_upsert(spark, landing, table, progress)
    assert _titles(spark, table) == {1: "a", 2: "newer", 3: "c", 4: "d", 5: "e"}


def test_late_and_repeated_records_count_on_their_day(spark, scratch_dir):
    landing, sink, progress = (os.path.join(scratch_dir, uuid.uuid4().hex) for _ in range(3))
    last = _feed(spark, {1: "a", 2: "b"}, 8).selectExpr("source_file", "record_no", "received_at + INTERVAL 30 DAYS AS received_at", "record")
    for part in (last, _feed(spark, {1: "a", 2: "b"}, 8), _feed(spark, {1: "a"}, 8)):
        part.coalesce(1).write.mode("append").parquet(landing)
        S.run_daily_arrivals(spark, landing, sink, progress)
    got = {tuple(r) for r in S.daily_arrivals(spark, sink).collect()}
    assert got == {(dt.date(2026, 11, 1), 3, 2), (dt.date(2026, 12, 1), 2, 2)}
