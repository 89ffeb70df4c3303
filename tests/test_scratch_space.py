"""Jobs of many steps leave little behind on the executors' disks."""

import os
import time

from groovelake.llm.batches import materialise
from groovelake.operators import graph


def _shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def _left_by(spark, step):
    """Shuffle files that a step leaves; Spark removes files in the background, so they get some seconds."""
    before = _shuffle_files(spark)
    step()
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    return left


def test_written_steps_leave_no_shuffle_files(spark):
    counts = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    assert not _left_by(spark, lambda: materialise(counts, "counts"))
    assert not _left_by(spark, lambda: graph._checkpoint(counts))
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_groups_around_their_smallest_id_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(graph, "_large_star", lambda edges: 1 / 0)
    edges = spark.createDataFrame([(1, 2), (3, 1), (5, 9), (5, 9), (7, 7)], "a bigint, b bigint")
    found = graph.connected_components(edges, "a", "b", names=("id", "class")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 7), (9, 5)]
