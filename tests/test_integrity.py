"""Reference checks on hand-written tables, including empty and all-NULL inputs."""

import pytest
from pyspark.sql import functions as F

from groovelake.operators import integrity as I
from groovelake.operators import profile as P

CHILD = "k bigint, name string, owner bigint"
PARENT = "id bigint"


def _tables(spark, child_rows, parent_rows):
    return spark.createDataFrame(child_rows, CHILD), spark.createDataFrame(parent_rows, PARENT)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


CASES = {
    "mixed": (
        [(1, "a", 10), (2, "b", 11), (2, "b", 11), (None, "c", 12), (9, None, None), (9, "x", 13), (8, "y", 13)],
        [(1,), (1,), (3,), (None,)],
    ),
    "empty child": ([], [(1,)]),
    "empty parent": ([(1, "a", 1), (None, "b", 2)], []),
    "all NULL keys": ([(None, "a", 1), (None, "b", 2)], [(None,)]),
}


@pytest.mark.parametrize("case", list(CASES))
def test_null_policies_differ_by_null_keys(spark, case):
    child, parent = _tables(spark, *CASES[case])
    skip = _one(I.orphans_nullable(child, "k", parent, "id"))["orphan_rows"]
    keep = _one(I.orphans_required(child, "k", parent, "id"))["orphan_rows"]
    nulls = child.where(F.col("k").isNull()).count()
    assert keep == skip + nulls
    # brute force: rows whose key matches no parent id
    ids = {r[0] for r in parent.collect() if r[0] is not None}
    rows = child.collect()
    assert skip == sum(1 for r in rows if r["k"] is not None and r["k"] not in ids)


def test_orphan_profile_counts_rows_and_keys(spark):
    child, parent = _tables(spark, *CASES["mixed"])
    assert _one(I.orphan_profile(child, "k", parent, "id")) == {"orphan_rows": 5, "orphan_keys": 3}
    prof = _one(I.reference_profile(child, "k", parent, "id"))
    assert prof == {"null_keys": 1, "orphan_rows": 5, "orphan_keys": 3}


def test_top_orphans_sets(spark):
    child, parent = _tables(spark, *CASES["mixed"])
    got = {r["k"]: r for r in I.top_orphans(child, "k", parent, "id", "name", "owner", k=2).collect()}
    assert set(got) == {2, 9}
    assert got[2]["n_rows"] == 2 and got[2]["names_sample"] == ["b"] and got[2]["owners_sample"] == [11]
    # a NULL owner is kept as one NULL element placed last; NULL names are dropped
    assert got[9]["names_sample"] == ["x"] and got[9]["owners_sample"] == [13, None]


def test_top_orphans_all_names_null_gives_null(spark):
    child, parent = _tables(spark, [(5, None, None), (5, None, 1)], [])
    row = I.top_orphans(child, "k", parent, "id", "name", "owner").collect()[0]
    assert row["names_sample"] is None and row["owners_sample"] == [1, None]


def test_join_cardinality_matches_the_join(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (7,)], "m bigint")
    right = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "m bigint")
    got = _one(I.join_cardinality(left, right, "m"))["join_rows"]
    assert got == left.join(right, "m").count() == 7
    empty = right.limit(0)
    assert _one(I.join_cardinality(left, empty, "m"))["join_rows"] == 0


def test_broken_parents_counts_keys_not_rows(spark):
    labels = spark.createDataFrame(
        [(1, None), (2, 1), (3, 99), (4, 99), (5, 5), (6, 98), (None, 97)], "id bigint, parent bigint")
    assert _one(I.broken_parents(labels, "id", "parent"))["broken_parent_refs"] == 3


def test_reconcile_counts_cap_and_rules(spark):
    detail = spark.createDataFrame([(f"l{i}", r) for i in range(1101) for r in (1, 2, 2)], "label string, rid bigint")
    summary = spark.createDataFrame(
        [(f"l{i}", 5) for i in range(1001)] + [("l1001", None), ("l1002", 2), ("absent", 9)],
        "label string, n bigint")
    got = _one(I.reconcile_counts(detail, "label", "rid", summary, "n", cap=1000))
    assert got["mismatches"] == 1000
    assert _one(I.reconcile_counts(detail, "label", "rid", summary, "n", cap=5000))["mismatches"] == 1001


def test_duplicate_ratio_keeps_null_fields(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, 5), (None, None), (2, 3)], "a bigint, b bigint")
    assert _one(P.duplicate_ratio(df, ["a", "b"])) == {"rows": 5, "distinct_pairs": 4, "dup_ratio": 1.25}
    empty = _one(P.duplicate_ratio(df.limit(0), ["a", "b"]))
    assert empty == {"rows": 0, "distinct_pairs": 0, "dup_ratio": None}


def test_duplicate_distribution_on_clean_table(spark):
    df = spark.createDataFrame([(1,), (2,)], "a bigint")
    assert _one(P.duplicate_distribution(df, ["a"])) == {"duplicate_keys": 0, "max_dupes": None}
    df2 = spark.createDataFrame([(1,), (1,), (None,), (None,), (None,)], "a bigint")
    assert _one(P.duplicate_distribution(df2, ["a"])) == {"duplicate_keys": 2, "max_dupes": 3}


def test_results_do_not_depend_on_partitioning(spark):
    child, parent = _tables(spark, *CASES["mixed"])
    a = _one(I.reference_profile(child, "k", parent, "id"))
    b = _one(I.reference_profile(child.repartition(7), "k", parent.repartition(3), "id"))
    assert a == b


@pytest.mark.parametrize("case", list(CASES))
def test_entity_profile_matches_separate_profiles(spark, case):
    child, _ = _tables(spark, *CASES[case])
    flags = {"blank_names": F.col("name").isNull() | (F.trim("name") == ""), "big_owner": F.col("owner") > 11}
    got = _one(P.entity_profile(child, "k", flags))
    want = _one(P.fused(child, {
        "rows": P.m_rows(), "null_ids": P.m_nulls("k"), "distinct_ids": P.m_distinct("k"),
        "blank_names": F.count_if(flags["blank_names"]), "big_owner": F.count_if(flags["big_owner"]),
    }))
    want.update(_one(P.duplicate_keys(child.where(F.col("k").isNotNull()), ["k"], name="dup_ids")))
    assert got == want


def test_entity_profile_shuffles_the_key_once(spark):
    child, _ = _tables(spark, *CASES["mixed"])
    plan = P.entity_profile(child, "k", {"named": F.col("name").isNotNull()})._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1
