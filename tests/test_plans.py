"""Physical plans: anti joins stay anti joins, scans read only needed columns, no Python runs
per row, and NULL keys never reach a join's shuffle."""

from catalogue_rows import data_dir
from groovelake.plans import analytics, audits, monitoring, relations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_orphan_checks_use_anti_joins(spark):
    folder = data_dir("sf0.001")
    plan = _optimized(audits.alias_owner_orphans(spark, folder))
    assert "LeftAnti" in plan
    assert "isnotnull(artist_id" in plan


def test_scans_are_pruned(spark):
    folder = data_dir("sf0.001")
    plan = _plan(audits.releases_blank_labels(spark, folder))
    assert "ReadSchema: struct<labels:string>" in plan


def test_filters_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = _plan(audits.masters_year_sample(spark, folder, seed=7))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,1995), LessThanOrEqual(year,2005)]" in plan


def test_no_python_in_the_jobs(spark):
    folder = data_dir("sf0.001")
    for job in (analytics.genre_style_pairs, analytics.format_unit_totals, audits.release_artists_audit,
                monitoring.column_blank_profile, analytics.duplicate_release_candidates):
        plan = _plan(job(spark, folder))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_instead_of_full_sort(spark):
    folder = data_dir("sf0.001")
    plan = _plan(audits.releases_systematic_sample(spark, folder, modulus=100, seed=1))
    assert "TakeOrderedAndProject" in plan


def _most_rows(df) -> int:
    """The most rows that any join of a plan gives, by the counts that Spark keeps while it runs."""
    df.collect()
    plan, most = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.executedPlan()
        if "QueryStage" in node.getClass().getSimpleName():
            node = node.plan()
        if "Join" in node.nodeName():
            most = max(most, node.longMetric("numOutputRows").value())
        children = node.children()
        plan += [children.apply(i) for i in range(children.size())]
    return most


MANY = 300


def _common_name(spark, folder: str) -> str:
    """A run where one made-up name has many artists and many releases; two of these artists have other names too."""
    tables = {
        "artists": [(i, "Common Name") for i in range(MANY)] + [(1, "Other"), (1, "Third"), (2, "Other")],
        "releases": [(i, i, "Common Name") for i in range(MANY)] + [(MANY, None, "Other, Common  name, Third"), (MANY + 1, None, "Other")],
        "masters": [(i, f"{i}") for i in range(MANY)] + [(5, "6")],
    }
    columns = {"artists": "artist_id bigint, name string", "releases": "release_id bigint, master_id bigint, artists string", "masters": "master_id bigint, master_artist_ids string"}
    for name, rows in tables.items():
        spark.createDataFrame(rows, columns[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_resolving_a_common_name_does_not_bring_each_artist_to_each_release(spark, scratch_dir):
    got = relations.release_artist_resolution(spark, _common_name(spark, f"{scratch_dir}/common-name-resolved"))
    want = {(i, "common name", MANY, *((None, "ambiguous") if i == 5 else (i, "master"))) for i in range(MANY)}
    want |= {(MANY, "common name", MANY, None, "ambiguous"), (MANY, "third", 1, 1, "name"), (MANY, "other", 2, None, "ambiguous"), (MANY + 1, "other", 2, None, "ambiguous")}
    assert {tuple(r) for r in got.collect()} == want
    assert 0 < _most_rows(got) < 10 * MANY


def test_counting_a_common_name_does_not_bring_each_artist_to_each_release(spark, scratch_dir):
    got = analytics.artist_release_counts(spark, _common_name(spark, f"{scratch_dir}/common-name-counted"))
    assert {tuple(r) for r in got.collect()} == {(i, MANY + 2 if i in (1, 2) else MANY + 1) for i in range(MANY)}
    assert 0 < _most_rows(got) < 10 * MANY
