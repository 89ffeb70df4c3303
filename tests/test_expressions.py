"""Shared expressions on small hand-written rows, including the awkward ones."""

from pyspark.sql import functions as F

from groovelake.functions import blank, list_items, norm, trim_ws, year_of_released
from groovelake.functions.text import whitespace_only

TEXTS = [None, "", " ", "\t", "\n", "\u00a0", " \t\u00a0\n ", "a", " a ", "A\tB", "Ünïcödé  Name", "x  y"]


def _is_blank_text(t):
    return t.strip(" \t\n\r\f\v\u00a0") == ""


def test_blank_and_whitespace_only(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select("t", blank("t").alias("b"), whitespace_only("t").alias("w")).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        t = row["t"]
        assert row["b"] == (t is None or _is_blank_text(t))
        assert row["w"] == (t is not None and t != "" and _is_blank_text(t))


def test_norm_collapses_white_space_and_lowercases(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", norm("t").alias("n")).collect()}
    by_text = {TEXTS[i]: n for i, n in got.items()}
    assert by_text[None] is None
    assert by_text["A\tB"] == "a b"
    assert by_text[" \t\u00a0\n "] == ""
    assert by_text["x  y"] == "x y"
    assert by_text["Ünïcödé  Name"] == "ünïcödé name"


def test_trim_ws_strips_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" \tRock \n",), (None,)], "t string")
    assert [r[0] for r in df.select(trim_ws("t")).collect()] == ["Rock", None]


def test_list_items_split_trim_and_drop_blanks(spark):
    rows = [
        ("a, \u00a0, b, ",),       # blank items vanish
        ("Folk, World, & Country",),  # commas inside a name split too
        ("a,,b,",),               # no space after the commas: one item
        (" Rock\t, Pop",),
        (None,),
        ("",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(list_items("t")).collect()]
    assert got == [["a", "b"], ["Folk", "World", "& Country"], ["a,,b,"], ["Rock", "Pop"], None, []]


def test_year_of_released(spark):
    rows = [("1987",), ("1987-03-00",), ("1899",), ("2029-12-31",), ("2030",), ("198?",), ("??",), ("",), (None,), ("0000",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(year_of_released("t")).collect()]
    assert got == [1987, 1987, None, 2029, None, None, None, None, None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a, b",)], "t string")
    plan = df.select(norm("t"), blank("t"), list_items("t"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
