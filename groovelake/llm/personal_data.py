"""Personal identifiers in a corpus: known forms, and unseen ones that stand in the same contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import likely_matches, looked_up, materialise, read_table
from groovelake.llm.expressions import let
from groovelake.llm.spans import beside, count_of, printed, spans

# The forms start only where a run of their characters starts, or right after a match (\G), and never give characters
# back, so that long runs take linear time. Both leave the leftmost matches as they are.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What else may name a person, an account or a device: groups of digits, words that start with a capital letter, and
# strings with a digit or a sign inside. A candidate takes in any known form that starts with it.
_WORD, _SIGN = r"[\p{L}\p{M}0-9]", "[@._%+-]"
_JOINED = rf"(?!{_WORD}|[@_%+]|[.-]{_WORD})"
_NAME = rf"\p{{Lu}}[\p{{L}}\p{{M}}]*+{_JOINED}"
_GROUPS = r"\(?[0-9]++(?:(?:[\x20.-]|\x20?\(|\)[\x20-]?)[0-9]++)++"
_HANDLE = rf"(?=[\p{{L}}\p{{M}}]*+(?:[0-9]|{_SIGN}++{_WORD})){_WORD}++(?:{_SIGN}++{_WORD}++)*+"
CANDIDATE = rf"(?<![\p{{L}}\p{{M}}0-9@._%+-])(?:{PHONE}|{_GROUPS}|{_NAME}(?:\x20{_NAME})*+|{_HANDLE})"
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT = 200
ROUNDS = 3
MIN_SUPPORT = 3
CONFIDENCE = 0.9


def _byte_parts(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^(?:{part}\.){{3}}{part}$")


def _passes_luhn(value: Column) -> Column:
    def valid(digits: Column) -> Column:
        def weighed(place: Column) -> Column:
            digit = F.substring(digits, -place, F.lit(1)).cast("int")
            twice = digit * 2
            return F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, place: done + weighed(place))
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(F.regexp_replace(value, "[^0-9]", ""), valid)


def _with_pattern(found: Column) -> Column:
    """Spans whose ``before`` is cut down to the two words before them, in lower case and one space apart."""
    words = lambda before: F.regexp_replace(F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)), r"\s+", " ")
    return F.transform(found, lambda s: s.withField("before", words(s["before"])))


def _edges_within_reach(edges: DataFrame, patterns: DataFrame, trusted: DataFrame, confidence: float) -> DataFrame:
    """The edges to unknown values of all patterns whose mean score can reach ``confidence`` in the next round, given the ``trusted`` ones.

    Few patterns give scores of ``confidence`` / 2 or more. These are taken as they are, and all others count as ``confidence`` / 2, which
    is more than they have. A little is added for rounding."""
    open_edges, limit = edges.where(~F.col("seed")), confidence / 2
    high = materialise(looked_up(edges, trusted.where(F.col("trust") >= limit), "pattern").groupBy("value").agg(F.max("trust").alias("trust")), "personal-values")
    gained = looked_up(open_edges, high, "value").groupBy("pattern").agg(F.sum(F.col("trust") - limit).alias("gained"))
    most = F.col("seeds") + F.coalesce("gained", F.lit(0.0)) + (F.col("n") - F.col("seeds")) * limit
    within = materialise(patterns.join(gained, "pattern", "left").where(most >= F.col("n") * (confidence - 1e-9)).select("pattern"), "personal-patterns")
    return materialise(looked_up(open_edges, within, "pattern"), "personal-graph")


def _sure_values(edges: DataFrame, patterns: DataFrame, rounds: int, min_support: float, confidence: float) -> DataFrame:
    """The unknown values whose score reaches ``confidence`` after some rounds over a graph of ``patterns`` (pattern, n, seeds) and values.

    The last two rounds judge only the patterns that matter for that, so few edges are joined: those that can reach ``confidence`` in the end, those that
    can give their values half of it or more, and all patterns of values that get no such score."""
    open_edges, limit = edges.where(~F.col("seed")), confidence / 2

    def trusted_patterns(gained: DataFrame) -> DataFrame:
        supported = patterns.join(gained, "pattern", "left").withColumn("support", F.col("seeds") + F.coalesce("gained", F.lit(0.0)))
        return materialise(supported.where(F.col("support") >= min_support).select("pattern", (F.col("support") / F.col("n")).alias("trust")), "personal-patterns")

    def scored(trusted: DataFrame, judging: DataFrame) -> DataFrame:
        return materialise(looked_up(judging, trusted, "pattern").groupBy("value").agg(F.max("trust").alias("trust")), "personal-values")

    def judge(judged: DataFrame, values: DataFrame) -> DataFrame:
        return trusted_patterns(looked_up(judged, values, "value").groupBy("pattern").agg(F.sum("trust").alias("gained")))

    trusted = trusted_patterns(patterns.select("pattern", F.lit(0.0).alias("gained")))
    for _ in range(rounds - 3):
        trusted = judge(open_edges, scored(trusted, edges))
    if rounds > 2:
        values = scored(trusted, edges)
        high = materialise(judge(_edges_within_reach(edges, patterns, trusted, limit), values).where(F.col("trust") >= limit), "personal-patterns")
        judged = _edges_within_reach(edges, patterns, high, confidence)
        unsettled = materialise(judged.select("value").distinct().join(scored(high, edges), "value", "left_anti"), "personal-values")
        theirs = materialise(looked_up(open_edges, unsettled, "value").select("pattern").distinct(), "personal-patterns")
        trusted = materialise(high.unionByName(judge(looked_up(open_edges, theirs, "pattern"), values)).groupBy("pattern").agg(F.max("trust").alias("trust")), "personal-patterns")
    elif rounds == 2:
        judged = _edges_within_reach(edges, patterns, trusted, confidence)
    if rounds > 1:
        trusted = judge(judged, scored(trusted, likely_matches(edges, "value", judged)))
    reached = materialise(looked_up(edges, trusted.where((F.col("trust") >= confidence) & F.lit(rounds > 0)), "pattern").groupBy("value").agg(F.min("seed").alias("seed")), "personal-values")
    # Values that such a pattern only introduces as seeds may stand elsewhere as candidates.
    elsewhere = looked_up(open_edges, reached.where("seed"), "value").join(patterns, "pattern", "left_semi").select("value")
    return materialise(reached.where("not seed").select("value").unionByName(elsewhere).distinct(), "personal-values")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, min_support: float = MIN_SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Find personal identifiers in ``docs`` (doc_id, text): doc_id, ``base`` and ``added`` spans for each row.

    ``base`` holds e-mail and IP addresses, card and phone numbers. They are the seeds: the two words before
    a seed make a pattern. Candidates are groups of digits, capitalised words, and strings with a digit or a sign inside, such
    as ``555 010 1234``, ``Jo Doe`` and ``jo.doe``; plain words in lower case are none. In each round a pattern scores the mean
    score of the distinct values it introduces, if their sum reaches ``min_support``, and a value the best score of its patterns;
    seeds keep 1. Candidates whose score reaches ``confidence`` are ``added``, wherever they stand after two words. NULL and empty texts
    have no spans. Repeated rows are answered each; other columns are ignored; an empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    found = materialise(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            _with_pattern(F.array_sort(F.concat(
                spans(text, "email", 0, EMAIL, context=CONTEXT), spans(text, "ip", 1, IP, _byte_parts, context=CONTEXT),
                spans(text, "card", 2, CARD, _passes_luhn, context=CONTEXT), spans(text, "phone", 3, PHONE, digits, context=CONTEXT),
            ))).alias("base"),
            _with_pattern(spans(text, "identifier", 4, CANDIDATE, context=CONTEXT)).alias("candidates"),
        ).select("row", "doc_id", "base", beside(F.col("base"), F.col("candidates"), 4).alias("candidates")), "personal-spans")
    places = found.select("row", F.explode(F.concat("base", "candidates")).alias("span")).where("span.before != ''").select(
        "row", "span", F.xxhash64("span.before").alias("pattern"), F.xxhash64("span.value").alias("value"), (F.col("span.rank") < 4).alias("seed"))
    every = materialise(places.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "personal-graph")
    # The support of a pattern is at most the number of its values, so most patterns can be left out from the start.
    patterns = materialise(every.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds")).where(
        F.col("n") >= min_support), "personal-patterns")
    edges = materialise(likely_matches(every, "pattern", patterns), "personal-graph")
    sure = _sure_values(edges, patterns, rounds, min_support, confidence)
    added = looked_up(places.where(~F.col("seed")), sure, "value").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("added"))
    return found.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the personal identifiers in every text of ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(printed(F.col("base")), 256).alias("base_sha256"),
        printed(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("bigint").alias("n_identifier"))
