"""Scores of patterns and values against plain rounds over the whole graph, on small made-up graphs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from groovelake.llm import personal_data

SUPPORT, CONFIDENCE = 3, 0.71


def plain(edges, rounds):
    patterns, around = defaultdict(dict), defaultdict(set)
    for pattern, value, seed in edges:
        patterns[pattern][value] = seed
        around[value].add(pattern)
    score = defaultdict(float)
    for _ in range(rounds):
        support = {p: sum(1 if seed else score[v] for v, seed in own.items()) for p, own in patterns.items()}
        trust = {p: total / len(patterns[p]) for p, total in support.items() if total >= SUPPORT}
        score = defaultdict(float, {v: max(trust.get(p, 0) for p in own) for v, own in around.items()})
    return {v for v, own in around.items() if score[v] >= CONFIDENCE and not all(patterns[p][v] for p in own)}


def sure(spark, edges, rounds):
    table = spark.createDataFrame(edges, "pattern long, value long, seed boolean")
    patterns = table.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
    return {r.value for r in personal_data._sure_values(table, patterns, rounds, SUPPORT, CONFIDENCE).collect()}


@pytest.mark.parametrize("rounds", [2, 3, 4])
def test_same_values_as_plain_rounds(spark, rounds):
    chance = random.Random(7)
    edges = []
    for pattern in range(60):
        share = chance.random()
        edges += [(pattern, value, chance.random() < share ** 2) for value in chance.sample(range(150), chance.randint(3, 12))]
    expected = plain(edges, rounds)
    assert expected and sure(spark, edges, rounds) == expected


def test_common_words_of_low_score_are_not_joined_with_all_their_patterns(spark, monkeypatch):
    edges = [(0, value, value < 3) for value in range(20)]                                   # scores 3 / 20
    edges += [(pattern, value, False) for pattern in range(1, 301) for value in (19, 1000 + pattern, 2000 + pattern)]
    joined, look_up = [], personal_data.looked_up

    def counted(rows, table, key, how="inner"):
        found = look_up(rows, table, key, how)
        joined.append(found.count() if key == "value" else 0)
        return found

    monkeypatch.setattr(personal_data, "looked_up", counted)
    assert sure(spark, edges, 3) == plain(edges, 3) == set()
    assert sum(joined) < 100
