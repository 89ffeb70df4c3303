"""Distances, loops and near names against plain versions on generated rows."""

import itertools
import random

from pyspark.sql import functions as F

from groovelake.operators.graph import distances_through, find_loops, most_partners
from groovelake.plans.relations import near_names


def plain_distances(links, start):
    near = {}
    for _, group in itertools.groupby(sorted(links, key=lambda x: x[1]), key=lambda x: x[1]):
        names = [n for n, _ in group]
        for n in names:
            near.setdefault(n, set()).update(names)
    found, front = {start: 0}, [start]
    while front:
        front = sorted({m for n in front for m in near[n]} - found.keys())
        found |= {n: max(found.values()) + 1 for n in front}
    partners = {n: len(m) - 1 for n, m in near.items()}
    return found, min(partners, key=lambda n: (-partners[n], n))


def test_distances_with_a_hub_artist_and_a_long_chain(spark):
    chance = random.Random(1)
    links = {(f"a{chance.randrange(150)}", r) for r in range(120) for _ in range(2)}
    links |= {("various", r) for r in range(0, 60)} | {(f"chain{i + k}", 1000 + i) for i in range(20) for k in (0, 1)} | {("alone", 5000)}
    links |= {("chain0", 3)}
    df = spark.createDataFrame(sorted(links), "name string, release long")
    want, busiest = plain_distances(links, "various")
    assert most_partners(df, "name", "release", batch=2) == busiest == "various"
    assert {r.node: r.distance for r in distances_through(df, "name", "release", "various").collect()} == want
    assert max(want.values()) > 17 and "alone" not in want
    solo = spark.createDataFrame([("b", 1), ("a", 2)], "name string, release long")
    assert most_partners(solo, "name", "release") == "a" and most_partners(solo.limit(0), "name", "release") is None


def test_loops_of_all_lengths(spark):
    parent = {i: i + 1 for i in range(1000, 1299)} | {1299: 1000}              # a loop of 300 labels
    parent |= {i: i + 1 for i in range(1, 70)} | {70: 1100}                    # a long way into it
    parent |= {500: 500, 501: 500, 600: 601, 601: 600, 700: 701, 701: 702, 702: None, 800: 9999}
    found = {r.node: (r.loop, r.on_loop) for r in find_loops(spark.createDataFrame(list(parent.items()), "id long, up long"), "id", "up").collect()}
    want = {}
    for node in parent:
        seen, at = [], node
        while at in parent and at not in seen:
            seen.append(at)
            at = parent[at]
        if at in parent:
            loop = seen[seen.index(at):]
            want[node] = (min(loop), node in loop)
    assert found == want and len(want) == 374
    assert find_loops(spark.createDataFrame([(1, None)], "id long, up long"), "id", "up").count() == 0


def test_names_one_character_apart(spark):
    chance = random.Random(2)
    names = {"".join(chance.choice("abé😀 ") for _ in range(chance.randint(4, 7))).strip() for _ in range(400)} | {"aaaaaa", "aaaaa", "baaaaa"}

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = {tuple(sorted((a, b))) for a, b in itertools.combinations([n for n in names if len(n) >= 5], 2) if apart(a, b)}
    df = spark.createDataFrame([(n,) for n in names], "name string").withColumn("n_ids", F.lit(1))
    got = [(r.name_a, r.name_b) for r in near_names(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50
