"""Graph jobs against brute-force answers on small graphs, including cycles and odd edges."""

import random

import pytest

from groovelake.operators.graph import connected_components, resolve_roots


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_random(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    edges += [(100 + i, 101 + i) for i in range(20)]          # a long chain
    edges += [(500, 500), (None, 3), (4, None), (7, 8), (8, 7), (7, 8)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df, "a", "b").collect()}
    assert got == _components_brute(edges)


def _roots_brute(parents):
    out = {}
    for start in parents:
        node, depth, seen = start, 0, {start}
        while True:
            p = parents[node]
            if p is None or p == node:
                out[start] = (node, depth, False)
                break
            if p not in parents:
                out[start] = (node, depth, True)
                break
            if p in seen:
                out[start] = (None, None, False)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def test_resolve_roots_with_cycles_self_loops_and_broken_chains(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 99, 7: 6, 8: 8, 9: 8, 10: 11, 11: 10, 12: 10, 13: 12,
               14: 15, 15: 16, 16: 14}
    parents.update({100 + i: 99 + i for i in range(1, 40)})   # a chain of depth 39 below 100
    parents[100] = None
    df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"], r["broken"]) for r in resolve_roots(df, "id", "parent").collect()}
    assert got == _roots_brute(parents)
