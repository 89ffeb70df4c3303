"""Links between near-equal vectors against all pairs."""

import numpy as np
from corpora import frame

from groovelake.llm import similar_vectors
from groovelake.llm.similar_vectors import STEPS, link_similar_vectors, nearest_points


def plain_links(rows):
    ok = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(ok)
    x = np.array([ok[i] for i in ids])
    near = x @ x.T >= 0.95
    component = np.array(ids)
    while True:
        least = np.where(near, component, max(ids)).min(axis=1)
        if (least == component).all():
            break
        component = least
    out = {i: (0, i, True) for i, _ in rows}
    return out | {i: (int(near[k].sum()) - 1, int(component[k]), bool(component[k] == i)) for k, i in enumerate(ids)}


def test_links_match_all_pairs(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(60, 64))
    vectors = [centres[k] + chance.normal(size=64) * 0.15 for k in chance.integers(0, 60, 500)] + list(chance.normal(size=(300, 64)))
    # A dense group of different vectors, and exact copies of one and of its multiple.
    vectors += [centres[0] + chance.normal(size=64) * 0.08 for _ in range(400)] + [centres[1]] * 200 + [3 * centres[1]] * 2
    rows = [(i * 3, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, []), (9003, [0.0] * 64), (9004, [float("nan")] + [1.0] * 63), (9005, [None] + [1.0] * 63)]
    chance.shuffle(rows)
    rows = [(int(i), v) for i, v in rows]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(frame(spark, rows, "vec_id long, embedding array<double>")).collect()}
    want = plain_links(rows)
    assert found.keys() == want.keys()
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in found.values()) >= 0.995 * sum(n for n, _, _ in want.values())
    assert sum(found[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)


def test_large_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 40)
    chance = np.random.default_rng(6)
    rows = [(i, [float(x) for x in 1 + chance.normal(size=3) * 0.03]) for i in range(300)]
    found = link_similar_vectors(frame(spark, rows, "vec_id long, embedding array<double>")).collect()
    assert all((r.n_links, r.component_id) == (299, 0) for r in found) and len(found) == 300


def test_empty_and_unusable(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_similar_vectors(frame(spark, [], schema)).collect() == []
    assert [tuple(r) for r in link_similar_vectors(frame(spark, [(4, None)], schema)).collect()] == [(4, 0, 4, True)]


def test_nearest_lattice_point():
    x = np.random.default_rng(7).normal(size=(2000, 8)) * 3
    near = nearest_points(x)
    distance = np.linalg.norm(x - near, axis=1)
    assert len(STEPS) == 240 and (near.sum(axis=1) % 2 == 0).all() and distance.max() <= 1
    assert all((np.linalg.norm(x - near - step, axis=1) >= distance - 1e-12).all() for step in STEPS)
