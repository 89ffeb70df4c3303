"""Links between vectors of a small angle, found by hashing to the cells of the E8 lattice."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import materialise, read_table
from groovelake.llm.vectors import is_finite, matrix
from groovelake.operators.graph import connected_components

COSINE = 0.95
MISSED = 0.002
PROBES = 3
BLOCK = 1024
PAIRS = 50_000

# Share of pairs with a cosine of 0.95 that meet in one table, by the number of lattice points that make a cell (simulated).
MET = {1: 0.99, 2: 0.94, 3: 0.81, 4: 0.64, 5: 0.49, 6: 0.36, 7: 0.26, 8: 0.18}


def _shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or all of 1/2 or -1/2 with an even number of minus signs."""
    pairs = [[s * (i == a) + t * (i == b) for i in range(8)] for a, b in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves)


STEPS = _shortest_steps()


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row: whole or half-whole numbers of an even sum (Conway and Sloane, 1982)."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(y - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


class Lattice:
    """Tables of random projections to ``points`` times 8 dimensions, cut into cells around lattice points."""

    def __init__(self, dims: int, points: int, tables: int):
        chance = np.random.default_rng(8)
        wide = -(-dims // 8) * 8
        self.points, self.tables = points, tables
        self.turn = np.stack([np.linalg.qr(chance.standard_normal((wide, wide)))[0][:dims, :8 * points] for _ in range(tables)])
        self.turn *= math.sqrt(wide) / 3.6
        self.shift = chance.random((tables, points, 8)) * 2
        self.code = chance.integers(1, 1 << 62, (tables, points * 8)) * 2 + 1

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The home cell of each row in every table and the ``PROBES`` next cells: rows x tables x (1 + PROBES)."""
        out = np.empty((len(x), self.tables, 1 + PROBES), np.int64)
        row = np.arange(len(x))
        for table in range(self.tables):
            y = (x @ self.turn[table]).reshape(-1, self.points, 8) + self.shift[table]
            home = nearest_points(y.reshape(-1, 8)).reshape(y.shape)
            # Of all cells one shortest step away, the next ones are those whose step points most to the vector's side.
            along = ((y - home) @ STEPS.T).reshape(len(x), -1)
            best = np.argpartition(-along, PROBES, axis=1)[:, :PROBES]
            out[:, table, 0] = self._name(home, table)
            for probe in range(PROBES):
                point, step = np.divmod(best[:, probe], len(STEPS))
                near = home.copy()
                near[row, point] += STEPS[step]
                out[:, table, 1 + probe] = self._name(near, table)
        return out

    def _name(self, points: np.ndarray, table: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            name = (np.rint(points.reshape(len(points), -1) * 2).astype(np.int64) * self.code[table]).sum(axis=1)
            return (name ^ (name >> 29)) * self.code[table, 0] + table


def _directions(vectors: pa.Array, dims: int) -> np.ndarray:
    x = matrix(vectors, dims)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(batch: pa.RecordBatch, lattice: Lattice, dims: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """For each row with links in whole cells: how many vectors it links to, and the first row of its connected rows."""
    rows = batch.num_rows
    cell, x, y, own, copies, ids = (batch.column(c).to_numpy() for c in ("cell", "x", "y", "own", "copies", "id"))
    new = np.r_[True, (cell[1:] != cell[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])]
    begins = np.flatnonzero(new)
    ends = np.append(begins, rows)[1:]
    end = np.repeat(ends, ends - begins)
    # A tile of one block compares each row with those after it, a tile of two blocks the first block with the second.
    second = np.repeat(np.add.reduceat(own == x, begins) + begins, ends - begins)
    start = np.where(x == y, np.arange(rows) + 1, np.where(own == x, second, end))
    partners = end - start
    directions, cells = _directions(batch.column("vector"), dims), {}
    upto, linked, first = np.cumsum(partners), np.zeros(rows, np.int64), 0
    found = []
    while first < rows:
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - partners[first] + PAIRS, side="right")))
        one = np.repeat(np.arange(first, last), partners[first:last])
        two = np.arange(len(one)) - np.repeat(upto[first:last] - partners[first:last] - upto[first] + partners[first], partners[first:last]) + start[one]
        near = np.flatnonzero(np.einsum("ij,ij->i", directions[one], directions[two]) >= cosine)
        found.append((one[near], two[near]))
        first = last
    one, two = (np.concatenate(side) for side in zip(*found, strict=True))
    used = np.unique(np.concatenate([one, two]))
    if not len(used):
        return
    place = np.zeros(rows, np.int64)
    place[used] = np.arange(len(used))
    cells = lattice.cells(directions[used])
    fresh = np.concatenate([_first_met(cells[place[one[i:i + PAIRS]]], cells[place[two[i:i + PAIRS]]], cell[one[i:i + PAIRS]]) for i in range(0, len(one), PAIRS)])
    one, two = one[fresh], two[fresh]
    linked = np.bincount(one, copies[two], rows) + np.bincount(two, copies[one], rows)
    root = np.arange(rows)
    while True:
        before, least = root.copy(), np.minimum(root[one], root[two])
        np.minimum.at(root, one, least)
        np.minimum.at(root, two, least)
        root = root[root]
        if (root == before).all():
            break
    at = np.flatnonzero(linked)
    yield pa.RecordBatch.from_pydict({"id": ids[at], "name": batch.column("name").take(pa.array(at)), "links": linked[at].astype(np.int64), "other": ids[root[at]]})


def _first_met(one: np.ndarray, two: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """True for pairs whose first common cell is ``cell``, so that a pair that meets in several counts once."""
    least = np.full(one.shape[:2], np.iinfo(np.int64).max)
    for probe in range(one.shape[2]):
        shared = (one[:, :, probe, None] == two).any(axis=2)
        least = np.where(shared, np.minimum(least, one[:, :, probe]), least)
    table = (least < np.iinfo(np.int64).max).argmax(axis=1)
    return least[np.arange(len(one)), table] == cell


def link_similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``cosine``, which must be 0.95 or more.

    Vectors meet in the cells of several tables: each projects them at random, and the nearest points of the E8 lattice, with the next
    ones as probes, name the cells. Each pair that meets is compared by its full vectors in double precision. The
    number of lattice points in a cell's name grows with the logarithm of the number of vectors, which keeps cells small, and the number of tables with it,
    so that at every size a link of cosine 0.95 is missed with a probability of 0.002 and closer ones less often.

    Equal vectors are compared once. Large cells are dealt into tiles of two blocks, whose tasks return counts and connections of rows,
    never pairs; the comparisons themselves grow with the square of a cell's different vectors.

    Returns a row per row: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id that links lead to, its own
    included) and kept, true for the one that names its component. Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing; shorter ones end in zeros. Rows that repeat count each. A NULL id has NULL component and is not linked."""
    usable = F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.when(usable, F.col("embedding")).alias("embedding")).select(
        "*", *[F.when(F.col("embedding").isNotNull(), F.xxhash64(F.lit(seed), "embedding")).alias(name) for seed, name in enumerate(("name", "more"))])
    nodes = materialise(rows.where("name is not null").groupBy("name", "more").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")), "distinct-vectors")
    n, dims = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return _with_links(rows, None)
    points = min(max(1, math.ceil(math.log(n, 16))), -(-dims // 8), len(MET))
    lattice = Lattice(dims, points, math.ceil(math.log(MISSED) / math.log(1 - MET[points])))

    def name_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                cells = lattice.cells(_directions(part.column("vector"), dims)).reshape(part.num_rows, -1)
                lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("name"), lists], ["id", "name", "cells"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; the last tile of a batch waits for the rest of its rows."""
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            tile = np.stack([batch.column(c).to_numpy() for c in ("cell", "x", "y")])
            changes = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield from _links(batch.slice(0, cut), lattice, dims, cosine)
            waiting = batch.slice(cut)
        if waiting is not None:
            yield from _links(waiting, lattice, dims, cosine)

    entries = materialise(nodes.select("id", "name", "vector").mapInArrow(name_cells, "id bigint, name bigint, cells array<bigint>"), "lattice-cells").select(
        "id", "name", F.explode("cells").alias("cell"))
    shared = entries.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1").select("cell", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id", "name"), F.col("blocks"))
    tiles = entries.join(shared, "cell").select("id", "name", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")).select(
        "id", "name", "cell", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    found = materialise(tiles.join(nodes.select("id", "name", "copies", "vector"), ["id", "name"]).repartition("cell", "x", "y").sortWithinPartitions(
        "cell", "x", "y", "own").select("cell", "x", "y", "own", "copies", "id", "name", "vector").mapInArrow(
        compare, "id bigint, name bigint, links bigint, other bigint"), "vector-links")
    links = found.groupBy("id", "name").agg(F.sum("links").alias("links"))
    joined = connected_components(found, "id", "other", names=("id", "component"))
    return _with_links(rows, nodes.select("name", "more", "id", "copies").join(links, ["id", "name"], "left").join(joined, "id", "left"))


def _with_links(rows: DataFrame, nodes: DataFrame | None) -> DataFrame:
    if nodes is None:
        rows = rows.withColumns({"n_links": F.lit(0).cast("bigint"), "component_id": F.col("vec_id")})
    else:
        known = nodes.select("name", "more", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
        rows = rows.join(known, ["name", "more"], "left").select(
            "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of ``embeddings``."""
    return link_similar_vectors(read_table(spark, folder, "embeddings"))
