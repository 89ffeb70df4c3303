"""Iterative graph jobs: connected components and resolving parent chains to their roots.

Both run as a short loop of DataFrame joins and aggregations whose number of rounds grows
with the logarithm of the graph's depth, not with its size. Each round's result is written
with ``checkpoint()`` to the shared checkpoint folder, which cuts the lineage (plans stay small)
and lets a lost executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.session import ensure_checkpoint_dir, shuffles_removed

_BIG, _SMALL = "_big", "_small"


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        # A query follows the settings from the time when its DataFrame was made.
        return df.select("*").checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Re-attach every node's larger neighbours to the smallest id of its neighbourhood."""
    smallest = edges.groupBy(F.col(_BIG).alias("_node")).agg(F.min(_SMALL).alias("_m"))
    return (
        edges.join(smallest, F.col(_SMALL) == F.col("_node"), "left")
        .select(F.col(_BIG), F.coalesce(F.col("_m"), F.col(_SMALL)).alias(_SMALL))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Re-attach every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col(_BIG).alias("_node")).agg(F.min(_SMALL).alias("_m"))
    moved = (
        edges.join(smallest, F.col(_BIG) == F.col("_node"))
        .select(F.col(_SMALL).alias(_BIG), F.col("_m").alias(_SMALL))
        .where(F.col(_BIG) != F.col(_SMALL))
    )
    own = smallest.select(F.col("_node").alias(_BIG), F.col("_m").alias(_SMALL))
    return moved.unionByName(own).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """True once every node is either a centre, with larger neighbours only, or has one neighbour, which is smaller."""
    ends = edges.select(F.col(_BIG).alias("_node"), F.lit(1).alias("_smaller")).unionByName(
        edges.select(F.col(_SMALL).alias("_node"), F.lit(0).alias("_smaller")))
    between = ends.groupBy("_node").agg(F.sum("_smaller").alias("_smaller"), F.count("*").alias("_all")).where("_smaller > 0 and _all > 1")
    with shuffles_removed(edges.sparkSession):
        return not between.take(1)


def connected_components(edges: DataFrame, a: str, b: str, max_rounds: int = 200,
                         names=("node", "component", "component_size")) -> DataFrame:
    """Connected components of an undirected graph given as rows of two endpoint columns.

    Rows with a NULL endpoint are ignored; repeated edges and direction do not matter. Every
    id on some edge is a node. The result has one row per node with the smallest id of its
    component and the component's node count; with two ``names`` the count is left out, which saves
    a join on the component.

    Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014): each round is two aggregations and two
    joins, and the edge set converges to one star per component centred on its smallest id. The
    rounds end as soon as only such stars are left.
    """
    node_name, comp_name, *size_name = names
    clean = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).where(
        F.col("_a").isNotNull() & F.col("_b").isNotNull()
    )
    nodes = clean.select(F.col("_a").alias("_node")).unionByName(
        clean.select(F.col("_b").alias("_node"))
    ).distinct()
    current = _checkpoint(
        clean.where(F.col("_a") != F.col("_b"))
        .select(F.greatest("_a", "_b").alias(_BIG), F.least("_a", "_b").alias(_SMALL))
        .distinct()
    )
    for _ in range(max_rounds):
        if _only_stars(current):
            break
        current = _checkpoint(_small_star(_large_star(current)))
    else:
        raise RuntimeError("connected components did not converge")
    centre = current.groupBy(F.col(_BIG).alias("_node")).agg(F.min(_SMALL).alias("_c"))
    labelled = nodes.join(centre, "_node", "left").select(
        "_node", F.coalesce("_c", "_node").alias("_c")
    )
    if not size_name:
        return labelled.select(F.col("_node").alias(node_name), F.col("_c").alias(comp_name))
    sizes = labelled.groupBy("_c").agg(F.count(F.lit(1)).alias("_size"))
    return labelled.join(sizes, "_c").select(
        F.col("_node").alias(node_name), F.col("_c").alias(comp_name), F.col("_size").alias(size_name[0])
    )


def resolve_roots(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64,
                  names=("node", "root", "depth", "broken")) -> DataFrame:
    """Follow parent pointers from every node to the root of its chain, by pointer jumping.

    ``nodes`` has one row per node id with its parent id (NULL for none). A chain stops at a
    node with no parent, at a node that is its own parent, or before a parent id that is not a
    node (then ``broken`` is true). ``depth`` counts the hops taken. Nodes on, or leading into,
    a cycle of two or more nodes get NULL root and depth and ``broken`` false.

    Each round, every unresolved node jumps to its ancestor's ancestor, doubling the distance
    covered, so a chain of depth d resolves in about log2(d) rounds. Resolved rows are carried
    unchanged; the loop stops when a round resolves no further node, at which point every
    unresolved node provably lies on or leads into a cycle.
    """
    node_name, root_name, depth_name, broken_name = names
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_p"))
    known = base.select(F.col("_id").alias("_pid"), F.lit(True).alias("_exists"))
    with_flags = base.join(known, F.col("_p") == F.col("_pid"), "left")
    p, exists = F.col("_p"), F.coalesce(F.col("_exists"), F.lit(False))
    terminal = p.isNull() | (p == F.col("_id")) | ~exists
    state = with_flags.select(
        "_id",
        F.when(terminal, F.lit(None).cast("bigint")).otherwise(p).alias("_anc"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("_dist"),
        terminal.alias("_done"),
        F.when(terminal, F.col("_id")).alias("_root"),
        (p.isNotNull() & (p != F.col("_id")) & ~exists).alias("_broken"),
    )
    state = _checkpoint(state)
    pending = state.where(~F.col("_done")).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        done = state.where(F.col("_done"))
        todo = state.where(~F.col("_done"))
        look = state.select(
            F.col("_id").alias("_lid"), F.col("_anc").alias("_lanc"), F.col("_dist").alias("_ldist"),
            F.col("_done").alias("_ldone"), F.col("_root").alias("_lroot"),
            F.col("_broken").alias("_lbroken"),
        )
        j = todo.join(look, F.col("_anc") == F.col("_lid"))
        ldone = F.col("_ldone")
        stepped = j.select(
            "_id",
            F.when(ldone, F.lit(None).cast("bigint")).otherwise(F.col("_lanc")).alias("_anc"),
            (F.col("_dist") + F.col("_ldist")).alias("_dist"),
            ldone.alias("_done"),
            F.when(ldone, F.col("_lroot")).alias("_root"),
            F.when(ldone, F.col("_lbroken")).otherwise(F.lit(False)).alias("_broken"),
        )
        state = _checkpoint(done.unionByName(stepped))
        still = state.where(~F.col("_done")).count()
        if still == pending:
            break
        pending = still
    done = F.col("_done")
    return state.select(
        F.col("_id").alias(node_name),
        F.when(done, F.col("_root")).alias(root_name),
        F.when(done, F.col("_dist")).alias(depth_name),
        F.when(done, F.col("_broken")).otherwise(F.lit(False)).alias(broken_name),
    )


def find_loops(nodes: DataFrame, id_col: str, parent_col: str, names=("node", "loop", "on_loop")) -> DataFrame:
    """Nodes whose parent chain never ends, with the smallest id on the loop that it enters and whether they lie on it.

    ``nodes`` has one row per id; a chain ends at a node without a parent or before a parent that is no node. Pointers double
    their reach in each round and carry the smallest id that they passed. Chains that end drop out. What is left is final once a round
    changes neither the nodes, nor the set that the pointers reach, which is then the loops themselves, nor the smallest ids.
    So a loop or chain of length n takes about log2(n) rounds.
    """
    node_name, loop_name, on_name = names
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_to"))
    known = base.select(F.col("_id").alias("_to"))
    state = _checkpoint(base.where(F.col("_to").isNotNull()).join(known, "_to").select("_id", "_to", F.col("_id").alias("_least")))
    before = None
    while True:
        size = state.agg(F.count("*"), F.count_distinct("_to"), F.sum(F.col("_least").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
        further = state.select(F.col("_id").alias("_mid"), F.col("_to").alias("_next"), F.col("_least").alias("_other"))
        state = _checkpoint(state.join(further, F.col("_to") == F.col("_mid")).select(
            "_id", F.col("_next").alias("_to"), F.least("_least", "_other").alias("_least")))
    loops = state.join(state.select("_to").distinct().withColumnRenamed("_to", "_on"), F.col("_id") == F.col("_on"), "left")
    ends = state.select(F.col("_id").alias("_to"), F.col("_least").alias("_loop"))
    return loops.join(ends, "_to").select(F.col("_id").alias(node_name), F.col("_loop").alias(loop_name), F.col("_on").isNotNull().alias(on_name))


def distances_through(links: DataFrame, node: str, hub: str, start, names=("node", "distance")) -> DataFrame:
    """Fewest steps from ``start`` to every node that can be reached, where nodes that share a hub are one step apart.

    ``links`` has distinct rows of node and hub. Breadth first: each round goes from the newly reached nodes to their hubs and on to
    the hubs' other nodes, so the nodes of a hub are never paired with each other. Unreachable nodes have no row.
    """
    node_name, distance_name = names
    links = _checkpoint(links.select(F.col(node).alias("_node"), F.col(hub).alias("_hub")))
    reached = front = _checkpoint(links.where(F.col("_node") == F.lit(start)).select("_node").distinct().withColumn("_steps", F.lit(0).cast("bigint")))
    steps = 0
    while not front.isEmpty():
        steps += 1
        hubs = links.join(front, "_node", "left_semi").select("_hub").distinct()
        front = _checkpoint(links.join(hubs, "_hub", "left_semi").select("_node").distinct().join(reached, "_node", "left_anti")
                            .withColumn("_steps", F.lit(steps).cast("bigint")))
        reached = _checkpoint(reached.unionByName(front)) if steps % 16 == 0 else reached.unionByName(front)
    return reached.select(F.col("_node").alias(node_name), F.col("_steps").alias(distance_name))


def most_partners(links: DataFrame, node: str, hub: str, batch: int = 64):
    """The node that shares hubs with most different nodes, ties to the smallest; None without links.

    A node has at most as many partners as its hubs have other nodes. Partners are counted for the nodes with the highest such bounds
    only, until no other node's bound reaches the best count.
    """
    links = links.select(F.col(node).alias("_node"), F.col(hub).alias("_hub"))
    sizes = links.groupBy("_hub").agg((F.count("*") - 1).alias("_others"))
    bounds = _checkpoint(links.join(sizes, "_hub").groupBy("_node").agg(F.sum("_others").alias("_bound")))
    ranked = bounds.orderBy(F.desc("_bound"), "_node")
    while True:
        top = ranked.limit(batch + 1).collect()
        if not top:
            return None
        if top[0]["_bound"] == 0:
            return top[0]["_node"]
        tried = links.sparkSession.createDataFrame([(r["_node"],) for r in top[:batch]], bounds.select("_node").schema)
        theirs = links.join(F.broadcast(tried), "_node").select(F.col("_node").alias("_tried"), "_hub")
        best = theirs.join(links, "_hub").where("_tried != _node").groupBy("_tried").agg(F.count_distinct("_node").alias("_n")).orderBy(
            F.desc("_n"), "_tried").first()
        if len(top) <= batch or top[batch]["_bound"] < best["_n"]:
            return best["_tried"]
        batch *= 8
