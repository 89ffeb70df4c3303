"""The tree of shared conversation openings, found by peeling turns off from the deepest level up."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovelake.llm.batches import materialise, read_table

SYMBOL = 24
LEVELS = 16
ENDS = 4096
EMPTY_SHA256 = hashlib.sha256().hexdigest()
_NODE = "path string, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"


def _symbol(role: Column, text: Column) -> Column:
    """A turn as 24 characters: its text's length in code points (4 bytes) and 112 bits of a hash of role and text."""
    size = F.unhex(F.lpad(F.hex(F.length(text)), 8, "0"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 14)
    return F.base64(F.concat(size, digest))


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a symbol that equal turns share.

    Turns without a number come first; turns of one number are ordered by role, then text. A NULL role or text is empty,
    repeated rows are turns of their own, and rows without a conv_id are left out."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return turns.select("conv_id", place.alias("place"), _symbol(F.col("role"), F.col("text")).alias("symbol")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("turns")).select("conv_id", F.col("turns.symbol").alias("turns"))


def with_shared_openings(turns: DataFrame, group: int = 100, longest: int = 5) -> DataFrame:
    """Let each conversation continue the first one of its group of ids.

    Its first h turns (h from 0 to ``longest``, by a hash of its id) are replaced by those of that conversation: all of them if it is
    shorter, none if it does not exist. This is how branches of a chat look: one opening, then turns of their own."""
    h = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    openings = turns.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("opener"), F.slice("turns", 1, longest).alias("opening"))
    return turns.join(openings, F.col("conv_id") - F.col("conv_id") % group == F.col("opener"), "left").select(
        "conv_id", F.concat(F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), h),
                            F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))).alias("turns"))


def _ended(turns: DataFrame) -> DataFrame:
    """Equal conversations as one row: the path of their turns, the smallest id, their number and the hash of all their ids.

    A hash needs its input in order, so ids are joined to long texts in parallel first, and one task hashes few rows
    even where a third of all conversations are copies."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, n, digest = None, 0, 0, None
        for batch in batches:
            out = []
            for path, ids, least, count in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "first", "n")), strict=True):
                if path == now:
                    digest.update(b",")
                    n += count
                else:
                    if now is not None:
                        out.append((now, first, n, digest.hexdigest()))
                    now, first, n, digest = path, least, count, hashlib.sha256()
                digest.update(ids.encode())
            yield _batch(out)
        if now is not None:
            yield _batch([(now, first, n, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        path, conv_id, n_convs, ends = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.RecordBatch.from_arrays([pa.array(path, pa.string()), pa.array(conv_id, pa.int64()), pa.array(n_convs, pa.int64()),
                                           pa.array(ends, pa.string())], ["path", "conv_id", "n_convs", "ends"])

    part = F.floor(F.col("conv_id") / ENDS)
    pieces = turns.groupBy(F.array_join("turns", "").alias("path"), part.alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"),
        F.min("conv_id").alias("first"), F.count("*").alias("n"))
    return pieces.repartition("path").sortWithinPartitions("path", "part").mapInArrow(hashed, "path string, conv_id bigint, n_convs bigint, ends string")


def _peel_in_order(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes below ``levels`` turns, from conversations sorted by path.

    Neighbours share the longest openings, so the open nodes are those of the last conversation: turns that the next one does not share
    are stripped from its end and their sums pass to the node above. Memory is bounded by the longest conversation."""
    open_, path, out = [], "", []

    def strip(depth: int) -> None:
        while len(open_) > depth:
            symbol, key, above, conv_id, n, children, leaves, saved, ends = open_.pop()
            saved += (n - 1) * int.from_bytes(base64.b64decode(symbol)[:4], "big")
            leaves = leaves or 1
            at = levels + len(open_) + 1
            out.append((path[:SYMBOL * at] if at == levels + 1 else None, conv_id, n, children, leaves, saved, ends, at, key, above))
            if open_:
                up = open_[-1]
                up[3], up[4], up[5], up[6], up[7] = min(up[3], conv_id), up[4] + n, up[5] + 1, up[6] + leaves, up[7] + saved

    for batch in batches:
        for new, conv_id, n, ends in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n_convs", "ends")), strict=True):
            top = levels * SYMBOL
            symbols = [new[i:i + SYMBOL] for i in range(top, len(new), SYMBOL)]
            shared = 0
            if new[:top] == path[:top]:
                while shared < min(len(open_), len(symbols)) and open_[shared][0] == symbols[shared]:
                    shared += 1
            strip(shared)
            path = new
            for symbol in symbols[shared:]:
                above = open_[-1][1] if open_ else hashlib.md5(path[:top].encode()).digest()
                open_.append([symbol, hashlib.md5(above + symbol.encode()).digest(), above, conv_id, 0, 0, 0, 0, None])
            end = open_[-1]
            end[3], end[4], end[8] = min(end[3], conv_id), end[4] + n, ends
            if len(out) >= 10_000:
                yield _nodes(out)
                out.clear()
    strip(0)
    yield _nodes(out)


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), *[pa.int64()] * 5, pa.string(), pa.int32(), pa.binary(), pa.binary()]
    names = ["path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "depth", "key", "above"]
    columns = zip(*rows, strict=True) if rows else ([],) * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names)


def _level(alive: DataFrame | None, ended: DataFrame, depth: int) -> DataFrame:
    """The nodes of ``depth`` turns: the deeper ones without their last turn, merged with the conversations that end here."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    entries = ended.where(F.col("depth") == depth).select(
        "path", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"), "ends")
    if alive is not None:
        entries = entries.unionByName(alive.select(
            F.substring("path", 1, SYMBOL * depth).alias("path"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens",
            F.lit(None).cast("string").alias("ends")))
    size = F.conv(F.hex(F.substring(F.unbase64(F.right("path", F.lit(SYMBOL))), 1, 4)), 16, 10).cast("bigint") if depth else zero
    key = lambda turns: F.unhex(F.md5(F.substring("path", 1, SYMBOL * turns).cast("binary")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return entries.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends")).select(
        "path", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", one).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * size).alias("saved_tokens"), "ends",
        F.lit(depth).alias("depth"), key(depth).alias("key"), key(max(depth - 1, 0)).alias("above"))


def opening_tree(turns: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The tree of openings that conversations (conv_id, turns) share: a row for each distinct sequence of first turns.

    From the deepest level up, conversations that end there join the nodes that survive from below, and after the last turn is
    stripped they are grouped again. A level is one shuffle, in which its nodes are found and summed; equal conversations are
    one row from the start. Levels below ``levels`` turns, which few conversations reach, are peeled in one pass over the sorted rest.

    Columns: conv_id (the smallest member) and depth, which together name the turns; parent_conv_id (NULL for the root); n_convs (members);
    n_children; n_leaves and saved_tokens (code points that copies of its turns take beyond the first) of the whole subtree;
    ends_sha256, of the members that end here. A conversation without turns ends at the root. No conversations give no rows."""
    ended = materialise(_ended(turns).withColumn("depth", (F.length("path") / SYMBOL).cast("int")), "ended-conversations")
    deepest = ended.agg(F.max("depth")).first()[0]
    if deepest is None:
        return turns.sparkSession.createDataFrame([], (
            "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"))
    found, alive = [], None
    if deepest > levels:
        below = ended.where(F.col("depth") > levels)
        opening = F.substring("path", 1, SYMBOL * levels)
        found.append(materialise(below.repartition(opening).sortWithinPartitions("path").mapInArrow(
            partial(_peel_in_order, levels), f"{_NODE}, depth int, key binary, above binary"), "conversation-nodes"))
        alive = found[0].where(F.col("depth") == levels + 1)
    for depth in range(min(deepest, levels), -1, -1):
        alive = materialise(_level(alive, ended, depth), "conversation-nodes")
        found.append(alive)
    root, nodes = found[-1].first()["conv_id"], found[0]
    for level in found[1:]:
        nodes = nodes.unionByName(level)
    nodes = nodes.drop("path")
    # Most nodes hang from the root in many corpora, and its id is known: they need no join.
    top = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root)))
    inner = nodes.where("depth > 1").join(nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    return top.unionByName(inner).select(
        "conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(EMPTY_SHA256)).alias("ends_sha256"))


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The opening tree of ``conversations``, each continuing the first one of its hundred."""
    return opening_tree(with_shared_openings(conversation_turns(read_table(spark, folder, "conversations"))))
