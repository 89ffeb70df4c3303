"""Removal of multi-line passages that repeat across a corpus, found by content-defined chunks of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import looked_up, materialise, read_table
from groovelake.llm.expressions import let

PRIME = (1 << 31) - 1
BASE = 1_000_003


def line_chunks(text: Column) -> Column:
    """Cut a text into chunks of two or more lines: an array of (first, last, body, seam), places from 0.

    A hash rolls over the hashes of the lines, two at a time, and a chunk starts where it is lower than at both neighbours. So the
    lines around a boundary decide it, not its place in the text, and two boundaries are never one line apart. Blank lines do not
    count. ``seam`` holds what lies between a chunk and the next one, with the first line of that. A text of fewer lines has no chunk."""
    joined = lambda lines, first, last: F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")

    def chunks(lines: Column, filled: Column, starts: Column) -> Column:
        first = lambda j: F.get(filled, F.get(starts, j))
        last = lambda j: F.get(filled, F.coalesce(F.get(starts, j + 1), F.size(filled)) - 1)
        return F.transform(starts, lambda _, j: F.struct(
            first(j).alias("first"), last(j).alias("last"), joined(lines, first(j), last(j)).alias("body"),
            joined(lines, last(j) + 1, first(j + 1)).alias("seam")))

    def starts(rolled: Column) -> Column:
        lowest = lambda k: (F.get(rolled, k) < F.get(rolled, k - 1)) & (F.get(rolled, k) <= F.get(rolled, k + 1))
        return F.filter(F.sequence(F.lit(0), F.size(rolled) - 1), lambda k: (k == 0) | (k.between(2, F.size(rolled) - 2) & lowest(k)))

    def of_filled(lines: Column, filled: Column) -> Column:
        hashes = F.transform(filled, lambda place: F.pmod(F.xxhash64(F.get(lines, place)), F.lit(PRIME)))
        rolled = let(hashes, lambda all_: F.transform(all_, lambda h, k: (F.get(all_, k - 1) * BASE + h) % PRIME))
        return F.when(F.size(filled) > 1, let(let(rolled, starts), lambda found: chunks(lines, filled, found)))

    return let(F.split(text, "\n", -1), lambda lines: let(_filled(lines), lambda filled: of_filled(lines, filled)))


def line_pairs(text: Column) -> Column:
    """Each line of a text with the next one: an array of (first, last, hash), places from 0.

    Blank lines do not count as lines of a pair, but those between its two lines belong to it."""
    def pairs(lines: Column) -> Column:
        pair = lambda first, last: F.struct(
            first.alias("first"), last.alias("last"),
            F.unhex(F.substring(F.sha2(F.array_join(F.slice(lines, first + 1, last - first + 1), "\n"), 256), 1, 32)).alias("hash"))
        return let(_filled(lines), lambda places: F.transform(
            F.slice(places, 1, F.greatest(F.size(places) - 1, F.lit(0))), lambda first, k: pair(first, F.get(places, k + 1))))

    return let(F.split(text, "\n", -1), pairs)


def _filled(lines: Column) -> Column:
    """The places of the lines that are not blank."""
    return F.filter(F.transform(lines, lambda line, i: F.when(F.trim(line) != "", i)), lambda i: i.isNotNull())


def _repeated(passages: DataFrame) -> DataFrame:
    """The hashes that several rows of (place, hash) share, each with its first place: (hash, kept).

    They are written, so that Spark knows their number when it plans a join with them."""
    return materialise(passages.groupBy("hash").agg(F.count("*").alias("copies"), F.min("place").alias("kept")).where("copies > 1").select(
        "hash", "kept"), "repeated-hashes")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages of two or more lines that occur earlier, by doc_id and place.

    First, chunks that occur earlier go: hashes find them, and their bytes are compared. Then these matches grow line by line, and passages
    too short to hold a whole chunk go as well: of the rest, a line goes if it and a neighbour stand together earlier, by 128-bit hashes. So a repeated passage goes from its first
    to its last line, whatever surrounds it. Lines that repeat alone stay, and so do blank lines outside such passages.
    Where a pair overlaps its own first occurrence, as in a run of equal lines, that occurrence stays whole.

    Keeps all columns; adds ``n_lines`` and ``n_removed`` (lines), which replace columns of those names.
    A NULL text stays NULL and has no lines; an empty text is one empty line; an empty table stays empty. Rows equal in
    doc_id and text are one document: they keep and lose the same lines. NULL ids come first."""
    docs = docs.drop("n_lines", "n_removed")
    with_key = docs.select("*", F.xxhash64("text").alias("__text"))
    chunks = materialise(docs.where(F.col("text").contains("\n")).select(
        "doc_id", F.xxhash64("text").alias("words"), F.explode(line_chunks(F.col("text"))).alias("chunk"),
    ).select(F.struct("doc_id", "words", "chunk.first", "chunk.last").alias("place"), F.xxhash64("chunk.body").alias("hash"), "chunk.body",
             line_pairs(F.concat_ws("\n", "chunk.body", "chunk.seam")).alias("pairs")), "line-chunks")
    repeated = _repeated(chunks)
    # Only the bodies of repeated chunks, and a few others, are shuffled.
    candidates = materialise(looked_up(chunks.select("hash", "place", "body"), repeated, "hash"), "repeated-chunks")
    originals = candidates.where("place <=> kept").groupBy("hash").agg(F.first("body").alias("original"))
    copied = materialise(candidates.where("not place <=> kept").join(originals, "hash").where("body = original").select("place").distinct(), "copied-chunks")
    # Pairs inside a copied chunk also stand in its first occurrence, so only the one that leads out of it is still open.
    place = F.col("place")
    rest = looked_up(chunks.select("place", "pairs"), copied.withColumn("gone", F.lit(True)), "place", "left").select("place", F.explode(F.filter(
        "pairs", lambda pair: F.col("gone").isNull() | (place["first"] + pair["last"] > place["last"]))).alias("pair"))
    pairs = rest.select(F.struct(
        place["doc_id"].alias("doc_id"), place["words"].alias("words"), (place["first"] + F.col("pair.first")).alias("first"),
        (place["first"] + F.col("pair.last")).alias("last")).alias("place"), "pair.hash")
    kept = F.col("kept")
    same_text = place["doc_id"].eqNullSafe(kept["doc_id"]) & (place["words"] == kept["words"])
    first = F.when(same_text, F.greatest(place["first"], kept["last"] + 1)).otherwise(place["first"])
    removed = (
        looked_up(pairs, _repeated(pairs), "hash").where("not place <=> kept").select("place", first.alias("first")).unionByName(copied.select("place", place["first"].alias("first")))
        .groupBy(place["doc_id"].alias("__doc"), place["words"].alias("__hash"))
        .agg(F.array_sort(F.collect_set(F.struct(place["last"].alias("last"), F.col("first")))).alias("__pairs"))
        .select("__doc", "__hash", _apart(F.col("__pairs")).alias("__cuts"))
    )
    lines = F.split("text", "\n", -1)
    gone = F.aggregate("__cuts", F.lit(0), lambda total, cut: total + cut["lines"])
    kept = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(
        F.array_join(let(lines, lambda all_: _without(all_, F.col("__cuts"))), "\n"))
    return with_key.join(removed, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__text") == F.col("__hash")), "left").select(
        *[kept.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("bigint").alias("n_lines"),
        F.when(F.col("__cuts").isNull(), 0).otherwise(gone).cast("bigint").alias("n_removed"))


def _apart(pairs: Column) -> Column:
    """Overlapping (last, first), sorted, as (first, lines) that do not overlap."""
    begin = lambda pair, k: F.greatest(pair["first"], F.get(pairs, k - 1)["last"] + 1)
    return F.transform(pairs, lambda pair, k: F.struct(begin(pair, k).alias("first"), (pair["last"] - begin(pair, k) + 1).alias("lines")))


def _without(lines: Column, cuts: Column) -> Column:
    """The lines outside the cuts, which are sorted and do not overlap: the stretches between them."""
    begin = lambda k: F.coalesce(F.get(cuts, k - 1)["first"] + F.get(cuts, k - 1)["lines"], F.lit(0))
    end = lambda k: F.coalesce(F.get(cuts, k)["first"], F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda k: F.slice(lines, begin(k) + 1, end(k) - begin(k))))


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents``: its lines, the lines removed, and the text's SHA-256."""
    cleaned = drop_repeated_chunks(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "text")
