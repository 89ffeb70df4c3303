"""A distributed positional index of a corpus, and exact phrase and proximity search in it.

The index is cut by document: each row is a shard that holds, for some megabytes of documents, every
word with its sorted positions. A search reads the shards in parallel and moves only its matches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import materialise, read_table, slices

WINDOW = 10
REACH = 100
BLOCK_WORDS = 500_000

# Bytes of words stay, A-Z in lower case; all other ASCII characters end a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SHARDS = ("shard bigint, doc_ids array<bigint>, doc_starts array<int>, doc_words array<int>, "
          "terms binary, counts binary, positions binary")
MATCHES = "shard bigint, doc int, item_id string, kind string, start bigint, stop bigint"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (doc_id, text): one row per shard. Positions run through the shard's documents
    with one position left free between two of them, so no phrase runs across. NULL texts have no words."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [words_of(text) for text in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                starts = np.cumsum(sizes + 1) - sizes - 1
                flat = [word for text in texts for word in text]
                terms = dict.fromkeys(flat)
                terms = dict(zip(terms, range(len(terms)), strict=True))
                codes = np.fromiter(map(terms.__getitem__, flat), np.int32, len(flat))
                order = np.argsort(codes, kind="stable")
                positions = order + np.repeat(np.arange(len(texts)), sizes)[order]
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "doc_ids": [part.column("doc_id").to_pylist()], "doc_starts": [starts.astype(np.int32)],
                    "doc_words": [sizes.astype(np.int32)], "terms": [b" ".join(terms)],
                    "counts": [np.bincount(codes, minlength=len(terms)).astype(np.int32).tobytes()],
                    "positions": [positions.astype(np.int32).tobytes()],
                }, schema=pa.schema([
                    ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())),
                    ("doc_words", pa.list_(pa.int32())), ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary()),
                ]))
                shard += 1

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(shards, SHARDS)


def _exact(postings: list[np.ndarray], window: int) -> np.ndarray:
    """Starts, in the item, and positions, in the shard, of every occurring window of an item."""
    found = []
    for first in range(max(1, len(postings) - window + 1)):
        lists = postings[first:first + window]
        order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
        at = lists[order[0]] - order[0]
        for k in order[1:]:
            if not len(at):
                break
            other = lists[k]
            near = np.searchsorted(other, at + k)
            at = at[(near < len(other)) & (other[np.minimum(near, len(other) - 1)] == at + k)]
        if len(at):
            found.append(at)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _near(postings: list[np.ndarray], reach: int, doc_starts: np.ndarray) -> np.ndarray:
    """Positions of the item's rarest word that have each of its other words within ``reach`` in their document."""
    lists = sorted(postings, key=len)
    at = lists[0]
    for other in lists[1:]:
        doc = np.searchsorted(doc_starts, at, side="right")
        low = np.maximum(at - reach, doc_starts[doc - 1])
        high = np.minimum(at + reach, np.append(doc_starts, np.iinfo(np.int64).max)[doc] - 1)
        at = at[np.searchsorted(other, high, side="right") > np.searchsorted(other, low)]
    return at


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Join stretches of one length that overlap or touch; the free position keeps documents apart."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(own[0]), int(own[-1]) + length) for own in np.split(starts, cut)]


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, reach: int | None = None, near_words: int = 1) -> DataFrame:
    """Find the phrases of ``items`` (item_id, text) in an index.

    A phrase is any ``window`` consecutive words of an item, or the whole of a shorter one. Lists of positions are
    intersected from the rarest word of each phrase on. One row per document (by shard and number), item
    and stretch of words covered, from ``start`` to before ``stop``, of kind ``exact``. With ``reach``, rows
    of kind ``near`` add the places where all words of an item lie within that many words of its rarest one, for items
    of at least ``near_words`` words.

    Items are sent to the tasks in blocks of ``BLOCK_WORDS`` words, which bounds what is broadcast; each
    block is one pass over the index. Items without words match nothing."""

    def matches(block: list[tuple[str, list[bytes]]]):
        wanted = {word for _, words in block for word in words}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    value = {name: batch.column(name)[row] for name in batch.schema.names}
                    counts = np.frombuffer(value["counts"].as_buffer() or b"", np.int32) if value["counts"].as_py() else np.zeros(0, np.int32)
                    if not len(counts):
                        continue
                    positions = np.frombuffer(value["positions"].as_buffer(), np.int32)
                    ends = np.cumsum(counts, dtype=np.int64)
                    terms = value["terms"].as_py().split(b" ")
                    lists = {term: positions[ends[i] - counts[i]:ends[i]].astype(np.int64) for i, term in enumerate(terms) if term in wanted}
                    starts = value["doc_starts"].values.to_numpy().astype(np.int64)
                    nothing, found = np.zeros(0, np.int64), []
                    for item_id, words in block:
                        postings = [lists.get(word, nothing) for word in words]
                        size = min(window, len(words))
                        stretches = [("exact", a, b) for a, b in _runs(_exact(postings, window), size)]
                        if reach is not None and len(words) >= near_words:
                            stretches += [("near", int(a), int(a) + 1) for a in _near(postings, reach, starts)]
                        for kind, start, stop in stretches:
                            doc = int(np.searchsorted(starts, start, side="right")) - 1
                            first = int(starts[doc])
                            found.append((value["shard"].as_py(), doc, item_id, kind, start - first, stop - first))
                    if found:
                        columns = zip(*found, strict=True)
                        types = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64())
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                         ["shard", "doc", "item_id", "kind", "start", "stop"])

        return index.select("shard", "doc_starts", "terms", "counts", "positions").mapInArrow(run, MATCHES)

    blocks, block, held = [], [], 0
    for item in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of(item.text):
            block.append((item.item_id, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            blocks.append(materialise(matches(block), "phrase-matches"))
            block, held = [], 0
    if block or not blocks:
        blocks.append(matches(block))
    return reduce(DataFrame.unionByName, blocks)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """How much of each document occurs in ``items``: doc_id, n_words, n_hit (words inside an occurring
    phrase), n_items, items_sha256 (of the item ids, sorted as text and comma-joined), contaminated and near_items.

    ``near_items`` lists further items of ``window`` words or more, such as reordered ones: no phrase of theirs occurs, but all
    their words lie within ``reach`` words of the rarest one. They do not make a document contaminated.

    Every row of ``docs`` gets one row, repeated and NULL ids too; a NULL or empty text has no words and no hits.
    Empty tables of documents give no rows, empty tables of items no hits. Other columns are ignored."""
    index = materialise(build_index(docs), "phrase-index")
    found = materialise(search(index, items, window, reach, window), "phrase-matches")
    words = (
        found.where("kind = 'exact'").select("shard", "doc", F.explode(F.sequence("start", F.col("stop") - 1)).alias("word")).distinct()
        .groupBy("shard", "doc").agg(F.count("*").alias("n_hit"))
    )
    of_kind = lambda kind: F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("item_id"))))
    ids = found.groupBy("shard", "doc").agg(of_kind("exact").alias("items"), of_kind("near").alias("near"))
    listed = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "row"))
    hits = F.coalesce(F.col("n_hit"), F.lit(0))
    none = F.array().cast("array<string>")
    item_list = F.coalesce(F.col("items"), none)
    return listed.join(ids.join(words, ["shard", "doc"], "left"), ["shard", "doc"], "left").select(
        F.col("row.doc_ids").alias("doc_id"), F.col("row.doc_words").cast("bigint").alias("n_words"), hits.alias("n_hit"),
        F.size(item_list).cast("bigint").alias("n_items"), F.sha2(F.array_join(item_list, ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"), F.coalesce(F.array_except("near", "items"), none).alias("near_items"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every document of ``documents`` that holds phrases of ``benchmark``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
