"""Removal of word sequences that occur earlier in a corpus, found through consistent parses by recompression.

Recompression names runs of equal words and then, round by round, pairs of neighbouring symbols. A name is a hash of what
it stands for, so all tasks give equal names to equal content without talking to each other. Whether two neighbours join
depends on a few words around them only, hence equal passages are parsed alike in their interior. The boundaries that
survive longest mark comparable places in all copies of a passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovelake.llm.batches import grouped_order, read_table, slices

WINDOW = 20
REACH = 4  # words on either side of a boundary that make its name; two would decide its level
FIRST_ID = -(1 << 63)

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


def _sequence_names(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A name for every ``length`` consecutive words."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        total = total * factor + words[i:i + len(total)]
    return _mix(total)


def boundary_ranks(words: np.ndarray) -> np.ndarray:
    """For the boundary after each word but the last: how long it survives, then a hash for order.

    Boundaries inside runs go first. In each of two rounds a coin, flipped by its name, makes every symbol a left or
    a right one, and a left symbol joins a right one that follows it."""
    coin = lambda names, turn: (_mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
    run = words[:-1] == words[1:]
    first = ~run & ~coin(words[:-1], 1) & coin(words[1:], 1)
    pair = _mix(words[:-1] * _A + words[1:])
    ending, starting = words[:-1].copy(), words[1:].copy()
    ending[1:][first[:-1]] = pair[:-1][first[:-1]]
    starting[:-1][first[1:]] = pair[1:][first[1:]]
    second = ~run & ~first & ~coin(ending, 2) & coin(starting, 2)
    level = np.where(run, 0, np.where(first, 1, np.where(second, 2, 3))).astype(np.uint64)
    return (level << np.uint64(62)) | (_mix(ending * _C + starting) >> np.uint64(2))


class Parsed:
    """Texts cut into words, one after another, with the anchor of every window inside one text."""

    def __init__(self, texts: list[str | None], window: int):
        self.words = [(text or "").encode("utf-8", "replace").split() for text in texts]
        flat = [word for own in self.words for word in own]
        codes = dict.fromkeys(flat)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes))
        codes = dict(zip(codes, range(len(codes)), strict=True))
        self.names = hashes[np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(texts))
        ends = np.cumsum(self.sizes)
        self.begins = ends - self.sizes
        text_of = np.repeat(np.arange(len(texts)), self.sizes)
        count = max(0, len(flat) - window + 1)
        self.starts = np.flatnonzero(text_of[:count] == text_of[window - 1:]) if count else np.zeros(0, np.int64)
        self.text_of = text_of[self.starts]
        if len(self.starts):
            # The boundary after word s + REACH - 1 is the first whose name lies inside the window at s.
            ranks = sliding_window_view(boundary_ranks(self.names)[REACH - 1:], window - 2 * REACH + 1)
            best = np.concatenate([ranks[at:at + 500_000].argmax(axis=1) for at in range(0, len(ranks), 500_000)])
            self.places = self.starts + best[self.starts]
            self.anchors = _sequence_names(self.names, 2 * REACH, _A)[self.places]
        else:
            self.places, self.anchors = self.starts, np.zeros(0, np.uint64)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) that lies in ``window`` consecutive words which also start earlier.

    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by single spaces. Earlier means in a smaller doc_id,
    or before in the same document; what is removed still counts as an earlier place. Words end at ASCII white space.

    First, each window names its highest boundary; only windows whose boundary name occurs twice in the corpus go on.
    Then those are compared by a 96-bit fingerprint of all their words. Copies of a whole text are settled by its SHA-256.
    NULL and empty texts have no words. Rows equal in doc_id and text are one document and are answered each; different
    texts of one id come in the order of a hash; a NULL id comes first."""
    if window < 2 * REACH + 1:
        raise ValueError(f"a window needs at least {2 * REACH + 1} words")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("id"), F.col("text").cast("string"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = Parsed(part.column("text").to_pylist(), window)
                # Neighbouring windows share a boundary. A name counts for each of its places, up to twice a text.
                at = np.unique(own.places, return_index=True)[1]
                name, text = own.anchors[at], own.text_of[at]
                order = grouped_order(text, name)
                name, text = name[order], text[order]
                again = np.zeros(len(name), bool)
                again[1:] = (name[1:] == name[:-1]) & (text[1:] == text[:-1])
                n = np.ones(len(name), np.int32)
                n[:-1] += again[1:]
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict({"name": name[~again].view(np.int64), "id": ids[text[~again]], "n": n[~again]})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = Parsed(part.column("text").to_pylist(), window)
                shared = part.column("names")
                copy = [key in (keys or ()) for key, keys in zip(part.column("key").to_pylist(), part.column("copied").to_pylist(), strict=True)]
                bounds = np.searchsorted(own.text_of, np.arange(part.num_rows + 1))
                able = np.zeros(len(own.starts), bool)
                for row in range(part.num_rows):
                    a, b = bounds[row], bounds[row + 1]
                    if a < b and not copy[row]:
                        able[a:b] = np.isin(own.anchors[a:b], shared[row].values.to_numpy().view(np.uint64))
                starts, text = own.starts[able], own.text_of[able]
                one = _sequence_names(own.names, window, _B)[starts] if len(starts) else np.zeros(0, np.uint64)
                two = _sequence_names(_mix(own.names), window, _C)[starts].astype(np.uint32) if len(starts) else np.zeros(0, np.uint32)
                ids, keys, place = part.column("id").to_numpy()[text], part.column("key").to_numpy()[text], starts - own.begins[text]
                # Here the first of equal windows stands for all; the others are known to repeat, and spread by place.
                order = np.lexsort((place, keys, ids, two, one))
                one_, two_, ids_, keys_, place_ = one[order], two[order], ids[order], keys[order], place[order]
                again = np.zeros(len(one), bool)
                again[order[1:]] = (one_[1:] == one_[:-1]) & (two_[1:] == two_[:-1]) & ((ids_[1:] != ids_[:-1]) | (keys_[1:] != keys_[:-1]) | (place_[1:] != place_[:-1]))
                one[again] = _mix(ids[again].view(np.uint64) + place[again].astype(np.uint64) * _A)
                yield pa.RecordBatch.from_pydict({"one": one.view(np.int64), "two": two.view(np.int32), "again": again, "id": ids, "key": keys, "place": place.astype(np.int32)})

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, key, copied, places in zip(*(part.column(c).to_pylist() for c in ("text", "key", "copied")), part.column("places"), strict=True):
                    words = (text or "").encode("utf-8", "replace").split()
                    gone = np.zeros(len(words) + 1, np.int32)
                    if key in (copied or ()) and len(words) >= window:
                        gone[0] = 1
                    elif places.is_valid:
                        at = np.unique(places.values.to_numpy())
                        at = at[at >> 32 == key] & 0xFFFFFFFF
                        gone[at] += 1
                        np.subtract.at(gone, at + window, 1)
                    gone = np.cumsum(gone[:-1]) > 0
                    left = b" ".join([word for word, out in zip(words, gone.tolist(), strict=True) if not out]) if gone.any() else b" ".join(words)
                    rows.append((len(words), int(gone.sum()), left.decode("utf-8")))
                n_words, n_removed, left = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_words": n_words, "n_removed": n_removed, "kept": left})

    keyed = docs.withColumn("key", F.hash("text"))
    digests = keyed.select("id", "key", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    copies = digests.join(first, "digest").where("id > first").groupBy("id").agg(F.collect_set("key").alias("copied"))

    named = docs.select("id", "text").mapInArrow(anchors, "name bigint, id bigint, n int")
    shared = named.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")
    names = named.join(shared, "name").groupBy("id").agg(F.collect_list("name").alias("names"))
    able = keyed.join(names.join(copies, "id", "left"), "id").select("id", "key", "text", "names", "copied")
    compared = able.mapInArrow(windows, "one bigint, two int, again boolean, id bigint, key int, place int")
    order = Window.partitionBy("one", "two", "again").orderBy("id", "key", "place")
    # Equal rows share the first place: rank, not row number.
    repeated = compared.withColumn("nth", F.rank().over(order)).where("again or nth > 1").groupBy("id").agg(
        F.collect_list(F.shiftleft(F.col("key").cast("bigint"), 32) + F.col("place")).alias("places"))
    # Both joins of the texts are on the id alone, so Spark shuffles the texts once.
    return keyed.join(repeated.join(copies, "id", "full"), "id", "left").select(
        F.when(F.col("id") != FIRST_ID, F.col("id")).alias("doc_id"), "key", "text", "places", "copied",
    ).mapInArrow(kept, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count what goes from each text of ``documents`` and return the SHA-256 of what stays."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
