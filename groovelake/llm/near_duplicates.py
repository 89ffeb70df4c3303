"""Classes of near-duplicate documents by consistent weighted sampling over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import grouped_order, materialise, read_table, return_memory, slices
from groovelake.llm.phrases import words_of
from groovelake.operators.graph import connected_components
from groovelake.session import shuffles_removed

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
BINS = 1 << 16
LIKELY = 0.5
BLOCK = 1024
BLOCK_BYTES = 1_500_000
NEAREST = 4
CACHED_SHINGLES = 1 << 14
_LEVELS = 1 << 12

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _gamma_levels() -> np.ndarray:
    """Evenly likely values of the Gamma(2, 1) distribution, whose distribution is 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_levels().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


class Shingles:
    """The distinct shingles of texts, text by text, with their counts and the mean rarity of their words."""

    def __init__(self, texts: list[str | None], rarity: np.ndarray | None):
        words = [words_of(text) for text in texts]
        flat = [word for own in words for word in own]
        codes = dict.fromkeys(flat)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes))
        codes = dict(zip(codes, range(len(codes)), strict=True))
        self.words = hashes[np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))]
        self.sizes = np.fromiter(map(len, words), np.int64, len(texts))
        if rarity is None:
            return
        begins = np.cumsum(self.sizes) - self.sizes
        # A text of fewer words than a shingle is one shingle; zeros stand for the words that it lacks.
        count = np.where(self.sizes > 0, np.maximum(self.sizes - SHINGLE + 1, 1), 0)
        text = np.repeat(np.arange(len(texts)), count)
        start = begins[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        end = (begins + self.sizes)[text]
        padded, rare = np.append(self.words, np.zeros(SHINGLE, np.uint64)), np.append(rarity[self.words % np.uint64(BINS)], np.zeros(SHINGLE))
        name, total, held = np.zeros(len(text), np.uint64), np.zeros(len(text)), np.zeros(len(text))
        for i in range(SHINGLE):
            inside = start + i < end
            name = name * _A + np.where(inside, padded[start + i], np.uint64(0))
            total += np.where(inside, rare[start + i], 0)
            held += inside
        name = _mix(name)
        order = grouped_order(text, name)
        name, text, mean = name[order], text[order], (total / np.maximum(held, 1))[order]
        first = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])]) if len(name) else np.zeros(0, np.int64)
        self.name, self.text = name[first], text[first]
        self.weight = np.diff(np.append(first, len(name))) * mean[first]

    def samples(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts that have shingles, and ``count`` consistent samples of each (Ioffe, ICDM 2010).

        Two texts draw the same sample with a probability equal to their weighted Jaccard similarity. The random
        numbers of a shingle come from its name, so they are the same in every text and task."""
        begins = np.flatnonzero(np.r_[True, self.text[1:] != self.text[:-1]]) if len(self.name) else np.zeros(0, np.int64)
        ends = np.append(begins, len(self.name))[1:]
        out, first = np.empty((len(begins), count), np.uint64), 0
        while first < len(begins):
            # Texts go in blocks that stay in the processor's cache; a longer text is a block of its own.
            last = max(first + 1, int(np.searchsorted(ends, begins[first] + CACHED_SHINGLES, side="right")))
            own = slice(begins[first], ends[last - 1])
            _draw(self.name[own], self.weight[own], begins[first:last] - begins[first], out[first:last])
            first = last
        return self.text[begins], out


def _draw(name: np.ndarray, weight: np.ndarray, begins: np.ndarray, out: np.ndarray) -> None:
    """Fill each row of ``out`` with the samples of the text whose shingles start at that place of ``begins``."""
    log_weight = np.log(weight).astype(np.float32)
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(name))))
    chosen = np.empty(len(begins), np.int64)
    for k in range(out.shape[1]):
        bits = _mix(name + np.uint64((k + 1) * int(_A) % (1 << 64)))
        low = bits.astype(np.uint32)
        r = _GAMMA[low & np.uint32(_LEVELS - 1)]
        log_c = _LOG_GAMMA[low >> np.uint32(12) & np.uint32(_LEVELS - 1)]
        beta = (bits >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
        step = np.floor(log_weight / r + beta)
        rank = log_c - r * (step - beta + 1)
        least = np.flatnonzero(rank == np.minimum.reduceat(rank, begins)[owner])[::-1]
        chosen[owner[least]] = least  # of equal ranks the first wins
        out[:, k] = _mix(name[chosen] + step[chosen].astype(np.int64).view(np.uint64) * _B)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of words, by a hash into a fixed number of bins: ln(1 + documents / documents with the bin)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BINS + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                own = Shingles(part.column("text").to_pylist(), None)
                text = np.repeat(np.arange(part.num_rows), own.sizes)
                bins = own.words.astype(np.uint16)  # the lowest bits, of which there are BINS values
                order = np.argsort(bins, kind="stable")
                bins, text = bins[order], text[order]
                first = np.r_[True, (bins[1:] != bins[:-1]) | (text[1:] != text[:-1])][:len(bins)]
                total[:BINS] += np.bincount(bins[first], minlength=BINS)
                texts += part.num_rows
        total[BINS] = texts
        yield pa.RecordBatch.from_pydict({"bin": np.arange(BINS + 1, dtype=np.int32), "n": total})

    counts = np.zeros(BINS + 1)
    with shuffles_removed(docs.sparkSession):
        for at, n in docs.select("text").mapInArrow(count, "bin int, n bigint").groupBy("bin").agg(F.sum("n")).collect():
            counts[at] = n
    return np.log1p(counts[BINS] / np.maximum(counts[:BINS], 1))


def _with_class(entries: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Bucket entries with the class of their document; a document without links is its own class."""
    if classes is None:
        return entries.withColumn("class", F.col("id"))
    return entries.join(classes, "id", "left").select(*entries.columns, F.coalesce("class", "id").alias("class"))


def _tiles(member: DataFrame, marks: DataFrame) -> DataFrame:
    """Deal the members of buckets with several classes into tiles of about ``BLOCK``, each member into one tile of its bucket.

    Members outside the bucket's largest class are marked as open: they look for a partner."""
    classes = member.groupBy("band", "class").agg(F.count("*").alias("n"))
    dealt = classes.groupBy("band").agg(F.sum("n").alias("members"), F.max(F.struct("n", "class")).alias("main")).where("members > main.n").select(
        "band", F.col("main.class").alias("main"), F.ceil(F.col("members") / BLOCK).alias("tiles"))
    tile = F.pmod(F.xxhash64("id", "band"), F.col("tiles"))
    return member.join(dealt, "band").join(marks, "id").groupBy("band", tile.alias("tile")).agg(
        F.collect_list(F.struct("id", "class", "samples", (F.col("class") != F.col("main")).alias("open"))).alias("members")).select("members")


def _nearest(tiles: DataFrame, least: float) -> DataFrame:
    """For each open document the ``NEAREST`` ones of other classes whose samples agree most with its own, in a share of ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            ids, classes, samples, open_ = members.flatten().flatten()
            ids, classes, open_ = (c.to_numpy(zero_copy_only=False) for c in (ids, classes, open_))
            samples = np.frombuffer(b"".join(samples.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            found = [np.zeros((3, 0), np.int64)]
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                all_ = start + np.argsort(ids[start:end], kind="stable")
                seeking = all_[open_[all_]]
                for part in np.split(seeking, range(32, len(seeking), 32)):
                    alike = (samples[part][:, None] == samples[all_]).sum(axis=2, dtype=np.uint8)
                    alike[classes[part][:, None] == classes[all_]] = 0
                    best = np.argsort(-alike.astype(np.int16), axis=1, kind="stable")[:, :NEAREST]
                    agreed = np.take_along_axis(alike, best, 1)
                    row, column = np.nonzero(agreed >= max(1, least * BANDS * ROWS))
                    found.append(np.stack([ids[part[row]], ids[all_[best[row, column]]], agreed[row, column].astype(np.int64)]))
            one, two, agreed = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_pydict({"id": one, "other": two, "alike": agreed})

    # A document finds up to NEAREST partners in each of its buckets; the best of all are compared.
    best = F.slice(F.sort_array(F.collect_set(F.struct("alike", "other")), asc=False), 1, NEAREST)
    return tiles.mapInArrow(compare, "id bigint, other bigint, alike bigint").groupBy("id").agg(best.alias("best")).select(
        "id", F.explode("best.other").alias("other")).select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()


def _grid(member: DataFrame, marks: DataFrame) -> DataFrame:
    """Members of buckets with several classes, dealt into tiles so that any two of different classes meet in one.

    Members outside the bucket's largest class are open. Their blocks are the rows of a grid and blocks of all members its columns; a block
    has about ``BLOCK`` members or ``BLOCK_BYTES`` of text."""
    blocks = lambda n, size: F.ceil(F.greatest(F.col(n) / BLOCK, F.col(size) / BLOCK_BYTES, F.lit(1))).cast("int")
    classes = member.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    dealt = classes.groupBy("band").agg(
        F.sum("n").alias("members"), F.sum("size").alias("bytes"), F.max(F.struct("n", "class", "size")).alias("main")).where("members > main.n").select(
        "band", F.col("main.class").alias("main"), blocks("members", "bytes").alias("columns"),
        (F.col("members") - F.col("main.n")).alias("open_members"), (F.col("bytes") - F.col("main.size")).alias("open_bytes")).select(
        "band", "main", "columns", blocks("open_members", "open_bytes").alias("rows"))
    own = lambda count: F.pmod(F.xxhash64("id", F.lit(count)), F.col(count)).cast("int")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    below = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: cell(row, own("columns")))
    along = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: cell(own("rows"), column))
    open_ = F.col("class") != F.col("main")
    return member.join(dealt, "band").select("id", "band", "class", open_.alias("open"), F.explode(F.when(open_, F.array_union(below, along)).otherwise(below)).alias("cell")).join(
        marks, "id").groupBy("band", "cell").agg(F.collect_list(F.struct("id", "class", "open", "samples", "bands")).alias("members")).select(
        "band", "cell.row", "cell.column", "members")


def _alike(tiles: DataFrame, least: float) -> DataFrame:
    """The members of each tile whose samples agree with those of a member of another class in a share of ``least`` or more.

    A pair counts in the first bucket that it shares only."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            ids, classes, open_, samples, bands = members.flatten().flatten()
            ids, classes, open_ = (c.to_numpy(zero_copy_only=False) for c in (ids, classes, open_))
            samples = np.frombuffer(b"".join(samples.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            bands = bands.flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS)
            tile, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
            for k, (start, end, band) in enumerate(zip([0, *ends[:-1]], ends, batch.column("band").to_pylist(), strict=True)):
                tile[start:end] = k
                seeking = start + np.flatnonzero(open_[start:end])
                for part in np.split(seeking, range(32, len(seeking), 32)):
                    alike = (samples[part][:, None] == samples[start:end]).sum(axis=2, dtype=np.uint8)
                    one, two = np.nonzero((alike >= least * BANDS * ROWS) & (classes[part][:, None] != classes[start:end]))
                    one, two = part[one], start + two
                    common = bands[one] == bands[two]
                    first = bands[one, common.argmax(axis=1)] == band
                    found[one[first]] = found[two[first]] = True
            rows = batch.select(["band", "row", "column"]).take(pa.array(tile[found]))
            yield rows.append_column("id", pa.array(ids[found])).append_column("class", pa.array(classes[found]))

    return tiles.mapInArrow(compare, "band bigint, row int, column int, id bigint, class bigint")


def _joining_links(shingles: Shingles, classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Compare all texts of different classes; of the links found, those that join classes not joined before."""
    _, label, size = np.unique(classes, return_inverse=True, return_counts=True)
    count, links = len(label), []
    _, code = np.unique(shingles.name, return_inverse=True)
    begins = np.searchsorted(shingles.text, np.arange(count + 1))
    total = np.bincount(shingles.text, shingles.weight, count)
    held, waiting = np.zeros(len(code)), np.ones(count, bool)
    # The largest class comes last: once only one class is left, nothing remains to compare.
    for one in np.argsort(size[label], kind="stable"):
        waiting[one] = False
        if not (waiting & (label != label[one])).any():
            if len(np.unique(label[waiting])) < 2:
                break
            continue
        own = slice(begins[one], begins[one + 1])
        held[code[own]] = shingles.weight[own]
        shared = np.bincount(shingles.text, np.minimum(shingles.weight, held[code]), count)
        held[code[own]] = 0
        near = waiting & (label != label[one]) & (shared >= (similarity - 1e-9) * (total[one] + total - shared))
        for other in np.flatnonzero(near):
            if label[other] != label[one]:
                links.append((one, other))
                label[label == label[other]] = label[one]
    return links


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text): doc_id and class_id, the smallest doc_id of its class.

    Documents are linked if the weighted Jaccard similarity of their shingles of five words is at least
    ``similarity``; a shingle weighs its count times the mean inverse document frequency of its words. Classes are the
    connected sets of links. Equal texts are one node. ``BANDS`` bands of ``ROWS`` samples bring a link of 0.8 into a common
    bucket with probability 0.9998. There each document is first compared with the smallest id, which joins most of a large group
    in one comparison a document. Where a bucket still holds several classes, the documents outside its largest one are compared with those
    of other classes whose samples agree most with theirs, among about ``BLOCK`` members at a time. Then they are compared with the member that has
    most links so far, which joins groups that are alike through one original only. At last every two members of a bucket that are still in
    different classes are compared, so no link within a bucket is lost. Only links that join classes leave a task, so rows grow with
    the number of documents; the comparisons grow with the pairs only in a group of documents that are alike but not linked. Pairs are compared by
    their texts, unless fewer than half of their 64 samples agree, which happens to a link of 0.8 less than once in ten million.

    Texts without words are alone in their class, apart from rows of the same id. Rows with a NULL id
    have a NULL class. An id should have one text; with several, it
    gets the smallest class that one of them belongs to. An empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
    known = docs.where("id is not null")
    rarity = word_rarity(known)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                text, samples = Shingles(part.column("text").to_pylist(), rarity).samples(BANDS * ROWS)
                keys = np.zeros((len(text), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = _mix(keys * _A + samples[:, row::ROWS])
                keys = _mix(keys + np.arange(BANDS, dtype=np.uint64))
                short = (samples & np.uint64(255)).astype(np.uint8)
                size = pc.binary_length(part.column("text")).cast(pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(text)), "digest": part.column("digest").take(pa.array(text)), "size": size.take(pa.array(text)),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    "samples": [row.tobytes() for row in short]})

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep pairs whose samples agree often enough: six standard deviations below the threshold and more."""
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("samples", "other_samples"))
            alike = (one == two).mean(axis=1)
            yield batch.select(["id", "other"]).append_column("alike", pa.array(alike)).filter(pa.array(alike >= similarity * LIKELY / SIMILARITY))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                one, two = (Shingles(part.column(c).to_pylist(), rarity) for c in ("text", "other_text"))
                name, text = np.concatenate([one.name, two.name]), np.concatenate([one.text, two.text])
                weight = np.concatenate([one.weight, two.weight])
                order = grouped_order(text, name)
                name, text, weight = name[order], text[order], weight[order]
                both = np.flatnonzero((name[1:] == name[:-1]) & (text[1:] == text[:-1]))
                shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), part.num_rows)
                every = np.bincount(text, weight, part.num_rows) - shared
                yield part.select(["id", "other"]).filter(pa.array(shared >= (similarity - 1e-9) * every))

    sketches = materialise(known.select("id", "text", F.unhex(F.sha2("text", 256)).alias("digest")).mapInArrow(
        sketch, "id bigint, digest binary, size bigint, bands array<bigint>, samples binary"), "sketches")
    first = sketches.groupBy("digest").agg(F.min("id").alias("first"))
    nodes = sketches.join(first, "digest")
    distinct = nodes.where("id = first").select("id", "size", "bands", "samples")
    entries = distinct.select("id", "size", F.explode("bands").alias("band"))

    def classes_of(edges: DataFrame) -> DataFrame:
        return materialise(connected_components(edges, "id", "other", names=("id", "class")), "near-classes")

    leaders = entries.groupBy("band").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last").select("band", "other")
    # A document alone in its buckets has no partner.
    member = materialise(entries.join(leaders, "band"), "near-buckets")
    used = member.select("id").distinct()
    marks = materialise(distinct.select("id", "samples", "bands").join(used, "id").distinct(), "near-marks")
    texts = materialise(known.join(used, "id").groupBy("id").agg(F.min("text").alias("text")), "near-texts").alias("texts")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.alias("pairs")
        one, two = (pairs.join(texts, F.col(f"pairs.{end}") == F.col("texts.id")).select("pairs.id", "other", F.col("text").alias(name))
                    for end, name in (("id", "text"), ("other", "other_text")))
        return materialise(one.join(two, ["id", "other"]).mapInArrow(verify, "id bigint, other bigint"), "near-links")

    def with_leaders(pairs: DataFrame) -> DataFrame:
        """Of the leaders that a document meets (id, other), the one whose samples agree most with its own."""
        marked = pairs.distinct().join(marks.select("id", "samples"), "id").join(marks.select(F.col("id").alias("other"), F.col("samples").alias("other_samples")), "other")
        return marked.mapInArrow(agree, "id bigint, other bigint, alike double").groupBy("id").agg(
            F.max_by("other", F.struct("alike", "other")).alias("other")).select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come tile by tile; the last tile of a batch waits for its other rows."""
        held = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*held, *([] if batch is None else [batch])]) if held or batch is not None else None
            if rows is None or rows.num_rows == 0:
                continue
            band, row, column = (rows.column(c).to_numpy() for c in ("band", "row", "column"))
            cuts = np.flatnonzero((band[1:] != band[:-1]) | (row[1:] != row[:-1]) | (column[1:] != column[:-1])) + 1
            cuts = [0, *cuts.tolist(), *([rows.num_rows] if batch is None else [])]
            held, found = rows.slice(cuts[-1]).to_batches(), []
            for start, end in zip(cuts, cuts[1:]):
                tile = rows.slice(start, end - start)
                ids = tile.column("id").to_pylist()
                links = _joining_links(Shingles(tile.column("text").to_pylist(), rarity), tile.column("class").to_numpy(), similarity)
                found += [sorted((ids[one], ids[other])) for one, other in links]
            yield pa.RecordBatch.from_pydict({"id": pa.array([f[0] for f in found], pa.int64()), "other": pa.array([f[1] for f in found], pa.int64())})
            return_memory()

    def all_others(classed: DataFrame) -> DataFrame:
        """Links that join classes, from all pairs of a bucket that are in different ones."""
        alike = materialise(_alike(_grid(classed, marks), least), "near-tiles")
        tile = ["band", "row", "column"]
        return materialise(alike.join(texts, "id").select(*tile, "id", "class", "text").repartition(*tile).sortWithinPartitions(*tile).mapInArrow(
            link_tiles, "id bigint, other bigint"), "near-links")

    def by_most_linked(classed: DataFrame) -> DataFrame:
        """Members of several classes in a bucket, with the member that has most links."""
        degree = links.select("id").unionByName(links.select(F.col("other").alias("id"))).groupBy("id").agg(F.count("*").alias("degree"))
        most = classed.join(degree, "id").groupBy("band").agg(F.max(F.struct("degree", "id", "class")).alias("most"))
        return with_leaders(classed.join(most, "band").where("class != most.class").select("id", F.col("most.id").alias("other")))

    # Pairs are written before texts join them, so that Spark knows their number: it sends a few pairs to the texts, and shuffles texts for many.
    compared = materialise(with_leaders(member.where("id != other").select("id", "other")), "near-pairs")
    links, classes = linked(compared), None
    if not links.isEmpty():
        classes = classes_of(links)
    least = similarity * LIKELY / SIMILARITY
    for search in ("nearest", "most linked", "all others"):
        if search == "most linked" and classes is None:
            continue
        classed = _with_class(member.select("id", "size", "band"), classes)
        if search == "all others":
            found = all_others(classed)
        else:
            pairs = by_most_linked(classed) if search == "most linked" else _nearest(_tiles(classed, marks), least)
            pairs = materialise(pairs.join(compared, ["id", "other"], "left_anti"), "near-pairs")
            found, compared = linked(pairs), compared.unionByName(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = classes_of(links)
    # Copies of a text follow its first document.
    copies = nodes.select("id", "first").where("id != first")
    if classes is None:
        classes = copies.select("id", F.col("first").alias("class")).groupBy("id").agg(F.min("class").alias("class"))
    else:
        follow = copies.join(classes.select(F.col("id").alias("first"), "class"), "first", "left").select("id", F.coalesce("class", "first").alias("class"))
        classes = classes.unionByName(follow).groupBy("id").agg(F.min("class").alias("class"))
    return docs.select("id").join(classes, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("class", "id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of ``documents``."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
