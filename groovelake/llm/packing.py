"""Hierarchical packing of tokenised documents into training sequences of several lengths."""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import lru_cache
from threading import Timer
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import read_table, return_memory, slices

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
POOL_TOKENS = 4_000_000
STEP_SEQUENCES = 64
CACHED_WORDS = 600_000
ENCODED_AT_ONCE = 2_000
ENCODED_BYTES = 1_000_000
IDLE_SECONDS = 3
LETTER_AND_MARK = r"(\pL)([!-/:-@\[-`{-~])"

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_length int, step_id bigint"
)
PIECES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("sequence_length", pa.int32()), ("step_id", pa.int64()),
])


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case and never join characters across white space.

    Every distinct lower-case word is encoded once and remembered, apart from the marks after it; the
    memory is emptied when it holds ``CACHED_WORDS`` words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.stop = self._plain(["."])[0][0]
        self._forget()

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. The tokenizer's own results are many times their size, so few are held at once."""
        return [np.array(e.ids, np.uint32) for first in range(0, len(texts), ENCODED_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[first:first + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        # Most words are letters alone. Many of them go through the tokenizer as one text, with a full stop after each:
        # it is a token of its own there and tells where the ids of a word end.
        plain, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        portions = (plain[first:first + ENCODED_AT_ONCE] for first in range(0, len(plain), ENCODED_AT_ONCE))
        joined = np.concatenate([self.ids[:0], *(self._plain([". ".join([*portion, ""])])[0] for portion in portions)])
        stops = np.flatnonzero(joined == self.stop)
        alone = self._plain(others)
        self.ids = np.concatenate([self.ids, np.delete(joined, stops), *alone])
        self.counts = np.concatenate([self.counts, np.diff(stops, prepend=-1) - 1, np.fromiter(map(len, alone), np.int64, len(alone))])
        self.number.update(zip(plain + others, range(len(self.number), len(self.counts)), strict=True))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and their number for each."""
        if len(self.number) > CACHED_WORDS:
            self._forget()
        if new := [word for word in words if word not in self.number]:
            self._learn(new)
        return _picked(self.ids, self.counts, np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))

    @staticmethod
    def _lowered(text: str) -> str | None:
        """The text in lower case, or None where Python's case, normal form or white space could differ from the tokenizer's."""
        lower = text.lower()
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f\u03a3") or "<|" in text
        return None if odd or not (is_normalized("NFC", text) and is_normalized("NFC", lower)) else lower

    def encode(self, texts: Sequence[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        lowered = [self._lowered(text) for text in texts]
        whole = iter(self._plain([text for text, lower in zip(texts, lowered, strict=True) if lower is None]))
        # A mark right after a letter is never joined with it, so the word before it stands alone.
        parted = pc.replace_substring_regex(pa.array([lower or "" for lower in lowered], pa.string()), LETTER_AND_MARK, r"\1 \2")
        words = pc.utf8_split_whitespace(parted)
        distinct = words.flatten().dictionary_encode()
        ids, counts = _picked(*self._encode_words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), distinct.indices.to_numpy())
        cuts = np.concatenate([[0], np.cumsum(counts)])[words.offsets.to_numpy()]
        return [np.append(next(whole) if lower is None else ids[start:stop], np.uint32(end_id))
                for lower, start, stop in zip(lowered, cuts[:-1], cuts[1:], strict=True)]


def _picked(ids: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` holds runs of the lengths ``counts``. Returns the chosen runs, one after the other, and their lengths."""
    starts, lengths = (np.cumsum(counts) - counts)[chosen], counts[chosen]
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())], lengths


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def _forget_encoder() -> None:
    _encoder.cache_clear()
    return_memory()


class _Encoding:
    """Use of the worker's encoder. Once no task has used it for some seconds it is forgotten, as Spark
    gives the worker to other stages, which need the memory."""

    timer: Timer | None = None

    def __init__(self, path: str):
        self.path = path

    def __enter__(self) -> WordEncoder:
        if _Encoding.timer:
            _Encoding.timer.cancel()
        return _encoder(self.path)

    def __exit__(self, *_: object) -> None:
        _Encoding.timer = Timer(IDLE_SECONDS, _forget_encoder)
        _Encoding.timer.daemon = True
        _Encoding.timer.start()


def plan_sequences(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list]]:
    """Cut and pack documents of the given token counts.

    Returns (sequence length, [(document, start, length), ...]) for each sequence. Documents
    longer than the largest tier fill whole windows first. What is left of each goes to the
    smallest tier that holds it. Tiers are packed from the longest window down: the longest
    remaining piece opens a window, the longest pieces of shorter tiers that fit fill its gap, and
    the last gap takes the head of one more piece. Only what is left at the very end does not
    fill a window; it is cut into sequences whose lengths are powers of two, so nothing is padded.
    """
    top = tiers[-1]
    sequences: list[tuple[int, list]] = []
    waiting: dict[int, list] = {tier: [] for tier in tiers}
    tier_of = lambda length: next(tier for tier in tiers if length <= tier)
    for doc, total in enumerate(lengths):
        whole = total // top * top
        sequences += [(top, [(doc, start, top)]) for start in range(0, whole, top)]
        if total > whole:
            waiting[tier_of(total - whole)].append((total - whole, doc, whole))
    for pieces in waiting.values():
        pieces.sort()
    for at in range(len(tiers) - 1, -1, -1):
        size = tiers[at]
        while waiting[size]:
            length, doc, start = waiting[size].pop()
            window, gap = [(doc, start, length)], size - length
            while gap:
                fitting = None
                for tier in reversed(tiers[: at + 1]):
                    if n := bisect_right(waiting[tier], (gap, float("inf"), 0)):
                        fitting = waiting[tier].pop(n - 1)
                        break
                if fitting is None:
                    # Nothing fits whole: cut the head off the shortest piece that is left.
                    tier = next((tier for tier in tiers[: at + 1] if waiting[tier]), None)
                    if tier is None:
                        break
                    length, doc, start = waiting[tier].pop(0)
                    insort(waiting[tier_of(length - gap)], (length - gap, doc, start + gap))
                    fitting = (gap, doc, start)
                length, doc, start = fitting
                window.append((doc, start, length))
                gap -= length
            if gap:
                sequences += _powers_of_two(window)
            else:
                sequences.append((size, window))
    return sequences


def _powers_of_two(window: list) -> list[tuple[int, list]]:
    """Cut a partly filled window into full sequences, one for each binary digit of its length."""
    total = sum(length for _, _, length in window)
    out, pieces = [], list(window)
    for bit in range(total.bit_length() - 1, -1, -1):
        if not total >> bit & 1:
            continue
        room, taken = 1 << bit, []
        while room:
            doc, start, length = pieces.pop(0)
            used = min(room, length)
            taken.append((doc, start, used))
            if used < length:
                pieces.insert(0, (doc, start + used, length - used))
            room -= used
        out.append((1 << bit, taken))
    return out


def balanced_steps(sequences: list[tuple[int, list]], per_step: int) -> list[int]:
    """A step number for each sequence: a step holds sequences of one length, and steps of that
    length get nearly equal attention work (the sum of squared piece lengths)."""
    step, first = [0] * len(sequences), 0
    for size in sorted({size for size, _ in sequences}):
        own = [i for i, s in enumerate(sequences) if s[0] == size]
        own.sort(key=lambda i: -sum(length * length for _, _, length in sequences[i][1]))
        steps = -(-len(own) // per_step)
        for rank, i in enumerate(own):
            lap, place = divmod(rank, steps)
            step[i] = first + (steps - 1 - place if lap % 2 else place)
        first += steps
    return step


def pack_documents(docs: DataFrame, tokenizer_file: str, tiers: Sequence[int] = TIERS, end_id: int = END_ID,
                   pool_tokens: int = POOL_TOKENS, per_step: int = STEP_SEQUENCES) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of the tiers' lengths.

    One row per piece: its document, start and length there, its ids (little-endian unsigned
    32-bit), the document's tokens with the end token, the sequence, the offset in it, the
    sequence's length and its step group. Each task packs pools of ``pool_tokens`` tokens of its own
    documents, so there is no shuffle and memory is bounded by a pool and one document.

    A NULL or empty text is a document of the end token alone. Equal rows are packed each. A NULL
    doc_id is kept. An empty table gives no rows; other columns are ignored."""
    tiers = tuple(sorted(tiers))
    if any(tier & (tier - 1) for tier in tiers):
        raise ValueError("tiers must be powers of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _Encoding(tokenizer_file) as encoder:
            yield from pack_with(encoder, batches)

    def pack_with(encoder: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = next_step = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_step, pool
            sequences = plan_sequences([len(ids) for _, ids in pool], tiers)
            steps = balanced_steps(sequences, per_step)
            rows = []
            for number, ((size, pieces), step) in enumerate(zip(sequences, steps, strict=True)):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = pool[doc]
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                                 next_sequence + number, offset, size, next_step + step))
                    offset += length
            next_sequence += len(sequences)
            next_step += max(steps, default=-1) + 1
            pool = []
            for start in range(0, len(rows), 5000):
                columns = zip(*rows[start:start + 5000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, PIECES_ARROW, strict=True)], schema=PIECES_ARROW)

        held = 0
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts, end_id), strict=True):
                    pool.append((doc_id, ids))
                    held += len(ids)
                    if held >= pool_tokens:
                        yield from flush()
                        held = 0
        if pool:
            yield from flush()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table and return its pieces with a checksum of their ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id")
