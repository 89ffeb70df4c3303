"""Language identification by cross-parsing: how well does text of one language explain another text?

A suffix automaton of sample text per language gives, from any point of a document, the longest match with
that sample. Parsing a document greedily into such matches takes few phrases in its own language and many in others."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import held_out, read_table, slices

SAMPLE_DOCUMENTS = 60
SAMPLE_BYTES = 40_000
SEGMENT = 1024
UNKNOWN = "und"
_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of a sequence."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[target] == length[at] + 1:
            link[state] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[state] = copy
        while at >= 0 and moves[at].get(symbol) == target:
            moves[at][symbol] = copy
            at = link[at]
    return moves


def _symbols(text: str) -> np.ndarray:
    """The text in lower case as bytes of UTF-8, which give every script an alphabet of less than 256 symbols; white space as one kind of space."""
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass").translate(_SPACES), np.uint8)


class CrossParser:
    """Counts the phrases that each language's sample needs for a text. Each language has an alphabet of its own."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        self.alphabets, self.widths, self.tables = [], [], []
        for _, text in samples:
            own = _symbols(text)
            held = np.unique(own)
            alphabet = np.zeros(256, np.int32)  # 0: a byte that the sample lacks
            alphabet[held] = np.arange(1, len(held) + 1)
            moves = suffix_automaton(alphabet[own].tolist())
            # An entry is twice the next state, plus 1 where a phrase ended and the next one begins.
            start = np.ones(len(held) + 1, np.int32)
            for symbol, state in moves[0].items():
                start[symbol] = 2 * state + 1
            table = np.tile(start, (len(moves), 1))
            rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            table[rows, [s for m in moves for s in m]] = [2 * t for m in moves for t in m.values()]
            table[0] = start
            self.alphabets.append(alphabet)
            self.widths.append(len(held) + 1)
            self.tables.append(table.ravel())
        self.cost = np.log2([max(2, len(_symbols(text))) for _, text in samples])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by language and text, and bytes by text. Segments of ``SEGMENT`` bytes are
        parsed side by side, each from a new phrase on."""
        symbols = [_symbols(text) for text in texts]
        size = np.fromiter(map(len, symbols), np.int64, len(symbols))
        flat = np.concatenate(symbols)
        pieces = -(-size // SEGMENT)
        text_of = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = (np.cumsum(size) - size)[text_of] + number * SEGMENT
        length = np.minimum(size[text_of] - number * SEGMENT, SEGMENT)
        order = np.argsort(-length, kind="stable")
        starts, length, text_of = starts[order], length[order], text_of[order]
        active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
        counts = np.zeros((len(self.tables), len(texts)))
        for language, (alphabet, width, table) in enumerate(zip(self.alphabets, self.widths, self.tables, strict=True)):
            own = alphabet[flat]
            state = np.zeros(len(starts), np.int32)
            found = np.zeros(len(starts), np.int32)
            for step, n in enumerate(active):
                move = table[state[:n] * width + own[starts[:n] + step]]
                found[:n] += move & 1
                state[:n] = move >> 1
            counts[language] = np.bincount(text_of, found, len(texts))
        return counts, size

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language whose sample needs the fewest phrases, weighted by the bits that point to
        a place in it, and a score: the share of the evidence for it, by bytes."""
        counts, size = self.phrases(texts)
        bits = counts * self.cost[:, None] / np.maximum(size, 1)
        best = bits.argmin(axis=0)
        odds = np.exp2(4 * (bits.min(axis=0) - bits))
        return [self.languages[i] for i in best], 1 / odds.sum(axis=0)


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """Built once in each Python worker from the samples, which are smaller than the automata."""
    return CrossParser(samples)


def language_samples(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                     sample_bytes: int = SAMPLE_BYTES) -> tuple[tuple[str, str], ...]:
    """For each language, whole texts of labelled documents, up to about ``sample_bytes`` bytes in all.

    About ``sample_documents`` rows of at most a quarter of those bytes are drawn by a hash of their id, and taken in the order of the hash.
    Only a language that has no such row gets the beginnings of longer texts. The held-out quarter is never used."""
    short = F.octet_length("text") <= sample_bytes // 4
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out() & F.col("doc_id").isNotNull())
    chosen = F.lit(False)
    for lang, n_short, total in known.groupBy("lang").agg(F.count_if(short), F.count("*")).collect():
        share = int(min(1, sample_documents / (n_short or total)) * (1 << 32))
        own = (F.col("lang") == lang) & (F.col("place") < share)
        chosen = chosen | (own & short if n_short else own)
    rows = known.select("lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)).alias("place"), "text").where(chosen)
    texts: dict[str, list[str]] = {}
    held: dict[str, int] = {}
    for lang, _, text in sorted(rows.select("lang", "place", F.substring("text", 1, sample_bytes).alias("text")).collect()):
        if held.get(lang, 0) < sample_bytes:
            texts.setdefault(lang, []).append(text)
            held[lang] = held.get(lang, 0) + len(text.encode("utf-8", "surrogatepass"))
    return tuple((lang, "\n".join(own)) for lang, own in texts.items())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text), from the whole text alone.

    NULL texts, texts without a letter, and all texts if there are no samples get ``und`` and 0. Ties
    go to the language that sorts first. Repeated rows are answered each, other columns are ignored; an empty table gives no rows."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                lang, score = _parser(samples).predict([t or "" for t in texts]) if samples else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                known = part.column("lettered").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "lang_pred": [a if k else UNKNOWN for a, k in zip(lang, known, strict=True)],
                    "score": np.where(known, score, 0.0),
                })

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("bigint"), "text", lettered).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every text of ``documents`` from samples of its labelled rows."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, language_samples(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
