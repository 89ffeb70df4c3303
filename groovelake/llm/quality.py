"""Document quality from a linear-chain conditional random field over a text's lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import held_out, read_table, sampled, slices

SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 20_000
GOOD = 0.7

# Classes of bytes: 0 other control, 1 space, 2 lower case or beyond ASCII, 3 upper case,
# 4 digit, 5 punctuation of prose, 6 any other symbol.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 32]] = 1
_CLASS[97:123] = _CLASS[128:] = 2
_CLASS[65:91] = 3
_CLASS[48:58] = 4
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 6
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 5


def line_features(lines: list[str]) -> np.ndarray:
    """One row of features for each line: shares of upper case, symbols, digits and repeated
    words, and the size of the line and of its words."""
    data = [line.encode("utf-8", "replace") for line in lines]
    size = np.fromiter(map(len, data), np.int64, len(data))
    kinds = _CLASS[np.frombuffer(b"".join(data) + b"\0", np.uint8)]
    starts = np.cumsum(size) - size
    count = lambda kind: np.where(size > 0, np.add.reduceat((kinds == kind).astype(np.int32), starts), 0)
    lower, upper, digits, prose, symbols = (count(kind) for kind in (2, 3, 4, 5, 6))
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    full, some = np.maximum(size, 1), np.maximum(n_words, 1)
    shout, odd, repeats = upper / np.maximum(upper + lower, 1), symbols / full, 1 - distinct / some
    many = n_words >= 8
    return np.stack([
        np.ones(len(lines)), n_words == 0, np.log1p(n_words) / 5, np.minimum(size / some, 30) / 10,
        shout, shout > 0.5, odd, odd > 0.03, odd > 0.1, digits / full, digits > 0.3 * full, prose / full,
        repeats, many & (repeats > 0.5), many & (repeats > 0.8),
    ], axis=1)


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its document."""
    first = np.zeros(len(features), bool)
    first[np.cumsum(counts) - counts] = True
    last = np.roll(first, -1)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first] = after[last] = 0
    return np.concatenate([features, before, after], axis=1)


class LineChain:
    """A two-state chain (0 bad, 1 good) with weights on line features and on state changes."""

    def __init__(self, weights: np.ndarray, changes: np.ndarray):
        self.weights, self.changes = weights, changes

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all documents at once, a line of each at a time: P(good) for each
        line, and the expected number of state changes of each kind."""
        good = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
        emit, move = np.stack([1 - good, good], axis=1), np.exp(self.changes)
        order = np.argsort(-counts, kind="stable")
        counts, starts = counts[order], (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for step, n in enumerate(active):
            at = starts[:n] + step
            now = emit[at] if step == 0 else (ahead[at - 1] @ move) * emit[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for step in range(len(active) - 2, -1, -1):
            at = starts[:active[step + 1]] + step
            later = emit[at + 1] * behind[at + 1]
            now = later @ move.T
            behind[at] = now / now.sum(axis=1, keepdims=True)
            pair = ahead[at][:, :, None] * move * later[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), expected

    @classmethod
    def fit(cls, x: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 250,
            rate: float = 0.05, decay: float = 1e-3) -> LineChain:
        """Maximise the conditional likelihood of the lines' labels, each that of its document."""
        chain = cls(np.zeros(x.shape[1]), np.zeros((2, 2)))
        label = np.repeat(good.astype(float), counts)
        seen = np.diag([((counts - 1) * (good == k)).sum() for k in (0, 1)]).astype(float)
        mean, square = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
        for step in range(1, rounds + 1):
            p, expected = chain.marginals(x, counts)
            slope = np.concatenate([x.T @ (label - p), (seen - expected).ravel()]) / len(x)
            slope -= decay * np.concatenate([chain.weights, chain.changes.ravel()])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            chain = cls(chain.weights + move[:-4], chain.changes + move[-4:].reshape(2, 2))
        return chain

    def document_scores(self, texts: list[str]) -> np.ndarray:
        """The mean P(good) of each text's lines, weighted by their length."""
        lines = [text.split("\n") for text in texts]
        counts = np.fromiter(map(len, lines), np.int64, len(lines))
        flat = [line for of_text in lines for line in of_text]
        p, _ = self.marginals(with_neighbours(line_features(flat), counts), counts)
        weight = np.fromiter((len(line) + 1 for line in flat), np.float64, len(flat))
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                sample_chars: int = SAMPLE_CHARS) -> LineChain:
    """Fit the chain on about ``sample_documents`` labelled documents, chosen by a hash of their id,
    and the first ``sample_chars`` characters of each. Documents of the held-out quarter are never used.

    Labels other than 0 and 1, NULL ids and NULL texts are skipped. Without any label every line is as likely good as bad."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col("quality").alias("good"))
    total = usable.count()
    rows = (
        sampled(usable, "doc_id", sample_documents, total)
        .join(sampled(docs.select("doc_id", F.substring("text", 1, sample_chars).alias("text")), "doc_id",
                      sample_documents, total), "doc_id")
        .where(F.col("text").isNotNull()).orderBy("doc_id", "good", "text").select("text", "good").collect()
    )
    if not rows:
        return LineChain(np.zeros(3 * line_features([""]).shape[1]), np.zeros((2, 2)))
    lines = [row.text.split("\n") for row in rows]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    x = with_neighbours(line_features([line for of_text in lines for line in of_text]), counts)
    return LineChain.fit(x, counts, np.array([row.good for row in rows]))


def score_quality(docs: DataFrame, chain: LineChain, name: str = "quality_score") -> DataFrame:
    """Add each document's quality (0 to 1) as a column, which replaces one of that name.

    The whole text counts. NULL and empty texts are scored as one empty line. Every row is scored
    by its own text, so repeated rows get equal scores; an empty table stays empty."""
    docs = docs.drop(name)
    scored = docs.withColumn(name, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = chain.document_scores([text or "" for text in part.column("text").to_pylist()])
                yield part.append_column(name, pa.array(scores))

    return docs.mapInArrow(score, scored)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table with a chain fitted to ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, chain, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
