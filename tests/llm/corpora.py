"""Small made-up corpora for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up text of a small vocabulary, in lines of about a dozen words."""
    chance = random.Random(seed)
    letters = "abcdefghij"
    out = ["".join(chance.choice(letters) for _ in range(chance.randint(2, 5))) for _ in range(words)]
    return "".join(word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(out)).strip()


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)
