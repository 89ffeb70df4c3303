"""Random ordering keys that do not depend on how rows are partitioned."""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_order_key(columns, seed: int | None = None) -> Column:
    """A pseudo-random 64-bit key per row: a hash of the seed and the row's columns.

    Unlike ``rand(seed)``, the key of a row does not change when the data is repartitioned or a
    task is retried, so a sample drawn by ordering on it is stable for a given seed. With no
    seed a new one is drawn, so every candidate row has a chance of being chosen.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 62)
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(F.lit(int(seed)), *cols)
