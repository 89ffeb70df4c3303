"""Marked places in texts: building, merging and printing arrays of spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.llm.expressions import let, matches


def spans(text: Column, kind: str, rank: int, pattern: str, keep: Callable[[Column], Column] | None = None,
          group: int = 0, context: int = 0) -> Column:
    """The matches of a pattern whose value passes ``keep``: (start, rank, stop, kind, value, before)."""
    found = matches(text, pattern, group, context)
    if keep:
        found = F.filter(found, lambda m: keep(m["value"]))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind"),
        m["value"].alias("value"), m["before"].alias("before")))


def beside(base: Column, more: Column, rank: int) -> Column:
    """The spans of ``more`` (all of one rank) that do not touch their neighbours among ``base``."""
    return let(F.array_sort(F.concat(base, more)), lambda all_: F.filter(all_, lambda s, i: (s["rank"] == rank)
               & F.coalesce(F.get(all_, i - 1)["stop"] <= s["start"], F.lit(True))
               & F.coalesce(F.get(all_, i + 1)["start"] >= s["stop"], F.lit(True))))


def printed(of: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(of: Column, kind: str) -> Column:
    return F.size(F.filter(of, lambda s: s["kind"] == kind)).cast("bigint")
