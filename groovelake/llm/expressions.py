"""Column expressions on arrays and on the places of pattern matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row.

    An expression used inside another function's lambda would be computed again for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _totals(numbers: Column) -> Column:
    """0 and the running totals of a short array of longs."""
    return F.aggregate(numbers, F.array(F.lit(0).cast("bigint")),
                       lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def running_totals(numbers: Column) -> Column:
    """For each element of an array of longs, the sum of those before it.

    Totals are formed in blocks, since appending to an array copies it."""

    def of_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda total, x: total + x))
        return let(_totals(sums), lambda before: F.flatten(F.transform(
            blocks, lambda b, k: F.transform(F.slice(_totals(b), 1, F.size(b)), lambda t: t + F.get(before, k)))))

    return let(numbers, lambda all_: F.when(F.size(all_) == 0, F.array().cast("array<bigint>")).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.ceil(F.size(all_) / BLOCK).cast("int") - 1),
                    lambda b: F.slice(all_, b * BLOCK + 1, F.lit(BLOCK))), of_blocks)))


def matches(text: Column, pattern: str, group: int = 0, context: int = 0) -> Column:
    """Leftmost non-overlapping matches: an array of (start, stop, value, before).

    Places count code points from 0. ``value`` is the match's ``group``; ``before`` the last ``context``
    characters before this match, back to where the previous one starts. Java's own split and find give the gaps and the matches, so
    the places follow from their lengths."""

    def of_gaps(gaps: Column) -> Column:
        return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
            running_totals(F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("bigint"))),
            lambda before: let(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found,
                lambda values: F.transform(found, lambda m, i: let(
                    F.get(before, i) + F.length(F.get(gaps, i)),
                    lambda start: F.struct(
                        start.alias("start"), (start + F.length(m)).alias("stop"), F.get(values, i).alias("value"),
                        (F.right(F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(gaps, i)), F.lit(context)) if context else F.lit("")).alias("before")))))))

    empty = F.array().cast("array<struct<start:bigint,stop:bigint,value:string,before:string>>")
    return F.when(F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)), let(F.split(text, pattern, -1), of_gaps)).otherwise(empty)
