"""Text expressions: blank tests, name normalisation and list splitting.

White space means the characters Java's ``\\s`` matches (space, tab, newline, carriage return,
form feed, vertical tab) plus the no-break space U+00A0, which catalogue names often carry.
Everything here stays inside Spark's code-generated expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of white space: \s plus the no-break space U+00A0.
WHITESPACE = r"[\s\u00A0]"

# Separator of multi-valued text fields: a comma followed by one space.
LIST_SEPARATOR = ", "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c) -> Column:
    """True when the value is NULL or holds only white space; never NULL itself."""
    c = _col(c)
    return c.isNull() | c.rlike(r"\A" + WHITESPACE + r"*\z")


def whitespace_only(c) -> Column:
    """True when the value is non-empty and holds only white space (NULL gives False)."""
    c = _col(c)
    return F.coalesce((F.length(c) > 0) & c.rlike(r"\A" + WHITESPACE + r"+\z"), F.lit(False))


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(_col(c), r"\A" + WHITESPACE + r"+|" + WHITESPACE + r"+\z", "")


def norm(c) -> Column:
    """Lower-case, turn each white-space run into one space and trim; NULL stays NULL."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), WHITESPACE + "+", " "))


def list_items(c, separator: str = LIST_SEPARATOR) -> Column:
    """Split a multi-valued text field into trimmed, non-blank items (NULL gives NULL).

    The split is purely textual: an item whose own name holds the separator becomes several
    items. The separator is matched literally.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    parts = F.split(_col(c), pattern)
    trimmed = F.transform(parts, lambda x: trim_ws(x))
    return F.filter(trimmed, lambda x: F.length(x) > 0)


def is_whole_number(c) -> Column:
    """True when the text is an optionally signed run of digits whose value fits a bigint."""
    return _col(c).rlike(r"\A[+-]?[0-9]+\z") & _col(c).try_cast("bigint").isNotNull()


def year_of_released(c) -> Column:
    """Year of a text release date: its first four characters when they are digits forming
    1900 to 2029, else NULL."""
    head = F.substring(_col(c), 1, 4)
    year = F.when(head.rlike(r"\A[0-9]{4}\z"), head.try_cast("bigint"))
    return F.when(year.between(1900, 2029), year)


def sorted_distinct(c) -> Column:
    """Ascending array of the distinct non-NULL values of a group (an aggregate)."""
    return F.array_sort(F.collect_set(_col(c)))
