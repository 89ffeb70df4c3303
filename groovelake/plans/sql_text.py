"""DuckDB spellings of the shared expressions, used by the reference SQL that tests compare
each job with. They mirror ``groovelake.functions.text``: white space is ``\\s`` plus the
no-break space, lists split at ', ' into trimmed non-blank items."""

# RE2 character class of white space: \s plus the no-break space U+00A0.
WS = r"[\s\x{00A0}]"


def norm(x: str) -> str:
    return rf"trim(regexp_replace(lower({x}), '{WS}+', ' ', 'g'))"


def blank(x: str) -> str:
    return rf"({x} IS NULL OR regexp_full_match({x}, '{WS}*'))"


def items(x: str) -> str:
    return (
        rf"list_filter(list_transform(string_split({x}, ', '), "
        rf"lambda i: regexp_replace(i, '^{WS}+|{WS}+$', '', 'g')), lambda i: length(i) > 0)"
    )


def year(x: str) -> str:
    head = f"substr({x}, 1, 4)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}') "
        f"AND CAST({head} AS BIGINT) BETWEEN 1900 AND 2029 THEN CAST({head} AS BIGINT) END"
    )


def cnt(cond: str) -> str:
    """count_if spelled so that DuckDB returns BIGINT 0 on empty input."""
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"
