"""Reference SQL fragments (DuckDB dialect) for the conversions.

The reference SQL beside each query states its result over the feeds
registered as views under their table names.  These helpers spell the
loader's conversions in that dialect, so each statement reads like the rule
it tests.
"""

from __future__ import annotations

INSTANT = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    r" ?(Z|[+-][0-9]{2}(:[0-9]{2})?)?"
)
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def as_int(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{INTEGER}') THEN try_cast({t} AS INTEGER) END)"


def as_money(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN try_cast({t} AS DECIMAL(10,2)) END)"


def as_instant(x: str) -> str:
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{INSTANT}') THEN try_cast("
        f"regexp_extract({t}, '{INSTANT}', 1) || 'T' || regexp_extract({t}, '{INSTANT}', 2) || "
        f"coalesce(nullif(regexp_extract({t}, '{INSTANT}', 4), ''), 'Z') AS TIMESTAMPTZ) END)"
    )


def as_varchar(x: str, n: int) -> str:
    return (
        f"(CASE WHEN length({x}) <= {n} THEN {x} "
        f"WHEN regexp_full_match(substr({x}, {n + 1}), ' +') THEN substr({x}, 1, {n}) END)"
    )


def as_char(x: str, n: int) -> str:
    return f"rpad({as_varchar(x, n)}, {n}, ' ')"


def cents(x: str) -> str:
    return f"round({x}, 2)"
