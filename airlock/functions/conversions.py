"""Typed conversions applied to every inserted value.

Each function maps an input Column to a pair ``(value, failed)``: the value
converted to the target type, and a boolean Column that is true when a
non-null input could not take the type.  A null input gives a null value and
``failed = false``; the not-null rule reports it separately.

All of them are built-in expressions, so they stay inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing white space, anchored at the very start and end of text.
_EDGE_WS = r"\A\s+|\s+\z"
# White space at the very start and end of text is left out.  Casts to numbers skip it themselves.
_INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# date, space or T, time with an optional 1-6 digit fraction, optional space, optional zone;
# matched with a Z added at the end, which is the zone of text that has none
_INSTANT_TEXT = (
    r"\A\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?: ?(Z|[+-][0-9]{2}(?::[0-9]{2})?)\s*Z|\s*(Z))\z"
)


def _failed(raw: Column, value: Column) -> Column:
    return raw.isNotNull() & value.isNull()


def trim_white_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only U+0020)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def to_integer(c: Column, bits: int = 32, source: T.DataType | None = None) -> tuple[Column, Column]:
    """Convert to a 32- or 64-bit integer.

    Text converts when, trimmed, it is an optional sign and ASCII digits within
    range ('-0' is 0, '007' is 7); decimals, exponents, letters, inner spaces,
    empty text and overflow fail.  Numeric input rounds half away from zero.
    """
    target = "int" if bits == 32 else "bigint"
    if source is None or isinstance(source, T.StringType):
        value = F.when(c.rlike(_INTEGER_TEXT), c.try_cast(target))
    elif isinstance(source, (T.DecimalType, T.DoubleType, T.FloatType)):
        value = F.round(c, 0).try_cast(target)
    else:
        value = c.try_cast(target)
    return value, _failed(c, value)


def to_varchar(c: Column, n: int) -> tuple[Column, Column]:
    """Fit text to at most ``n`` characters (Unicode code points).

    Text of at most n code points is kept unchanged; longer text whose excess
    is all spaces (U+0020) is cut to its first n; anything else fails.
    """
    value = F.when(F.char_length(c) <= n, c).when(
        F.substring(c, n + 1, 2147483647).rlike(r"\A +\z"), F.substring(c, 1, n)
    )
    return value, _failed(c, value)


def to_char(c: Column, n: int) -> tuple[Column, Column]:
    """As :func:`to_varchar`, then pad on the right with spaces to exactly n."""
    fitted, failed = to_varchar(c, n)
    return F.rpad(fitted, n, " "), failed


def to_decimal(
    c: Column, precision: int = 10, scale: int = 2, source: T.DataType | None = None
) -> tuple[Column, Column]:
    """Convert to ``decimal(precision, scale)``, rounding half away from zero.

    Text is trimmed and must be an optional sign, digits with at most one
    decimal point and a digit on at least one side, and an optional exponent;
    'NaN', 'Infinity', '12,50' and empty text fail.  A value whose rounded
    magnitude does not fit the precision fails.
    """
    target = f"decimal({precision},{scale})"
    if source is None or isinstance(source, T.StringType):
        value = F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(target))
    else:
        value = c.try_cast(target)
    return value, _failed(c, value)


def to_instant(c: Column, source: T.DataType | None = None) -> tuple[Column, Column]:
    """Read text with an optional zone offset as an instant (TimestampType).

    Accepted, after trimming: ``YYYY-MM-DD``, a space or ``T``, ``hh:mm:ss``
    with an optional fraction of one to six digits, then an optional single
    space and a zone ``Z``, ``+hh``, ``-hh``, ``+hh:mm`` or ``-hh:mm``.  Text
    without a zone is UTC.  The offset is applied and not kept.  Impossible
    dates or times fail.
    """
    if source is not None and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        value = c.cast(T.TimestampType())
        return value, _failed(c, value)
    text = F.concat(c, F.lit("Z"))
    value = F.when(text.rlike(_INSTANT_TEXT), F.regexp_replace(text, _INSTANT_TEXT, "$1T$2$3$4").try_cast(T.TimestampType()))
    return value, _failed(c, value)
