"""Column-level conversions and helpers."""

from airlock.functions.conversions import (
    to_char,
    to_decimal,
    to_instant,
    to_integer,
    to_varchar,
    trim_white_space,
)

__all__ = ["to_char", "to_decimal", "to_instant", "to_integer", "to_varchar", "trim_white_space"]
