"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when cleaning raw text.
_WS = "[ \\t\\n\\r\\f\\x0B]"

# A whole number, optionally signed.
WHOLE_NUMBER = "^[+-]?[0-9]+$"

# A plain decimal number: digits with an optional fraction, optionally signed.
DECIMAL_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), f"^{_WS}+|{_WS}+$", "")


def valid_stars(c: str | Column = "stars", low: float = 1.0, high: float = 5.0) -> Column:
    """True for a usable rating: not null, not NaN and within [low, high]."""
    s = col(c)
    return s.isNotNull() & ~F.isnan(s) & (s >= F.lit(low)) & (s <= F.lit(high))


def attribute_int(
    attributes: str | Column,
    key: str,
    mapping: Callable[[Column], Column] | None = None,
    default: int = 0,
) -> Column:
    """An attribute read as a whole number, ``default`` when it is not one.

    The map may be null or empty, the key absent, or the value text such as
    ``'None'`` or ``"u'2'"``; all of these give ``default``.  Surrounding
    white space is removed first.  ``mapping`` optionally rewrites the raw
    value before it is parsed.
    """
    raw = F.try_element_at(col(attributes), F.lit(key))
    if mapping is not None:
        raw = mapping(raw)
    text = strip_ws(raw)
    parsed = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
    return F.coalesce(parsed, F.lit(default)).cast("int")


def attribute_flag(attributes: str | Column, key: str) -> Column:
    """1 exactly when the attribute is the string ``'True'``, else 0.

    Case and white space matter: ``'true'``, ``' True'``, ``"'True'"``,
    ``'None'``, an absent key and a null map all give 0.
    """
    raw = F.try_element_at(col(attributes), F.lit(key))
    return F.when(raw == F.lit("True"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def absolute_error(truth: str | Column = "stars", prediction: str | Column = "prediction") -> Column:
    """|truth - prediction|."""
    return F.abs(col(truth) - col(prediction))
