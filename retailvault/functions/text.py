"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\x0b"


def strip(c) -> Column:
    """Remove white space of every kind at both ends."""
    return F.trim(_c(c), F.lit(WHITE_SPACE))


def normalize_text(c, case: str = "upper") -> Column:
    """Trim and case-fold before comparing."""
    col = strip(c)
    return F.upper(col) if case == "upper" else F.lower(col)


def blank_to_null(c) -> Column:
    """Blank (empty or white space only) becomes NULL; other values stay untrimmed."""
    col = _c(c)
    return F.when(strip(col) != "", col)


def default_if_blank(c, default) -> Column:
    return F.coalesce(blank_to_null(c), default if isinstance(default, Column) else F.lit(default))


def first_non_blank(*cols) -> Column:
    """The first of ``cols`` that is neither NULL nor blank, untrimmed."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def recode(rules, default=None) -> Column:
    """Ordered (condition, value) rules; the first matching rule wins."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def strip_pattern(c, pattern: str, replacement: str = "") -> Column:
    return F.regexp_replace(_c(c), pattern, replacement)
