"""Identifier expressions: padding, canonical forms and composite ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailvault.functions.text import strip


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_id(c, width: int = 4, trim: bool = True) -> Column:
    """Left-pad with zeros to ``width`` characters; longer ids are never truncated."""
    col = strip(c) if trim else _c(c)
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def canonical_id(c, trim: bool = True) -> Column:
    """Strip leading zeros from all-digit ids (a lone zero stays ``0``); other ids stay as they are."""
    col = strip(c) if trim else _c(c)
    stripped = F.regexp_replace(col, r"^0+", "")
    return F.when(col.rlike(r"^[0-9]+$"), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(col)


def numeric_id(c, prefix: str | None = None) -> Column:
    """A number (or numeric text) as integer text, optionally prefixed; ``12.0`` becomes ``12``."""
    as_long = F.expr("try_cast(try_cast({} as decimal(38,6)) as bigint)".format(_sql(c)))
    text = as_long.cast("string")
    return F.concat(F.lit(prefix), text) if prefix else text


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("numeric_id expects a column name")


def composite_id(parts, sep: str = "-") -> Column:
    """Join id parts with ``sep``; parts are (column, width) pairs padded with zeros.

    Uses ``concat`` rather than ``concat_ws`` so that a NULL part gives a NULL id.
    """
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        col, width = part if isinstance(part, tuple) else (part, None)
        cols.append(pad_id(col, width) if width else F.trim(_c(col)))
    return F.concat(*cols)


def id_part(c, sep: str, index: int) -> Column:
    """The ``index``-th (1-based) part of a delimited id."""
    return F.split_part(_c(c), F.lit(sep), F.lit(index))
