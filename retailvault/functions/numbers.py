"""Numeric expressions: lenient casts, implied decimals and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c, precision: int = 15, scale: int = 2) -> Column:
    """Text or number to decimal; blank or unparsable gives NULL (ANSI-safe)."""
    return F.trim(_c(c).cast("string")).try_cast(f"decimal({precision},{scale})")


def scaled(c, scale: int = 10000) -> Column:
    """Integer text with implied decimals (``125000`` is 12.5): decimal(20,4); blank NULL.

    A non-blank text that is not an integer also gives NULL; callers flag it as bad.
    """
    as_int = F.trim(_c(c)).try_cast("decimal(38,0)")
    return F.when(F.trim(_c(c)).rlike(r"^[+-]?[0-9]+$"), (as_int / F.lit(scale)).cast("decimal(20,4)"))


def signed_scaled(c, sign, scale: int = 10000) -> Column:
    """``scaled`` negated unless ``sign`` is ``P``; a NULL sign negates too."""
    value = scaled(c, scale)
    return F.when(_c(sign).eqNullSafe("P"), value).otherwise(-value)


def is_bad_number(c) -> Column:
    """True for a non-blank text that is not an integer."""
    text = F.trim(_c(c))
    return (text != "") & ~text.rlike(r"^[+-]?[0-9]+$")


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, NULL for a zero or NULL divisor."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def order_amounts(document_type, gross, subtotal, charges, qty, unit_price) -> dict:
    """Header and line amounts from event texts.

    gross is negated on returns (document type 0003); net is subtotal plus charges;
    extended is quantity times unit price.  Unparsable texts give NULL.
    """
    gross_d = lenient_decimal(gross, 15, 2)
    return {
        "gross": F.when(_c(document_type) == "0003", -gross_d).otherwise(gross_d),
        "net": lenient_decimal(subtotal, 15, 2) + lenient_decimal(charges, 15, 2),
        "extended": F.trim(_c(qty)).try_cast("int") * lenient_decimal(unit_price, 15, 2),
    }
