"""Time parsing and arithmetic on zone-less timestamps (the session clock is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_ts(c) -> Column:
    """ISO text such as ``2022-03-01T10:00:00.123Z`` (fraction and ``Z`` optional) as timestamp_ntz.

    ``Z`` means UTC, which is the zone-less clock of the tables; unparsable text gives NULL.
    """
    cleaned = F.regexp_replace(F.trim(_c(c)), r"Z$", "")
    return F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz")


def parse_time(c, fmt: str) -> Column:
    """Text in ``fmt`` (``yyyyMMdd``, ``yyyyMMddHHmm``, ``yyyyMMddHHmmss``, ``MM/dd/yyyy``) as timestamp_ntz, NULL if unparsable."""
    return F.try_to_timestamp(F.trim(_c(c)), F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c, fmt: str) -> Column:
    return parse_time(c, fmt).cast("date")


def day_key(c) -> Column:
    """A date or timestamp as a ``yyyyMMdd`` integer."""
    return F.date_format(_c(c), "yyyyMMdd").cast("int")


def hour_key(c) -> Column:
    """A timestamp as a ``yyyyMMddHH`` long, the arrival-hour partition value."""
    return F.date_format(_c(c), "yyyyMMddHH").cast("long")


def date_from_id(date_col, id_col) -> Column:
    """The given ``yyyyMMdd`` date, else the id's first eight digits read as a date."""
    return F.coalesce(parse_date(date_col, "yyyyMMdd"), parse_date(F.substring(_c(id_col), 1, 8), "yyyyMMdd"))


def shift_time(c, amount: int, unit: str) -> Column:
    """Subtract ``amount`` of ``unit`` (millisecond, second, hour, day) from a timestamp."""
    return _c(c) - F.expr(f"INTERVAL {int(amount)} {unit.upper()}")


def days_between(end, start) -> Column:
    return F.datediff(_c(end), _c(start))


def business_date(run_ts, zone: str = "America/Los_Angeles", days_back: int = 0) -> Column:
    """The calendar date in ``zone`` of a UTC timestamp, optionally some days earlier ("yesterday")."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(run_ts))
    return F.date_sub(F.to_date(local), days_back)


def truncate_time(c, unit: str) -> Column:
    return F.date_trunc(unit, _c(c)).cast("timestamp_ntz")
