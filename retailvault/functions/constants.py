"""Sentinel values shared by every versioned table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open (current) version, and the open end of date intervals.
OPEN_END = "9999-12-31 23:59:59"
OPEN_END_DATE = "9999-12-31"
# Placeholder for an unknown business date, and the key of an unresolved lookup.
UNKNOWN_DATE = "1900-01-01"
UNKNOWN_KEY = -1


def ts_lit(value: str) -> Column:
    """A zone-less timestamp literal (folded to a constant by the optimizer)."""
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str) -> Column:
    return F.lit(value).cast("date")


def open_end() -> Column:
    return ts_lit(OPEN_END)
