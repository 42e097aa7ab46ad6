"""Column expressions used by the loads: ids, text clean-up, time parsing and numbers."""

from retailvault.functions.constants import OPEN_END, OPEN_END_DATE, UNKNOWN_DATE, UNKNOWN_KEY, open_end, ts_lit, date_lit
from retailvault.functions.ids import canonical_id, composite_id, id_part, numeric_id, pad_id
from retailvault.functions.numbers import lenient_decimal, safe_ratio, signed_scaled, scaled, order_amounts
from retailvault.functions.text import blank_to_null, default_if_blank, first_non_blank, normalize_text, recode, strip_pattern
from retailvault.functions.times import (
    business_date,
    date_from_id,
    day_key,
    days_between,
    hour_key,
    parse_iso_ts,
    parse_time,
    shift_time,
    truncate_time,
)

__all__ = [
    "OPEN_END", "OPEN_END_DATE", "UNKNOWN_DATE", "UNKNOWN_KEY", "open_end", "ts_lit", "date_lit",
    "canonical_id", "composite_id", "id_part", "numeric_id", "pad_id",
    "lenient_decimal", "safe_ratio", "signed_scaled", "scaled", "order_amounts",
    "blank_to_null", "default_if_blank", "first_non_blank", "normalize_text", "recode", "strip_pattern",
    "business_date", "date_from_id", "day_key", "days_between", "hour_key", "parse_iso_ts", "parse_time",
    "shift_time", "truncate_time",
]
