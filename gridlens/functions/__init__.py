"""Column expressions: text parsing, time-of-day keys and row hashes."""

from gridlens.functions.parsing import (
    date_from_text,
    lenient_double,
    reading_time,
    strict_double,
    time_is_valid,
    time_of_day,
    utc_date,
)
from gridlens.functions.hashing import key_hash

__all__ = [
    "date_from_text",
    "key_hash",
    "lenient_double",
    "reading_time",
    "strict_double",
    "time_is_valid",
    "time_of_day",
    "utc_date",
]
