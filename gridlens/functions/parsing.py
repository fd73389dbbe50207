"""Parsing of the text fields meters deliver.

All functions build JVM-side Column expressions (no Python UDFs), so they
stay inside whole-stage code generation and never fail a job on bad text,
whatever the session's ANSI setting: every cast is a ``try_cast`` guarded
by a regular expression that admits exactly the accepted forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions._cols import as_col

# Patterns end with \z, the very end of the text: $ would also accept a final line break.
# A decimal number as the lenient cast accepts it: optional sign, digits
# with an optional '.' fraction (or a bare fraction), optional exponent;
# or NaN / Infinity (with an optional sign) in any case.
LENIENT_NUMBER = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?infinity))"
# The same without NaN: a value that casts to a usable number.
LENIENT_NOT_NAN = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:[+-]?infinity))"
# A decimal number as ingestion accepts it: optional '-', digits, and an
# optional single '.' followed by fraction digits.
STRICT_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
# Date as meters write it: d/M/yyyy, day and month of one or two digits.
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Time as meters write it: HH:mm:ss, two digits each, within a real day.
TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _padded(number: str) -> str:
    return rf"^[ \t]*{number}[ \t]*\z"


def lenient_double(c) -> Column:
    """Text to double the forgiving way: numbers, NaN and Infinity parse.

    Spaces and tabs around the value are ignored; 'NaN' and 'Infinity'
    match in any case (Infinity with an optional sign).  Anything else,
    such as '?', '', '241,530' or '241.530 V', is NULL.  One anchored
    regular expression admits exactly these forms and Spark's own cast
    converts them, so each value is scanned once and cast once.
    """
    c = as_col(c)
    return F.when(c.rlike(_padded(LENIENT_NUMBER)), c.try_cast("double"))


def lenient_is_usable(c) -> Column:
    """True when the lenient cast of the text gives a value that is neither
    NULL nor NaN.  Testing the text directly lets a filter run before the
    cast instead of casting twice."""
    return F.coalesce(as_col(c).rlike(_padded(LENIENT_NOT_NAN)), F.lit(False))


def strict_double(c) -> Column:
    """Text to double for ingestion: plain decimals only; NaN is NULL too."""
    c = as_col(c)
    return F.when(c.rlike(_padded(STRICT_NUMBER)), c.try_cast("double"))


def measure_is_bad(c) -> Column:
    """True when a measure holds text that is neither missing nor a number.

    Missing means NULL, empty after stripping, or the outage marker '?'.
    """
    c = as_col(c)
    return c.isNotNull() & ~c.rlike(r"^[ \t]*\??[ \t]*\z") & ~c.rlike(_padded(STRICT_NUMBER))


def _date_parts(c: Column):
    day = F.substring_index(c, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1).try_cast("int")
    year = F.substring_index(c, "/", -1).try_cast("int")
    return year, month, day


def date_from_text(c) -> Column:
    """Calendar date from 'd/M/yyyy' text; NULL unless it is a real date.

    Surrounding white space is not allowed.  Zero-padded day and month
    ('03/07/2024') are accepted as well.
    """
    c = as_col(c)
    y, m, d = _date_parts(c)
    return F.when(
        c.rlike(DATE_TEXT), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    )


def time_is_valid(c) -> Column:
    """True for 'HH:mm:ss' text naming a time within one day."""
    return F.coalesce(as_col(c).rlike(TIME_TEXT), F.lit(False))


def reading_time(date_col, time_col) -> Column:
    """Wall-clock timestamp (timestamp_ntz) from date and time text.

    No time zone is applied, so readings inside a daylight-saving gap keep
    their written time.  NULL when either part does not parse, including
    dates that do not exist such as 31/2.  The parts are cut out with
    string functions and validated by ``try_make_timestamp_ntz`` in a
    single call.
    """
    d = as_col(date_col)
    t = as_col(time_col)
    y, m, day = _date_parts(d)
    return F.when(
        d.rlike(DATE_TEXT) & t.rlike(TIME_TEXT),
        F.try_make_timestamp_ntz(
            y,
            m,
            day,
            F.substring(t, 1, 2).try_cast("int"),
            F.substring(t, 4, 2).try_cast("int"),
            F.substring(t, 7, 2).try_cast("int"),
        ),
    )


GRAINS = ("second", "minute", "hour")


def time_of_day(ts, grain: str = "second") -> Column:
    """Time of day of a wall-clock timestamp as 'HH:mm:ss' text.

    grain='minute' writes 'HH:mm:00' and grain='hour' writes 'HH:00:00', so
    readings fall into their minute or hour.  The text is cut from the
    timestamp's own string form, which involves no time zone.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    text = F.substring(as_col(ts).cast("string"), 12, 8)
    if grain == "minute":
        return F.concat(F.substring(text, 1, 5), F.lit(":00"))
    if grain == "hour":
        return F.concat(F.substring(text, 1, 2), F.lit(":00:00"))
    return text


def utc_date(instant) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(instant)) / 86_400_000_000).cast("int"))
