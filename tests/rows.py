"""Builders of small raw-reading tables for tests."""

from __future__ import annotations

from gridlens import schema as S


def raw(spark, rows):
    """Raw records from tuples (file_id, line_no, meter_id, date, time, 7 measures).

    Missing trailing measures are NULL.
    """
    width = len(S.RAW_READINGS.fields)
    full = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(full, S.RAW_READINGS)


# Six lines of a meter file: two days, an outage line, a line lacking
# only the voltage, and an outage on a third day.
SIX_LINES = [
    (1, 2, 7, "1/2/2007", "00:00:00", "1.000", "0.100", "240.000", "4.000", "0.000", "1.000", "17.000"),
    (1, 3, 7, "1/2/2007", "00:01:00", "2.000", "0.200", "240.000", "8.000", "2.000", "1.000", "16.000"),
    (1, 4, 7, "1/2/2007", "01:00:00", "?", "?", "?", "?", "?", "?", ""),
    (1, 5, 7, "2/2/2007", "00:00:00", "3.000", "0.000", "236.000", "13.000", "4.000", "0.000", "0.000"),
    (1, 6, 7, "2/2/2007", "01:00:00", "4.000", "0.300", "?", "17.000", "6.000", "2.000", "3.000"),
    (1, 7, 7, "13/2/2007", "02:00:00", "?", "?", "?", "?", "?", "?", ""),
]
