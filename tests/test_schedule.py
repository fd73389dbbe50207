"""The readings table kept by scheduled runs, and tables by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.operators import ingest, merge
from gridlens.plans import schedule
from tests.rows import raw

COLUMNS = ["quarter", "files", "added", "replaced", "changed", "table_rows"]


def _line(file_id, line_no, day, minute, power, voltage="240.000"):
    return (file_id, line_no, 7, day, f"00:0{minute}:00", power, "0.1", voltage, "4.0", "0", "0", "1")


# A last reading of the year, sent again, corrected and completed in later quarters.
LINES = [
    _line(1, 2, "31/12/2023", 0, "1.0"),
    _line(1, 3, "31/12/2023", 1, "2.0"),
    _line(2, 2, "31/12/2023", 0, "1.0"),  # a resend
    _line(3, 2, "31/12/2023", 1, "9.0", "?"),  # a correction, sent twice in one quarter
    _line(4, 2, "31/12/2023", 1, "8.0", "?"),
    _line(4, 3, "31/12/2023", 2, "3.0"),  # late
    _line(4, 4, "1/1/2024", 0, "3.0"),
    _line(5, 2, "1/1/2024", 0, "3.0"),
]


def _files(spark):
    at = [(2023, 12, 31, 23, 59), (2024, 1, 1, 0, 0), (2024, 3, 1, 0, 0), (2024, 3, 31, 23, 59), (2024, 10, 1, 0, 0), (2024, 10, 2, 0, 0)]
    rows = [(i, 7, f"m7_{i}.csv", dt.datetime(*t, tzinfo=dt.timezone.utc), None) for i, t in enumerate(at, 1)]
    return spark.createDataFrame(rows, S.METER_FILES)  # the sixth file has no readings


EXPECTED = [
    (dt.date(2023, 10, 1), 1, 2, 0, 0, 2),
    (dt.date(2024, 1, 1), 3, 2, 2, 1, 4),
    (dt.date(2024, 10, 1), 2, 0, 1, 0, 4),
]


def _rows(table):
    return sorted(table.read().drop("date").collect(), key=str)


def test_quarters_are_merged_once_and_logged(spark, scratch):
    path = f"{scratch}/table"
    log = schedule.merge_quarters(spark, raw(spark, LINES), _files(spark), path)
    assert log.columns == COLUMNS and sorted(map(tuple, log.collect())) == EXPECTED
    table = merge.current_table(spark, path)
    parsed = ingest.parse_lines(raw(spark, LINES)).filter(F.col("ts").isNotNull())
    first = _rows(table)
    assert first == sorted(merge.current_readings(parsed, _files(spark)).collect(), key=str)

    versions = table.folders()
    again = schedule.merge_quarters(spark, raw(spark, LINES), _files(spark), path)
    assert sorted(map(tuple, again.collect())) == EXPECTED and table.folders() == versions and _rows(table) == first


def test_no_files(spark, scratch):
    log = schedule.merge_quarters(spark, raw(spark, LINES), _files(spark).limit(0), f"{scratch}/table")
    assert log.columns == COLUMNS and log.count() == 0
