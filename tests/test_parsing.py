import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F
from gridlens.functions.parsing import measure_is_bad
from gridlens.functions import (
    date_from_text,
    key_hash,
    lenient_double,
    reading_time,
    strict_double,
    time_is_valid,
    time_of_day,
)

MEASURE_TEXT = [
    ("1.500", 1.5, 1.5),
    (" 2.000\t", 2.0, 2.0),
    ("\t-0.250  ", -0.25, -0.25),
    ("?", None, None),
    ("", None, None),
    (None, None, None),
    ("NaN", math.nan, None),
    ("nAn", math.nan, None),
    ("Infinity", math.inf, None),
    ("-INFINITY", -math.inf, None),
    ("241,530", None, None),
    ("241.530 V", None, None),
    ("ERR#" + "ab12" * 700, None, None),
    ("1e3", 1000.0, None),
    (".5", 0.5, None),
    ("+7", 7.0, None),
    ("12", 12.0, 12.0),
    ("1.2.3", None, None),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MEASURE_TEXT], "t string")
    got = df.select("t", lenient_double("t").alias("l"), strict_double("t").alias("s")).collect()
    for row, (_, lenient, strict) in zip(got, MEASURE_TEXT):
        assert _same(row.l, lenient), (row.t, row.l)
        assert _same(row.s, strict), (row.t, row.s)


def test_casts_never_fail_with_ansi_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("?",), ("x1",), ("",)], "t string")
    assert df.select(lenient_double("t"), strict_double("t")).count() == 3


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1/2/2007", dt.date(2007, 2, 1)),
        ("03/07/2024", dt.date(2024, 7, 3)),
        ("31/12/2024", dt.date(2024, 12, 31)),
        ("29/2/2024", dt.date(2024, 2, 29)),
        ("29/2/2023", None),
        ("31/2/2023", None),
        ("2023-03-04", None),
        (" 1/2/2007", None),
        ("1/2/07", None),
        ("", None),
        ("?", None),
        (None, None),
    ],
)
def test_date_from_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(date_from_text("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,ok",
    [("00:00:00", True), ("23:59:59", True), ("24:00:00", False), ("9:5:0", False),
     ("12:60:00", False), ("", False), ("?", False), (None, False), ("12:00:00 ", False)],
)
def test_time_validity(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(time_is_valid("t")).first()[0] is ok


def test_wall_clock_kept_in_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([("25/3/2007", "02:30:00")], "d string, t string")
        row = df.select(reading_time("d", "t").alias("ts")).select(
            "ts", time_of_day("ts").alias("tod")
        ).first()
        assert row.ts == dt.datetime(2007, 3, 25, 2, 30)
        assert row.tod == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_of_day_grains(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 7, 8, 9),)], "ts timestamp_ntz")
    row = df.select(
        time_of_day("ts", "second"), time_of_day("ts", "minute"), time_of_day("ts", "hour")
    ).first()
    assert tuple(row) == ("07:08:09", "07:08:00", "07:00:00")
    with pytest.raises(ValueError):
        time_of_day("ts", "day")


def test_key_hash_is_md5_prefix(spark):
    df = spark.createDataFrame([(7300000000001, 42), (5, 2)], "file_id long, line_no int")
    got = [r.u for r in df.select(key_hash(42, "file_id", "line_no").alias("u")).collect()]
    want = [int(hashlib.md5(f"42:{a}:{b}".encode()).hexdigest()[:8], 16) for a, b in [(7300000000001, 42), (5, 2)]]
    assert got == want


def test_key_hash_needs_keys():
    with pytest.raises(ValueError):
        key_hash(42)


def test_a_final_line_break_is_not_accepted(spark):
    df = spark.createDataFrame([("1/2/2024\n", "00:00:00\n", "1.5\n")], "d string, t string, m string")
    got = df.select(
        date_from_text("d"), reading_time(F.lit("1/2/2024"), "t"), lenient_double("m"),
        strict_double("m"), measure_is_bad("m"),
    ).first()
    assert tuple(got) == (None, None, None, None, True)
