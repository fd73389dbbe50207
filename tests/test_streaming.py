import datetime as dt
import os
import time

from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators import ingest, merge, models, reports
from gridlens.streaming import reports as stream_reports
from tests.rows import raw

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)

FIRST = [
    (10, 2, 7, "1/1/2024", "00:00:00", "1.000", "0.1", "240.000", "4.0", "1", "2", "3"),
    (10, 3, 7, "1/1/2024", "00:01:00", "2.000", "0.1", "241.000", "8.0", "1", "2", "3"),
    (10, 3, 7, "1/1/2024", "00:01:00", "2.000", "0.1", "241.000", "8.0", "1", "2", "3"),
    (10, 4, 7, "Date", "Time", "Global_active_power"),
    (11, 2, 8, "2/1/2024", "00:00:00", "3.000", "0.2", "230.000", "12.0", "0", "0", "?"),
]
# A later correction of meter 7's first reading, and a file for a new day.
SECOND = [
    (12, 2, 7, "1/1/2024", "00:00:00", "5.000", "0.3", "235.000", "20.0", "4", "4", "4"),
    (13, 2, 8, "3/1/2024", "00:00:00", "1.000", "0.1", "239.000", "4.0", "0", "1", "0"),
]
FILES = [
    (10, 7, "m7_2024010100.csv", T0, 3),
    (11, 8, "m8_2024010200.csv", T0 + dt.timedelta(days=1), 1),
    (12, 7, "m7_2024010100_corr.csv", T0 + dt.timedelta(days=3), None),
    (13, 8, "m8_2024010300.csv", T0 + dt.timedelta(days=2), 1),
]


def _land(spark, landing, name, rows):
    staging = f"{landing}.staging-{name}"
    raw(spark, rows).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [n for n in os.listdir(staging) if n.startswith("part-")][0]
    os.makedirs(landing, exist_ok=True)
    os.replace(f"{staging}/{part}", f"{landing}/{name}.parquet")
    time.sleep(0.05)


def _files(spark, scratch):
    path = f"{scratch}/meter_files"
    spark.createDataFrame(FILES, S.METER_FILES).write.mode("overwrite").parquet(path)
    return path


def _current_all(spark, scratch):
    parsed = ingest.parse_lines(raw(spark, FIRST + SECOND)).filter(F.col("ts").isNotNull())
    return merge.current_readings(parsed, spark.read.parquet(_files(spark, scratch)))


def test_report_stream_survives_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, "a", FIRST)
    stream_reports.report_stream(spark, "voltage_by_day", landing, out, ckpt)
    _land(spark, landing, "b", SECOND)
    stream_reports.report_stream(spark, "voltage_by_day", landing, out, ckpt)
    stream_reports.report_stream(spark, "voltage_by_day", landing, out, ckpt)
    got = sorted(spark.read.parquet(out).collect())
    want = sorted(reports.voltage_by_day(reports.report_rows(raw(spark, FIRST + SECOND))).collect())
    assert got == want


def _log(spark, scratch, rows):
    path = f"{scratch}/meter_files"
    spark.createDataFrame(rows, S.METER_FILES).write.mode("overwrite").parquet(path)
    return path
