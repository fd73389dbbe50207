import math

from pyspark.sql import functions as F

from gridlens.operators import clean, reports
from tests.rows import SIX_LINES, raw


def _rows(spark, lines=SIX_LINES):
    return reports.report_rows(raw(spark, lines))


def test_row_counts(spark):
    df = raw(spark, SIX_LINES)
    assert df.count() == 6
    row = clean.row_count(df).first()
    assert (row.n_rows, row.n_complete) == (6, 3)
    complete = clean.drop_incomplete(clean.select_model_columns(df))
    assert sorted(r.voltage for r in complete.collect()) == [236.0, 240.0, 240.0]


def test_power_by_time_of_day_default_grain(spark):
    got = {r.time_of_day: r.avg_power for r in reports.power_by_time_of_day(_rows(spark)).collect()}
    assert got == {"00:00:00": 2.0, "00:01:00": 2.0, "01:00:00": 4.0, "02:00:00": None}


def test_power_by_time_of_day_hourly(spark):
    got = {r.time_of_day: r.avg_power for r in reports.power_by_time_of_day(_rows(spark), "hour").collect()}
    assert got == {"00:00:00": 2.0, "01:00:00": 4.0, "02:00:00": None}


def test_voltage_by_day(spark):
    got = {str(r.date): r.avg_voltage for r in reports.voltage_by_day(_rows(spark)).collect()}
    assert got == {"2007-02-01": 240.0, "2007-02-02": 236.0, "2007-02-13": None}


def test_submetering_means_skip_missing(spark):
    r = reports.submetering_means(_rows(spark)).first()
    assert (r.avg_sub_metering_1, r.avg_sub_metering_2, r.avg_sub_metering_3) == (3.0, 1.0, 9.0)


def test_submetering_means_filled(spark):
    r = reports.submetering_means_filled(_rows(spark)).first()
    assert r.avg_sub_metering_1 == 2.0
    assert math.isclose(r.avg_sub_metering_2, 4 / 6)
    assert r.avg_sub_metering_3 == 6.0


def test_fill_missing_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), 1.0)], "a double, b double, c double")
    r = clean.fill_missing(df, ["a", "b", "c"]).first()
    assert tuple(r) == (0.0, 0.0, 1.0)


def test_nan_makes_mean_nan_and_rows_without_time_are_left_out(spark):
    lines = [
        (1, 2, 7, "1/2/2007", "00:00:00", "1.0", "NaN", "NaN"),
        (1, 3, 7, "1/2/2007", "00:00:00", "3.0", "0.1", "230.0"),
        (1, 4, 7, "31/2/2007", "00:00:00", "100.0", "0.1", "100.0"),
        (1, 5, 7, "1/2/2007", "24:00:00", "100.0", "0.1", "100.0"),
    ]
    rows = _rows(spark, lines)
    day = reports.voltage_by_day(rows).collect()
    assert len(day) == 1 and math.isnan(day[0].avg_voltage)
    tod = reports.power_by_time_of_day(rows).collect()
    assert [(r.time_of_day, r.avg_power) for r in tod] == [("00:00:00", 2.0)]


def test_analytics_reports_stack_the_three_reports(spark):
    rows = _rows(spark)
    stacked = reports.analytics_reports(rows).collect()
    by = {}
    for r in stacked:
        by.setdefault(r.report, []).append(r)
    assert {r.time_of_day: r.avg_power for r in by["power_by_time"]} == {
        "00:00:00": 2.0, "00:01:00": 2.0, "01:00:00": 4.0, "02:00:00": None}
    assert {str(r.date): r.avg_voltage for r in by["voltage_by_day"]} == {
        "2007-02-01": 240.0, "2007-02-02": 236.0, "2007-02-13": None}
    (sub,) = by["submetering"]
    assert (sub.avg_sub_metering_1, sub.avg_sub_metering_2, sub.avg_sub_metering_3) == (3.0, 1.0, 9.0)
    assert sub.avg_power is None and sub.date is None and sub.time_of_day is None


def test_analytics_reports_scan_input_once(spark, mid_dir):
    from gridlens.sources import tables

    df = reports.analytics_reports(reports.report_rows(tables.read_raw_readings(spark, mid_dir)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_per_meter_grouping(spark):
    lines = SIX_LINES + [(2, 2, 8, "1/2/2007", "00:00:00", "5.000", "0.1", "230.000")]
    got = {
        (r.meter_id, r.time_of_day): r.avg_power
        for r in reports.power_by_time_of_day(_rows(spark, lines), by=["meter_id"]).collect()
    }
    assert got[(7, "00:00:00")] == 2.0 and got[(8, "00:00:00")] == 5.0


def test_approx_quantiles_within_rank_error(spark):
    values = [(i % 97) + 200.0 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "voltage double").withColumn(
        "ts", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    )
    r = reports.approx_voltage_quantiles_by_day(df).first()
    s = sorted(values)
    n = len(s)
    for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
        lo = s.index(v)
        hi = n - 1 - s[::-1].index(v)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_meter_count_close(spark):
    df = spark.range(5000).select(
        (F.col("id") % 1234).alias("meter_id"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("ts"),
    )
    r = reports.approx_meters_by_day(df).first()
    assert abs(r.n_meters - 1234) <= math.ceil(0.05 * 1234)
    assert r.n_rows == 5000
