import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import fs, sinks
from gridlens.sources.tables import EmptyInputError
from gridlens.sources.text import number_lines, read_meter_csv

# A meter file as delivered: header, readings, an outage line, a line with
# only the voltage missing, and a line whose date does not exist.
METER_TEXT = """Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3
1/2/2007;00:00:00;1.000;0.100;240.000;4.000;0.000;1.000;17.000
1/2/2007;00:01:00;2.000;0.200;240.000;8.000;2.000;1.000;16.000
1/2/2007;01:00:00;?;?;?;?;?;?;
2/2/2007;00:00:00;3.000;0.000;236.000;13.000;4.000;0.000;0.000
2/2/2007;01:00:00;4.000;0.300;?;17.000;6.000;2.000;3.000
31/2/2007;02:00:00; 5.000 ;NaN;241,5;?;?;?;
"""


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_read_meter_csv(spark, scratch):
    path = _write(f"{scratch}/m7/file.txt", METER_TEXT)
    rows = read_meter_csv(spark, path, 7).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert all(r.meter_id == 7 for r in rows)
    assert rows[0].voltage == 240.0 and rows[0].sub_metering_3 == 17.0
    assert rows[2].global_active_power is None and rows[2].sub_metering_3 is None
    assert rows[4].voltage is None and rows[4].global_intensity == 17.0
    assert rows[5].ts is None and rows[5].global_active_power == 5.0
    assert rows[5].global_reactive_power is None and rows[5].voltage is None


def test_read_meter_csv_fails_on_header_only_and_missing(spark, scratch):
    path = _write(f"{scratch}/h/file.txt", METER_TEXT.splitlines()[0] + "\n")
    with pytest.raises(Exception):
        read_meter_csv(spark, path, 7)
    with pytest.raises(Exception):
        read_meter_csv(spark, f"{scratch}/does-not-exist", 7)
    _write(f"{scratch}/h/other.txt", METER_TEXT)
    with pytest.raises(EmptyInputError, match="file.txt"):  # one such file among others
        read_meter_csv(spark, f"{scratch}/h", 7)


@pytest.mark.parametrize("text", ["", "\n \n", METER_TEXT.splitlines()[0] + "\n\n  \n"])
def test_a_file_with_blank_lines_only_has_no_readings(spark, scratch, text):
    _write(f"{scratch}/b/good.txt", METER_TEXT)
    _write(f"{scratch}/b/blank.txt", text)
    with pytest.raises(EmptyInputError):
        read_meter_csv(spark, f"{scratch}/b", 7)


def test_blank_lines_and_odd_fields(spark, scratch):
    header, first, *_ = METER_TEXT.splitlines()
    path = _write(f"{scratch}/o/file.txt", f"\n{header}\n\n{first}\n \n1/2/2007;00:01:00;2.0\n1/2/2007;00:02:00;\"3.0\";;240.0;;;;;more;\\\n")
    rows = read_meter_csv(spark, path, 7).orderBy("line_no").collect()
    assert [(r.line_no, r.ts.minute, r.global_active_power, r.voltage) for r in rows] == [
        (1, 0, 1.0, 240.0), (2, 1, 2.0, None), (3, 2, None, 240.0),
    ]


def test_meter_text_is_scanned_twice(spark, scratch):
    path = _write(f"{scratch}/s/file.txt", METER_TEXT)
    plan = read_meter_csv(spark, path, 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and plan.count("FileScan parquet") == 1  # the other scan counted the lines


def test_number_lines_across_splits_and_files(spark, scratch):
    for k in range(3):
        _write(f"{scratch}/many/f{k}.txt", "".join(f"{k},{i}\n" for i in range(1, 2001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        df = spark.read.text(f"{scratch}/many")
        assert df.rdd.getNumPartitions() > 3
        got = number_lines(df, "path").select(
            F.split("value", ",")[0].alias("f"), F.split("value", ",")[1].cast("long").alias("i"), "line_no"
        )
        bad = got.filter(F.col("i") != F.col("line_no")).count()
        assert bad == 0 and got.count() == 6000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_write_single_csv_one_file_one_header_in_order(spark, scratch):
    df = spark.createDataFrame(
        [("03:00:00", 3.0), ("01:00:00", None), ("02:00:00", 2.5), ("00:00:00", float("nan"))],
        "time_of_day string, avg_power double",
    ).repartition(3)
    path = f"{scratch}/out/report.csv"
    sinks.write_single_csv(df, path, ["time_of_day"])
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines == ["time_of_day,avg_power", "00:00:00,NaN", "01:00:00,", "02:00:00,2.5", "03:00:00,3.0"]
    assert sorted(n for n in os.listdir(f"{scratch}/out") if not n.startswith(".")) == ["report.csv"]


def test_write_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("00:00:00", 0.1 + 0.2), ("00:00:01", None)], "time_of_day string, avg_power double")
    path = f"{scratch}/csv"
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)
    schema = T.StructType([T.StructField("time_of_day", T.StringType()), T.StructField("avg_power", T.DoubleType())])
    assert sorted(sinks.read_csv(spark, path, schema).collect()) == sorted(df.collect())


def test_publish_replaces_only_named_reports(spark, scratch):
    dest = f"{scratch}/dest"
    _write(f"{dest}/notes.txt", "keep\n")
    _write(f"{dest}/a.csv", "stale\n1\n2\n")
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    sinks.publish_reports({"a.csv": (df, ["k"]), "b.csv": (df, ["k"])}, dest)
    visible = sorted(n for n in os.listdir(dest) if not n.startswith("."))
    assert visible == ["a.csv", "b.csv", "notes.txt"]
    assert open(f"{dest}/notes.txt").read() == "keep\n"
    assert open(f"{dest}/a.csv").read().splitlines() == ["k,v", "1,x"]


def test_publish_raises_when_a_write_fails(spark, scratch):
    dest = f"{scratch}/dest2"
    _write(f"{dest}/a.csv/blocker", "a folder where the report should go\n")
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    with pytest.raises(Exception):
        sinks.publish_reports({"a.csv": (df, ["k"])}, dest)


def test_metrics_lines_and_overwrite(spark, scratch):
    lines = sinks.metrics_lines([("LinearRegression", 2.830712461287247, 0.1 + 0.2, None)])
    assert lines == ["LinearRegression - RMSE: 2.830712461287247, MAE: 0.30000000000000004, R2: None"]
    path = f"{scratch}/m/model_results.txt"
    _write(path, "old line 1\nold line 2\nold line 3\nold line 4\n")
    sinks.write_metrics_report(spark, [("A", 1.0, 2.0, 0.5), ("B", 1.5, 2.5, -1.0)], path)
    assert open(path).read().splitlines() == [
        "A - RMSE: 1.0, MAE: 2.0, R2: 0.5", "B - RMSE: 1.5, MAE: 2.5, R2: -1.0"]
    assert fs.read_small_text(spark, path).count("\n") == 2
