import datetime as dt
import os

import pytest
from pyspark.ml.linalg import Vectors

from gridlens import schema as S
from gridlens.__main__ import main
from gridlens.operators.clean import first_lines
from gridlens.operators.merge import current_table
from gridlens.operators.models import ModelStore, linear_terms
from gridlens.plans import prediction, readings
from gridlens.plans import reports as report_queries
from gridlens.sources import tables
from gridlens.sources.text import read_raw_text
from tests.rows import SIX_LINES, raw


@pytest.fixture()
def empty_input(spark, scratch):
    path = f"{scratch}/empty.parquet"
    spark.createDataFrame([], S.RAW_READINGS).write.parquet(path)
    return path


def test_row_count_guard_raises_on_empty(spark):
    df = raw(spark, SIX_LINES).limit(0)
    with pytest.raises(Exception):
        tables.counted_rows(df).collect()
    assert tables.counted_rows(raw(spark, SIX_LINES)).first().n_rows == 6


def test_predict_needs_a_completed_run(spark, scratch, small_dir):
    with pytest.raises(FileNotFoundError):
        prediction.predict_job(
            spark, tables.table_path(small_dir, "meter_readings"), f"{scratch}/no-models", f"{scratch}/p"
        )


def test_analytics_command_publishes_three_reports(spark, scratch, small_dir):
    out = f"{scratch}/reports"
    assert main(["analytics", "--readings", tables.table_path(small_dir, "meter_readings"), "--out", out]) == 0
    names = sorted(n for n in os.listdir(out) if not n.startswith("."))
    assert names == ["avg_voltage_by_day_final.csv", "power_by_hour_final.csv", "submetering_stats_final.csv"]
    lines = open(f"{out}/avg_voltage_by_day_final.csv").read().splitlines()
    assert lines[0] == "date,avg_voltage" and lines[1:] == sorted(lines[1:])
    assert len(lines) - 1 == report_queries.voltage_by_day(spark, small_dir).count()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = report_queries.voltage_by_day(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "voltage" in read and "date_text" in read and "time_text" in read
    for unused in ("global_active_power", "sub_metering_1", "global_intensity"):
        assert unused not in read


def test_small_and_large_inputs_are_read_alike(spark, scratch):
    lines = [(1, 2 + i, 7) + SIX_LINES[i % 6][3:] for i in range(200)]
    for name, parts in (("one", 1), ("many", spark.sparkContext.defaultParallelism + 1)):
        raw(spark, lines).repartition(parts).write.parquet(f"{scratch}/{name}")
        plan = tables.read_raw(spark, f"{scratch}/{name}")._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan


METER_TEXT = """Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3
""" + "".join(";".join(f or "" for f in line[3:]) + "\n" for line in SIX_LINES)


def _text_file(scratch, text=METER_TEXT, name="meter.txt"):
    path = f"{scratch}/{name}"
    with open(path, "w") as f:
        f.write(text)
    return path


def test_analytics_command_reads_text_files(spark, scratch):
    out = f"{scratch}/reports"
    assert main(["analytics", "--text", "--readings", _text_file(scratch), "--out", out]) == 0
    days = open(f"{out}/avg_voltage_by_day_final.csv").read().splitlines()
    assert days == ["date,avg_voltage", "2007-02-01,240.0", "2007-02-02,236.0", "2007-02-13,"]


def test_text_files_with_other_dates_and_missing_marker(spark, scratch):
    text = METER_TEXT.replace("1/2/2007", "2007-02-01").replace("2/2/2007", "2007-02-02").replace("?", "n/a")
    path = _text_file(scratch, text)
    got = read_raw_text(spark, path, 7, null_value="n/a", date_format="yyyy-MM-dd").orderBy("line_no").collect()
    assert [r.date_text for r in got] == ["1/2/2007"] * 3 + ["2/2/2007"] * 2 + [""]
    assert [r.voltage for r in got] == ["240.000", "240.000", None, "236.000", None, None]
    assert [r.line_no for r in got] == [2, 3, 4, 5, 6, 7] and {r.meter_id for r in got} == {7}


def test_train_and_predict_commands_on_a_text_file(spark, scratch):
    # Made-up readings whose voltage falls with the power drawn.
    rows = [f"1/2/2007;{i // 60:02d}:{i % 60:02d}:00;{i % 9}.5;0.{i % 7};{245 - i % 9}.000;{2 * (i % 9)}.0;0;0;0\n" for i in range(400)]
    path, models_root, out = _text_file(scratch, METER_TEXT.splitlines()[0] + "\n" + "".join(rows)), f"{scratch}/m", f"{scratch}/p"
    assert main(["train", "--text", "--readings", path, "--models", models_root]) == 0
    assert main(["predict", "--text", "--readings", path, "--models", models_root, "--out", out, "--n", "50"]) == 0
    got = spark.read.schema(prediction.PREDICTIONS_SCHEMA).option("header", True).csv(out).collect()
    assert len({(r.file_id, r.line_no) for r in got}) == len(got) == 50
    loaded = ModelStore(spark, models_root).load()
    terms = dict(linear_terms(loaded["LinearRegression"]))
    source = {r.line_no: r for r in read_raw_text(spark, path).collect()}
    for r in got:
        line = source[r.line_no]
        assert r.actual_voltage == float(line.voltage)
        linear = terms["intercept"] + sum(terms[f] * float(line[f]) for f in S.FEATURES)
        assert abs(r.predicted_voltage_lr - linear) < 1e-6 and abs(linear - r.actual_voltage) < 0.1
        features = Vectors.dense([float(line[f]) for f in S.FEATURES])
        for name, column in (("RandomForestRegressor", "predicted_voltage_rf"), ("GBTRegressor", "predicted_voltage_gbt")):
            assert abs(r[column] - loaded[name].predict(features)) < 1e-9


def test_merge_command_twice_changes_nothing(spark, scratch):
    raw(spark, SIX_LINES).write.parquet(f"{scratch}/in")
    files = [(1, 7, "m7.csv", dt.datetime(2007, 3, 1), 6)]
    spark.createDataFrame(files, S.METER_FILES).write.parquet(f"{scratch}/files")
    command = ["merge", "--readings", f"{scratch}/in", "--files", f"{scratch}/files", "--table", f"{scratch}/t"]
    assert main(command) == 0
    first = sorted(current_table(spark, f"{scratch}/t").read().collect(), key=str)
    assert main(command) == 0
    assert len(first) == 6 and sorted(current_table(spark, f"{scratch}/t").read().collect(), key=str) == first


def test_first_lines_look_past_copies(spark):
    lines = [(1, 2) for _ in range(50)] + [(1, n) for n in range(3, 9)]
    df = spark.createDataFrame(lines, "file_id long, line_no int").repartition(3)
    assert [r.line_no for r in first_lines(df, 3, S.LINE_KEYS).collect()] == [2, 3, 4]
    assert first_lines(df, 99, S.LINE_KEYS).count() == 7 and first_lines(df.limit(0), 3, S.LINE_KEYS).count() == 0


def test_ingest_writes_each_line_once(spark, scratch):
    lines = [
        (1, 2, 7, "1/2/2007", "00:00:00", "1.0"),
        (1, 2, 7, "1/2/2007", "00:00:00", "1.0"),
        (1, 3, 7, "1/2/2007", "00:01:00", "1,0"),
        (1, 4, 7, "31/2/2007", "00:02:00", "1.0"),
    ]
    kept, quarantined = readings.ingest_job(spark, raw(spark, lines), f"{scratch}/ingested")
    assert sorted((r.line_no, r.global_active_power) for r in kept.collect()) == [(2, 1.0), (3, None)]
    found = sorted((r.line_no, r.date_text, r.reason) for r in quarantined.collect())
    assert found == [(3, "1/2/2007", "bad_measure"), (4, "31/2/2007", "bad_date")]
    assert spark.read.parquet(f"{scratch}/ingested").count() == 3
    assert "PartitionFilters: [outcome" in kept._jdf.queryExecution().executedPlan().toString()  # not the rejected lines
