import datetime as dt

from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators import ingest, merge, quality
from tests.rows import raw

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)


def files_df(spark, rows):
    return spark.createDataFrame(rows, S.METER_FILES)


# Meter 7, reading at 1/1/2024 00:00:00 delivered by an original file (10),
# a resend (11, identical), a correction (12, later, new values) and a
# second line of the correction with equal arrival time in file 13.
LINES = [
    (10, 2, 7, "1/1/2024", "00:00:00", "1.000", "0.1", "240.000", "4.0", "0", "0", "1"),
    (10, 2, 7, "1/1/2024", "00:00:00", "1.000", "0.1", "240.000", "4.0", "0", "0", "1"),
    (10, 3, 7, "1/1/2024", "00:01:00", "2.000", "0.1", "241.000", "8.0", "0", "0", "1"),
    (11, 2, 7, "1/1/2024", "00:00:00", "1.000", "0.1", "240.000", "4.0", "0", "0", "1"),
    (12, 5, 7, "1/1/2024", "00:00:00", "9.000", "0.1", "?", "4.0", "0", "0", "1"),
    (13, 2, 7, "1/1/2024", "00:01:00", "3.000", "0.1", "230.000", "8.0", "0", "0", "1"),
    (14, 2, 7, "1/1/2024", "00:02:00", "3.000", "0.1", "230.000", "8.0", "0", "0", "1"),
]
FILES = [
    (10, 7, "m7_2024010100.csv", T0, 3),
    (11, 7, "m7_2024010100.csv", T0 + dt.timedelta(days=1), 3),
    (12, 7, "m7_2024010100_corr.csv", T0 + dt.timedelta(days=2), None),
    (13, 7, "m7_2024010100_corr.csv", T0, None),
]


def _current(spark, lines=LINES):
    parsed = ingest.parse_lines(raw(spark, lines)).filter(F.col("ts").isNotNull())
    return merge.current_readings(parsed, files_df(spark, FILES))


def test_latest_delivery_wins_and_null_values_replace(spark):
    got = {r.ts.minute: r for r in _current(spark).collect()}
    assert set(got) == {0, 1}  # file 14 is not in the delivery log
    first = got[0]
    assert (first.file_id, first.line_no, first.global_active_power, first.voltage) == (12, 5, 9.0, None)
    second = got[1]
    assert (second.file_id, second.global_active_power) == (13, 3.0)  # tie on time: larger file id


def test_merge_is_order_independent_and_idempotent(spark):
    whole = sorted(_current(spark).collect())
    a = _current(spark, LINES[:3])
    b = _current(spark, LINES[3:])
    assert sorted(merge.merge_current(b, a).collect()) == whole
    assert sorted(merge.merge_current(a, b, a, b).collect()) == whole


def test_upsert_by_day_reruns_change_nothing(spark, scratch):
    path = f"{scratch}/current"
    late = _current(spark, LINES[3:])
    early = _current(spark, LINES[:3])
    merge.upsert_by_day(spark, late, path)
    merge.upsert_by_day(spark, early, path)
    merge.upsert_by_day(spark, early, path)
    got = sorted(merge.current_table(spark, path).read().drop("date").collect())
    assert got == sorted(_current(spark).collect())


def test_upsert_keeps_untouched_days(spark, scratch):
    path = f"{scratch}/current"
    other_day = [(10, 9, 7, "2/1/2024", "00:00:00", "5.0", "0.1", "230.0", "1.0", "0", "0", "1")]
    merge.upsert_by_day(spark, _current(spark, other_day), path)
    merge.upsert_by_day(spark, _current(spark), path)
    days = {str(r.date) for r in merge.current_table(spark, path).read().collect()}
    assert days == {"2024-01-01", "2024-01-02"}


def test_quarantine_reasons(spark):
    lines = [
        (1, 2, 7, "Date", "Time", "Global_active_power"),
        (1, 3, 7, "31/2/2023", "00:00:00", "1.0"),
        (1, 4, 7, "1/2/2023", "9:5:0", "1.0"),
        (1, 5, 7, "1/2/2023", "00:00:00", "241,530"),
        (1, 5, 7, "1/2/2023", "00:00:00", "241,530"),
        (1, 6, 7, "1/2/2023", "00:00:00", " 1.0\t", "?", ""),
        (1, 7, 7, "", "00:00:00", "1.0"),
    ]
    got = {(r.line_no, r.reason) for r in ingest.quarantine_lines(raw(spark, lines)).collect()}
    assert got == {(2, "header"), (3, "bad_date"), (4, "bad_time"), (5, "bad_measure"), (7, "bad_date")}
    ingested = {r.line_no for r in ingest.ingest_readings(raw(spark, lines)).collect()}
    assert ingested == {5, 6}


def test_conflicting_readings(spark):
    readings = ingest.ingest_readings(raw(spark, LINES))
    got = quality.conflicting_readings(readings).collect()
    assert len(got) == 2
    by_min = {r.ts.minute: r for r in got}
    zero = by_min[0]
    assert (zero.n_rows, zero.n_versions, zero.n_files, zero.min_voltage, zero.max_voltage) == (3, 2, 3, 240.0, 240.0)
    one = by_min[1]
    assert (one.n_rows, one.n_versions, one.n_files) == (2, 2, 2)


def test_copies_of_a_conflicting_line_count_once(spark):
    parsed = ingest.parse_lines(raw(spark, LINES)).filter(F.col("ts").isNotNull())
    once = sorted(quality.conflicting_readings(parsed).collect())
    assert sorted(quality.conflicting_readings(parsed.unionByName(parsed)).collect()) == once
    assert sum(r.n_rows for r in once) == 5


def test_a_missing_value_differs_from_a_number_only(spark):
    columns = ", ".join(f"{m} double" for m in S.MEASURES)
    values = [(1, 1, 240.0), (1, 2, None), (2, 1, None), (2, 2, None)]
    rows = [(meter, file, 2, *[None] * 2, voltage, *[None] * 4) for meter, file, voltage in values]
    table = spark.createDataFrame(rows, f"meter_id long, file_id long, line_no int, {columns}")
    readings = table.withColumn("ts", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    (found,) = quality.conflicting_readings(readings).collect()
    assert (found.meter_id, found.n_rows, found.n_versions, found.min_voltage) == (1, 2, 2, 240.0)


def test_readings_are_shuffled_before_they_are_merged(spark):
    plan = _current(spark)._jdf.queryExecution().executedPlan().toString()
    # The plan lists later steps first.
    assert plan.rindex("Aggregate") < plan.rindex("Exchange hashpartitioning(meter_id")


def test_readings_for_a_table_by_day_are_shuffled_by_day_only(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_SLICE", 2)
    parsed = ingest.parse_lines(raw(spark, LINES)).filter(F.col("ts").isNotNull())
    slices = merge.day_slices(merge.with_day(parsed))
    assert slices == 4  # seven lines of one day
    found = merge.current_readings(parsed, files_df(spark, FILES), slices=slices)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(date") == 1 and "Exchange hashpartitioning(meter_id" not in plan
    assert sorted(found.drop("date").collect()) == sorted(_current(spark).collect())


def test_identical_repeats_are_not_conflicts(spark):
    readings = ingest.ingest_readings(raw(spark, LINES[:2] + LINES[3:4]))
    assert quality.conflicting_readings(readings).count() == 0


def test_file_delivery_audit(spark):
    lines = [
        (10, 2, 7, "1/1/2024", "00:00:00", "1.0"),
        (10, 2, 7, "1/1/2024", "00:00:00", "1.0"),
        (10, 4, 7, "Date", "Time", "x"),
        (10, 5, 7, "1/1/2024", "00:03:00", "1.0"),
        (11, 2, 8, "1/1/2024", "00:00:00", "1.0"),
    ]
    files = files_df(spark, [
        (10, 7, "a.csv", T0, 4), (11, 8, "b.csv", T0, 1), (12, 7, "c.csv", T0, None)])
    meters = spark.createDataFrame([(7, "EM-00-000007", None, 1, 230.0, "flat", 60, dt.date(2019, 1, 1))], S.METERS)
    got = {r.file_id: r for r in quality.file_delivery_audit(files, raw(spark, lines), meters).collect()}
    a = got[10]
    assert (a.received_lines, a.stored_rows, a.repeated_rows, a.missing_lines, a.rejected_lines) == (3, 4, 1, 1, 1)
    assert a.complete is False and a.registered is True
    b = got[11]
    assert (b.received_lines, b.missing_lines, b.complete, b.registered) == (1, 0, True, False)
    c = got[12]
    assert (c.received_lines, c.stored_rows, c.missing_lines, c.rejected_lines, c.complete) == (0, 0, 0, 0, None)


def test_restatements_show_late_files_and_corrections(spark):
    lines = [
        (1, 2, 7, "1/1/2024", "00:00:00", "1.0", "0.1", "240.0"),
        (1, 3, 7, "1/1/2024", "00:01:00", "1.0", "0.1", "?"),
        (2, 2, 7, "1/1/2024", "00:00:00", "1.0", "0.1", "230.0"),  # just in time
        (3, 2, 7, "1/1/2024", "00:00:00", "1.0", "0.1", "200.0"),  # a correction, too late for the first report
        (3, 3, 7, "1/1/2024", "00:02:00", "1.0", "0.1", "210.0"),
        (3, 4, 7, "31/12/2023", "23:59:00", "1.0", "0.1", "250.0"),  # a day known only later
    ]
    at = [dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 23, 59, 59), dt.datetime(2024, 1, 3)]
    files = files_df(spark, [(i, 7, "a.csv", t.replace(tzinfo=dt.timezone.utc), None) for i, t in enumerate(at, 1)])
    parsed = ingest.parse_lines(raw(spark, lines))
    found = merge.voltage_restatements(parsed, files)
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2023, 12, 31), None, 0, 250.0, 1),
        (dt.date(2024, 1, 1), 230.0, 2, 205.0, 3),
    ]
    # Readings are shuffled by meter and time, then one row per day and task.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
