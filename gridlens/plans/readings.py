"""Reading-level queries: casts, ingestion, quarantine, merge, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.plans import sql_text as _q
from gridlens.operators import clean, ingest, merge, quality
from gridlens.session import work_dir
from gridlens.sources import tables


def measure_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its seven measures cast leniently to double."""
    raw = tables.read_raw_readings(spark, tables_dir)
    return clean.cast_measures(raw)


def model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, the three features and the label of every raw row."""
    return clean.select_model_columns(tables.read_raw_readings(spark, tables_dir))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model columns of rows whose features and label are all usable."""
    return clean.complete_model_columns(tables.read_raw_readings(spark, tables_dir))


def missing_fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leniently cast rows with every missing or NaN measure set to 0.0."""
    return clean.fill_missing(measure_cast(spark, tables_dir), S.MEASURES, 0.0)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows and the complete ones, in one scan."""
    return clean.row_count(tables.read_raw_readings(spark, tables_dir))


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the input; fails on a missing path or zero rows."""
    return tables.counted_rows(tables.read_raw_readings(spark, tables_dir), "meter_readings")


def ingest_job(spark: SparkSession, readings: str | DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw records into a readings table and a quarantine; return both.

    Every line is classified and de-duplicated once and written once, under
    ``out`` by its outcome; see :func:`read_ingested`.
    """
    raw = tables.job_input(spark, readings)
    ingest.classify_lines(raw).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The readings and the quarantine that :func:`ingest_job` wrote; each reads only its own folders."""
    texts = [T.StructField(c, T.StringType()) for c in ("date_text", "time_text", "reason", "outcome")]
    lines = spark.read.schema(T.StructType(S.READINGS.fields + texts)).parquet(out)
    return ingest.readings_of(lines), ingest.quarantine_of(lines)


def merge_job(spark: SparkSession, readings: str | DataFrame, files_path: str, table: str) -> list:
    """Merge newly delivered records into the lasting readings table; return the days touched.

    Running it again on the same records changes nothing.
    """
    raw = tables.job_input(spark, readings)
    parsed = ingest.parse_lines(raw).filter(F.col("ts").isNotNull())
    files = spark.read.schema(S.METER_FILES).parquet(files_path)
    return merge.upsert_by_day(spark, merge.current_readings(parsed, files), table)


def reading_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion job into a fresh folder; return parsed readings."""
    return ingest_job(spark, tables.table_path(tables_dir, "meter_readings"), work_dir(spark, "ingest"))[0]


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines failing validation, with their first reason."""
    return ingest.quarantine_lines(tables.read_raw_readings(spark, tables_dir))


def reading_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 parsed readings by (file_id, line_no)."""
    parsed = ingest.parse_lines(tables.read_raw_readings(spark, tables_dir)).filter(F.col("ts").isNotNull())
    return clean.first_lines(parsed, 20, list(S.LINE_KEYS))


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings: one per meter and time, latest delivery wins."""
    parsed = ingest.parse_lines(tables.read_raw_readings(spark, tables_dir)).filter(
        F.col("ts").isNotNull()
    )
    return merge.current_readings(parsed, tables.read_meter_files(spark, tables_dir))


def reading_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all delivered files into a persistent current-readings table
    (partitioned by day) and return the table."""
    path = work_dir(spark, "current_readings")
    merge.upsert_by_day(spark, current(spark, tables_dir), path)
    return merge.current_table(spark, path).read().drop("date")


def readings_by_day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current readings partitioned by day; read them back."""
    path = work_dir(spark, "readings_by_day")
    merge.write_by_day(current(spark, tables_dir), path)
    return merge.read_by_day(spark, path)


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter readings delivered with differing values."""
    parsed = ingest.parse_lines(tables.read_raw_readings(spark, tables_dir)).filter(F.col("ts").isNotNull())
    return quality.conflicting_readings(parsed)


def file_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file checked against its manifest."""
    return quality.file_delivery_audit(
        tables.read_meter_files(spark, tables_dir),
        tables.read_raw_readings(spark, tables_dir),
        tables.read_meters(spark, tables_dir),
    )


def meter_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, merged readings and complete readings per meter."""
    return quality.meter_reading_counts(
        tables.read_raw_readings(spark, tables_dir), current(spark, tables_dir)
    )


# Reference SQL (DuckDB, tables as views) of the reading-level queries.

MEASURE_CAST_SQL = (
    "SELECT file_id, line_no, meter_id, date_text, time_text, "
    + ", ".join(f"{_q.lenient(m)} AS {m}" for m in _q.MEASURES)
    + " FROM meter_readings"
)
MODEL_COLUMNS_SQL = _q.MODEL_COLUMNS
COMPLETE_ROWS_SQL = _q.COMPLETE_ROWS
MISSING_FILL_ZERO_SQL = (
    "SELECT file_id, line_no, meter_id, date_text, time_text, "
    + ", ".join(f"CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END AS {m}" for m in _q.MEASURES)
    + f" FROM ({MEASURE_CAST_SQL}) c"
)
ROW_COUNT_SQL = (
    f"SELECT (SELECT count(*) FROM meter_readings) AS n_rows, "
    f"(SELECT count(*) FROM ({_q.COMPLETE_ROWS}) c) AS n_complete"
)
REQUIRE_ROWS_SQL = "SELECT count(*) AS n_rows FROM meter_readings"
READING_INGEST_SQL = _q.INGESTED
READING_PREVIEW_SQL = f"SELECT * FROM ({_q.INGESTED}) i ORDER BY file_id, line_no LIMIT 20"
READING_UPSERT_SQL = _q.CURRENT
READINGS_BY_DAY_EXPORT_SQL = f"SELECT CAST(ts AS DATE) AS date, * FROM ({_q.CURRENT}) c"

_REASON = (
    "CASE WHEN date_text = 'Date' AND time_text = 'Time' THEN 'header' "
    f"WHEN {_q.date_of('date_text')} IS NULL THEN 'bad_date' "
    f"WHEN NOT {_q.time_ok('time_text')} THEN 'bad_time' "
    "WHEN "
    + " OR ".join(
        f"({m} IS NOT NULL AND {_q.stripped(m)} <> '' AND {_q.stripped(m)} <> '?' "
        f"AND NOT regexp_full_match({_q.stripped(m)}, '-?[0-9]+(\\.[0-9]+)?'))"
        for m in _q.MEASURES
    )
    + " THEN 'bad_measure' END"
)
READING_QUARANTINE_SQL = (
    "SELECT DISTINCT ON (file_id, line_no) file_id, line_no, meter_id, date_text, time_text, reason "
    f"FROM (SELECT *, {_REASON} AS reason FROM meter_readings) r WHERE reason IS NOT NULL"
)
CONFLICTING_READINGS_SQL = (
    "SELECT meter_id, ts, count(*) AS n_rows, "
    "count(DISTINCT (" + ", ".join(f"coalesce(CAST({m} AS VARCHAR), '<null>')" for m in _q.MEASURES) + ")) AS n_versions, "
    "count(DISTINCT file_id) AS n_files, min(voltage) AS min_voltage, max(voltage) AS max_voltage "
    f"FROM ({_q.INGESTED}) i GROUP BY meter_id, ts HAVING n_versions > 1"
)
FILE_DELIVERY_AUDIT_SQL = (
    "WITH lines AS (SELECT file_id, line_no, count(*) AS copies, "
    f"max(CASE WHEN ({_REASON}) IN ('header', 'bad_date', 'bad_time') THEN 1 ELSE 0 END) AS rejected "
    "FROM meter_readings GROUP BY file_id, line_no), "
    "per_file AS (SELECT file_id, count(*) AS received_lines, sum(copies) AS stored_rows, "
    "max(line_no) AS max_line, count(*) FILTER (WHERE line_no >= 2) AS lines_from_2, "
    "sum(rejected) AS rejected_lines FROM lines GROUP BY file_id) "
    "SELECT f.file_id, f.meter_id, f.received_at, f.declared_lines, "
    "coalesce(p.received_lines, 0) AS received_lines, coalesce(p.stored_rows, 0) AS stored_rows, "
    "coalesce(p.stored_rows, 0) - coalesce(p.received_lines, 0) AS repeated_rows, "
    "coalesce(greatest(p.max_line - 1 - p.lines_from_2, 0), 0) AS missing_lines, "
    "coalesce(p.rejected_lines, 0) AS rejected_lines, "
    "CASE WHEN f.declared_lines IS NULL THEN NULL ELSE f.declared_lines = coalesce(p.received_lines, 0) "
    "AND coalesce(greatest(p.max_line - 1 - p.lines_from_2, 0), 0) = 0 END AS complete, "
    "f.meter_id IN (SELECT meter_id FROM meters) AS registered "
    "FROM meter_files f LEFT JOIN per_file p USING (file_id)"
)
METER_READING_COUNTS_SQL = (
    "WITH r AS (SELECT meter_id, count(*) AS n_rows FROM meter_readings GROUP BY 1), "
    f"c AS (SELECT meter_id, count(*) AS n_readings, count(*) FILTER (WHERE global_active_power IS NOT NULL "
    "AND global_reactive_power IS NOT NULL AND global_intensity IS NOT NULL AND voltage IS NOT NULL) AS n_complete, "
    f"min(ts) AS first_ts, max(ts) AS last_ts FROM ({_q.CURRENT}) x GROUP BY 1) "
    "SELECT r.meter_id, r.n_rows, coalesce(c.n_readings, 0) AS n_readings, "
    "coalesce(c.n_complete, 0) AS n_complete, c.first_ts, c.last_ts FROM r LEFT JOIN c USING (meter_id)"
)
