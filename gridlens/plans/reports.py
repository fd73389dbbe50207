"""Report queries: load by time of day, voltage by day, sub-meter means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans import sql_text as _q
from gridlens.operators import ingest, merge, profiles, reports
from gridlens.plans.readings import current
from gridlens.sources import tables


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_rows(tables.read_raw_readings(spark, tables_dir))


def power_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_time_of_day(_rows(spark, tables_dir), "second")


def power_by_minute_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_time_of_day(_rows(spark, tables_dir), "minute")


def power_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_time_of_day(_rows(spark, tables_dir), "hour")


def voltage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.voltage_by_day(_rows(spark, tables_dir))


def submetering_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.submetering_means(_rows(spark, tables_dir))


def submetering_means_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.submetering_means_filled(_rows(spark, tables_dir), 0.0)


def power_by_time_of_day_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_time_of_day(_rows(spark, tables_dir), "second", by=["meter_id"])


def voltage_by_day_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.voltage_by_day(_rows(spark, tables_dir), by=["meter_id"])


def submetering_means_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.submetering_means(_rows(spark, tables_dir), by=["meter_id"])


def current_voltage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.voltage_by_day_counted(current(spark, tables_dir))


def current_power_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_time_of_day_counted(current(spark, tables_dir), "hour")


def power_by_hour_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_by_hour_per_area(
        current(spark, tables_dir), tables.read_meters(spark, tables_dir)
    )


def voltage_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean voltage as first published and as it is today."""
    lines = ingest.parse_lines(tables.read_raw_readings(spark, tables_dir)).filter(F.col("ts").isNotNull())
    return merge.voltage_restatements(lines, tables.read_meter_files(spark, tables_dir))


def load_profile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters in four groups by the shape of their daily load."""
    return profiles.group_profiles(profiles.load_profiles(current(spark, tables_dir)))


def approx_meter_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_meters_by_day(_rows(spark, tables_dir))


def approx_voltage_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_voltage_quantiles_by_day(_rows(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) of the report queries.

_RR = f"({_q.REPORT_ROWS}) r"
POWER_BY_TIME_OF_DAY_SQL = (
    f"SELECT {_q.TIME_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1"
)
POWER_BY_MINUTE_OF_DAY_SQL = (
    f"SELECT {_q.MINUTE_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1"
)
POWER_BY_HOUR_OF_DAY_SQL = (
    f"SELECT {_q.HOUR_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1"
)
VOLTAGE_BY_DAY_SQL = (
    f"SELECT CAST(ts AS DATE) AS date, avg(voltage) AS avg_voltage "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1"
)
SUBMETERING_MEANS_SQL = (
    "SELECT avg(sub_metering_1) AS avg_sub_metering_1, avg(sub_metering_2) AS avg_sub_metering_2, "
    f"avg(sub_metering_3) AS avg_sub_metering_3 FROM {_RR}"
)
SUBMETERING_MEANS_FILLED_SQL = "SELECT " + ", ".join(
    f"avg(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END) AS avg_{c}"
    for c in ("sub_metering_1", "sub_metering_2", "sub_metering_3")
) + f" FROM {_RR}"
POWER_BY_TIME_OF_DAY_PER_METER_SQL = (
    f"SELECT meter_id, {_q.TIME_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1, 2"
)
VOLTAGE_BY_DAY_PER_METER_SQL = (
    f"SELECT meter_id, CAST(ts AS DATE) AS date, avg(voltage) AS avg_voltage "
    f"FROM {_RR} WHERE ts IS NOT NULL GROUP BY 1, 2"
)
SUBMETERING_MEANS_PER_METER_SQL = (
    "SELECT meter_id, avg(sub_metering_1) AS avg_sub_metering_1, "
    "avg(sub_metering_2) AS avg_sub_metering_2, avg(sub_metering_3) AS avg_sub_metering_3 "
    f"FROM {_RR} GROUP BY 1"
)
_CUR = f"({_q.CURRENT}) c"
CURRENT_VOLTAGE_BY_DAY_SQL = (
    "SELECT CAST(ts AS DATE) AS date, avg(voltage) AS avg_voltage, count(*) AS n_readings "
    f"FROM {_CUR} GROUP BY 1"
)
CURRENT_POWER_BY_HOUR_OF_DAY_SQL = (
    f"SELECT {_q.HOUR_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power, "
    f"count(*) AS n_readings FROM {_CUR} GROUP BY 1"
)
POWER_BY_HOUR_PER_AREA_SQL = (
    f"SELECT m.area_code, {_q.HOUR_OF_DAY} AS time_of_day, avg(global_active_power) AS avg_power, "
    f"count(DISTINCT c.meter_id) AS n_meters FROM {_CUR} JOIN meters m USING (meter_id) GROUP BY 1, 2"
)
_IN_TIME = (
    "SELECT p.ts, p.voltage, row_number() OVER (PARTITION BY p.meter_id, p.ts ORDER BY f.received_at DESC, p.file_id DESC, p.line_no DESC) AS place "
    f"FROM ({_q.INGESTED}) p JOIN meter_files f USING (file_id) "
    "WHERE (f.received_at AT TIME ZONE 'UTC') < CAST(p.ts AS DATE) + INTERVAL 2 DAY"
)
VOLTAGE_REPORT_RESTATEMENTS_SQL = (
    f"WITH final AS ({CURRENT_VOLTAGE_BY_DAY_SQL}), "
    f"early AS (SELECT CAST(ts AS DATE) AS date, avg(voltage) AS avg_voltage, count(*) AS n FROM ({_IN_TIME}) t WHERE place = 1 GROUP BY 1) "
    "SELECT date, early.avg_voltage AS first_avg_voltage, coalesce(early.n, 0) AS first_readings, "
    "final.avg_voltage AS final_avg_voltage, final.n_readings AS final_readings FROM final LEFT JOIN early USING (date)"
)
