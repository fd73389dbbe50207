"""Supply quality, energy and delivery-delay queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import supply
from gridlens.plans import sql_text as _q
from gridlens.plans.readings import current
from gridlens.sources import tables


def voltage_excursions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside ±10% of nominal voltage, per registered meter and day."""
    return supply.voltage_excursions_by_day(current(spark, tables_dir), tables.read_meters(spark, tables_dir))


def daily_energy_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy in kWh per meter and day from merged readings."""
    return supply.daily_energy(current(spark, tables_dir), tables.read_meters(spark, tables_dir))


def meter_gaps_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing readings and the longest outage per meter and day."""
    return supply.meter_gaps(current(spark, tables_dir), tables.read_meters(spark, tables_dir))


def delivery_delays_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, corrections, resends and late originals per meter."""
    return supply.delivery_delays(tables.read_meter_files(spark, tables_dir))


def area_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's minute of highest load per month, beside its meters' own peaks."""
    return supply.area_peak_load(current(spark, tables_dir), tables.read_meters(spark, tables_dir))


def submetering_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the active energy that each sub-meter circuit draws, per hour of day."""
    return supply.submetering_shares(current(spark, tables_dir), tables.read_meters(spark, tables_dir))


_CUR = f"({_q.CURRENT}) c"
VOLTAGE_EXCURSIONS_BY_DAY_SQL = (
    "SELECT c.meter_id, CAST(c.ts AS DATE) AS date, m.nominal_voltage, count(*) AS n_readings, "
    "count(*) FILTER (WHERE c.voltage < m.nominal_voltage * (1 - 0.1)) AS n_low, "
    "count(*) FILTER (WHERE c.voltage > m.nominal_voltage * (1 + 0.1)) AS n_high, "
    "min(c.voltage) AS min_voltage, max(c.voltage) AS max_voltage "
    f"FROM {_CUR} JOIN meters m USING (meter_id) WHERE c.voltage IS NOT NULL GROUP BY 1, 2, 3"
)
DAILY_ENERGY_PER_METER_SQL = (
    "WITH r AS (SELECT c.meter_id, c.ts, CAST(c.ts AS DATE) AS date, c.global_active_power AS p, "
    "CAST(coalesce(m.interval_s, 60) AS DOUBLE) AS iv, "
    "date_diff('second', c.ts, lead(c.ts) OVER (PARTITION BY c.meter_id, CAST(c.ts AS DATE) ORDER BY c.ts)) AS gap "
    f"FROM {_CUR} LEFT JOIN meters m USING (meter_id)), "
    "h AS (SELECT *, least(coalesce(CAST(gap AS DOUBLE), iv), iv) AS held FROM r) "
    "SELECT meter_id, date, count(*) AS n_readings, sum(CASE WHEN p IS NOT NULL THEN p * held / 3600.0 END) AS energy_kwh, "
    "sum(CASE WHEN p IS NOT NULL THEN held END) / 3600.0 AS covered_hours FROM h GROUP BY 1, 2"
)
DELIVERY_DELAYS_BY_METER_SQL = (
    "WITH f AS (SELECT meter_id, file_name LIKE '%\\_corr.csv' ESCAPE '\\' AS is_correction, "
    "row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) > 1 AS is_resend, "
    "(epoch_us(received_at) - epoch_us(make_timestamptz(CAST(substr(regexp_extract(file_name, '^m[0-9]+_([0-9]{10})', 1), 1, 4) AS INT), "
    "CAST(substr(regexp_extract(file_name, '^m[0-9]+_([0-9]{10})', 1), 5, 2) AS INT), "
    "CAST(substr(regexp_extract(file_name, '^m[0-9]+_([0-9]{10})', 1), 7, 2) AS INT), "
    "CAST(substr(regexp_extract(file_name, '^m[0-9]+_([0-9]{10})', 1), 9, 2) AS INT), 0, 0, 'UTC'))) / 3.6e9 AS delay_hours "
    "FROM meter_files) "
    "SELECT meter_id, count(*) AS n_files, count(*) FILTER (WHERE is_correction) AS n_corrections, "
    "count(*) FILTER (WHERE is_resend) AS n_resends, "
    "count(*) FILTER (WHERE NOT is_correction AND NOT is_resend AND delay_hours > 48) AS n_late, "
    "max(CASE WHEN NOT is_correction AND NOT is_resend THEN delay_hours END) AS max_delay_hours FROM f GROUP BY 1"
)
METER_GAPS_BY_DAY_SQL = (
    "WITH readings AS (SELECT meter_id, CAST(ts AS DATE) AS date, hour(ts) * 60 + minute(ts) AS minute "
    f"FROM {_CUR}), "
    "minutes AS (SELECT DISTINCT * FROM readings UNION ALL "
    "SELECT DISTINCT meter_id, date, unnest([-1, 1440]) AS minute FROM readings), "
    "gaps AS (SELECT meter_id, date, minute - lag(minute) OVER (PARTITION BY meter_id, date ORDER BY minute) - 1 AS gap FROM minutes), "
    "longest AS (SELECT meter_id, date, max(gap) AS gap FROM gaps GROUP BY 1, 2), "
    "counts AS (SELECT meter_id, date, count(*) AS n FROM readings GROUP BY 1, 2), "
    "calendar AS (SELECT meter_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM counts GROUP BY 1) "
    "SELECT meter_id, date, CASE WHEN interval_s >= 1 THEN 86400 // interval_s END AS expected_readings, "
    "coalesce(n, 0) AS received_readings, coalesce(gap, 1440) AS longest_gap_minutes "
    "FROM calendar LEFT JOIN counts USING (meter_id, date) LEFT JOIN longest USING (meter_id, date) LEFT JOIN meters USING (meter_id)"
)
AREA_PEAK_LOAD_SQL = (
    "WITH loads AS (SELECT meter_id, date_trunc('minute', ts) AS minute, avg(global_active_power) AS load "
    f"FROM {_CUR} WHERE global_active_power IS NOT NULL GROUP BY 1, 2), "
    "placed AS (SELECT area_code, meter_id, minute, CAST(date_trunc('month', minute) AS DATE) AS month, load "
    "FROM loads JOIN meters USING (meter_id)), "
    "own AS (SELECT area_code, month, sum(peak) AS own_peaks_kw FROM "
    "(SELECT area_code, month, meter_id, max(load) AS peak FROM placed GROUP BY 1, 2, 3) GROUP BY 1, 2), "
    "minutes AS (SELECT area_code, month, minute, sum(load) AS load, count(*) AS n FROM placed GROUP BY 1, 2, 3), "
    "peaks AS (SELECT area_code, month, max(load) AS peak_kw FROM minutes GROUP BY 1, 2) "
    "SELECT p.area_code, p.month, p.peak_kw, min(m.minute) AS peak_at, arg_min(m.n, m.minute) AS peak_meters, o.own_peaks_kw "
    "FROM peaks p JOIN minutes m ON m.area_code IS NOT DISTINCT FROM p.area_code AND m.month = p.month "
    "AND m.load >= p.peak_kw - 0.000001 "
    "JOIN own o ON o.area_code IS NOT DISTINCT FROM p.area_code AND o.month = p.month GROUP BY 1, 2, 3, 6"
)
SUBMETERING_SHARE_BY_HOUR_SQL = (
    "WITH r AS (SELECT strftime(ts, '%H:00:00') AS time_of_day, sub_metering_1 AS a, sub_metering_2 AS b, sub_metering_3 AS c, "
    f"global_active_power * 1000 * interval_s / 3600 AS wh FROM {_CUR} JOIN meters USING (meter_id)) "
    "SELECT time_of_day, sum(a) / nullif(sum(wh), 0) AS share_1, sum(b) / nullif(sum(wh), 0) AS share_2, "
    "sum(c) / nullif(sum(wh), 0) AS share_3 FROM r WHERE a + b + c + wh IS NOT NULL GROUP BY 1"
)
