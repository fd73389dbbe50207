"""Supply-quality and energy views of merged readings, and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import time_of_day

# Permitted deviation of the supply voltage from the nominal voltage.
VOLTAGE_TOLERANCE = 0.10
# Seconds a reading stands for when a meter is missing from the registry.
DEFAULT_INTERVAL_S = 60
# Loads in kW that differ by less count as equal.
SAME_LOAD_KW = 1e-6


def voltage_excursions_by_day(
    current: DataFrame, meters: DataFrame, tolerance: float = VOLTAGE_TOLERANCE
) -> DataFrame:
    """Per registered meter and day: readings with a voltage, those below
    (1 - tolerance) or above (1 + tolerance) times the meter's nominal
    voltage, and the day's extreme voltages.

    The registry has one row per meter and is joined by Spark's
    size-based choice; the counts are partial aggregates per (meter, day).
    """
    v = F.col("voltage")
    nominal = F.col("nominal_voltage")
    joined = current.filter(v.isNotNull()).join(
        meters.select("meter_id", "nominal_voltage"), "meter_id", "inner"
    )
    return joined.groupBy("meter_id", F.col("ts").cast("date").alias("date"), "nominal_voltage").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(v < nominal * (1 - tolerance)).alias("n_low"),
        F.count_if(v > nominal * (1 + tolerance)).alias("n_high"),
        F.min(v).alias("min_voltage"),
        F.max(v).alias("max_voltage"),
    )


def daily_energy(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Energy in kWh per meter and day from merged readings.

    A reading's active power (kW) holds until the meter's next reading on
    the same day, for at most the meter's nominal interval (a longer gap
    is an outage, not consumption); the day's last reading holds for one
    interval.  Readings are ordered within (meter, day) windows, so even
    a high-resolution meter is split into days of bounded size.
    """
    interval = F.coalesce(F.col("interval_s"), F.lit(DEFAULT_INTERVAL_S)).cast("double")
    day = F.col("ts").cast("date")
    w = Window.partitionBy("meter_id", "date").orderBy("ts")
    rows = current.select("meter_id", "ts", "global_active_power").withColumn("date", day).join(
        meters.select("meter_id", "interval_s"), "meter_id", "left"
    )
    # Wall-clock seconds between readings, with no time zone involved.
    gap = F.timestamp_diff("SECOND", F.col("ts"), F.lead("ts").over(w))
    held = F.least(F.coalesce(gap.cast("double"), interval), interval)
    spans = rows.withColumn("held_s", held)
    power = F.col("global_active_power")
    return spans.groupBy("meter_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(power.isNotNull(), power * F.col("held_s") / 3600.0)).alias("energy_kwh"),
        (F.sum(F.when(power.isNotNull(), F.col("held_s"))) / 3600.0).alias("covered_hours"),
    )


MINUTES_A_DAY = 1440


def meter_gaps(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter and day, expected and received readings and the longest run of missing minutes.

    Every calendar day from a meter's first reading to its last has a row,
    days without readings included.  ``expected_readings`` follows from the
    meter's interval, and is NULL where the registry gives none of a second
    or more.  Gaps lie between neighbouring minutes that have a reading, and
    end at midnight; a day's state is at most its 1,440 minutes.
    """
    minute = (F.hour("ts") * 60 + F.minute("ts")).cast("smallint")
    per_minute = current.groupBy("meter_id", F.col("ts").cast("date").alias("day"), minute.alias("minute")).agg(
        F.count("*").alias("n")
    )
    seen = F.concat(F.array(F.lit(-1)), F.array_sort(F.collect_list("minute")), F.array(F.lit(MINUTES_A_DAY)))
    days = per_minute.groupBy("meter_id", "day").agg(F.sum("n").alias("n"), seen.alias("seen"))
    missing = F.zip_with(F.slice("seen", F.lit(2), F.size("seen") - 1), "seen", lambda later, minute: later - minute - 1)
    # One row per meter and day: each day stands for itself and the days without readings that follow.
    following = F.lead("day").over(Window.partitionBy("meter_id").orderBy("day"))
    calendar = days.select("meter_id", "n", F.array_max(missing).alias("gap"), "day", following.alias("following")).select(
        "meter_id", "n", "gap", F.posexplode(F.sequence("day", F.coalesce(F.date_sub("following", 1), "day"))).alias("later", "date")
    )
    has_readings = F.col("later") == 0
    expected = F.when(F.col("interval_s") >= 1, F.floor(F.lit(86_400) / F.col("interval_s")))
    return calendar.join(meters.select("meter_id", "interval_s"), "meter_id", "left").select(
        "meter_id",
        "date",
        expected.cast("bigint").alias("expected_readings"),
        F.when(has_readings, F.col("n")).otherwise(0).alias("received_readings"),
        F.when(has_readings, F.col("gap")).otherwise(MINUTES_A_DAY).cast("bigint").alias("longest_gap_minutes"),
    )


# Files whose name ends in this suffix correct earlier readings.
CORRECTION_SUFFIX = "_corr.csv"
# Delay after which an original file counts as late.
LATE_AFTER_HOURS = 48


def delivery_delays(files: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per meter: files received, corrections, resends, late originals and
    the longest delay of an original, from the delivery log alone.

    The block a file covers starts at the hour in its name
    (m<meter>_<yyyymmddhh>...).  A resend is a later file with the same
    name; an original is the first file of a name that is not a correction.
    Delays are hours from the block start (UTC) to arrival.  Both steps are
    partial aggregates (per name, then per meter), so a name sent very
    many times is combined map-side.
    """
    stamp = F.regexp_extract("file_name", r"^m[0-9]+_([0-9]{10})", 1)
    start = F.try_make_timestamp(
        F.substring(stamp, 1, 4).try_cast("int"),
        F.substring(stamp, 5, 2).try_cast("int"),
        F.substring(stamp, 7, 2).try_cast("int"),
        F.substring(stamp, 9, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    per_name = files.groupBy("meter_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.col("received_at")).alias("first_received"),
    )
    is_correction = F.col("file_name").endswith(CORRECTION_SUFFIX)
    delay = (F.unix_micros("first_received") - F.unix_micros(start)) / 3.6e9
    original_delay = F.when(~is_correction, delay)
    return per_name.groupBy("meter_id").agg(
        F.sum("n").alias("n_files"),
        F.sum(F.when(is_correction, F.col("n")).otherwise(0)).alias("n_corrections"),
        F.sum(F.col("n") - 1).alias("n_resends"),
        F.count_if(original_delay > late_after_hours).alias("n_late"),
        F.max(original_delay).alias("max_delay_hours"),
    )


def area_peak_load(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Per supply area and month: the highest load in one minute, when it
    was first reached, the meters with a load then, and the sum of the
    meters' own highest loads.

    A meter's load in a minute is its mean active power there.  Unregistered
    meters are left out; those without an area form one area.  Each meter
    gives its own peak to the minute in which it had it, so one pass over
    the loads serves both figures.  Windows hold the minutes of one month at
    most: 44,640 rows, however many meters an area has.
    """
    ts, load = F.col("ts"), F.col("load")
    minute = ts - F.make_dt_interval(secs=F.second(ts))
    loads = (
        current.filter(F.col("global_active_power").isNotNull())
        .groupBy("meter_id", minute.alias("minute"))
        .agg(F.avg("global_active_power").alias("load"))
        .withColumn("month", F.trunc("minute", "month"))
    )
    highest_first = Window.partitionBy("meter_id", "month").orderBy(load.desc(), "minute")
    own_peak = F.when(F.row_number().over(highest_first) == 1, load)
    month = Window.partitionBy("area_code", "month")
    by_minute = (
        loads.withColumn("own_peak", own_peak)
        .join(meters.select("meter_id", "area_code"), "meter_id")
        .groupBy("area_code", "month", "minute")
        .agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("n_meters"), F.sum("own_peak").alias("own_peaks"))
        .withColumns({"peak_kw": F.max("load").over(month), "own_peaks_kw": F.sum("own_peaks").over(month)})
    )
    return (
        by_minute.filter(load >= F.col("peak_kw") - SAME_LOAD_KW)
        .groupBy("area_code", "month", "peak_kw", "own_peaks_kw")
        .agg(F.min("minute").alias("peak_at"), F.min_by("n_meters", "minute").alias("peak_meters"))
        .select("area_code", "month", "peak_kw", "peak_at", "peak_meters", "own_peaks_kw")
    )


def submetering_shares(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Per hour of day, each sub-meter circuit's share of the active energy.

    Only readings of registered meters with active power and all three
    sub-meter values count.  A share is a quotient of sums, NULL where no
    energy was used, and may exceed 1 where meters disagree.
    """
    circuits = ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
    energy_wh = F.sum(F.col("global_active_power") * 1000 * F.col("interval_s") / 3600)
    return (
        current.dropna(subset=["global_active_power", *circuits])
        .join(meters.select("meter_id", "interval_s"), "meter_id")
        .groupBy(time_of_day("ts", "hour").alias("time_of_day"))
        .agg(*[F.try_divide(F.sum(c), energy_wh).alias(f"share_{i}") for i, c in enumerate(circuits, 1)])
    )
