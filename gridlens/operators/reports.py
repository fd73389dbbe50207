"""Load and voltage reports: means by time of day, by day and overall.

Means are unweighted and skip NULL; a group whose values are all NULL
stays in the result with a NULL mean, and a NaN makes the mean NaN.
Every report is a grouped ``avg``, which Spark splits into a partial
aggregate before the shuffle and a final one after it, so only one row
per group and task crosses the network, however skewed the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.parsing import lenient_double, reading_time, time_of_day


def report_rows(raw: DataFrame) -> DataFrame:
    """Raw rows as the reports read them: every row, repeats included,
    measures cast leniently and ``ts`` parsed strictly (NULL if invalid).

    Unused columns are pruned by the optimizer, so a report that needs one
    measure parses and reads only that one.
    """
    return raw.select(
        "file_id",
        "line_no",
        "meter_id",
        reading_time("date_text", "time_text").alias("ts"),
        *[lenient_double(m).alias(m) for m in S.MEASURES],
    )


def power_by_time_of_day(
    df: DataFrame, grain: str = "second", by: Sequence[str] = ()
) -> DataFrame:
    """Mean active power per time of day across all days (and ``by``).

    ``grain`` is 'second' (distinct 'HH:mm:ss'), 'minute' ('HH:mm:00') or
    'hour' ('HH:00:00').  Rows without a valid ``ts`` are left out.
    """
    return (
        df.filter(F.col("ts").isNotNull())
        .groupBy(*by, time_of_day("ts", grain).alias("time_of_day"))
        .agg(F.avg("global_active_power").alias("avg_power"))
    )


def voltage_by_day(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean voltage per calendar day of ``ts`` (and ``by``)."""
    return (
        df.filter(F.col("ts").isNotNull())
        .groupBy(*by, F.col("ts").cast("date").alias("date"))
        .agg(F.avg("voltage").alias("avg_voltage"))
    )


def submetering_means(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean of each sub-meter over its own non-NULL values (per ``by``)."""
    aggs = [F.avg(c).alias(f"avg_{c}") for c in S.SUB_METERS]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def submetering_means_filled(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Sub-meter means with NULL and NaN counted as ``value``: the sum of
    each filled column divided by the number of rows."""
    filled = [
        F.when(F.col(c).isNull() | F.isnan(c), F.lit(float(value))).otherwise(F.col(c))
        for c in S.SUB_METERS
    ]
    return df.agg(*[F.avg(f).alias(f"avg_{c}") for f, c in zip(filled, S.SUB_METERS)])


# Report names in the stacked analytics output.
POWER_BY_TIME = "power_by_time"
VOLTAGE_BY_DAY = "voltage_by_day"
SUBMETERING = "submetering"

ANALYTICS_COLUMNS = (
    "report",
    "time_of_day",
    "date",
    "avg_power",
    "avg_voltage",
    "avg_sub_metering_1",
    "avg_sub_metering_2",
    "avg_sub_metering_3",
)


def analytics_reports(df: DataFrame, grain: str = "second") -> DataFrame:
    """The three analytics reports from one scan, stacked.

    One GROUPING SETS aggregate computes mean power per time of day, mean
    voltage per day and the overall sub-meter means together; the set a row
    belongs to is read from ``grouping_id()``.  Power and voltage reports
    cover rows with a valid ``ts``; the sub-meter report covers all rows.
    Columns that do not belong to a report are NULL.
    """
    valid = F.col("ts").isNotNull()
    keyed = df.select(
        F.when(valid, time_of_day("ts", grain)).alias("time_of_day"),
        F.when(valid, F.col("ts").cast("date")).alias("date"),
        "global_active_power",
        "voltage",
        *S.SUB_METERS,
    )
    grouped = keyed.groupingSets(
        [["time_of_day"], ["date"], []], "time_of_day", "date"
    ).agg(
        F.grouping_id().alias("gid"),
        F.avg("global_active_power").alias("avg_power"),
        F.avg("voltage").alias("avg_voltage"),
        *[F.avg(c).alias(f"avg_{c}") for c in S.SUB_METERS],
    )
    gid = F.col("gid")
    null_d = F.lit(None).cast("double")
    is_time, is_day, is_sub = gid == 1, gid == 2, gid == 3
    return grouped.filter(
        (is_time & F.col("time_of_day").isNotNull())
        | (is_day & F.col("date").isNotNull())
        | is_sub
    ).select(
        F.when(is_time, F.lit(POWER_BY_TIME))
        .when(is_day, F.lit(VOLTAGE_BY_DAY))
        .otherwise(F.lit(SUBMETERING))
        .alias("report"),
        F.when(is_time, F.col("time_of_day")).alias("time_of_day"),
        F.when(is_day, F.col("date")).alias("date"),
        F.when(is_time, F.col("avg_power")).otherwise(null_d).alias("avg_power"),
        F.when(is_day, F.col("avg_voltage")).otherwise(null_d).alias("avg_voltage"),
        *[
            F.when(is_sub, F.col(f"avg_{c}")).otherwise(null_d).alias(f"avg_{c}")
            for c in S.SUB_METERS
        ],
    )


def voltage_by_day_counted(current: DataFrame) -> DataFrame:
    """Mean voltage per day over merged readings, with the reading count
    (NULL voltages included in the count)."""
    return current.groupBy(F.col("ts").cast("date").alias("date")).agg(
        F.avg("voltage").alias("avg_voltage"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def power_by_time_of_day_counted(current: DataFrame, grain: str = "hour") -> DataFrame:
    """Mean active power per time of day over merged readings, with the
    reading count (NULL powers included in the count)."""
    return current.groupBy(time_of_day("ts", grain).alias("time_of_day")).agg(
        F.avg("global_active_power").alias("avg_power"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def power_by_hour_per_area(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Mean active power per supply area and hour of day.

    Readings of unregistered meters are left out (inner join); meters
    without an area form one group with a NULL area_code.  The registry is
    one row per meter, so Spark broadcasts it while it is small and falls
    back to a shuffled join beyond the broadcast threshold.
    """
    joined = current.join(meters.select("meter_id", "area_code"), "meter_id", "inner")
    return joined.groupBy(
        "area_code", time_of_day("ts", "hour").alias("time_of_day")
    ).agg(
        F.avg("global_active_power").alias("avg_power"),
        F.countDistinct("meter_id").alias("n_meters"),
    )


def approx_meters_by_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meters per day (HyperLogLog++), with the exact
    row count.  ``rsd`` is the target relative standard deviation."""
    return (
        df.filter(F.col("ts").isNotNull())
        .groupBy(F.col("ts").cast("date").alias("date"))
        .agg(
            F.approx_count_distinct("meter_id", rsd).alias("n_meters"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def approx_voltage_quantiles_by_day(
    df: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 1000
) -> DataFrame:
    """Approximate voltage percentiles per day, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and task, so
    memory does not grow with a day's size; its rank error is at most
    n / accuracy.  Days without a usable voltage are left out.
    """
    v = F.col("voltage")
    q = F.percentile_approx(v, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100)):02d}" for x in quantiles]
    return (
        df.filter(F.col("ts").isNotNull() & v.isNotNull() & ~F.isnan(v))
        .groupBy(F.col("ts").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("date", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
