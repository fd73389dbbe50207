"""Data-quality checks: conflicting deliveries, file audits, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.parsing import reading_time
from gridlens.operators.clean import distinct_lines


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once with different values.

    ``readings`` are parsed lines with a valid ``ts``; copies of a line count once.  A
    (meter_id, ts) conflicts when its rows hold at least two different
    measure tuples, NULL counting as equal only to NULL.

    All rows are shuffled once, by reading, and only conflicting ones go on
    to be counted.  Those are few, and their counts are partial aggregates:
    one GROUPING SETS aggregate counts the rows per (reading, version) and
    per (reading, file), a second one each reading's versions and files.
    """
    reading = Window.partitionBy(*S.READING_KEYS)
    differs = F.lit(False)
    for m in S.MEASURES:
        present = F.count(m).over(reading)
        some_missing = (present > 0) & (present < F.count(F.lit(1)).over(reading))
        differs = differs | some_missing | F.coalesce(F.min(m).over(reading) < F.max(m).over(reading), F.lit(False))
    conflicting = readings.withColumn("differs", differs).filter("differs")
    keyed = distinct_lines(conflicting).select(
        "meter_id", "ts", F.struct(*S.MEASURES).alias("tup"), "file_id", "voltage"
    )
    parts = keyed.groupingSets(
        [["meter_id", "ts", "tup"], ["meter_id", "ts", "file_id"]],
        "meter_id",
        "ts",
        "tup",
        "file_id",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.min("voltage").alias("vmin"),
        F.max("voltage").alias("vmax"),
    )
    # grouping_id bits follow (meter_id, ts, tup, file_id): 1 when file_id
    # is rolled up (a version row), 2 when tup is rolled up (a file row).
    version = F.col("gid") == 1
    per_key = parts.groupBy(*S.READING_KEYS).agg(
        F.sum(F.when(version, F.col("n"))).alias("n_rows"),
        F.count_if(version).alias("n_versions"),
        F.count_if(F.col("gid") == 2).alias("n_files"),
        F.min(F.when(version, F.col("vmin"))).alias("min_voltage"),
        F.max(F.when(version, F.col("vmax"))).alias("max_voltage"),
    )
    return per_key.filter(F.col("n_versions") > 1).select(
        "meter_id", "ts", "n_rows", "n_versions", "n_files", "min_voltage", "max_voltage"
    )


def file_delivery_audit(files: DataFrame, raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Check each delivered file against its manifest.

    Per file: distinct lines received, rows stored (repeats included),
    repeated rows, line numbers missing between 2 and the largest received,
    lines rejected for header/bad date/bad time, whether the received count
    matches the declared count, and whether the meter is registered.

    Raw rows are first reduced to one row per (file_id, line_no), with the
    rejection flag computed from the line's own text; the per-file totals
    are then partial aggregates, so a very large file never lands whole in
    one task before it is summed.
    """
    # Exactly the lines without a valid date and time are rejected; no measure is read.
    rejected = reading_time("date_text", "time_text").isNull()
    lines = raw.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(rejected.cast("int")).alias("rejected"),
    )
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum("copies").alias("stored_rows"),
        F.max("line_no").alias("max_line"),
        F.count_if(F.col("line_no") >= 2).alias("lines_from_2"),
        F.sum("rejected").alias("rejected_lines"),
    )
    registered = meters.select("meter_id", F.lit(True).alias("registered"))
    zero = F.lit(0).cast("bigint")
    out = files.join(per_file, "file_id", "left").join(registered, "meter_id", "left")
    received = F.coalesce(F.col("received_lines"), zero)
    missing = F.coalesce(
        F.greatest(F.col("max_line") - 1 - F.col("lines_from_2"), zero), zero
    )
    return out.select(
        "file_id",
        "meter_id",
        "received_at",
        "declared_lines",
        received.alias("received_lines"),
        F.coalesce(F.col("stored_rows"), zero).alias("stored_rows"),
        (F.coalesce(F.col("stored_rows"), zero) - received).alias("repeated_rows"),
        missing.alias("missing_lines"),
        F.coalesce(F.col("rejected_lines"), zero).alias("rejected_lines"),
        F.when(F.col("declared_lines").isNull(), F.lit(None).cast("boolean"))
        .otherwise((F.col("declared_lines") == received) & (missing == 0))
        .alias("complete"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def meter_reading_counts(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Per meter: raw rows received, merged readings, complete readings and
    the first and last merged reading time.

    Each side is aggregated to one row per meter before the join, so the
    join moves only a few rows per meter.
    """
    raw_counts = raw.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"))
    complete = F.lit(True)
    for c in S.MODEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    merged = current.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(complete).alias("n_complete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    zero = F.lit(0).cast("bigint")
    return raw_counts.join(merged, "meter_id", "left").select(
        "meter_id",
        "n_rows",
        F.coalesce("n_readings", zero).alias("n_readings"),
        F.coalesce("n_complete", zero).alias("n_complete"),
        "first_ts",
        "last_ts",
    )
