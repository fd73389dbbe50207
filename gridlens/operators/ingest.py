"""Parsing raw reading records into typed readings, and quarantine.

A raw record keeps every field as text.  Ingestion gives each line a
wall-clock timestamp and seven doubles, using strict rules: a measure must
be a plain decimal, the date a real 'd/M/yyyy' date and the time a valid
'HH:mm:ss'.  Lines that fail are listed in a quarantine with one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.parsing import (
    date_from_text,
    measure_is_bad,
    reading_time,
    strict_double,
    time_is_valid,
)
from gridlens.operators.clean import distinct_lines

# Reasons a line is quarantined, in the order they are tested.
REASONS = ("header", "bad_date", "bad_time", "bad_measure")


def parse_lines(raw: DataFrame) -> DataFrame:
    """Every raw row with ``ts`` and strictly parsed doubles, repeats kept.

    ``ts`` is NULL when the date or the time does not parse.
    """
    return raw.select(
        "file_id",
        "line_no",
        "meter_id",
        reading_time("date_text", "time_text").alias("ts"),
        *[strict_double(m).alias(m) for m in S.MEASURES],
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: one row per distinct line whose date and time parse.

    Rows whose measures are all NULL (outages) are kept; a measure that is
    not a plain decimal is NULL.
    """
    parsed = parse_lines(raw).filter(F.col("ts").isNotNull())
    return distinct_lines(parsed)


def rejection_reason():
    """The first problem of a raw line, or NULL when it has none."""
    is_header = (F.col("date_text") == "Date") & (F.col("time_text") == "Time")
    bad_measure = F.lit(False)
    for m in S.MEASURES:
        bad_measure = bad_measure | measure_is_bad(m)
    return (
        F.when(F.coalesce(is_header, F.lit(False)), F.lit("header"))
        .when(date_from_text("date_text").isNull(), F.lit("bad_date"))
        .when(~time_is_valid("time_text"), F.lit("bad_time"))
        .when(bad_measure, F.lit("bad_measure"))
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line with a problem, and its first reason.

    Lines with reason header, bad_date or bad_time are exactly those that
    ingestion leaves out; bad_measure lines are ingested with a NULL in the
    offending measure.
    """
    flagged = raw.select(
        "file_id",
        "line_no",
        "meter_id",
        "date_text",
        "time_text",
        rejection_reason().alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return distinct_lines(flagged)


# Outcomes of a line: a reading, a reading with a bad measure, or no reading.
READING, FLAGGED, REJECTED = "reading", "flagged", "rejected"


def classify_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line with its ``outcome``: the parsed reading,
    and the date, the time and the first problem of a line that has one.

    Written by outcome, both the readings and the quarantine come from one
    scan, one shuffle and one write.
    """
    outcome = F.when(F.col("reason").isNull(), READING).when(F.col("ts").isNull(), REJECTED).otherwise(FLAGGED)
    lines = raw.select(
        *S.LINE_KEYS,
        "meter_id",
        reading_time("date_text", "time_text").alias("ts"),
        *[strict_double(m).alias(m) for m in S.MEASURES],
        "date_text",
        "time_text",
        rejection_reason().alias("reason"),
    )
    # Only the texts that are kept are shuffled.
    texts = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("date_text", "time_text")]
    return distinct_lines(lines.select(*S.READINGS.fieldNames(), *texts, "reason")).withColumn("outcome", outcome)


def readings_of(lines: DataFrame) -> DataFrame:
    """The ingested readings of classified lines."""
    return lines.filter(F.col("outcome").isin(READING, FLAGGED)).select(*S.READINGS.fieldNames())


def quarantine_of(lines: DataFrame) -> DataFrame:
    """The quarantined lines of classified lines."""
    return lines.filter(F.col("outcome").isin(FLAGGED, REJECTED)).select(
        "file_id", "line_no", "meter_id", "date_text", "time_text", "reason"
    )
