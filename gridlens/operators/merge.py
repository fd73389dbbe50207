"""Merging readings into one current value per meter and time.

Resends, corrections and late files deliver the same reading more than
once.  The current reading is the one from the latest-received file;
ties go to the larger file id, then the larger line number.  The choice
is a ``max`` over a struct ordered by those fields, taken after a single
shuffle on (meter_id, ts), so a task's memory depends on its share of the
readings and not on how much it scans.  Because
``max`` is associative, commutative and idempotent, merging batches in
any order, or the same batch twice, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.functions.parsing import utc_date
from gridlens.sources.days import DayTable

_WINNER_ORDER = ("received_at", "file_id", "line_no")


#: Rows of one day that a task merges; days with more are dealt over several tasks by meter.
ROWS_PER_SLICE = 500_000


def day_slices(df: DataFrame, day: str = "date") -> int:
    """Tasks that the largest day needs; ``day`` is any column that tells the days apart."""
    largest = df.groupBy(day).count().agg(F.max("count")).first()[0]
    return max(1, math.ceil((largest or 0) / ROWS_PER_SLICE))


def _dealt_by_day(df: DataFrame, slices: int, by: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Rows shuffled so that each slice of a day is in one task, and the columns that name the slice.

    Grouping by these columns and more needs no other shuffle, nor does
    writing the result by day.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [*by, "date", "slice"]
    rows = df.withColumns({"date": F.col("ts").cast("date"), "slice": F.pmod(F.hash("meter_id"), F.lit(slices))})
    return rows.repartition(parts, *place), place


def _latest(df: DataFrame, by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    winner = F.max(F.struct(*_WINNER_ORDER, *S.MEASURES)).alias("w")
    # Shuffled first: few deliveries repeat a reading, and combining them earlier would sort all that a task scans.
    if slices:
        rows, place = _dealt_by_day(df, slices, by)
    else:
        parts, place = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), list(by)
        rows = df.repartition(parts, *by, *S.READING_KEYS)
    return rows.groupBy(*place, *S.READING_KEYS).agg(winner).select(
        *by,
        *(["date"] if slices else []),
        "meter_id",
        "ts",
        *[F.col(f"w.{m}").alias(m) for m in S.MEASURES],
        F.col("w.file_id").alias("file_id"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.received_at").alias("received_at"),
    )


def current_readings(
    readings: DataFrame, files: DataFrame, by: Sequence[str] = (), slices: int | None = None
) -> DataFrame:
    """One row per (meter_id, ts) with the values of its latest delivery.

    With ``by``, columns of ``files``, there is one such row for each of
    their values, as if each were a delivery log of its own.

    With ``slices`` (see :func:`day_slices`) rows also have their ``date`` and
    are arranged by it, so a table by day is written without a second shuffle.

    ``readings`` are parsed readings with a valid ``ts``; repeated copies
    of a line may be present and do not change the result.  Lines whose
    file is missing from ``files`` are left out (inner join).  Spark picks
    the join strategy from the delivery log's size: a broadcast while it
    is small, a sort-merge join on file_id beyond that.
    """
    stamped = readings.join(files.select("file_id", "received_at", *by), "file_id", "inner")
    return _latest(stamped, by, slices)


def merge_current(*tables: DataFrame) -> DataFrame:
    """Merge several current-reading tables (same columns) into one."""
    cols = [f.name for f in S.CURRENT_READINGS.fields]
    union = tables[0].select(*cols)
    for t in tables[1:]:
        union = union.unionByName(t.select(*cols))
    return _latest(union)


def voltage_restatements(readings: DataFrame, files: DataFrame, days_open: int = 2) -> DataFrame:
    """Each day's mean voltage as first published, and as it is now.

    The first figure counts the files received within ``days_open`` days
    (UTC) of the day's start, so a value that a later file replaced still
    stands in it.  Both winners of a reading come from one aggregate, and
    readings are shuffled once.  Columns: date, first_avg_voltage,
    first_readings, final_avg_voltage, final_readings; a day whose readings
    all came later has no first ones.
    """
    day = F.col("ts").cast("date")
    delivered = F.struct(*_WINNER_ORDER, "voltage")
    in_time = utc_date("received_at") < F.date_add(day, days_open)
    winners = (
        readings.join(files.select("file_id", "received_at"), "file_id")
        .groupBy(*S.READING_KEYS)
        .agg(F.max(delivered).alias("final"), F.max(F.when(in_time, delivered)).alias("first"))
    )
    return winners.groupBy(day.alias("date")).agg(
        F.avg("first.voltage").alias("first_avg_voltage"),
        F.count("first").alias("first_readings"),
        F.avg("final.voltage").alias("final_avg_voltage"),
        F.count("final").alias("final_readings"),
    )


def with_day(df: DataFrame) -> DataFrame:
    """Add ``date``, the calendar day of ``ts``, first."""
    return df.select(F.col("ts").cast("date").alias("date"), *df.columns)


def write_by_day(df: DataFrame, path: str) -> None:
    """Write rows partitioned by the day of ``ts``, replacing only the days
    present in ``df`` (dynamic partition overwrite); other days stay.

    Rows are rebalanced by day first: adaptive execution hashes them by
    date, merges small days into one task and splits a day too large for
    one task, so the write makes few files per day without a sampling pass
    over the input.
    """
    (
        with_day(df)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of current readings that ``write_by_day`` wrote."""
    day_schema = T.StructType([T.StructField("date", T.DateType())] + S.CURRENT_READINGS.fields)
    return spark.read.schema(day_schema).parquet(path).select(*day_schema.fieldNames())


def current_table(spark: SparkSession, path: str) -> DayTable:
    """The lasting table of current readings at ``path``."""
    return DayTable(spark, path, S.CURRENT_READINGS)


#: How a merge changed a reading, as stored beside it in the merged days.
_CHANGE = T.StructType([T.StructField("change", T.StringType())])


def _compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two tables by day with one row per reading as one, the latest delivery winning.

    ``change`` is added, changed (other values, NULL being equal only to
    NULL), replaced (delivered again with the values it had) or kept.
    """
    values = [c for c in S.CURRENT_READINGS.fieldNames() if c not in S.READING_KEYS]
    order = F.struct(*_WINNER_ORDER, *[c for c in values if c not in _WINNER_ORDER])
    # One shuffle for both tables, by day as they are written again.
    marked = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    rows, place = _dealt_by_day(marked, day_slices(old))
    both = rows.groupBy(*place, *S.READING_KEYS).agg(
        F.max(F.when(~F.col("is_new"), order)).alias("old"), F.max(F.when(F.col("is_new"), order)).alias("new")
    )
    latest = F.greatest("old", "new")

    def measures(row):
        return F.struct(*[row[m] for m in S.MEASURES])

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "kept")
        .when(measures(F.col("old")).eqNullSafe(measures(latest)), "replaced")
        .otherwise("changed")
    )
    return both.select("date", *S.READING_KEYS, *[latest[c].alias(c) for c in values], change.alias("change"))


def upsert_by_day(spark: SparkSession, batch: DataFrame, path: str) -> list[dt.date]:
    """Merge current readings into the lasting table at ``path``; return the days touched.

    ``batch`` has one row per reading.  It is written by day once, without a
    shuffle where :func:`current_readings` has arranged it by ``date``.
    """
    table, columns = current_table(spark, path), S.CURRENT_READINGS.fieldNames()
    if "date" in batch.columns:
        new, _ = table.write_version(batch.select("date", *columns), arranged=True)
    else:
        new, _ = table.write_version(with_day(batch.select(*columns)))
    return merge_version(table, new)


def merge_version(table: DayTable, new: str, run: str | None = None, facts: dict | None = None) -> list[dt.date]:
    """Merge a written version of current readings into their table; return the days touched.

    Days that the table does not have yet are taken over as they are; only the
    others are read, compared and written again.  All of them replace the old
    ones in one step, so a job that stops part way changes nothing, and a
    rerun of the same batch leaves the same table.

    A merge with a ``run`` name is logged in the same step: ``facts``, and the
    number of readings added, replaced (delivered again) and changed.  A run
    that is in the log already is not applied again.
    """
    known = table.folders()
    if run and run in table.runs():
        return []
    days = table.version_days(new)
    versions = dict.fromkeys(days, new)
    shared = [day for day in days if day in known]
    counts = {"replaced": 0, "changed": 0}
    if shared:
        held = table.read([dt.date.fromisoformat(day) for day in shared])
        delivered = table.read_version(new, shared, S.CURRENT_READINGS)
        merged, _ = table.write_version(_compared(held, delivered), arranged=True)
        versions |= dict.fromkeys(shared, merged)
        if run:
            changes = table.read_version(merged, shared, _CHANGE).agg(
                F.count_if(F.col("change").isin("replaced", "changed")).alias("replaced"),
                F.count_if(F.col("change") == "changed").alias("changed"),
            )
            counts = changes.first().asDict()
    if run:
        delivered_rows = table.read_version(new, days, T.StructType([])).count()
        counts["added"] = delivered_rows - counts["replaced"]
    table.commit(versions, run, (facts or {}) | counts)
    return [dt.date.fromisoformat(day) for day in days]
