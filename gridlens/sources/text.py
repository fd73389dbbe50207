"""Reading the semicolon-separated text files meters deliver.

Each file has a header line (Date;Time;Global_active_power;...) and one
reading per line.  The reader splits lines into text fields (no inference
pass) and applies the ingestion parsing rules, so '?' and empty fields
become NULL and a bad date or time gives a NULL ``ts``.  Blank lines are
skipped.  Meter files are plain text: fields are never quoted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.parsing import reading_time, strict_double
from gridlens.session import work_dir
from gridlens.sources.tables import EmptyInputError, require_rows

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def read_lines(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The fields of meter text files as text, with ``line_no`` and the file in ``_path``.

    ``line_no`` counts a file's readings from 1.  A missing path, or any file
    without a reading, raises an error.  The text is scanned twice: once to
    count each file's lines, for this check and for the numbers alike, and
    once for the result.
    """
    text = spark.read.text(path)
    lines = _placed(text.filter(F.col("value").rlike(r"[^\x00-\x20]")))
    counted = work_dir(spark, "line_counts")
    _pieces(lines).write.parquet(counted)
    pieces = spark.read.parquet(counted)
    per_file = pieces.groupBy("_file").agg(F.sum("_n").alias("n"))
    only_header = per_file.filter("n < 2").first()
    if only_header:
        raise EmptyInputError(f"meter file {only_header['_file']} has no readings")
    if per_file.count() < max(1, len(text.inputFiles())):
        raise EmptyInputError(f"a meter file in {path} is blank, or there is none")
    fields = F.split("value", re.escape(sep), -1)
    return (
        _numbered(lines, pieces)
        .filter("line_no > 1")
        .select(
            *[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(S.CSV_HEADER)],
            (F.col("line_no") - 1).alias("line_no"),
            F.col("_file").alias("_path"),
        )
    )


def read_raw_text(
    spark: SparkSession,
    path: str,
    meter_id: int = 0,
    sep: str = ";",
    null_value: str = "?",
    date_format: str = "d/M/yyyy",
) -> DataFrame:
    """Meter text files as raw reading records, the input of every job.

    ``null_value`` marks a missing measure.  ``date_format`` is a Spark date
    pattern; dates are rewritten as d/M/yyyy, and ones that do not match it
    are left for the jobs to reject.  A file's id is a hash of its path.
    """
    lines = read_lines(spark, path, sep)
    date = F.col("Date")
    if date_format != "d/M/yyyy":
        date = F.coalesce(F.date_format(F.try_to_date(date, date_format), "d/M/yyyy"), F.lit(""))
    fields = {
        "file_id": F.xxhash64("_path"),
        "line_no": (F.col("line_no") + 1).cast("int"),
        "meter_id": F.lit(int(meter_id)).cast("bigint"),
        "date_text": date,
        "time_text": F.col("Time"),
    }
    for header, measure in zip(S.CSV_HEADER[2:], S.MEASURES):
        fields[measure] = F.when(F.trim(F.col(header)) != null_value, F.col(header))
    return lines.select(*[fields[f.name].alias(f.name) for f in S.RAW_READINGS.fields])


def read_meter_csv(spark: SparkSession, path: str, meter_id, sep: str = ";") -> DataFrame:
    """Read meter text files into canonical readings.

    ``meter_id`` is a number, or a function from the file-path column to
    the meter id (for files named by meter).  Output: meter_id, line_no
    (data lines from 1 in each file), ts and the seven measures as doubles.
    """
    mid = meter_id(F.col("_path")) if callable(meter_id) else F.lit(int(meter_id))
    return read_lines(spark, path, sep).select(
        mid.cast("bigint").alias("meter_id"),
        "line_no",
        reading_time(F.col("Date"), F.col("Time")).alias("ts"),
        *[strict_double(F.col(h)).alias(m) for h, m in zip(S.CSV_HEADER[2:], S.MEASURES)],
    )


def number_lines(df: DataFrame, file_col: str | None = None) -> DataFrame:
    """Add ``line_no`` (1 for the first row) within each input file.

    With ``file_col``, the path of each row's file is kept in that column.
    """
    lines = _placed(df)
    out = _numbered(lines, _pieces(lines))
    return out.withColumnRenamed("_file", file_col) if file_col else out.drop("_file")


def _placed(df: DataFrame) -> DataFrame:
    """Rows with their file, the task that reads them and their position in it.

    A row id holds the task index in its high bits and the row's position
    within the task in its low bits, both in file order.
    """
    row = F.monotonically_increasing_id()
    return df.select("*", F.input_file_name().alias("_file"), row.alias("_row")).select(
        *df.columns, "_file", F.shiftright("_row", _POS_BITS).alias("_task"), (F.col("_row") % (1 << _POS_BITS)).alias("_pos")
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """First position and number of rows of each part of a file that one task reads.

    A file may be split over several tasks and a task may read several small
    files.
    """
    return lines.groupBy("_file", "_task").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))


def _numbered(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Rows with ``line_no``, from a running sum over the pieces of their file.

    Both sides come from scans of the same files with the same split plan,
    so the task numbers agree.  Spark broadcasts the pieces while they are
    few, so that no line is shuffled, and sorts both sides beyond that.
    """
    before = Window.partitionBy("_file").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_file", "_task", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        lines.join(offsets, ["_file", "_task"])
        .withColumn("line_no", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_task", "_pos", "_first", "_offset")
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read meter text files letting Spark infer column types.

    Inference costs an extra pass over the data and types a column as text
    as soon as one value (such as '?') is not a number; prefer
    ``read_meter_csv`` with its explicit schema.
    """
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)
    return require_rows(df, f"meter file {path}")
