"""Readers for the three stored tables, always with an explicit schema.

``meter_readings`` holds one raw text record per delivered line,
``meter_files`` one row per delivered file and ``meters`` the registry.
Reading with a fixed schema skips inference and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading records of a tables folder, every measure still text."""
    return read_raw(spark, table_path(tables_dir, "meter_readings"))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw reading records at ``path`` (Parquet), every measure still text."""
    return spark.read.schema(S.RAW_READINGS).parquet(path)


def job_input(spark: SparkSession, readings: str | DataFrame) -> DataFrame:
    """A job's raw records, from a Parquet path or as given; fails when there are none."""
    raw = read_raw(spark, readings) if isinstance(readings, str) else readings
    return require_rows(raw, readings if isinstance(readings, str) else "input")


def read_meter_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery log: one row per received file."""
    return spark.read.schema(S.METER_FILES).parquet(table_path(tables_dir, "meter_files"))


def read_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry of meters."""
    return spark.read.schema(S.METERS).parquet(table_path(tables_dir, "meters"))


class EmptyInputError(RuntimeError):
    """Raised when a job's input has no rows."""


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Stop the job unless the input has at least one row.

    A missing path already fails when the reader resolves it.  Emptiness
    is checked with ``isEmpty``, which stops at the first row found, so
    the guard costs far less than a full count.
    """
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def counted_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """One row, ``n_rows``: the number of input rows, repeats included.

    The plan raises an error when the count is zero, so a job that uses
    this count fails instead of succeeding quietly on empty input.
    """
    n = F.count(F.lit(1))
    return df.agg(n.alias("n")).select(
        F.when(F.col("n") == 0, F.raise_error(F.lit(f"{what} has no rows")))
        .otherwise(F.col("n"))
        .cast("bigint")
        .alias("n_rows")
    )
