"""Writers: CSV reports, single-file reports, publishing and metrics text.

Table-sized outputs are written by the executors with Spark's writers.
Single-file outputs are meant for small reports (a few thousand rows):
they pass through one task by design, which is what makes them one file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.sources import fs


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace the folder at ``path`` with comma-separated part files, each
    with its own header line."""
    df.write.mode("overwrite").option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with a known schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[str], staging: str | None = None
) -> str:
    """Write a small report as exactly one CSV file at ``path``.

    The file has one header line and rows ascending by ``order_by``; NULL
    is an empty field.  Rows are written from one task into a staging
    folder (``<path>.staging`` unless given), and the single part file is
    then moved to ``path``, replacing an older file of that name.
    """
    spark = df.sparkSession
    staging = staging or f"{path}.staging"
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .csv(staging)
    )
    parts = [n for n in fs.list_names(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.replace(spark, f"{staging}/{parts[0]}", path)
    fs.delete_tree(spark, staging)
    return path


def publish_reports(
    reports: Mapping[str, tuple[DataFrame, Sequence[str]]], destination: str
) -> list[str]:
    """Publish reports as single CSV files in ``destination``.

    ``reports`` maps a file name to (report, key columns).  Only files of
    those names are replaced; any other file at the destination is left
    alone.  Every report is first written to a staging folder beside its
    target; a failed write raises before any published file is touched,
    and each file is then swapped in by a rename.
    """
    if not reports:
        return []
    spark = next(iter(reports.values()))[0].sparkSession
    fs.make_dirs(spark, destination)
    staged = {}
    for name, (df, keys) in reports.items():
        tmp = f"{destination.rstrip('/')}/.{name}.staged"
        write_single_csv(df, tmp, keys, staging=f"{tmp}.dir")
        staged[name] = tmp
    published = []
    for name, tmp in staged.items():
        target = f"{destination.rstrip('/')}/{name}"
        fs.replace(spark, tmp, target)
        published.append(target)
    return published


def write_predictions(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a prediction table from the executors.

    CSV gets a header and no index column; 'parquet' is also accepted.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def metrics_lines(metrics: Sequence[tuple[str, float | None, float | None, float | None]]) -> list[str]:
    """'<model> - RMSE: x, MAE: y, R2: z' lines.

    Numbers are the shortest decimal text that reads back as the same
    double; a missing value is written 'None'.
    """
    return [
        f"{model} - RMSE: {rmse!r}, MAE: {mae!r}, R2: {r2!r}"
        for model, rmse, mae, r2 in metrics
    ]


def write_metrics_report(
    spark: SparkSession,
    metrics: Sequence[tuple[str, float | None, float | None, float | None]],
    path: str,
) -> list[str]:
    """Overwrite the metrics text file with one line per model.

    ``metrics`` has one (model, rmse, mae, r2) tuple per model, already
    aggregated on the cluster; the file is three lines, so it is written
    directly and swapped into place.
    """
    lines = metrics_lines(metrics)
    fs.write_small_text(spark, path, "".join(line + "\n" for line in lines))
    return lines
