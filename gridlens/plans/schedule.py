"""The readings table as scheduled runs keep it: merged period by period, with a log."""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.parsing import utc_date
from gridlens.operators import ingest, merge
from gridlens.plans import sql_text as _q
from gridlens.session import work_dir
from gridlens.sources import tables

LOG = "quarter date, files long, added long, replaced long, changed long, table_rows long"


def merge_quarters(spark: SparkSession, raw: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Merge the files of each calendar quarter (UTC) into the lasting table at ``table``; return its log.

    Quarters are merged oldest first, each by a run of its own that takes
    only the files received in it.  Quarters that the table's log has already
    are skipped, so repeating this, also after a stop part way, only does what
    is missing.  The raw lines are parsed, shuffled and written by day once,
    for all quarters; a quarter's run then writes only days again that the
    table has already.

    The log has one row per quarter with files: ``files`` received, readings
    ``added`` to the table, ``replaced`` (delivered again), ``changed`` (those
    replaced by other values), and the table's rows after the run.
    """
    received = files.withColumn("quarter", F.trunc(utc_date("received_at"), "quarter")).filter("quarter IS NOT NULL")
    lasting = merge.current_table(spark, table)
    done = lasting.runs()
    # One row per calendar quarter.
    counts = {str(r["quarter"]): r["count"] for r in received.groupBy("quarter").count().collect()}
    due = sorted(set(counts).difference(done))
    if due:
        lines = ingest.parse_lines(raw).filter(F.col("ts").isNotNull())
        new = received.filter(F.col("quarter").isin([dt.date.fromisoformat(q) for q in due]))
        prefix = uuid.uuid4().hex
        new = new.withColumn("version", F.concat(F.lit(f"{prefix}-"), F.col("quarter").cast("string")))
        slices = merge.day_slices(raw, "date_text")
        lasting.write_versions(merge.current_readings(lines, new, ("version",), slices))
        for quarter in due:
            merge.merge_version(lasting, f"{prefix}-{quarter}", quarter, {"files": counts[quarter]})
    return merge_log(spark, table)


def merge_log(spark: SparkSession, table: str) -> DataFrame:
    """The log of a table that :func:`merge_quarters` keeps."""
    runs = sorted(merge.current_table(spark, table).runs().items())
    rows = accumulate(run["added"] for _, run in runs)
    log = [
        (dt.date.fromisoformat(quarter), run["files"], run["added"], run["replaced"], run["changed"], total)
        for (quarter, run), total in zip(runs, rows, strict=True)
    ]
    return spark.createDataFrame(log, LOG)


def scheduled_readings_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the readings table quarter by quarter; what each run added and changed."""
    raw, files = tables.read_raw_readings(spark, tables_dir), tables.read_meter_files(spark, tables_dir)
    return merge_quarters(spark, raw, files, work_dir(spark, "scheduled_readings"))


_VALUES = "row(" + ", ".join(_q.MEASURES) + ")"
SCHEDULED_READINGS_MERGE_SQL = (
    "WITH files AS (SELECT *, CAST(date_trunc('quarter', received_at AT TIME ZONE 'UTC') AS DATE) AS quarter FROM meter_files), "
    "delivered AS (SELECT i.*, f.received_at, f.quarter, row_number() OVER (PARTITION BY f.quarter, i.meter_id, i.ts "
    f"ORDER BY f.received_at DESC, i.file_id DESC, i.line_no DESC) AS place FROM ({_q.INGESTED}) i JOIN files f USING (file_id)), "
    f"runs AS (SELECT quarter, {_VALUES} AS held, lag({_VALUES}) OVER by_time AS before, row_number() OVER by_time AS nth "
    "FROM delivered WHERE place = 1 WINDOW by_time AS (PARTITION BY meter_id, ts ORDER BY quarter)), "
    "counts AS (SELECT quarter, count(*) FILTER (WHERE nth = 1) AS added, count(*) FILTER (WHERE nth > 1) AS replaced, "
    "count(*) FILTER (WHERE nth > 1 AND held IS DISTINCT FROM before) AS changed FROM runs GROUP BY quarter) "
    "SELECT f.quarter, f.files, coalesce(added, 0) AS added, coalesce(replaced, 0) AS replaced, coalesce(changed, 0) AS changed, "
    "CAST(sum(coalesce(added, 0)) OVER (ORDER BY f.quarter) AS BIGINT) AS table_rows "
    "FROM (SELECT quarter, count(*) AS files FROM files GROUP BY quarter) f LEFT JOIN counts USING (quarter)"
)
