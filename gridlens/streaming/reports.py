"""Running reports over a stream of reading files.

Each report is a streaming aggregate whose state holds one mean buffer
per group: per day, per time of day or one overall.  Groups are bounded
by the calendar and the clock, not by the data, so no watermark is
needed and every day stays open for files that arrive weeks late.  The
full result is rewritten after every micro-batch (complete mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import reports
from gridlens.streaming.source import raw_stream, run

REPORTS = {
    "voltage_by_day": lambda rows: reports.voltage_by_day(rows),
    "power_by_time_of_day": lambda rows: reports.power_by_time_of_day(rows, "second"),
    "submetering_means": lambda rows: reports.submetering_means(rows),
}


def report_stream(
    spark: SparkSession,
    report: str,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Maintain ``report`` over the files in ``landing`` at ``output``.

    Every row counts, repeats included, with the lenient measure cast and
    strictly parsed timestamps, as in the batch reports.  The result is
    written as Parquet after each micro-batch, replacing the previous one.
    """
    rows = reports.report_rows(raw_stream(spark, landing, max_files_per_trigger))
    agg = REPORTS[report](rows)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(output)

    builder = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return run(builder, available_now)
