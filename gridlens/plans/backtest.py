"""How the voltage models hold up on readings from after their training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators import metrics, models
from gridlens.operators.merge import with_day
from gridlens.plans.readings import current
from gridlens.session import work_dir

TRAINING_PERCENT = 80
#: Suffix of each model's columns.
SHORT_NAMES = {name: column.rsplit("_", 1)[1] for name, column in S.PREDICTION_COLUMNS.items()}


def cut_day(rows: DataFrame, percent: int = TRAINING_PERCENT) -> dt.date | None:
    """The first day with at least so many percent of the rows on days before it; None without rows."""
    counts = sorted(map(tuple, rows.groupBy("date").count().collect()))  # one per calendar day
    total, before = sum(n for _, n in counts), 0
    for day, n in counts:
        before += n
        if 100 * before >= percent * total:
            return day + dt.timedelta(days=1)
    return None


def backtest(readings: DataFrame, percent: int = TRAINING_PERCENT) -> DataFrame:
    """Train the three voltage models on the past and measure them on each later month.

    ``readings`` are current readings; those without a feature or the voltage
    are left out.  The rows before :func:`cut_day` train the models, the rest
    only test them.  One row per month with a tested row: month (its first
    day), n_train, n_test, and rmse, mae and r2 of each model.
    """
    spark, path = readings.sparkSession, work_dir(readings.sparkSession, "backtest")
    complete = with_day(readings.dropna(subset=list(S.MODEL_COLUMNS))).select("date", *S.MODEL_COLUMNS)
    complete.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    rows = spark.read.parquet(path)
    cut = cut_day(rows, percent)
    tested = rows.filter(F.col("date") >= F.lit(cut))
    measures = {
        f"{measure}_{short}": getattr(metrics, measure)(S.LABEL, S.PREDICTION_COLUMNS[name])
        for name, short in SHORT_NAMES.items()
        for measure in ("rmse", "mae", "r2")
    }
    if cut is None or tested.isEmpty():
        doubles = ", ".join(f"{c} double" for c in measures)
        return spark.createDataFrame([], f"month date, n_train long, n_test long, {doubles}")
    train = models.assemble_features(rows.filter(F.col("date") < F.lit(cut)))
    n_train = train.count()
    fitted = models.fit_models(train)
    scored = models.score_all(tested, fitted).groupBy(F.trunc("date", "month").alias("month"))
    return scored.agg(F.count("*").alias("n_test"), *[m.alias(c) for c, m in measures.items()]).select(
        "month", F.lit(n_train).cast("long").alias("n_train"), "n_test", *measures
    )


def later_months_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three voltage models, trained on the first 80% of the readings, month by month on the rest."""
    return backtest(current(spark, tables_dir))
