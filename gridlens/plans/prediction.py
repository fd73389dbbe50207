"""Prediction: score readings with the latest completed models.

The prediction job scores a keyed sample of complete readings (about 500
by default; all of them when ``n`` is None) with the three models of the
latest completed training run and writes actual beside predicted voltage
from the executors.  Scoring is one pipeline of three model stages, so
every reading keeps exactly one row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.operators import clean, models, sampling
from gridlens.plans.training import SEED, complete_lines, latest_run, sampled_lines
from gridlens.session import work_dir
from gridlens.sources import sinks, tables

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("actual_voltage", T.DoubleType()),
        T.StructField("predicted_voltage_lr", T.DoubleType()),
        T.StructField("predicted_voltage_rf", T.DoubleType()),
        T.StructField("predicted_voltage_gbt", T.DoubleType()),
    ]
)
PREDICTION_OUTPUT = [f.name for f in PREDICTIONS_SCHEMA.fields]


def score_readings(raw: DataFrame, loaded: dict, n: int | None = 500, seed: int = SEED):
    """Score ``n`` sampled complete lines, or every distinct one, with all models."""
    rows = clean.distinct_lines(complete_lines(raw)) if n is None else sampled_lines(raw, n, seed)
    scored = models.score_all(rows, loaded)
    return models.prediction_columns(scored, keys=(*S.LINE_KEYS, "meter_id"))


def predict_job(
    spark: SparkSession,
    readings: str | DataFrame,
    model_root: str,
    output: str,
    n: int | None = 500,
    run: str | None = None,
) -> DataFrame:
    """Score readings with the latest completed run under ``model_root`` and
    write the predictions as CSV with a header to ``output``.

    Fails when the input is missing or empty, or when no completed run
    exists.  Returns the written table, read back.
    """
    raw = tables.job_input(spark, readings)
    store = models.ModelStore(spark, model_root)
    loaded = store.load(run)
    out = score_readings(raw, loaded, n).select(*PREDICTION_OUTPUT)
    sinks.write_predictions(out, output, "csv")
    return sinks.read_csv(spark, output, PREDICTIONS_SCHEMA)


def _loaded(spark: SparkSession, tables_dir: str) -> dict:
    store, run = latest_run(spark, tables_dir)
    return store.load(run)


def voltage_prediction_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the prediction job on a keyed sample of 500 readings."""
    store, run = latest_run(spark, tables_dir)
    return predict_job(
        spark,
        tables.table_path(tables_dir, "meter_readings"),
        store.root,
        work_dir(spark, "predictions"),
        500,
        run,
    )


def predictions_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prediction job's table as CSV and read it back."""
    predictions = voltage_prediction_run(spark, tables_dir)
    path = work_dir(spark, "predictions-copy")
    sinks.write_predictions(predictions, path, "csv")
    return sinks.read_csv(spark, path, PREDICTIONS_SCHEMA)


def score_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500-row keyed sample with all three models' predictions."""
    out = score_readings(tables.read_raw_readings(spark, tables_dir), _loaded(spark, tables_dir), 500)
    return out.select(*PREDICTION_OUTPUT)


def full_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct complete reading scored; written as a Parquet table
    and returned as read back."""
    out = score_readings(tables.read_raw_readings(spark, tables_dir), _loaded(spark, tables_dir), None)
    out = out.select(*S.LINE_KEYS, "meter_id", *PREDICTION_OUTPUT[2:])
    path = work_dir(spark, "full-scoring")
    sinks.write_predictions(out, path, "parquet")
    return spark.read.parquet(path)


def value_joined_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value-joined prediction table: a Bernoulli sample of about 500 rows,
    each model's (actual, predicted) pairs inner-joined on the actual
    voltage value, written as one CSV file and read back.

    Joining on a value multiplies rows when voltages repeat; the sample is
    bounded by its expected size of 500, so the joins stay small.
    """
    lines = complete_lines(tables.read_raw_readings(spark, tables_dir))
    rows = clean.distinct_lines(lines).select(*S.LINE_KEYS, *S.MODEL_COLUMNS)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # counted, then sampled
    try:
        # Kept, so that all three models see the same readings.
        sample = sampling.bernoulli_sample(rows, 500, SEED).localCheckpoint()
    finally:
        rows.unpersist()
    scored = models.score_all(sample, _loaded(spark, tables_dir))
    frames = [
        scored.select(F.col(S.LABEL).alias("actual_voltage"), F.col(col))
        for col in S.PREDICTION_COLUMNS.values()
    ]
    joined = models.join_predictions(frames, "actual_voltage")
    path = f"{work_dir(spark, 'value-joined-predictions')}/voltage_predictions.csv"
    sinks.write_single_csv(joined, path, ["actual_voltage"] + list(S.PREDICTION_COLUMNS.values()))
    schema = T.StructType(
        [T.StructField("actual_voltage", T.DoubleType())]
        + [T.StructField(c, T.DoubleType()) for c in S.PREDICTION_COLUMNS.values()]
    )
    return spark.read.schema(schema).option("header", True).csv(path)
