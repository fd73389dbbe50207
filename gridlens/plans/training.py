"""Training: model rows, the split, the three voltage models and metrics.

The training job fits a linear, a random-forest and a boosted-tree
regressor of voltage on 80% of the complete readings and reports their
holdout RMSE, MAE and R².  The split is keyed (a hash of file and line),
so the same rows train whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.functions.hashing import key_hash
from gridlens.operators import clean, metrics, models, regression, sampling
from gridlens.plans import sql_text as _q
from gridlens.session import stable_dir, work_dir
from gridlens.sources import fs, sinks, tables

SEED = 42

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
    ]
)


def complete_lines(raw: DataFrame) -> DataFrame:
    """Keys, meter_id and the four model columns of complete lines, copies included."""
    return clean.complete_model_columns(raw, keys=(*S.LINE_KEYS, "meter_id"))


def model_rows(raw: DataFrame, seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """One row per distinct complete line: keys, meter_id, the four model
    columns (lenient cast), ``u`` and ``split`` ('train' or 'test').

    The rows are dealt by line key into ``partitions`` parts (by default
    the session's spark.sql.shuffle.partitions), which fits then use.
    """
    parts = partitions or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = clean.distinct_lines(complete_lines(raw).repartition(parts, *S.LINE_KEYS))
    return sampling.keyed_split(rows, (0.8, 0.2), seed)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_rows(tables.read_raw_readings(spark, tables_dir))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == sampling.TRAIN)


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == sampling.TEST)


@dataclass
class TrainingResult:
    run: str
    models: dict
    metrics: list  # (model, rmse, mae, r2, n_train, n_test) per model


def train_job(
    spark: SparkSession, readings: str | DataFrame, model_root: str, seed: int = SEED, partitions: int | None = None
) -> TrainingResult:
    """Fit, evaluate, save and publish the three voltage models.

    Each run is saved to its own folder under ``model_root`` and published
    (marked complete) only after all three models and the metrics are
    saved, so an interrupted run never replaces the previous one.  The
    metrics text file ``<model_root>/model_results.txt`` is overwritten
    last.  Fails when the input is missing or has no complete rows.
    """
    rows = kept_rows(tables.job_input(spark, readings), seed, partitions)
    try:
        return train_on(rows, model_root)
    finally:
        rows.unpersist()


def kept_rows(raw: DataFrame, seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """The split and model columns of :func:`model_rows`, persisted: one scan
    serves both sets and everything that is done with them."""
    rows = model_rows(raw, seed, partitions).select("split", *S.MODEL_COLUMNS)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def train_on(rows: DataFrame, model_root: str) -> TrainingResult:
    """The training job on rows that :func:`kept_rows` has read."""
    spark = rows.sparkSession
    train = models.assemble_features(_train(rows))
    n_train = train.count()
    if n_train == 0:
        raise tables.EmptyInputError("the input has no complete training rows")
    fitted = models.fit_models(train)
    store = models.ModelStore(spark, model_root)
    run = store.new_run()
    for name, model in fitted.items():
        store.save_model(run, name, model)
    scored = models.score_all(_test(rows), fitted)
    result = metrics.compare_models(scored, S.LABEL, S.PREDICTION_COLUMNS).collect()
    by_name = {r["model"]: r for r in result}
    table = [
        (
            n,
            by_name[n]["rmse"] if n in by_name else None,
            by_name[n]["mae"] if n in by_name else None,
            by_name[n]["r2"] if n in by_name else None,
            n_train,
            by_name[n]["n"] if n in by_name else 0,
        )
        for n in S.MODEL_NAMES
    ]
    spark.createDataFrame(table, METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{run}/metrics"
    )
    store.complete(run)
    sinks.write_metrics_report(
        spark, [t[:4] for t in table], f"{model_root.rstrip('/')}/model_results.txt"
    )
    return TrainingResult(run, fitted, table)


def _model_root(spark: SparkSession, tables_dir: str) -> str:
    import hashlib

    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_dir(spark, f"models-{tag}")


def latest_run(
    spark: SparkSession, tables_dir: str, rows: DataFrame | None = None
) -> tuple[models.ModelStore, str]:
    """The latest completed training run over these tables in this
    session's model folder; a training run is made first if none exists,
    on ``rows`` where the caller has them from :func:`kept_rows`."""
    root = _model_root(spark, tables_dir)
    store = models.ModelStore(spark, root)
    run = store.latest()
    if run is None and rows is not None:
        run = train_on(rows, root).run
    elif run is None:
        run = train_job(spark, tables.table_path(tables_dir, "meter_readings"), root).run
    return store, run


def run_metrics(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{run}/metrics")


def model_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the training job into this session's model folder for these
    tables (the run prediction then uses); return its metrics."""
    root = _model_root(spark, tables_dir)
    result = train_job(spark, tables.table_path(tables_dir, "meter_readings"), root)
    return run_metrics(spark, result.run)


def metrics_report_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, let the job overwrite its metrics text file, and return the
    file's lines with their numbers."""
    root = work_dir(spark, "models")
    path = f"{root}/model_results.txt"
    fs.make_dirs(spark, root)
    fs.write_small_text(spark, path, "an older report\nwith other lines\n")
    train_job(spark, tables.table_path(tables_dir, "meter_readings"), root)
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")
    )
    from pyspark.sql import Window

    return lines.select(
        F.row_number().over(Window.orderBy("_id")).cast("int").alias("line_no"),
        F.regexp_extract("line", r"^(\S+) - ", 1).alias("model"),
        "line",
    )


def feature_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete lines with their dense feature array and label."""
    rows = _rows(spark, tables_dir)
    assembled = models.features_as_array(models.assemble_features(rows))
    return assembled.select(*S.LINE_KEYS, "features", F.col(S.LABEL).alias("label"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, hash and 'train'/'test' label of every distinct complete line."""
    return _rows(spark, tables_dir).select(*S.LINE_KEYS, "u", "split")


def sampled_lines(raw: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """The keyed sample of ``n`` distinct complete lines, with ``u``.

    Only lines of a low hash are tested for completeness and cast.  Where
    they hold too few complete ones, the bound is raised, up to all lines.
    """
    share = 8 * n / max(1, raw.count())
    while True:
        # A line without a key has no hash and comes first.
        low = F.coalesce(key_hash(seed, *S.LINE_KEYS), F.lit(0)) < int(share * 2**32)
        sample = sampling.keyed_sample(complete_lines(raw.filter(low) if share < 1 else raw), n, seed)
        if share >= 1 or sample.count() >= n:
            return sample
        share *= 16


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The first n distinct complete lines by (u, file_id, line_no)."""
    rows = sampled_lines(tables.read_raw_readings(spark, tables_dir), n)
    return rows.select(*S.LINE_KEYS, "u", *S.MODEL_COLUMNS)


def random_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """randomSplit([0.8, 0.2], seed 42) of the distinct complete lines."""
    rows = _rows(spark, tables_dir).select(*S.LINE_KEYS, *S.MODEL_COLUMNS)
    return sampling.random_split(rows, (0.8, 0.2), SEED)


def bernoulli_sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct complete line kept with probability min(1, 500/count)."""
    rows = _rows(spark, tables_dir).select(*S.LINE_KEYS, *S.MODEL_COLUMNS)
    return sampling.bernoulli_sample(rows, 500, SEED)


def fit_linear(rows: DataFrame):
    """The linear model fitted on the training split of ``rows``, and the
    number of training rows.  The assembled training rows are persisted
    for the fit's passes and released afterwards."""
    train = (
        models.assemble_features(_train(rows))
        .select("features", S.LABEL)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n_train = train.count()
        model = models.linear_regression().fit(train)
    finally:
        train.unpersist()
    return model, n_train


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the linear model, with n_train."""
    rows = _rows(spark, tables_dir)
    model, n_train = fit_linear(rows)
    terms = [(t, c, n_train) for t, c in models.linear_terms(model)]
    return spark.createDataFrame(terms, "term string, coefficient double, n_train bigint")


def _linear_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    model, _ = fit_linear(rows)
    return models.score(_test(rows), model)


def linear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holdout line with the linear model's prediction."""
    return _linear_scored(spark, tables_dir).select(*S.LINE_KEYS, S.LABEL, "prediction")


def prediction_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear holdout predictions under their published column names."""
    scored = linear_score(spark, tables_dir)
    return models.prediction_columns(scored, predictions={"prediction": "predicted_voltage_lr"})


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = linear_score(spark, tables_dir)
    return s.agg(metrics.rmse(S.LABEL, "prediction").alias("rmse"), F.count(F.lit(1)).alias("n"))


def holdout_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = linear_score(spark, tables_dir)
    return s.agg(metrics.mae(S.LABEL, "prediction").alias("mae"), F.count(F.lit(1)).alias("n"))


def holdout_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = linear_score(spark, tables_dir)
    return s.agg(metrics.r2(S.LABEL, "prediction").alias("r2"), F.count(F.lit(1)).alias("n"))


def holdout_metrics_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the global linear model for each meter."""
    scored = _linear_scored(spark, tables_dir)
    return scored.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"),
        metrics.rmse(S.LABEL, "prediction").alias("rmse"),
        metrics.mae(S.LABEL, "prediction").alias("mae"),
        metrics.r2(S.LABEL, "prediction").alias("r2"),
    )


def per_meter_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares voltage model per meter over its training lines."""
    return regression.ols_by_group(_train(_rows(spark, tables_dir)), ["meter_id"])


def _tree_fit(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    # Both sets come from one scan: the compact model rows are kept for the fit.
    rows = _rows(spark, tables_dir).select("split", *S.MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = models.assemble_features(_train(rows))
        model = models.fit_model(train, name)
        mean_label = train.agg(F.avg(S.LABEL)).first()[0]
        scored = models.score(_test(rows), model).agg(
            metrics.rmse(S.LABEL, S.PREDICTION_COLUMNS[name]).alias("holdout_rmse"),
            F.sqrt(F.avg(F.pow(F.col(S.LABEL) - F.lit(mean_label), 2))).alias("baseline_rmse"),
        )
        return model, spark.createDataFrame(scored.collect(), scored.schema)  # one row
    finally:
        rows.unpersist()


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest of 20 depth-5 trees: holdout RMSE beside the mean baseline."""
    model, out = _tree_fit(spark, tables_dir, "RandomForestRegressor")
    return out.select(
        F.lit(model.getNumTrees).cast("int").alias("n_trees"),
        F.lit(model.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        "holdout_rmse",
        "baseline_rmse",
    )


def gbt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 boosting rounds of depth 5: holdout RMSE beside the mean baseline."""
    model, out = _tree_fit(spark, tables_dir, "GBTRegressor")
    return out.select(
        F.lit(len(model.trees)).cast("int").alias("n_rounds"),
        F.lit(model.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        "holdout_rmse",
        "baseline_rmse",
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the latest completed run's three models."""
    rows = kept_rows(tables.read_raw_readings(spark, tables_dir))
    try:
        store, run = latest_run(spark, tables_dir, rows)
        scored = models.score_all(_test(rows), store.load(run))
        compared = metrics.compare_models(scored, S.LABEL, S.PREDICTION_COLUMNS)
        return spark.createDataFrame(compared.collect(), compared.schema)  # one row per model
    finally:
        rows.unpersist()


def model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the three models under a new run, load them back and
    compare both versions' holdout predictions."""
    root = work_dir(spark, "models")
    rows = kept_rows(tables.job_input(spark, tables.table_path(tables_dir, "meter_readings")))
    try:
        result = train_on(rows, root)
        compared = _reload_differences(_test(rows), result.models, models.ModelStore(spark, root).load(result.run))
        return spark.createDataFrame(compared.collect(), compared.schema)  # one row per model
    finally:
        rows.unpersist()


def _reload_differences(rows: DataFrame, fitted: dict, loaded: dict) -> DataFrame:
    # Both versions score in one projection: the loaded models write to
    # their own columns, so no join is needed to compare them.
    renamed = [
        loaded[n].copy({loaded[n].predictionCol: f"{S.PREDICTION_COLUMNS[n]}_loaded"})
        for n in S.MODEL_NAMES
    ]
    stages = [models.feature_assembler()] + [fitted[n] for n in S.MODEL_NAMES] + renamed
    both = PipelineModel(stages).transform(rows)
    structs = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.abs(F.col(col) - F.col(f"{col}_loaded"))).alias("max_abs_diff"),
        )
        for name, col in S.PREDICTION_COLUMNS.items()
    ]
    return both.agg(F.array(*structs).alias("m")).select(F.inline("m"))


# Reference SQL (DuckDB, tables as views).  The linear model is restated as
# the solution of the normal equations, built from population covariances
# and solved by Cramer's rule.
def _det3(m):
    return (
        f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]})) "
        f"- ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]})) "
        f"+ ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))"
    )


def _ols_sql(rows: str, by: str = "") -> str:
    f = ["global_active_power", "global_reactive_power", "global_intensity"]
    cov = [[f"c{min(i, j)}{max(i, j)}" for j in range(3)] for i in range(3)]
    rhs = ["y0", "y1", "y2"]
    det = _det3(cov)
    coefs = []
    for k in range(3):
        m = [[rhs[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        coefs.append(f"{_det3(m)} / {det}")
    stats = ", ".join(
        [f"covar_pop({f[i]}, {f[j]}) AS c{i}{j}" for i in range(3) for j in range(i, 3)]
        + [f"covar_pop({f[i]}, voltage) AS y{i}" for i in range(3)]
        + [f"avg({f[i]}) AS m{i}" for i in range(3)]
    )
    sel_by = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (
        f"WITH s AS (SELECT {sel_by}count(*) AS n_train, avg(voltage) AS my, {stats} FROM ({rows}) t{group}), "
        f"c AS (SELECT {sel_by}n_train, my, m0, m1, m2, c00 * c11 * c22 AS scale, {det} AS det, "
        f"{coefs[0]} AS b0, {coefs[1]} AS b1, {coefs[2]} AS b2 FROM s) "
        f"SELECT {sel_by}n_train, det, scale, my - b0 * m0 - b1 * m1 - b2 * m2 AS intercept, b0, b1, b2 FROM c"
    )


_MODEL_ROWS = _q.MODEL_ROWS
_TRAIN_ROWS = f"SELECT * FROM ({_MODEL_ROWS}) r WHERE u % 100 < 80"
_TEST_ROWS = f"SELECT * FROM ({_MODEL_ROWS}) r WHERE u % 100 >= 80"
_COEFS = _ols_sql(_TRAIN_ROWS)

TRAIN_TEST_SPLIT_SQL = (
    "SELECT file_id, line_no, u, CASE WHEN u % 100 < 80 THEN 'train' ELSE 'test' END AS split "
    f"FROM ({_MODEL_ROWS}) r"
)
SAMPLE_ROWS_SQL = (
    "SELECT file_id, line_no, u, global_active_power, global_reactive_power, global_intensity, voltage "
    f"FROM ({_MODEL_ROWS}) r ORDER BY u, file_id, line_no LIMIT 500"
)
FEATURE_ASSEMBLY_SQL = (
    "SELECT file_id, line_no, [global_active_power, global_reactive_power, global_intensity] AS features, "
    f"voltage AS label FROM ({_MODEL_ROWS}) r"
)
LINEAR_FIT_SQL = (
    f"WITH k AS ({_COEFS}) "
    "SELECT 'intercept' AS term, intercept AS coefficient, n_train FROM k UNION ALL "
    "SELECT 'global_active_power', b0, n_train FROM k UNION ALL "
    "SELECT 'global_reactive_power', b1, n_train FROM k UNION ALL "
    "SELECT 'global_intensity', b2, n_train FROM k"
)
_LINEAR_SCORED = (
    f"SELECT t.file_id, t.line_no, t.meter_id, t.voltage, k.intercept + k.b0 * t.global_active_power "
    f"+ k.b1 * t.global_reactive_power + k.b2 * t.global_intensity AS prediction "
    f"FROM ({_TEST_ROWS}) t CROSS JOIN ({_COEFS}) k"
)
LINEAR_SCORE_SQL = f"SELECT file_id, line_no, voltage, prediction FROM ({_LINEAR_SCORED}) s"
PREDICTION_COLUMNS_SQL = (
    f"SELECT file_id, line_no, voltage AS actual_voltage, prediction AS predicted_voltage_lr "
    f"FROM ({_LINEAR_SCORED}) s"
)
HOLDOUT_RMSE_SQL = f"SELECT sqrt(avg(pow(voltage - prediction, 2))) AS rmse, count(*) AS n FROM ({_LINEAR_SCORED}) s"
HOLDOUT_MAE_SQL = f"SELECT avg(abs(voltage - prediction)) AS mae, count(*) AS n FROM ({_LINEAR_SCORED}) s"
HOLDOUT_R2_SQL = (
    "SELECT 1 - avg(pow(voltage - prediction, 2)) / nullif(var_pop(voltage), 0) AS r2, count(*) AS n "
    f"FROM ({_LINEAR_SCORED}) s"
)
HOLDOUT_METRICS_PER_METER_SQL = (
    "SELECT meter_id, count(*) AS n, sqrt(avg(pow(voltage - prediction, 2))) AS rmse, "
    "avg(abs(voltage - prediction)) AS mae, "
    "1 - avg(pow(voltage - prediction, 2)) / nullif(var_pop(voltage), 0) AS r2 "
    f"FROM ({_LINEAR_SCORED}) s GROUP BY meter_id"
)
PER_METER_LINEAR_MODELS_SQL = (
    "SELECT meter_id, intercept, b0 AS coef_active_power, b1 AS coef_reactive_power, "
    f"b2 AS coef_intensity, n_train FROM ({_ols_sql(_TRAIN_ROWS, 'meter_id')}) k "
    "WHERE n_train >= 4 AND scale > 0 AND det / scale > 1e-10"
)
