"""Voltage models: features, estimators, scoring and a run store.

The three regressors are MLlib estimators with every parameter made
explicit, including fixed seeds so tree models are reproducible for a
given partitioning.  Scoring chains the fitted models
in one ``PipelineModel`` whose stages write different prediction
columns, so one pass yields every model's prediction beside the actual
value, without joins and without a Python worker.

Trees see a feature only through its bins, and with squared loss a bin
combination (a cell) only through its number of rows and their mean label.
So the tree models are fitted on weighted cells instead of single rows: two
passes over the rows give the cells, and the many passes that growing trees
takes are over those alone (see :func:`cells`).  Least squares depend on the
rows only through their means and covariances, so the linear model is fitted
on a few weighted rows that share these (see :func:`moment_rows`).

Fitted models are saved per run under ``<root>/runs/<run_id>/``.  A run
is published only by writing its completion marker after all three
models (and its metrics) are saved; loaders take the latest completed
run, so a stopped or failed training run never replaces a good one.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.sources import fs

# Seeds of the two tree models, fixed so repeated fits agree.
RANDOM_FOREST_SEED = -7496606394971529378
GBT_SEED = -2650915149759148130


def assemble_features(
    df: DataFrame, features: Sequence[str] = S.FEATURES, output: str = "features"
) -> DataFrame:
    """Pack the feature columns, in order and unscaled, into a vector.

    Rows must be complete first (see ``drop_incomplete``): the assembler
    rejects NULL.
    """
    return feature_assembler(features, output).transform(df)


def feature_assembler(features: Sequence[str] = S.FEATURES, output: str = "features"):
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by a dense array<double> of the same values."""
    return df.withColumn(col, vector_to_array(F.col(col), "float64"))


def linear_regression(label: str = S.LABEL, prediction: str = "prediction", **params):
    """Ordinary least squares with an intercept and no penalty."""
    p = dict(
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        solver="auto",
        loss="squaredError",
        maxIter=100,
        tol=1e-6,
        aggregationDepth=2,
    )
    p.update(params)
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol=prediction, **p)


def random_forest(label: str = S.LABEL, prediction: str = "prediction", **params):
    """Mean of 20 bootstrapped variance trees of depth 5."""
    p = dict(
        numTrees=20,
        maxDepth=5,
        maxBins=32,
        impurity="variance",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="auto",
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=RANDOM_FOREST_SEED,
    )
    p.update(params)
    return RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol=prediction, **p
    )


def gbt(label: str = S.LABEL, prediction: str = "prediction", **params):
    """20 rounds of depth-5 boosted trees, step 0.1, squared loss."""
    p = dict(
        maxIter=20,
        stepSize=0.1,
        lossType="squared",
        maxDepth=5,
        maxBins=32,
        impurity="variance",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=GBT_SEED,
    )
    p.update(params)
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol=prediction, **p)


ESTIMATORS = {
    "LinearRegression": linear_regression,
    "RandomForestRegressor": random_forest,
    "GBTRegressor": gbt,
}
MODEL_CLASSES = {
    "LinearRegression": LinearRegressionModel,
    "RandomForestRegressor": RandomForestRegressionModel,
    "GBTRegressor": GBTRegressionModel,
}


#: Features whose correlation matrix is closer to singular count as dependent.
MAX_CONDITION = 1e8
#: Parts of a cell that a forest's bootstrap draws one by one.
BOOTSTRAP_PARTS = 64
#: Rows from which bins are chosen; MLlib's trees choose theirs from 10,000.
BIN_SAMPLE = 100_000


def feature_columns(train: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Assembled rows as plain columns: ``x0``, ``x1`` and so on, then the label.

    Columns that were assembled and are still there are taken as they are,
    which is much faster than unpacking a vector for every row.
    """
    attributes = train.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = [a.get("name") for a in sorted(attributes.get("numeric", []), key=lambda a: a["idx"])]
    if names and set(names) <= set(train.columns):
        return train.select(*[F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(names)], label)
    size = len(names) or len(train.first()["features"])
    rows = train.select(vector_to_array("features").alias("x"), label)
    return rows.select(*[F.col("x")[i].alias(f"x{i}") for i in range(size)], label)


def moment_rows(train: DataFrame, label: str = S.LABEL) -> DataFrame | None:
    """A few weighted rows with the count, means and covariances of all assembled rows.

    Least squares on them give the coefficients of all rows.  None where the
    features depend on each other, a column is constant or a value is infinite:
    there rounding would decide the result.
    """
    rows = feature_columns(train, label)
    columns, k = rows.columns, len(rows.columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariances = [F.covar_pop(columns[i], columns[j]) for i, j in pairs]
    n, *found = rows.agg(F.count("*"), *[F.avg(c) for c in columns], *covariances).first()
    if n == 0 or not np.isfinite(np.array(found, dtype=float)).all():
        return None
    means, covariance = np.array(found[:k]), np.zeros((k, k))
    for (i, j), value in zip(pairs, found[k:], strict=True):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance))
    if not spread.all():
        return None
    correlation = covariance / np.outer(spread, spread)
    if np.linalg.cond(correlation[:-1, :-1]) > MAX_CONDITION:
        return None
    # Two rows on each main axis, at equal distances from the mean.
    sizes, axes = np.linalg.eigh(correlation)
    steps = (axes * np.sqrt(k * np.maximum(sizes, 0))).T * spread
    points = np.concatenate([means + steps, means - steps])
    table = [(Vectors.dense(p[:-1]), float(p[-1]), n / len(points)) for p in points]
    return train.sparkSession.createDataFrame(table, ["features", label, "weight"]).coalesce(1)


def bin_values(features: DataFrame, bins: int) -> list[list[float]]:
    """At most ``bins`` values of each column, ascending, that stand for its bins.

    A column with few values keeps them all; otherwise each value stands for
    about the same number of rows.
    """
    rows = features.sample(min(1.0, BIN_SAMPLE / max(1, features.count())), GBT_SEED).persist()
    try:
        few = rows.select([F.collect_set(c).alias(c) for c in features.columns]).first()
        shares = rows.approxQuantile(features.columns, [(i + 0.5) / bins for i in range(bins)], 0.0)
    finally:
        rows.unpersist()
    chosen = [found if len(found) <= bins else share for found, share in zip(few, shares, strict=True)]
    return [sorted({v for v in values if math.isfinite(v)}) or [0.0] for values in chosen]


def cells(train: DataFrame, label: str = S.LABEL, bins: int = 32, parts: int = 1) -> DataFrame:
    """Assembled rows by cell: ``features``, the mean label and ``weight``, the number of rows.

    Each feature takes the nearest of the values that stand for its bins.
    Trees split halfway between neighbouring values, which is where bins
    end, so a tree grown on cells treats every row as it treated the row's
    cell.  With ``parts``, the rows of a cell are dealt at random into so many.
    """
    rows = feature_columns(train, label)
    x = rows.columns[:-1]
    values = bin_values(rows.select(x), bins)
    # A bin includes its upper end, a bucket does not.
    ends = [[math.nextafter((a + b) / 2, math.inf) for a, b in zip(v, v[1:])] for v in values]
    bucket = Bucketizer(
        splitsArray=[[-math.inf, *e, math.inf] if e else [-math.inf, 0.0, math.inf] for e in ends],
        inputCols=x,
        outputCols=[f"{c}_bin" for c in x],
    )
    part = F.floor(F.rand(RANDOM_FOREST_SEED) * parts) if parts > 1 else F.lit(0)
    features = [
        F.array(*map(F.lit, v))[F.least(F.col(f"{c}_bin").cast("int"), F.lit(len(v) - 1))] for c, v in zip(x, values)
    ]
    return (
        bucket.transform(rows)
        .withColumn("part", part)
        .groupBy(*bucket.getOutputCols(), "part")
        .agg(F.avg(label).alias(label), F.count("*").cast("double").alias("weight"))
        .select(array_to_vector(F.array(*features)).alias("features"), label, "weight")
    )


def merged_cells(parts: DataFrame, label: str = S.LABEL) -> DataFrame:
    """The whole cells of those that :func:`cells` has dealt into parts."""
    weight = F.sum("weight")
    return (
        parts.groupBy(vector_to_array("features").alias("x"))
        .agg((F.sum(F.col(label) * F.col("weight")) / weight).alias(label), weight.alias("weight"))
        .select(array_to_vector("x").alias("features"), label, "weight")
    )


def fit_model(train: DataFrame, name: str, label: str = S.LABEL, **params) -> Transformer:
    """Fit one of the three models on assembled rows (``features``, label).

    Its prediction column is the model's published name, e.g.
    ``predicted_voltage_lr``.  The linear model is fitted on
    :func:`moment_rows` where there are any.  Tree models are fitted on :func:`cells`; a
    forest's bootstrap draws parts of cells, each a random share of its rows.
    """
    est = _estimator(name, label, **params)
    if name == "LinearRegression":
        few = moment_rows(train, label)
        return est.fit(train) if few is None else est.setWeightCol("weight").fit(few)
    parts = cells(train, label, est.getMaxBins(), BOOTSTRAP_PARTS if name == "RandomForestRegressor" else 1)
    return _fit_on_cells(est, parts)


def fit_models(train: DataFrame, names: Sequence[str] = S.MODEL_NAMES, label: str = S.LABEL) -> dict[str, Transformer]:
    """Fit several models on the same assembled rows, as :func:`fit_model` does each.

    The tree models share their cells, so the rows are grouped once for both.
    """
    fitted = {name: fit_model(train, name, label) for name in names if name == "LinearRegression"}
    trees = {name: _estimator(name, label) for name in names if name not in fitted}
    if trees:
        bins = next(iter(trees.values())).getMaxBins()
        parts = cells(train, label, bins, BOOTSTRAP_PARTS).persist()
        try:
            whole = merged_cells(parts, label)
            # The forest comes last, as fitting it releases the parts.
            for name in sorted(trees, key="RandomForestRegressor".__eq__):
                fitted[name] = _fit_on_cells(trees[name], parts if name == "RandomForestRegressor" else whole)
        finally:
            parts.unpersist()
    return {name: fitted[name] for name in names}


def _estimator(name: str, label: str, **params):
    return ESTIMATORS[name](label=label, prediction=S.PREDICTION_COLUMNS[name], **params)


def _fit_on_cells(est, grouped: DataFrame) -> Transformer:
    grouped = grouped.persist()  # a fit reads its rows more than once
    try:
        # The cells are few, so each pass over them takes few tasks.
        return est.setWeightCol("weight").fit(grouped.coalesce(8 if isinstance(est, RandomForestRegressor) else 1))
    finally:
        grouped.unpersist()


def score(df: DataFrame, model: Transformer, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Append one model's prediction to every (complete) row."""
    return PipelineModel([feature_assembler(features), model]).transform(df).drop("features")


def score_all(
    df: DataFrame, models: Mapping[str, Transformer], features: Sequence[str] = S.FEATURES
) -> DataFrame:
    """Append every model's prediction, one row per input row.

    The models run as stages of one pipeline, each writing its own column,
    so the plan is a single projection: no join and no shuffle.
    """
    stages = [feature_assembler(features)] + [models[n] for n in S.MODEL_NAMES if n in models]
    return PipelineModel(stages).transform(df).drop("features")


def prediction_columns(
    scored: DataFrame,
    label: str = S.LABEL,
    keys: Sequence[str] = S.LINE_KEYS,
    predictions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project a scored table to keys, ``actual_voltage`` and predictions.

    ``predictions`` maps a column of ``scored`` to its published name,
    e.g. {'prediction': 'predicted_voltage_lr'}; by default every
    published prediction column present is kept.
    """
    if predictions is None:
        predictions = {
            c: c for c in S.PREDICTION_COLUMNS.values() if c in scored.columns
        }
    return scored.select(
        *keys,
        F.col(label).alias("actual_voltage"),
        *[F.col(src).alias(dst) for src, dst in predictions.items()],
    )


def join_predictions(frames: Sequence[DataFrame], on: str = "actual_voltage") -> DataFrame:
    """Inner-join per-model prediction tables on a shared column.

    This is a join on values: when ``on`` is not unique, a value seen k
    times in each table yields k³ rows and pairs predictions of different
    readings.  Prefer ``score_all``, which keeps one row per reading.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on, "inner")
    return out


def linear_terms(model: LinearRegressionModel, features: Sequence[str] = S.FEATURES):
    """(term, coefficient) pairs of a fitted linear model, intercept first."""
    terms = [("intercept", float(model.intercept))]
    terms += [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return terms


class ModelStore:
    """Runs of fitted models under one root folder.

    Layout: ``<root>/runs/<run_id>/<model name>/`` for each model,
    ``<root>/runs/<run_id>/metrics/`` and the marker
    ``<root>/runs/<run_id>/_COMPLETE``.  Run ids sort by start time.
    """

    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def runs_dir(self) -> str:
        return f"{self.root}/runs"

    def new_run(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.runs_dir}/{stamp}-{uuid.uuid4().hex[:8]}"

    def save_model(self, run: str, name: str, model: Transformer) -> str:
        path = f"{run}/{name}"
        model.write().overwrite().save(path)
        return path

    def complete(self, run: str) -> None:
        """Publish a run; call only after every model is saved."""
        missing = [n for n in S.MODEL_NAMES if not fs.exists(self.spark, f"{run}/{n}")]
        if missing:
            raise RuntimeError(f"run {run} lacks models {missing}")
        fs.write_small_text(self.spark, f"{run}/{self.MARKER}", "complete\n")

    def completed_runs(self) -> list[str]:
        runs = []
        for name in fs.list_names(self.spark, self.runs_dir):
            path = f"{self.runs_dir}/{name}"
            if fs.exists(self.spark, f"{path}/{self.MARKER}"):
                runs.append(path)
        return sorted(runs)

    def latest(self) -> str | None:
        runs = self.completed_runs()
        return runs[-1] if runs else None

    def load(self, run: str | None = None) -> dict[str, Transformer]:
        run = run or self.latest()
        if run is None:
            raise FileNotFoundError(f"no completed model run under {self.root}")
        return {n: MODEL_CLASSES[n].load(f"{run}/{n}") for n in S.MODEL_NAMES}
