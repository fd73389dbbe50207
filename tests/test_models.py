import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators import models, regression
from gridlens.plans import training
from gridlens.sources import tables


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    result = training.train_job(spark, tables.table_path(small_dir, "meter_readings"), root)
    return root, result


def test_training_publishes_a_complete_run(spark, trained):
    root, result = trained
    store = models.ModelStore(spark, root)
    assert store.latest() == result.run
    names = [m[0] for m in result.metrics]
    assert names == list(S.MODEL_NAMES)
    lines = open(f"{root}/model_results.txt").read().splitlines()
    assert [line.split(" - ")[0] for line in lines] == names
    variance = [m[1] ** 2 / (1 - m[3]) for m in result.metrics]
    assert max(variance) - min(variance) < 1e-6 * max(variance)


def test_tree_models_beat_the_mean(spark, small_dir, trained):
    _, result = trained
    rows = training.model_rows(tables.read_raw_readings(spark, small_dir))
    train_mean = rows.filter("split = 'train'").agg(F.avg("voltage")).first()[0]
    test = rows.filter("split = 'test'")
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("voltage") - F.lit(train_mean), 2)))).first()[0]
    by = {m[0]: m for m in result.metrics}
    assert by["RandomForestRegressor"][1] < baseline
    assert by["GBTRegressor"][1] < baseline


def test_saved_parameters(spark, trained):
    root, result = trained
    loaded = models.ModelStore(spark, root).load(result.run)
    rf = loaded["RandomForestRegressor"]
    gbt = loaded["GBTRegressor"]
    assert rf.getNumTrees == 20 and rf.getOrDefault("maxDepth") == 5
    assert rf.getOrDefault("seed") == models.RANDOM_FOREST_SEED
    assert len(gbt.trees) == 20 and gbt.getOrDefault("stepSize") == 0.1
    assert gbt.getOrDefault("seed") == models.GBT_SEED


def test_incomplete_run_is_never_loaded(spark, trained):
    root, result = trained
    store = models.ModelStore(spark, root)
    stopped = store.new_run()
    store.save_model(stopped, "LinearRegression", result.models["LinearRegression"])
    assert store.latest() == result.run
    with pytest.raises(RuntimeError):
        store.complete(stopped)


def test_score_all_is_one_projection(spark, small_dir, trained):
    _, result = trained
    rows = training.model_rows(tables.read_raw_readings(spark, small_dir)).filter("split = 'test'")
    scored = models.score_all(rows, result.models)
    assert scored.count() == rows.count()
    plan = scored.select("predicted_voltage_lr")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_linear_model_solves_least_squares(spark, small_dir):
    rows = training.model_rows(tables.read_raw_readings(spark, small_dir))
    model, n = training.fit_linear(rows)
    data = np.array(rows.filter("split = 'train'").select(*S.FEATURES, S.LABEL).collect(), dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :3]])
    beta, *_ = np.linalg.lstsq(x, data[:, 3], rcond=None)
    got = np.array([t[1] for t in models.linear_terms(model)])
    assert n == len(data)
    assert np.allclose(got, beta, rtol=1e-5, atol=1e-6)


def test_value_join_multiplies_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 3.0)], "actual_voltage double, p double")
    frames = [df.withColumnRenamed("p", f"p{i}") for i in range(3)]
    assert models.join_predictions(frames).count() == 2 ** 3 + 1


def test_ols_by_group(spark):
    rng = np.random.default_rng(5)
    rows = []
    for meter, n in ((1, 3000), (2, 40), (3, 3)):
        x = rng.normal(size=(n, 3))
        y = 230 + x @ np.array([1.5, -2.0, 0.25]) + rng.normal(scale=0.01, size=n)
        rows += [(meter, *map(float, x[i]), float(y[i])) for i in range(n)]
    # Meter 4: intensity is exactly twice the active power, so the features are dependent.
    for i in range(50):
        a = float(i % 7)
        rows.append((4, a, float(i % 3), 2 * a, 230.0 + a))
    df = spark.createDataFrame(rows, "meter_id long, global_active_power double, global_reactive_power double, global_intensity double, voltage double")
    got = {r.meter_id: r for r in regression.ols_by_group(df, ["meter_id"]).collect()}
    assert set(got) == {1, 2}
    for m in (1, 2):
        sub = np.array([r[1:] for r in rows if r[0] == m])
        x = np.column_stack([np.ones(len(sub)), sub[:, :3]])
        beta, *_ = np.linalg.lstsq(x, sub[:, 3], rcond=None)
        r = got[m]
        assert np.allclose(
            [r.intercept, r.coef_active_power, r.coef_reactive_power, r.coef_intensity], beta, rtol=1e-6, atol=1e-8)


def test_trees_on_cells_equal_trees_on_rows(spark):
    # Features with few values: their bins are the values, however the rows are grouped.
    rng = np.random.default_rng(5)
    x = rng.integers(0, [12, 9, 5], (4000, 3)).astype(float)
    y = 230 + x @ [1.0, -0.5, 2.0] + (x[:, 0] > 6) * x[:, 1] + rng.normal(0, 1, len(x))
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], ", ".join(f"{c} double" for c in S.MODEL_COLUMNS))
    train = models.assemble_features(rows).select("features", S.LABEL).persist()
    cells = models.cells(train)
    assert cells.count() == len(np.unique(x, axis=0))
    assert cells.agg(F.sum("weight")).first()[0] == len(x)
    by_rows = models.gbt(prediction="by_rows").fit(train)
    both = by_rows.transform(models.fit_model(train, "GBTRegressor").transform(train))
    assert both.agg(F.max(F.abs(F.col("by_rows") - F.col("predicted_voltage_gbt")))).first()[0] < 1e-9


def test_cells_are_bounded_and_end_where_trees_split(spark):
    rows = spark.range(50_000).select(*[(F.rand(i) * 10 ** i).alias(c) for i, c in enumerate(S.FEATURES)], F.rand(9).alias(S.LABEL))
    rows = rows.unionByName(rows.limit(1).withColumn(S.FEATURES[0], F.lit(float("inf"))))
    train = models.assemble_features(rows).select("features", S.LABEL).persist()
    cells = models.cells(train, bins=8).persist()
    assert 400 < cells.count() <= 8**3
    assert cells.agg(F.sum("weight")).first()[0] == 50_001
    values = sorted({r["features"][0] for r in cells.collect()})
    assert len(values) == 8 and max(values) < 1
    middle = (values[3] + values[4]) / 2
    below = rows.filter(F.col(S.FEATURES[0]) <= middle).count()
    assert sum(r["weight"] for r in cells.collect() if r["features"][0] <= middle) == below


def test_models_fitted_together_share_their_cells(spark):
    rows = spark.range(5_000).select(*[F.floor(F.rand(i) * 9).cast("double").alias(c) for i, c in enumerate(S.FEATURES)])
    rows = rows.withColumn(S.LABEL, 230 + F.col(S.FEATURES[0]) - 2 * F.col(S.FEATURES[1]) + F.rand(9)).persist()
    train = models.assemble_features(rows).select("features", S.LABEL)

    def listed(cells):
        return sorted((*r["features"], r["weight"], round(r[S.LABEL], 6)) for r in cells.collect())

    assert listed(models.merged_cells(models.cells(train, parts=8))) == listed(models.cells(train))
    fitted = models.fit_models(train)
    assert list(fitted) == list(S.MODEL_NAMES)
    alone = models.fit_model(train, "GBTRegressor").transform(train).withColumnRenamed("predicted_voltage_gbt", "alone")
    both = fitted["GBTRegressor"].transform(alone)
    assert both.agg(F.max(F.abs(F.col("alone") - F.col("predicted_voltage_gbt")))).first()[0] < 1e-6


def test_linear_model_on_moments_equals_that_on_rows(spark):
    rows = spark.range(5_000).select(*[(F.rand(i) * 3 ** i).alias(c) for i, c in enumerate(S.FEATURES)])
    rows = rows.withColumn(S.LABEL, 240 + 3 * F.col(S.FEATURES[0]) - F.col(S.FEATURES[2]) / 2 + F.rand(9)).persist()
    train = models.assemble_features(rows)
    few = models.moment_rows(train)
    assert few.count() == 8 and abs(few.agg(F.sum("weight")).first()[0] - 5_000) < 1e-6
    by_rows, fitted = models.linear_regression().fit(train), models.fit_model(train, "LinearRegression")
    assert np.allclose(fitted.coefficients.toArray(), by_rows.coefficients.toArray(), rtol=1e-8, atol=1e-9)
    assert abs(fitted.intercept - by_rows.intercept) < 1e-8
    # The columns are still there, so no vector is unpacked row by row.
    assert "UDF" not in models.feature_columns(train)._jdf.queryExecution().optimizedPlan().toString()
    unpacked = models.feature_columns(train.select("features", S.LABEL))
    assert unpacked.exceptAll(models.feature_columns(train)).isEmpty()
    dependent = models.assemble_features(rows.withColumn(S.FEATURES[1], 2 * F.col(S.FEATURES[0])))
    assert models.moment_rows(dependent) is None


def test_comparing_models_reads_the_readings_once(spark, small_dir, monkeypatch):
    reads, model_rows = [], training.model_rows
    monkeypatch.setattr(training, "model_rows", lambda *a: reads.append(a) or model_rows(*a))
    compared = training.model_comparison(spark, f"{small_dir}/.")  # a path of its own has no models yet
    assert [r["model"] for r in compared.collect()] == list(S.MODEL_NAMES)
    assert len(reads) == 1
