import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from gridlens.operators import metrics, sampling
from gridlens.plans import training
from tests.rows import raw


def _keys(spark, n=2000):
    return spark.range(n).select(
        F.floor(F.col("id") / 7).alias("file_id"), (F.col("id") % 7).cast("int").alias("line_no")
    )


def test_keyed_split_is_partition_independent(spark):
    df = _keys(spark)
    runs = []
    for parts in (1, 4, 8):
        s = sampling.keyed_split(df.repartition(parts))
        runs.append(sorted((r.file_id, r.line_no, r.split) for r in s.collect()))
    assert runs[0] == runs[1] == runs[2]
    labels = [r[2] for r in runs[0]]
    assert len(labels) == 2000
    assert 0.75 < labels.count("train") / 2000 < 0.85


def test_keyed_sample(spark):
    df = _keys(spark)
    a = sorted(sampling.keyed_sample(df.repartition(1), 50).collect())
    b = sorted(sampling.keyed_sample(df.repartition(8), 50).collect())
    assert a == b and len(a) == 50
    assert sampling.keyed_sample(_keys(spark, 30), 500).count() == 30
    assert sampling.keyed_sample(_keys(spark, 30).limit(0), 500).count() == 0


def test_bernoulli_sample_edges(spark):
    assert sampling.bernoulli_sample(_keys(spark).limit(0), 500).count() == 0
    assert sampling.bernoulli_sample(_keys(spark, 100), 500).count() == 100


def test_random_split_covers_all_rows(spark):
    s = sampling.random_split(_keys(spark))
    assert s.count() == 2000 and s.select("file_id", "line_no").distinct().count() == 2000


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "y double, p double")


def test_metrics_hand_computed(spark):
    df = _scored(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)])
    r = df.agg(metrics.rmse("y", "p"), metrics.mae("y", "p"), metrics.r2("y", "p")).first()
    assert math.isclose(r[0], math.sqrt(4 / 3))
    assert math.isclose(r[1], 2 / 3)
    assert math.isclose(r[2], -1.0)


def test_r2_null_on_constant_label_and_empty(spark):
    const = _scored(spark, [(2.0, 1.0), (2.0, 3.0)])
    assert const.agg(metrics.r2("y", "p")).first()[0] is None
    empty = _scored(spark, [(1.0, 1.0)]).limit(0)
    r = empty.agg(metrics.rmse("y", "p"), metrics.mae("y", "p"), metrics.r2("y", "p")).first()
    assert tuple(r) == (None, None, None)


def test_metrics_match_regression_evaluator(spark):
    df = spark.range(500).select(
        (F.sin("id") * 3 + 240).alias("y"), (F.cos("id") + 240).alias("p")
    )
    ours = df.agg(metrics.rmse("y", "p"), metrics.mae("y", "p"), metrics.r2("y", "p")).first()
    for value, name in zip(ours, ("rmse", "mae", "r2")):
        ev = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=name).evaluate(df)
        assert math.isclose(value, ev, rel_tol=1e-9)


def test_compare_models_one_row_per_model(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 2.0), (3.0, 5.0, 2.0)], "y double, a double, b double")
    got = {r.model: r for r in metrics.compare_models(df, "y", {"A": "a", "B": "b"}).collect()}
    assert math.isclose(got["A"].r2, -1.0) and got["A"].n == 3
    assert math.isclose(got["B"].r2, 0.0)


def test_keyed_sample_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    lines = spark.range(1_000).select(F.udf(seen, "long")("id").alias("file_id"), F.lit(1).alias("line_no"))
    assert sampling.keyed_sample(lines, 5).count() == 5
    assert read.value == 1_000


def test_a_sample_is_the_same_where_few_lines_of_low_hash_are_complete(spark):
    # Made-up lines, of which one in a hundred is complete.
    lines = [(i, 2, 7, "1/1/2024", "00:00:00", "1.0", "0.1", "240.0" if i % 100 == 0 else "?", "4.0") for i in range(3000)]
    table = raw(spark, lines)
    whole = sampling.keyed_sample(training.complete_lines(table), 10, training.SEED)
    found = training.sampled_lines(table, 10)
    assert sorted(found.collect()) == sorted(whole.collect()) and found.count() == 10
    assert training.sampled_lines(table, 50).count() == 30 and training.sampled_lines(table.limit(0), 5).count() == 0
