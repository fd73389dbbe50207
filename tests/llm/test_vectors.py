import numpy as np
from pyspark.sql import functions as F

from gridlens.llm.vector_search import nearest_neighbours


def _table(spark, vectors, ids=None):
    return spark.createDataFrame(list(zip(ids or range(len(vectors)), vectors)), "vec_id long, embedding array<float>")


def test_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 24)).astype(np.float32)
    got = nearest_neighbours(_table(spark, vectors.tolist()), F.col("vec_id") % 50 == 0, shard_vectors=600).collect()
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = wide @ wide[query]
        scores[query] = -2
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in found] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.id]) < 1e-12 for r in found)
        hits += len({r.id for r in found} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / 150 >= 0.9


def test_recall_beside_a_dense_cluster(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(2400, 64))
    vectors[:800] = vectors[0] + 0.02 * random.normal(size=(800, 64))
    vectors = vectors.astype(np.float32)
    got = nearest_neighbours(_table(spark, vectors.tolist()), F.col("vec_id") % 20 == 0).collect()
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    for queries in (range(0, 800, 20), range(800, 2400, 20)):  # inside and outside the cluster
        near = {q: set(np.argsort(-(wide @ wide[q]))[1:6].tolist()) for q in queries}
        assert sum(r.id in near[r.query_id] for r in got if r.query_id in near) >= 0.95 * 5 * len(queries)


def test_copies_ties_and_unusable_vectors(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    table = _table(spark, [[1.0, 0.0]] * 200 + [[0.0, 1.0]] + bad)
    got = nearest_neighbours(table, F.col("vec_id").isin(0, 3, 200, 202)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in got] == [
        (0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (3, 0), (3, 1), (3, 2), (3, 4), (3, 5), *((200, i) for i in range(5)),
    ]
    assert nearest_neighbours(_table(spark, bad), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    table = _table(spark, [[1.0, 0.0]] * 12 + [[0.0, 1.0]], [1] * 9 + [2, 3, 4, 5])
    got = nearest_neighbours(table, F.col("vec_id").isin(1, 5), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in got] == [(1, 2), (1, 3), (1, 4), (5, 1), (5, 2), (5, 3)]


def test_vectors_of_one_direction_tie(spark):
    table = _table(spark, [[float(i % 40 + 1), 0.0] for i in range(60)] + [[0.0, 1.0]])
    got = nearest_neighbours(table, F.col("vec_id").isin(2, 59)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in got] == [(2, i) for i in (0, 1, 3, 4, 5)] + [(59, i) for i in range(5)]


def test_queries_are_never_broadcast(spark):
    vectors = np.random.default_rng(1).normal(size=(120, 8)).tolist()
    found = nearest_neighbours(_table(spark, vectors), F.col("vec_id") % 50 == 0, shard_vectors=50)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.count() == 15
