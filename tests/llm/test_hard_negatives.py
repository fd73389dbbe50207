import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row int"


def test_scores_are_exact():
    random = np.random.default_rng(2)
    a, b = random.integers(-30_000, 30_000, (7, 150)), random.integers(-30_000, 30_000, (11, 150))
    a[0], b[0], b[1] = 30_000, 30_000, -30_000  # the largest scores of both signs
    assert (exact_scores(a, b, primes_for(150 * 30_000**2)) == a @ b.T).all()


def brute_force(rows, anchors, positives=5, negatives=3):
    out = set()
    for anchor_id, anchor, label in anchors:
        scored = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), i, l) for i, v, l in rows if i != anchor_id and len(v) == len(anchor))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out |= {(anchor_id, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("block", [8_192, 40])
def test_equals_brute_force(spark, block):
    random = np.random.default_rng(4)
    vectors = [v.tolist() for v in (random.normal(size=(300, 8)) + random.normal(size=8)).astype(np.float32)]
    vectors[100:130] = [vectors[100]] * 30  # ties
    rows = [(i, v, int(i % 7 % 3), "own", 1) for i, v in enumerate(vectors)]
    rows += [(700 + i, [0.5] * 3, i % 2, None, None) for i in range(9)]  # another length
    odd = [(900, None, 1), (910, [None, 1.0], 1), (920, [float("nan")] * 8, 1), (930, [float("inf")] * 8, 1), (940, vectors[0], None), (None, vectors[0], 1)]
    table = spark.createDataFrame(rows + rows[:20] + [(*r, "own", 1) for r in odd], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # blocks are spread as in a large table
    try:
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block, block_anchors=block // 4).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows]
    wanted = brute_force(whole, [r for r in whole if r[0] % 10 == 0])
    assert len(wanted) > 200 and sorted(map(tuple, got)) == sorted(wanted)


def test_nothing_to_compare_and_too_long_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    huge = spark.createDataFrame([(1, [1e9, 1.0], 1, None, None)], SCHEMA)
    with pytest.raises(ValueError):
        mine_hard_negatives(huge, F.lit(True))
