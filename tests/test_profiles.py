"""Load profiles and their groups, on made-up meters and on stored readings."""

import datetime as dt
import math

import numpy as np

from gridlens import schema as S
from gridlens.operators import profiles
from gridlens.plans.reports import load_profile_groups
from gridlens.plans.sql_text import CURRENT
from tests.compare import duck

D = dt.datetime(2024, 1, 1)


def _current(spark, meters):
    """Readings from {meter: power for each hour}."""
    rows = [(m, D + dt.timedelta(hours=h), p) for m, powers in meters.items() for h, p in enumerate(powers)]
    return spark.createDataFrame([(m, ts, p, *[None] * 6, 1, 2, D) for m, ts, p in rows], S.CURRENT_READINGS)


def _assert_grouped(rows, k, misplaced=0.01):
    """Groups 0 to k - 1 are not empty, distances are to their means, and few meters are nearer to another mean."""
    points = np.array([r.profile for r in rows])
    groups = np.array([r.group for r in rows])
    assert set(groups.tolist()) == set(range(k))
    means = np.stack([points[groups == g].mean(axis=0) for g in range(k)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    own = distances[np.arange(len(rows)), groups]
    assert np.allclose(own, [r.distance for r in rows], atol=1e-9)
    assert (own > distances.min(axis=1) + 1e-9).mean() <= misplaced


def test_similar_shapes_share_a_group(spark):
    random = np.random.default_rng(1)
    shapes = [[1 + 3 * (h // 6 == part) for h in range(24)] for part in range(4)]
    meters = {m: [(1 + m) * (x + 0.1 * random.random()) for x in shapes[m % 4]] for m in range(80)}
    meters[100] = [1.0] * 23  # an hour is missing
    meters[101] = [0.0] * 24
    meters[102] = [None] * 24
    meters[103] = [1.0] * 23 + [None]
    rows = profiles.group_profiles(profiles.load_profiles(_current(spark, meters))).collect()
    assert {r.meter_id for r in rows} == set(range(80))
    _assert_grouped(rows, 4)
    assert len({(r.meter_id % 4, r.group) for r in rows}) == 4
    for r in rows:
        powers = meters[r.meter_id]
        assert all(math.isclose(a, b / (sum(powers) / 24)) for a, b in zip(r.profile, powers, strict=True))


def test_few_different_profiles_have_a_group_each(spark):
    meters = {m: [1.0 + m * (h == m % 3) for h in range(24)] for m in (0, 1, 2)}
    meters |= {m + 10: [0.7 * p for p in powers] for m, powers in meters.items()}  # the same shapes
    rows = profiles.group_profiles(profiles.load_profiles(_current(spark, meters))).collect()
    _assert_grouped(rows, 3, 0)
    assert len({(r.meter_id % 10, r.group) for r in rows}) == 3
    nobody = profiles.group_profiles(profiles.load_profiles(_current(spark, {1: [0.0] * 24})))
    assert nobody.columns == ["meter_id", "profile", "group", "distance"] and nobody.count() == 0


def test_an_outlier_leaves_no_group_empty(spark):
    table = spark.createDataFrame(
        [(m, [float(x)] + [1.0] * 23) for m, x in enumerate([0, 1, 2, 3, 4, 5, 1000])], "meter_id long, profile array<double>"
    )
    for seed in range(3):
        _assert_grouped(profiles.group_profiles(table, seed=seed).collect(), 4, 0)


def test_stored_readings(spark, mid_dir):
    hourly = f"SELECT meter_id, hour(ts) AS h, avg(global_active_power) AS p FROM ({CURRENT}) c WHERE global_active_power IS NOT NULL GROUP BY 1, 2"
    known = duck(mid_dir).execute(f"SELECT meter_id, list(p ORDER BY h) FROM ({hourly}) t GROUP BY 1 HAVING count(*) = 24 AND sum(p) <> 0").fetchall()
    rows = load_profile_groups(spark, mid_dir).collect()
    _assert_grouped(rows, 4)
    found = {r.meter_id: r.profile for r in rows}
    assert found.keys() == {m for m, _ in known}
    assert all(np.allclose(found[m], np.array(means) / np.mean(means)) for m, means in known)
