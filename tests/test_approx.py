"""Approximate queries stay within their error bounds on the stored tables."""

import math

from gridlens.plans import reports as P
from gridlens.plans import sql_text as q
from tests.compare import duck


def test_approx_meter_count_by_day(spark, mid_dir):
    got = {r.date: r for r in P.approx_meter_count_by_day(spark, mid_dir).collect()}
    exact = duck(mid_dir).execute(
        f"SELECT CAST(ts AS DATE), count(DISTINCT meter_id), count(*) FROM ({q.REPORT_ROWS}) r "
        "WHERE ts IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, n_meters, n_rows in exact:
        r = got[day]
        assert r.n_rows == n_rows
        assert abs(r.n_meters - n_meters) <= math.ceil(0.05 * n_meters)


def test_approx_voltage_quantiles_by_day(spark, mid_dir):
    got = {r.date: r for r in P.approx_voltage_quantiles_by_day(spark, mid_dir).collect()}
    rows = duck(mid_dir).execute(
        f"SELECT CAST(ts AS DATE), list(voltage ORDER BY voltage) FROM ({q.REPORT_ROWS}) r "
        "WHERE ts IS NOT NULL AND voltage IS NOT NULL AND NOT isnan(voltage) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(rows)
    for day, values in rows:
        r = got[day]
        n = len(values)
        assert r.n == n
        for quantile, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert lo - (0.01 * n + 1) <= quantile * n <= hi + 1 + 0.01 * n + 1
