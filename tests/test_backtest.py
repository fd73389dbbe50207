"""Models tested on months after their training."""

import datetime as dt

import numpy as np

from gridlens import schema as S
from gridlens.plans.backtest import backtest, cut_day, later_months_backtest
from gridlens.plans.sql_text import CURRENT
from tests.compare import duck


def test_cut_is_the_first_day_after_enough_rows(spark):
    def days(*counts):
        rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=2 * i),) for i, n in enumerate(counts) for _ in range(n)]
        return spark.createDataFrame(rows, "date date")

    assert cut_day(days(3, 5, 2)) == dt.date(2024, 1, 4)  # exactly 80%
    assert cut_day(days(3, 4, 3)) == dt.date(2024, 1, 6)
    assert cut_day(days()) is None


def test_linear_columns_match_plain_least_squares(spark, mid_dir):
    got = {r.month: r for r in later_months_backtest(spark, mid_dir).collect()}
    wanted = " AND ".join(f"{c} IS NOT NULL" for c in S.MODEL_COLUMNS)
    table = duck(mid_dir).execute(f"SELECT CAST(ts AS DATE) AS date, {', '.join(S.MODEL_COLUMNS)} FROM ({CURRENT}) c WHERE {wanted}").df()
    counts = table.groupby(table["date"].dt.date).size().sort_index()
    cut = next(d for d, n in counts.cumsum().items() if 100 * n >= 80 * len(table)) + dt.timedelta(days=1)
    late = table["date"].dt.date >= cut
    x, y = np.column_stack([np.ones(len(table)), table[list(S.FEATURES)]]), table[S.LABEL].to_numpy()
    fit = np.linalg.lstsq(x[~late], y[~late], rcond=None)[0]
    months = table["date"].dt.date.map(lambda d: d.replace(day=1))
    assert got.keys() == set(months[late])
    for month, row in got.items():
        here = (late & (months == month)).to_numpy()
        error = y[here] - x[here] @ fit
        assert (row.n_train, row.n_test) == ((~late).sum(), here.sum())
        expected = [np.sqrt((error**2).mean()), np.abs(error).mean(), 1 - (error**2).mean() / y[here].var()]
        assert np.allclose([row.rmse_lr, row.mae_lr, row.r2_lr], expected, rtol=1e-6)
        assert all(0 < row[f"{m}_{model}"] < 3 * y.std() for m in ("rmse", "mae") for model in ("rf", "gbt"))


def test_nothing_later_to_test(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(7, day, 1.0, 0.1, 230.0, 4.0, None, None, None, 1, 2, day)]
    found = backtest(spark.createDataFrame(rows, S.CURRENT_READINGS))
    assert found.columns[:4] == ["month", "n_train", "n_test", "rmse_lr"] and found.columns[-1] == "r2_gbt" and found.count() == 0
    assert backtest(spark.createDataFrame([], S.CURRENT_READINGS)).count() == 0
