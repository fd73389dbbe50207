"""Least squares per group, from sufficient statistics.

Fitting one small linear model per meter does not need a model object per
meter: the normal equations of ordinary least squares with an intercept
depend only on the means and the population covariances of the features
and the label.  Those are ordinary aggregates, combined map-side before
the shuffle, so a meter holding a large share of all rows costs no more
than any other.  The 3x3 system is then solved per group by Cramer's rule
in column expressions, entirely inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S

# Smallest accepted determinant of the feature correlation matrix; below
# it the features (with the intercept) count as linearly dependent.
MIN_CORRELATION_DET = 1e-10


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def ols_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL,
    min_rows: int = 4,
) -> DataFrame:
    """Intercept and coefficients of OLS fitted separately per group.

    Groups with fewer than ``min_rows`` rows, or whose features are
    linearly dependent (together with the intercept), are left out.
    Output: the ``by`` columns, ``intercept``, ``coef_<feature>`` and
    ``n_train``.  Exactly three features are supported.
    """
    if len(features) != 3:
        raise ValueError("ols_by_group solves for exactly three features")
    f = list(features)
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(label).alias("_my")]
    aggs += [F.avg(x).alias(f"_m{i}") for i, x in enumerate(f)]
    for i in range(3):
        for j in range(i, 3):
            aggs.append(F.covar_pop(f[i], f[j]).alias(f"_c{i}{j}"))
        aggs.append(F.covar_pop(f[i], label).alias(f"_cy{i}"))
    stats = df.groupBy(*by).agg(*aggs)

    def c(i: int, j: int) -> Column:
        return F.col(f"_c{min(i, j)}{max(i, j)}")

    cov = [[c(i, j) for j in range(3)] for i in range(3)]
    rhs = [F.col(f"_cy{i}") for i in range(3)]
    det = _det3(cov)
    coefs = []
    for k in range(3):
        mk = [[rhs[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        coefs.append(_det3(mk) / det)
    intercept = F.col("_my") - sum(
        (coefs[k] * F.col(f"_m{k}") for k in range(1, 3)), coefs[0] * F.col("_m0")
    )
    scale = c(0, 0) * c(1, 1) * c(2, 2)
    independent = (scale > 0) & (det / scale > MIN_CORRELATION_DET)
    names = ["coef_active_power", "coef_reactive_power", "coef_intensity"]
    if tuple(f) != S.FEATURES:
        names = [f"coef_{x}" for x in f]
    return stats.filter((F.col("n_train") >= min_rows) & independent).select(
        *by,
        intercept.alias("intercept"),
        *[coefs[k].alias(names[k]) for k in range(3)],
        "n_train",
    )
