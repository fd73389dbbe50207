"""Regression metrics as aggregates: RMSE, MAE and R².

All models are measured in one pass over the scored rows, and R² uses
the population variance of the same rows' labels, NULL when that is zero
or when there are no rows (never an error or an infinity).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mse(label: str, prediction: str) -> Column:
    return F.avg(F.pow(F.col(label) - F.col(prediction), 2))


def rmse(label: str, prediction: str) -> Column:
    """Root mean squared error (aggregate)."""
    return F.sqrt(_mse(label, prediction))


def mae(label: str, prediction: str) -> Column:
    """Mean absolute error (aggregate)."""
    return F.avg(F.abs(F.col(label) - F.col(prediction)))


def r2(label: str, prediction: str) -> Column:
    """Coefficient of determination against the rows' own label mean."""
    return F.lit(1.0) - F.try_divide(_mse(label, prediction), F.var_pop(F.col(label)))


def metric_columns(label: str, prediction: str) -> list[Column]:
    return [
        rmse(label, prediction).alias("rmse"),
        mae(label, prediction).alias("mae"),
        r2(label, prediction).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    ]


def compare_models(
    scored: DataFrame,
    label: str,
    prediction_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per model (and ``by`` group): rmse, mae, r2 and n.

    A single aggregate computes every model's metrics over the same rows;
    ``inline`` then turns them into one row per model.  No winner is
    picked.
    """
    structs = []
    for name, col in prediction_cols.items():
        structs.append(
            F.struct(
                F.lit(name).alias("model"),
                rmse(label, col).alias("rmse"),
                mae(label, col).alias("mae"),
                r2(label, col).alias("r2"),
            )
        )
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    agg = grouped.agg(F.array(*structs).alias("m"), F.count(F.lit(1)).alias("n"))
    return agg.select(*by, F.inline("m"), "n")
