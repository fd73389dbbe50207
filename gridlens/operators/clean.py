"""Casting, projection, completeness filters, fills and previews.

These are the steps the analytics, training and prediction jobs run
before any aggregation or model: a lenient cast of text measures to
double, a projection to model columns, dropping rows that cannot feed a
model, and an optional zero fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.parsing import lenient_double, lenient_is_usable


def cast_measures(df: DataFrame, cols: Sequence[str] = S.MEASURES) -> DataFrame:
    """Cast text measures to double in place, keeping every other column.

    Bad text (the outage marker '?', empty fields, comma decimals, unit
    suffixes, error dumps) becomes NULL; 'NaN' and 'Infinity' in any case
    parse.  No row ever fails the job.
    """
    return df.withColumns({c: lenient_double(c) for c in cols})


def select_model_columns(
    df: DataFrame,
    features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL,
    keys: Sequence[str] = S.LINE_KEYS,
) -> DataFrame:
    """Keep the keys, the features and the label, cast leniently to double."""
    return df.select(
        *[F.col(k) for k in keys],
        *[lenient_double(c).alias(c) for c in (*features, label)],
    )


def is_complete(cols: Sequence[str] = S.MODEL_COLUMNS):
    """Predicate: every listed double column is present and not NaN.

    Each column is referenced once, so when the optimizer pushes the
    filter below the projection computing the columns, each is computed
    once more at most.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(F.coalesce(F.col(c), F.lit(float("nan"))))
    return cond


def complete_model_columns(
    df: DataFrame,
    features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL,
    keys: Sequence[str] = S.LINE_KEYS,
) -> DataFrame:
    """``select_model_columns`` restricted to complete rows.

    Completeness is tested on the text (one regular expression per
    column) before the cast, so each value is tested once and cast once.
    """
    usable = F.lit(True)
    for c in (*features, label):
        usable = usable & lenient_is_usable(c)
    return df.filter(usable).select(*keys, *[F.col(c).try_cast("double").alias(c) for c in (*features, label)])


def drop_incomplete(df: DataFrame, cols: Sequence[str] = S.MODEL_COLUMNS) -> DataFrame:
    """Drop rows in which any listed column is NULL or NaN.

    Written as explicit predicates (not ``na.drop``) so the NULL tests can
    be pushed towards the scan.
    """
    return df.filter(is_complete(cols))


def fill_missing(
    df: DataFrame, cols: Sequence[str] = S.MEASURES, value: float = 0.0
) -> DataFrame:
    """Replace NULL and NaN in the listed double columns with ``value``."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(float(value))).otherwise(
                F.col(c)
            )
            for c in cols
        }
    )


def distinct_lines(df: DataFrame, keys: Sequence[str] = S.LINE_KEYS) -> DataFrame:
    """One row per delivered line.

    The loader sometimes stores a line twice; such copies are identical, so
    keeping any one of them is exact.  The de-duplication aggregates
    partially before its shuffle, so repeated copies are dropped map-side.
    """
    return df.dropDuplicates(list(keys))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    With an order the plan is a top-n (TakeOrderedAndProject): each task
    keeps its own best ``n`` rows, so no full sort happens.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def first_lines(
    df: DataFrame, n: int, order_by: Sequence[str], keys: Sequence[str] = S.LINE_KEYS
) -> DataFrame:
    """The first ``n`` distinct lines in an order that includes the line's keys.

    Copies of a line stand together in that order, so a top-n somewhat
    larger than ``n`` usually holds enough distinct lines.  If copies fill
    it, it is widened until it does; the table itself is never shuffled.
    """
    width = 2 * n
    while True:
        # Kept: the check and the result would each read the whole table.
        top = df.orderBy(*order_by).limit(width).localCheckpoint()
        found = top.agg(F.count("*").alias("rows"), F.count_distinct(F.struct(*keys)).alias("lines")).first()
        if found["lines"] >= n or found["rows"] < width:
            return distinct_lines(top, keys).orderBy(*order_by).limit(n)
        width *= 4


def row_count(df: DataFrame, complete_cols: Sequence[str] = S.MODEL_COLUMNS) -> DataFrame:
    """One row: all rows, and the rows complete enough for modelling.

    Both counts come from a single scan.  ``df`` holds text measures.
    """
    complete = F.lit(True)
    for c in complete_cols:
        complete = complete & lenient_is_usable(c)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_complete"),
    )
