"""Splitting and sampling of model rows.

The keyed forms hash each row's key with a seed (see
``gridlens.functions.hashing``), so membership never depends on
partitioning or row order and needs no shuffle: a split is a filter and a
sample of ``n`` rows is a top-n on the hash.  The random forms reproduce
``randomSplit`` and Bernoulli ``sample``, whose rows change with
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions.hashing import key_hash
from gridlens.operators.clean import first_lines

TRAIN, TEST = "train", "test"


def with_key_hash(df: DataFrame, seed: int = 42, keys: Sequence[str] = S.LINE_KEYS) -> DataFrame:
    """Add ``u``, the seeded hash of the row key."""
    return df.withColumn("u", key_hash(seed, *keys))


def split_label(train_weight: float = 0.8):
    """'train' when u % 100 falls below the training share, else 'test'."""
    cut = int(round(train_weight * 100))
    return F.when(F.col("u") % 100 < cut, F.lit(TRAIN)).otherwise(F.lit(TEST))


def keyed_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    keys: Sequence[str] = S.LINE_KEYS,
) -> DataFrame:
    """Label every row 'train' or 'test' by its key hash, adding ``u`` and
    ``split``.  The two sets are disjoint and together complete."""
    total = float(sum(weights))
    return with_key_hash(df, seed, keys).withColumn("split", split_label(weights[0] / total))


def keyed_sample(
    df: DataFrame, n: int = 500, seed: int = 42, keys: Sequence[str] = S.LINE_KEYS
) -> DataFrame:
    """The first ``n`` distinct lines by (u, *keys): a reproducible sample.

    ``df`` may hold copies of lines; they count once.  All lines come back
    when fewer exist, none when the input is empty.
    """
    return first_lines(with_key_hash(df, seed, keys), n, ["u", *keys], keys)


def random_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42
) -> DataFrame:
    """Seeded random split as ``randomSplit`` makes it, labelled in ``split``.

    Membership depends on how rows are partitioned, as with randomSplit.
    """
    parts = df.randomSplit(list(weights), seed)
    train = parts[0].withColumn("split", F.lit(TRAIN))
    test = parts[1].withColumn("split", F.lit(TEST))
    return train.unionByName(test)


def bernoulli_sample(df: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability min(1, n / count).

    The count is one distributed action; an empty input gives an empty
    result instead of a division by zero.
    """
    c = df.count()
    if c == 0:
        return df.limit(0)
    return df.sample(False, min(1.0, n / c), seed)
