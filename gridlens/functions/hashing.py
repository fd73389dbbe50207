"""Reproducible row hashes for splitting and sampling.

A row's hash depends only on its key and a seed, never on partitioning or
row order, so a split or sample is the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions._cols import as_col


def key_hash(seed: int, *keys) -> Column:
    """Unsigned 32-bit hash of '<seed>:<key1>:<key2>...'.

    It is the first eight hex digits of the MD5 of that text, read as an
    integer, so any engine with MD5 can reproduce it.
    """
    if not keys:
        raise ValueError("key_hash needs at least one key column")
    parts = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), as_col(k).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("bigint")
