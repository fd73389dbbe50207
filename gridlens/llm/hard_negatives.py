"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are turned into whole numbers, so scores are exact inner products.
They come from matrix products in single precision: the matrices are
reduced modulo several small primes, each product of residues is exact in
24 bits, and the Chinese remainder theorem gives the signed score back.
There are as many primes as the longest vector needs.

Rows and anchors are dealt into blocks of a bounded size, and every pair of
blocks is one group, so no task holds more than two blocks.  A first pass
finds the positives of each anchor, a second one the negatives in each
positive's window of scores.

Defined cases: rows take no part if their id, label or vector is null, or if
a component is null or not finite.  Rows that repeat id, label and vector
count once; a row never meets one of its own id.  Only vectors of the same
length are compared.  Equal scores go to the smaller id.  Vectors so long
that a score could exceed 2^49 are refused with an error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import stored

BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 8_192
SCALE = 256
#: Products of this many residues below half a prime add up exactly in single precision.
EXACT_TERMS = 64
PRIMES = (1021, 1019, 1013, 1009, 997, 991)  # the largest ones with EXACT_TERMS * (p / 2)^2 < 2^24
MOST_SCORE = 1 << 49
_NONE = np.iinfo(np.int64).min


def primes_for(bound: int) -> tuple[int, ...]:
    """So many primes that every whole number of at most ``bound`` has its own residues."""
    product = 1
    for i, prime in enumerate(PRIMES):
        product *= prime
        if product > 2 * bound:
            return PRIMES[: i + 1]
    raise ValueError("the vectors are too long")


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -prime/2 to prime/2."""
    return (values + prime // 2) % prime - prime // 2


def exact_scores(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers."""
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        left, right = _centred(a, prime).astype(np.float32), _centred(b, prime).astype(np.float32).T
        residue = np.zeros(total.shape, np.int64)
        for i in range(0, a.shape[1], EXACT_TERMS):
            residue += (left[:, i : i + EXACT_TERMS] @ right[i : i + EXACT_TERMS]).astype(np.int64)
        # The next digit in mixed radix: what the total lacks modulo this prime.
        total += product * _centred(_centred(residue - total, prime) * pow(product, -1, prime), prime)
        product *= prime
    return total


class _Block:
    """Rows in id order, and the scores of some anchors against them, ordered best first."""

    def __init__(self, rows: pd.DataFrame, primes: tuple[int, ...]):
        rows = rows.sort_values("id")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.primes = np.stack(rows["vector"].to_numpy()), primes

    def ranked(self, anchors: pd.DataFrame, same_label: bool) -> np.ndarray:
        """Scores and places packed into one number each, ascending; excluded rows come first."""
        scores = exact_scores(np.stack(anchors["vector"].to_numpy()), self.vectors, self.primes)
        wanted = (anchors["label"].to_numpy()[:, None] == self.labels) == same_label
        wanted &= anchors["id"].to_numpy()[:, None] != self.ids
        packed = scores * len(self.ids) + np.arange(len(self.ids) - 1, -1, -1)
        packed[~wanted] = _NONE
        packed.sort(axis=1)
        return packed

    def unpacked(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), best first, of a part of one anchor's ranked rows."""
        packed = packed[packed != _NONE][::-1]
        return self.ids[len(self.ids) - 1 - packed % len(self.ids)], packed // len(self.ids)


def _parts(anchors: pd.DataFrame, size: int = 128):
    """So few anchors at a time that their scores against a block take little memory."""
    return (anchors.iloc[i : i + size] for i in range(0, len(anchors), size))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best of each group over all blocks, with their rank."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """For each row where ``is_anchor``, its hard negatives per positive.

    The positives are the best-scoring rows of the anchor's label.  The
    negatives are the best rows of other labels whose score lies in the
    ``window``, in percent of the positive's score.  Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    wide = F.col(vector_col).cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    norm = F.aggregate(F.transform(wide, lambda x: (F.abs(x) * SCALE + 1) ** 2), F.lit(0.0), lambda a, b: a + b)
    longest = rows.agg(F.max(norm)).first()[0] or 0.0  # no score exceeds the largest squared length
    if longest > MOST_SCORE:
        raise ValueError("the vectors are too long for exact scores")
    primes = primes_for(int(longest) + 1)

    whole = F.transform(wide, lambda x: F.floor(x * SCALE))
    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), is_anchor.alias("asks")
    )
    distinct = stored(named.distinct().withColumns({"length": F.size("vector"), "row": F.xxhash64("id", "label", "vector")}))
    counts = distinct.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    row_blocks, anchor_blocks = max(1, -(-counts["rows"] // block_rows)), max(1, -(-counts["anchors"] // block_anchors))

    def paired(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """One copy of each row for every block that it has to meet."""
        dealt = table.withColumn(own, F.pmod("row", F.lit(blocks)).cast("int"))  # both sides need keys of one type
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("length", "row_block", "anchor_block")

    def against_all(anchors: DataFrame, find, schema: str) -> DataFrame:
        candidates = paired(distinct.select("length", "row", "id", "label", "vector"), "row_block", row_blocks, "anchor_block", anchor_blocks)
        anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both sides come from one table
        return paired(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates).applyInPandas(find, schema)

    def find_positives(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(candidates):
            block = _Block(candidates, primes)
            for some in _parts(anchors):
                for row, ranked in zip(some["row"], block.ranked(some, True)[:, -positives:], strict=True):
                    out += [(row, i, score) for i, score in zip(*block.unpacked(ranked), strict=True)]
        return pd.DataFrame(out, columns=["row", "found", "score"])

    def find_negatives(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(candidates):
            block, (low, high) = _Block(candidates, primes), window
            for some in _parts(anchors):
                for anchor, ranked in zip(some.itertuples(), block.ranked(some, False), strict=True):
                    for place, positive in enumerate(anchor.scores):
                        # Whole scores from low to high percent of the positive's, as places among the ranked rows.
                        ends = [-(-low * positive // 100) * len(block.ids), (high * positive // 100 + 1) * len(block.ids)]
                        start, end = np.searchsorted(ranked, ends)
                        found = block.unpacked(ranked[max(start, end - negatives) : end])
                        out += [(anchor.row, place, i, score) for i, score in zip(*found, strict=True)]
        return pd.DataFrame(out, columns=["row", "place", "found", "score"])

    anchors = distinct.filter("asks").select("length", "row", "id", "label", "vector")
    best = _best(against_all(anchors, find_positives, "row long, found long, score long"), ["row"], positives)
    chosen = stored(best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "found", "score"))).alias("positives")))
    scored = anchors.join(chosen, "row").select(*anchors.columns, F.col("positives.score").alias("scores"))
    found = against_all(scored, find_negatives, "row long, place int, found long, score long")
    positive = F.get("positives", F.col("place"))
    return (
        _best(found, ["row", "place"], negatives)
        .join(anchors.select("row", "id").join(chosen, "row"), "row")
        .select(
            F.col("id").alias("anchor_id"), positive["found"].alias("positive_id"), "rank", F.col("found").alias("negative_id"),
            positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
        )
    )
