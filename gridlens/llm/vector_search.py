"""Approximate nearest neighbours by cosine, with a robust-pruned graph per shard.

Vectors are dealt into shards of a bounded number of rows.  Each shard
builds a directed graph: starting from random edges, a greedy search for
every vector proposes neighbours, and pruning keeps a candidate only if no
kept neighbour is much closer to it (by the factor ``alpha``), so that the
few edges of a vector lead in different directions.  Vectors in a dense
cluster may still keep edges within it only, so a search starts from the
closest of many vectors spread over the shard, and those that a search for
themselves does not find become starts until none is left out.  Queries are
searched in blocks against every shard with a beam, and the best of all
shards are scored exactly.

Defined cases: vectors that are null, empty, zero, or hold a null or
non-finite component take no part.  Equal vectors are indexed once and
stand for their smallest ids, as many as a result can need.  Rows that repeat
both id and vector count as one.  A query never
finds its own id.  Only vectors of the same length are compared.  Equal
scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import stored

SHARD_VECTORS = 5_000
QUERY_BLOCK = 2_000
DEGREE = 24
BEAM = 64
ALPHA = 1.2
#: Vectors of a shard per random start of its searches.
VECTORS_PER_START = 50
#: Similarities of unit vectors that differ by less are equal in single precision.
ROUNDING = 1e-6


def usable(vector: Column) -> Column:
    """Whether a vector can be compared by cosine."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the closest vectors met from its closest ``starts``: (positions, similarities), best first.

    All queries advance together, each from its best vector not yet
    expanded, until every beam holds expanded vectors only.  Unused places
    hold position -1.
    """
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), -1, np.int64)
    near = np.full((n, beam), -np.inf, np.float32)
    seen = np.ones((n, beam), bool)
    first = queries @ vectors[starts].T
    best = np.argsort(-first, axis=1, kind="stable")[:, :beam]
    ids[:, : best.shape[1]], near[:, : best.shape[1]] = starts[best], np.take_along_axis(first, best, 1)
    seen[:, : best.shape[1]] = False
    while (live := np.flatnonzero(~seen.all(axis=1))).size:
        at = np.argmin(seen[live], axis=1)  # beams are sorted, so the first open place is the best
        seen[live, at] = True
        found = edges[ids[live, at]]
        score = np.einsum("qrd,qd->qr", vectors[found], queries[live])
        score[found < 0] = -np.inf
        score[(found[:, :, None] == ids[live][:, None, :]).any(axis=2)] = -np.inf
        both = np.concatenate([near[live], score], axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :beam]
        near[live] = np.take_along_axis(both, best, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), best, 1)
        seen[live] = np.take_along_axis(np.concatenate([seen[live], score == -np.inf], axis=1), best, 1)
        ids[live] = np.where(np.isneginf(near[live]), -1, ids[live])
    return ids[rows], near


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each vector in ``own``; -1 fills unused places."""
    candidates = np.sort(candidates, axis=1)
    open_ = (candidates >= 0) & (candidates != own[:, None])
    open_[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    points = vectors[candidates]
    apart = 1 - np.einsum("ncd,nd->nc", points, vectors[own])
    between = 1 - points @ points.transpose(0, 2, 1)
    kept, rows = np.full((len(own), degree), -1, np.int64), np.arange(len(own))
    for place in range(degree):
        choice = np.argmin(np.where(open_, apart, np.inf), axis=1)
        there = open_[rows, choice]
        if not there.any():
            break
        kept[there, place] = candidates[rows, choice][there]
        # Squared distances: alpha applies to the distance itself.
        open_ &= ~((alpha * alpha * between[rows, choice] <= apart) & there[:, None])
        open_[rows, choice] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, alpha: float = ALPHA) -> tuple[np.ndarray, np.ndarray]:
    """Edges (one row of positions per vector) and the vectors that searches start from."""
    n, random = len(vectors), np.random.default_rng(0)
    starts = random.choice(n, -(-n // VECTORS_PER_START), replace=False)
    edges = random.integers(0, n, (n, degree))
    for relax in (1.0, alpha):
        order = random.permutation(n)
        for some in np.array_split(order, max(1, n // 1000)):
            met, _ = beam_search(vectors, edges, starts, vectors[some], beam)
            edges[some] = robust_prune(vectors, some, np.concatenate([met, edges[some]], axis=1), degree, relax)
            # Reverse edges: the targets choose again among their own and the new neighbours.
            source, target = np.repeat(some, degree), edges[some].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            targets, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            for round_ in range(0, int(count.max(initial=0)), degree):  # all of them, so many at a time
                own = targets[count > round_]
                new = np.full((len(own), degree), -1, np.int64)
                now = (place >= round_) & (place < round_ + degree)
                new[np.searchsorted(own, target[now]), place[now] - round_] = source[now]
                edges[own] = robust_prune(vectors, own, np.concatenate([edges[own], new], axis=1), degree, relax)
    lost = _not_found(vectors, edges, starts, np.arange(n), beam)
    while len(lost):
        starts = np.concatenate([starts, lost[::8]])
        lost = _not_found(vectors, edges, starts, np.delete(lost, np.s_[::8]), beam)
    return edges, starts


def _not_found(vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, own: np.ndarray, beam: int) -> np.ndarray:
    """Those of ``own`` that a search for themselves misses, unless it fills its beam with equally close ones."""
    missed = [own[:0]]
    for some in np.array_split(own, max(1, len(own) // 1000)):
        met, near = beam_search(vectors, edges, starts, vectors[some], beam)
        missed.append(some[~(met == some[:, None]).any(axis=1) & (near[:, -1] < 1 - ROUNDING)])
    return np.concatenate(missed)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
    beam: int = BEAM,
) -> DataFrame:
    """The k nearest other rows of each row where ``is_query``: query_id, rank, id, score."""
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    # Equal vectors become one, with the k + 1 smallest ids: Spark drops the others before the shuffle.
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        rows.select("id", "vector")
        .distinct()  # a repeated row takes one place
        .withColumn("copy", F.row_number().over(by_vector))
        .filter(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .withColumn("length", F.size("vector"))
    )
    counts = {r["length"]: r["count"] for r in distinct.groupBy("length").count().collect()}  # one per vector length
    shards = {length: max(1, -(-n // shard_vectors)) for length, n in counts.items()}
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    shard_count = F.element_at(F.create_map(*[F.lit(x) for pair in shards.items() for x in pair]), F.col("length"))
    indexed = distinct.withColumn("shard", F.pmod(F.xxhash64(F.element_at("ids", 1)), shard_count))
    # Blocks are made first and then copied to every shard, so each query is grouped once.
    blocks = (
        rows.filter("asks")
        .distinct()
        .withColumn("length", F.size("vector"))
        .withColumn("block", F.pmod(F.hash("id"), F.lit(max(1, -(-sum(counts.values()) // (50 * QUERY_BLOCK))))))
        .groupBy("length", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), (shard_count - 1).cast("long"))))
    )

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(shard["vector"].to_numpy())
        edges, starts = build_graph(_unit(points), beam=beam)
        return pd.DataFrame(
            {
                "length": shard["length"].iloc[:1].to_numpy(), "shard": shard["shard"].iloc[:1].to_numpy(), "starts": [starts],
                "points": [points.tobytes()], "edges": [edges.astype("<i4").tobytes()], "ids": [list(shard["ids"])],
            }
        )

    graphs = stored(
        indexed.groupBy("length", "shard").applyInPandas(
            build, "length int, shard long, starts array<long>, points binary, edges binary, ids array<array<long>>"
        )
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points).reshape(-1, row.length)
                edges = np.frombuffer(row.edges, "<i4").reshape(len(points), -1)
                asked = np.stack([q["vector"] for q in row.queries])
                met, _ = beam_search(_unit(points), edges, row.starts, _unit(asked), beam)
                yield _best(asked, [q["id"] for q in row.queries], points, row.ids, met, k)

    # Both sides grow with the table, which Spark cannot tell from their few rows: neither may be broadcast.
    found = graphs.join(blocks.hint("merge"), ["length", "shard"]).mapInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def _best(asked: np.ndarray, query_ids: list, points: np.ndarray, ids: list, met: np.ndarray, k: int) -> pd.DataFrame:
    """Exact scores of what the beams met, and each query's k best rows among them."""
    out = []
    for query_id, query, places in zip(query_ids, asked, met, strict=True):
        places = places[places >= 0]
        close = points[places]
        scores = close @ query / (np.sqrt((close * close).sum(axis=1)) * np.sqrt(query @ query))
        rows = [(-score, i) for score, place in zip(scores.tolist(), places, strict=True) for i in ids[place] if i != query_id]
        out += [(query_id, i, -score) for score, i in sorted(rows)[:k]]
    return pd.DataFrame(out, columns=["query_id", "id", "score"])
