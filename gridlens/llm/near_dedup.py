"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams form one class and are compared once.
Classes that agree in a band of their MinHash signature become candidates.
A pair's MinHash values are compared a few at a time; as soon as the
posterior probability that the pair reaches the threshold falls below
``tolerance`` it is dropped.  All other pairs are verified on their exact
sets of n-grams.

Candidates meet in groups named by the first class of a shared band.  A
large group is cut into blocks, and every pair of blocks is one unit of
work.  Only counts per class and the class that it connects to leave such a
unit, never the pairs.  Links are followed to a class id per document.

Defined cases: words are runs of letters and digits in lower case.  A text
of fewer than ``words`` words is one n-gram.  A text that is null or has
no words is linked to nothing and is its own class.  Every row is compared,
also where its id is null or repeated; a class is named by its smallest id
that is not null.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tools import free_name, free_worker, stored

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 28, 5
HASHES = BANDS * BAND_ROWS
STEP = 20
TOLERANCE = 1e-4
BLOCK = 256

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * 2 + 1).astype(np.uint32)[:, None]
_OFFSETS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)[:, None]


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of hashed words."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.view(np.uint64)
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = _mix(grams + np.uint64(i + 1) ^ words[i : len(words) - n + 1 + i])
    return np.unique(grams)


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    low, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[None, start : start + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on): below them the posterior is under the tolerance.

    With a uniform prior, the similarity after m of n matches is
    Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, needed = 0.0, 0
        for m in range(n + 1):
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                needed = m
                break
        out.append((n, needed))
    return out


def likely_pairs(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of signatures stay likely to reach the threshold, compared step by step."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int32), 0
    for n, least in needed:
        matches = matches + (a[left[alive], done:n] == b[right[alive], done:n]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        alive, matches, done = alive[stay], matches[stay], n
    return alive


def exact_links(a: dict[int, np.ndarray], b: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sets of each pair have at least the Jaccard similarity."""
    linked = np.zeros(len(left), bool)
    by_left = np.argsort(left, kind="stable")
    for some in np.split(by_left, np.flatnonzero(np.diff(left[by_left])) + 1):
        if not len(some):
            continue
        own, others = a[left[some[0]]], [b[j] for j in right[some]]
        sizes = np.array([len(x) for x in others])
        flat = np.concatenate(others)
        hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
        linked[some] = common >= threshold * (len(own) + sizes - common) - 1e-9
    return linked


def _signed(rows: DataFrame, words: int) -> DataFrame:
    """Per row its class (a hash of its set of n-grams), MinHash signature and hashed bands; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            found = [_set_keys(ngram_set(row.values.to_numpy(), words)) for row in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", "class", "signature", "bands"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(sign, f"row {row_type}, class long, signature binary, bands array<long>")


def _set_keys(grams: np.ndarray) -> tuple[int | None, bytes | None, np.ndarray | None]:
    if not len(grams):
        return None, None, None
    least = signature(grams)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in least.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        bands = _mix(bands ^ part)
    return int(_mix(grams).sum().view(np.int64)), least.tobytes(), bands.view(np.int64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _linked(units: DataFrame, words: int, threshold: float, tolerance: float) -> DataFrame:
    """Links of each class within each unit of work: class, links (weighted by copies), root."""
    needed = least_matches(threshold, tolerance)

    def compare(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        own = [r for r in rows if r["side"] == 0]
        other = own if rows[0]["block_a"] == rows[0]["block_b"] else [r for r in rows if r["side"] == 1]
        if not own or not other:
            return
        a, b = (np.stack([np.frombuffer(r["signature"], np.uint32) for r in side]) for side in (own, other))
        if other is own:
            left, right = np.triu_indices(len(own), 1)
        else:
            left, right = (x.ravel() for x in np.indices((len(own), len(other))))
        pairs = likely_pairs(a, b, left, right, needed)
        left, right = left[pairs], right[pairs]
        # A pair that shares several groups counts in the first of them only.
        earlier_a, earlier_b = ([{g for g in r["groups"] if g < r["group"]} for r in side] for side in (own, other))
        first = np.array([earlier_a[i].isdisjoint(earlier_b[j]) for i, j in zip(left, right, strict=True)], bool)
        left, right = left[first], right[first]
        if not len(left):
            return
        sets_a = {i: ngram_set(own[i]["words"], words) for i in set(left.tolist())}
        sets_b = {j: ngram_set(other[j]["words"], words) for j in set(right.tolist())}
        linked = exact_links(sets_a, sets_b, left, right, threshold)
        links: dict[int, int] = {}
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for i, j in zip(left[linked].tolist(), right[linked].tolist(), strict=True):
            x, y = own[i], other[j]
            links[x["class"]] = links.get(x["class"], 0) + y["copies"]
            links[y["class"]] = links.get(y["class"], 0) + x["copies"]
            u, v = top(x["class"]), top(y["class"])
            root[max(u, v)] = min(u, v)
        for class_, n in links.items():
            yield class_, n, top(class_)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        unit, rows, found = None, [], []
        for batch in batches:
            hashes = batch.column("words")
            for row, start, end in zip(batch.drop_columns("words").to_pylist(), hashes.offsets.to_pylist(), hashes.offsets.to_pylist()[1:]):
                row["words"] = hashes.values.to_numpy()[start:end]
                if unit != (key := (row["group"], row["block_a"], row["block_b"])):
                    found += compare(rows) if len(rows) > 1 else ()
                    unit, rows = key, []
                rows.append(row)
            yield _links_batch(found)
            found = []
        yield _links_batch([*compare(rows)] if len(rows) > 1 else [])

    return units.mapInArrow(work, "class long, links long, root long")


def _links_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
    return pa.RecordBatch.from_arrays(columns, ["class", "links", "root"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph is connected to: node, root.

    Alternates between linking every node's larger neighbours, and then its
    smaller ones, to its smallest neighbour, until the graph is a set of stars.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """One row per document: its id, class_id (the smallest id it is connected to) and n_links.

    n_links counts the other documents whose similarity reaches the threshold.
    """
    return _classed(docs, id_col, text_col, words, threshold, tolerance).select(
        F.col("row.id").alias(id_col), F.coalesce("first.id", "row.id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _row(id_: Column, text: Column) -> Column:
    """Identifies a document also where ids are null or repeated."""
    return F.struct(id_.cast("long").alias("id"), F.xxhash64(text).alias("text"))


def _classed(
    docs: DataFrame, id_col: str, text_col: str, words: int = WORDS, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """Per document its row, the first row of its class (smallest id, null ids last) and n_links; null without words."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    row = _row(F.col("id"), F.col("text")).alias("row")
    in_order = F.struct(F.col("row.id").isNull().alias("no_id"), F.col("row.id").alias("id"), F.col("row.text").alias("text"))
    signed = stored(_signed(source.select(row, word_hashes(F.col("text")).alias("words")), words))
    # A class is a set of n-grams; one row stands for it.
    classes = stored(
        signed.filter("class IS NOT NULL")
        .groupBy("class")
        .agg(F.min("row").alias("row"), F.min(in_order).alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    )
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("group"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(banded.join(shared, "band").select("group", "class").distinct())
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    groups = members.groupBy("class").agg(F.collect_set("group").alias("groups"))
    texts = source.select(row, "text")
    compared = (
        groups.join(classes.select("class", "row", "copies", "signature"), "class").join(texts, "row").dropDuplicates(["row"])
    )
    own, partner = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    unit = ["group", "block_a", "block_b"]
    units = (
        compared.select("*", F.explode("groups").alias("group"))
        .join(blocks, "group")
        .select("*", own.alias("own"), F.explode(partner).alias("partner"))
        .withColumns(
            {
                "block_a": F.least("own", "partner"),
                "block_b": F.greatest("own", "partner"),
                "side": (F.col("own") > F.col("partner")).cast("int"),
            }
        )
        .select(*unit, "side", "class", "copies", "signature", "groups", "text")
        .repartition(*unit)
        .sortWithinPartitions(*unit)
        .select("*", word_hashes(F.col("text")).alias("words"))
        .drop("text")
    )
    links = stored(_linked(units, words, threshold, tolerance))
    roots = components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("class").agg(F.sum("links").alias("links"))
    named = stored(
        classes.select("class", "copies", "first")
        .join(totals, "class", "left")
        .join(roots, F.col("class") == F.col("node"), "left")
        .select("class", "first", F.coalesce("root", "class").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    names = named.groupBy("root").agg(F.min("first").alias("first"))
    return (
        signed.select("row", "class")
        .join(named.drop("first").join(names, "root").select("class", "first", "n_links"), "class", "left")
        .select("row", "first", "n_links")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without near-duplicates: the smallest id of each class stays; columns as they are.

    Texts that share an id are told apart, and null ids come last.  Rows that
    repeat both id and text count as one document.
    """
    name = free_name(docs, "dropped")
    first = F.struct(F.col("first.id").alias("id"), F.col("first.text").alias("text"))
    dropped = _classed(docs, id_col, text_col, **settings).filter(F.col("first").isNotNull() & (F.col("row") != first))
    return docs.join(dropped.select(F.col("row").alias(name)), _row(F.col(id_col), F.col(text_col)) == F.col(name), "left_anti")
