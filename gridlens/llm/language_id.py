"""Identify languages by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, words
padded with a space) of a language, most frequent first.  A document gets
the language whose profile ranks the document's own most frequent n-grams
most alike: the distance sums how far each is out of place, and an n-gram
that the profile lacks counts as the profile's length.

Defined cases: a text that is null or has no letter gets ``und`` and score
0.  Equal distances go to the language first in order.  Rows without a
language, and languages without letters, teach nothing.  Without any
learned language every document gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import free_worker

UNKNOWN = "und"
PROFILE_SIZE = 400
MAX_N = 3
#: Documents per language that the profiles are learned from, about.
FIT_DOCUMENTS = 20_000
#: N-grams of texts that a task adds up at a time; bounds its memory.
HELD_NGRAMS = 500_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.int64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, each packed into one integer, and their counts."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")]
    space = codes == 32
    codes = codes[~(space & np.concatenate([[False], space[:-1]]))]  # runs of spaces become one
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, part = [codes[codes != 32]], codes
    for n in range(2, MAX_N + 1):
        part = (part[:-1] << 21) | codes[n - 1 :]
        inside = (codes[1 : len(part) + 1] != 32) if n == 3 else np.ones(len(part), bool)
        grams.append(part[inside])  # a longer n-gram never spans two words
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; equal counts by the n-gram's own order."""
    if len(grams) > 4 * size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))[:size]]


def _totals(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
    """Each language's n-grams with their counts over several texts."""
    for lang, each in held.items():
        grams, place = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
        totals = np.bincount(place, np.concatenate([n for _, n in each]), len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(totals)], ["lang", "gram", "n"])


def fit_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_key: Column | None = None,
    fit_documents: int = FIT_DOCUMENTS,
    size: int = PROFILE_SIZE,
) -> dict[str, list[int]]:
    """Learn each language's profile from about ``fit_documents`` labelled texts.

    ``sample_key`` is a whole number per row that decides which rows are
    used, the same under any partitioning; by default a hash of the text.
    """
    key = F.xxhash64(text_col) if sample_key is None else F.xxhash64(sample_key)
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(key, F.lit(1_000_000)).alias("draw")
    )
    share = labelled.groupBy("lang").agg((F.lit(1e6) * fit_documents / F.count("*")).alias("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        held: dict[str, list] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = ngram_counts(text.as_py())
                held.setdefault(lang, []).append(found)
                size += len(found[0])
                if size >= HELD_NGRAMS:
                    yield from _totals(held)
                    held, size = {}, 0
        yield from _totals(held)

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        labelled.join(F.broadcast(share), "lang")  # one row per language
        .filter(F.col("draw") < F.col("share"))
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(top))
        .filter(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):  # size rows per language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """The learned profiles as one table of ranks, for quick comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.known = np.array(sorted({gram for grams in profiles.values() for gram in grams}), np.int64)
        self.ranks = np.full((len(self.known), len(self.languages)), -1, np.int64)
        for column, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.known, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text."""
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own, size = most_frequent(grams, counts, PROFILE_SIZE), PROFILE_SIZE
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        there = np.where((self.known[at] == own)[:, None], self.ranks[at], -1)
        off = np.minimum(np.abs(there - np.arange(len(own))[:, None]), size)
        apart = np.where(there < 0, size, off).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (size * len(own)))


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, lang_pred and score (0 to 1, 1 for a perfect match)."""
    rows, learned = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), Profiles(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            found = [learned.identify(text.as_py()) for text in batch.column(1)]
            lang, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), lang, score], ["id", "lang_pred", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """The predicted language as a column expression."""
    learned = Profiles(profiles)

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        free_worker()
        return pa.array([learned.identify(each.as_py())[0] for each in texts], pa.string())

    return predict(text)
