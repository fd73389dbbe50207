"""Exact de-duplication of texts with a heavy-hitter split.

Texts are compared by SHA-256 digest.  Misra-Gries summaries of each
partition find the digests that are frequent overall; there are at most
``counters`` + 1 of them, so the rows that win in those groups can be
broadcast, and their copies are removed where they are read.  All other
digests go through an ordinary shuffle, where no group is large.

Defined cases: a null text counts as empty.  The row with the largest id
stays; a null id loses to any other.  Of rows that repeat the same id and
text, one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import free_name, stored

COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as binary."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every value of ``digest`` that holds at least 2 / (counters + 1) of the rows.

    At most counters + 1 values are returned; some may be less frequent.
    """
    total = digests.count()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {digest: n - cut for digest, n in held.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["digest", "seen"]
        )

    return (
        digests.select("digest")
        .mapInArrow(summarise, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") * (counters + 1) >= total)
        .select("digest")
    )


def _winners(digests: DataFrame, counters: int) -> DataFrame:
    """Exact size and surviving id of each frequent group."""
    frequent = stored(frequent_digests(digests, counters))
    return stored(
        digests.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("id").alias("win_id"), F.count("*").alias("win_size"))
    )


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: the id column, keep_id, group_size, kept, digest (binary).
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    marked = digests.join(F.broadcast(_winners(digests, counters)), "digest", "left")
    removed_early = F.col("win_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("win_id"))
    group = Window.partitionBy("digest")
    early = marked.filter(removed_early).select(
        "id", F.col("win_id").alias("keep_id"), F.col("win_size").alias("group_size"), F.lit(False).alias("kept"), "digest"
    )
    shuffled = marked.filter(~removed_early).select(
        "id",
        F.coalesce("win_id", F.max("id").over(group)).alias("keep_id"),
        F.coalesce("win_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("id"))) == 1).alias("kept"),
        "digest",
    )
    return early.unionByName(shuffled).withColumnRenamed("id", id_col)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """The documents without exact copies; all columns are kept as they are."""
    digest, win_id, win_size, place = (free_name(docs, n) for n in ("digest", "win_id", "win_size", "place"))
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    winners = _winners(digests, counters).toDF(digest, win_id, win_size)
    best_first = Window.partitionBy(digest).orderBy(F.desc_nulls_last(id_col))
    return (
        docs.withColumn(digest, text_digest(F.col(text_col)))
        .join(F.broadcast(winners), digest, "left")
        .filter(F.col(win_size).isNull() | F.col(id_col).eqNullSafe(F.col(win_id)))
        .withColumn(place, F.row_number().over(best_first))
        .filter(F.col(place) == 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
