"""Contiguous shards of nearly equal byte size.

Documents are put in id order over many partitions.  Each partition's
total (one row each) gives its offset in a global prefix sum of bytes, and
a document's place in that sum decides its shard: the sum is cut at equal
targets.  A shard is therefore a contiguous run of ids whose size is
within one document of the target.

Defined cases: a null text has no bytes.  Rows that repeat an id or have
none are each placed, nulls first.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import stored


def utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def byte_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", overhead: int = 1
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes plus ``overhead`` (a separator, say);
    slot is the document's place in its shard, from 0 without gaps.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(utf8(F.col(text_col))) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(utf8(F.col(text_col))).alias("text_crc32"),
    )
    parts = stored(
        sized.repartitionByRange("id", "text_crc32")
        .sortWithinPartitions("id", "text_crc32")
        .withColumn("part", F.spark_partition_id())
        .withColumn("line", F.monotonically_increasing_id())
    )
    # One row per partition: its number of rows and bytes, and those before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("all_bytes"),
    )
    running = Window.partitionBy("part").orderBy("line")
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = stored(
        parts.join(F.broadcast(offsets), "part")
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(running) - 1)
        .select("id", "size", "text_crc32", "shard", "place")
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
