"""Pack documents into as few token sequences of a fixed capacity as possible.

Each task tokenizes its documents and numbers their pieces among those of
the same length; the pieces are written once.  The histogram of lengths,
which has at most ``capacity`` entries, is all that leaves the tasks: the
driver finds from it which lengths go together (see
:mod:`gridlens.llm.configurations`).  A piece's number among all of its
length then decides its place, so no token is shuffled.

Only documents longer than the capacity are cut, into full pieces; the first
piece is shorter if the length is not a multiple of the capacity.

Defined cases: a null text counts as empty; every document ends with the
end token, so an empty one has one token.  Repeated rows and null ids are
packed like others.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.byte_bpe import SPLIT_PATTERN
from gridlens.llm.configurations import configurations
from gridlens.llm.tools import held_by_worker
from gridlens.session import work_dir

CAPACITY = 2048
END_TOKEN = 0
#: The characters that stand for themselves in a byte-level vocabulary; the other bytes follow from chr(256) on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]


class ByteEncoder:
    """Token ids of texts by a byte-level tokenizer file; its special tokens are ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.encode_special_tokens = True
        others = [b for b in range(256) if b not in set(_PRINTED)]
        byte_of = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in json.loads(tokenizer_json)["added_tokens"]}
        vocabulary = self._whole.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        except ValueError:  # its pattern gives up on very long runs of white space
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4")


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """All pieces with their ids, and their ``number`` among the task's pieces of that length."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["id"].dataType.simpleString()
    columns = ["id", "piece", "start", "length", "doc_tokens", "ids_crc32", "task", "number", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = held_by_worker(ByteEncoder, tokenizer_json.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, ids = [], []
            for doc, text in enumerate(batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py()), np.uint32(END_TOKEN))
                ends = range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = tokens[start:end]
                    rows.append((doc, piece, start, len(part), len(tokens), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    ids.append(part)
                    seen[len(part)] += 1
            table = np.array(rows, np.int64).reshape(-1, 8).T
            offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            flat = pa.array(np.concatenate(ids).view(np.int32) if ids else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[0])), pa.array(table[1].astype(np.int32)), *map(pa.array, table[2:]), pa.ListArray.from_arrays(offsets, flat)],
                columns,
            )

    types = [id_type, "int", *["long"] * 6, "array<int>"]
    return docs.mapInArrow(cut, ", ".join(f"{c} {t}" for c, t in zip(columns, types, strict=True)))


def _places(found: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, sequence of that number, offset), in order: where the pieces of each length go."""
    rows, used, sequence = [], {}, 0
    for lengths, copies in found:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_into_fewest(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: the id column, piece, start, length, doc_tokens, ids_crc32, sequence_id, offset and ids.

    ``offset`` is the piece's place in its sequence; see :func:`filled_sequences`.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "pieces")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    _pieces(texts, tokenizer_path, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("count"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("count").alias("count")).collect():  # at most one per length
        counts[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(_places(configurations(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = places.value
        # Numbers of one length stay below 2^50, so both fit into one number to search for.
        at = np.searchsorted((table[:, 0] << 50) + table[:, 1], (length.to_numpy() << 50) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number.to_numpy() - table[at, 1], "offset": table[at, 3]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed_pieces = pieces.join(before, ["task", "length"]).withColumn("at", placed("length", F.col("number") + F.col("before")))
    return placed_pieces.select(
        F.col("id").alias(id_col), "piece", "start", "length", "doc_tokens", "ids_crc32", "at.sequence_id", "at.offset", "ids"
    )


def filled_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id and its token ids, pieces in order."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda piece: piece["ids"])).alias("ids"))
