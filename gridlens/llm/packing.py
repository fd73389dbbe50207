"""Pack documents into token sequences of a fixed capacity.

Each task tokenizes its documents and packs them where they are, so no
text or token is shuffled.  Full windows are cut from long documents; what
is left is cut into pieces of at most ``piece_tokens``.  Pieces are packed
a block at a time (about ``block_windows`` windows) by Karmarkar-Karp
multiway differencing: partial partitions whose imbalances oppose each
other are merged until one partition into near-equal windows is left.  If
a window then exceeds the capacity, the block gets one window more.  Documents may
be kept apart by a column, such as their language; then no sequence mixes
its values, and each value has blocks of its own.

Defined cases: a null text counts as empty; every document ends with the
end token, so an empty one has one token.  Repeated rows and null ids are
packed like others.  An empty table gives no sequences.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.tools import held_by_worker

CAPACITY = 2048
PIECE_TOKENS = 512
BLOCK_WINDOWS = 32
#: Tokens left free per window when a block is filled, so that near-equal windows fit.
BLOCK_SLACK = 20
END_TOKEN = 1


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins words across white space.

    Such a tokenizer gives each white-space-separated word the same ids
    wherever it stands, so words are encoded once and looked up after.
    Ids are little-endian unsigned 32-bit integers.
    """

    _UNEQUAL_SPACE = regex.compile("[\x1c-\x1f]")  # white space to Python only

    def __init__(self, tokenizer_json: str, held_words: int = 400_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        settings = json.loads(tokenizer_json)
        self._split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix = settings["model"]["end_of_word_suffix"]
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._held_words, self._words, self._parts = held_words, {}, {}

    def encode(self, text: str) -> bytes:
        if self._UNEQUAL_SPACE.search(text):
            return self._whole(text)
        words = text.split()
        if missing := set(words).difference(self._words):
            self._learn(missing)
        ids = b"".join(map(self._words.__getitem__, words))
        if len(self._words) > self._held_words:
            self._words.clear()
        if len(self._parts) > self._held_words:
            self._parts.clear()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _is_plain(word: str, lowered: str) -> bool:
        """Whether the tokenizer's own normalization gives ``lowered``, and leaves it as it is."""
        return "\u03a3" not in word and is_normalized("NFC", word) and is_normalized("NFC", lowered)

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            lowered = word.lower()
            if not (word.isascii() or self._is_plain(word, lowered)):
                self._words[word] = self._whole(word)
            elif lowered.isalpha():
                parts[word] = (lowered,)
            elif lowered[-1] in ".," and lowered[:-1].isalpha():
                parts[word] = (lowered[:-1], lowered[-1])
            else:
                parts[word] = self._split.findall(lowered)
        new = list({part for found in parts.values() for part in found}.difference(self._parts))
        if new:
            ids = np.array(self._tokenizer.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("the tokenizer does not end each word with a word-end token")
            raw, start = ids.tobytes(), 0
            for part, end in zip(new, (ends * 4).tolist(), strict=True):
                self._parts[part] = raw[start:end]
                start = end
        for word, found in parts.items():
            self._words[word] = b"".join([self._parts[part] for part in found])


def near_equal_windows(sizes: list[int], windows: int) -> tuple[list[int], list[list[int]]]:
    """Partition sizes into so many windows by largest differencing.

    Returns the windows' sums, largest first, and the positions in each.
    """
    none = [0] * (windows - 1), [[] for _ in range(windows - 1)]
    heap = [(-size, i, [size, *none[0]], [[i], *none[1]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for step in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        merged = sorted(
            ((a + b, x + y) for a, b, x, y in zip(sums, reversed(other_sums), members, reversed(other_members), strict=True)),
            key=lambda window: -window[0],
        )
        sums, members = [w[0] for w in merged], [w[1] for w in merged]
        heapq.heappush(heap, (sums[-1] - sums[0], step, sums, members))
    return heap[0][2], heap[0][3]


def packed_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of the sizes in each window; no window exceeds the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        sums, members = near_equal_windows(sizes, windows)
        if sums[0] <= capacity:
            return [m for m in members if m]
        windows += 1


_PIECE_FIELDS = [(n, pa.int64()) for n in ("start", "length", "offset", "doc_tokens", "ids_crc32")]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    piece_tokens: int = PIECE_TOKENS,
    block_windows: int = BLOCK_WINDOWS,
    apart_by: str | None = None,
) -> DataFrame:
    """One row per sequence: sequence_id, ids (at most ``capacity``) and pieces.

    With ``apart_by``, a text column of few values, a sequence has documents
    of one value only, and that value in a column of the same name.

    pieces is an array of (id, start, length, offset, doc_tokens, ids_crc32):
    which tokens of which document stand where in the sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.col(apart_by) if apart_by else F.lit(None)).cast("string").alias("kind"))
    id_type = rows.schema["id"].dataType.simpleString()
    target = block_windows * (capacity - min(BLOCK_SLACK, capacity // 8))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = held_by_worker(WordEncoder, tokenizer_json.value), np.array([END_TOKEN], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        ready: list[tuple[str | None, list[tuple]]] = []  # kind and pieces of each finished sequence
        blocks: dict[str | None, list[tuple]] = defaultdict(list)
        filled: dict[str | None, int] = defaultdict(int)

        def finished() -> pa.RecordBatch:
            nonlocal next_id
            ids, pieces = [], []
            for _, window in ready:
                at, placed = 0, []
                for doc, start, raw, doc_tokens in window:
                    n = len(raw) // 4
                    placed.append({"id": doc, "start": start, "length": n, "offset": at, "doc_tokens": doc_tokens, "ids_crc32": zlib.crc32(raw)})
                    at += n
                ids.append(np.frombuffer(b"".join(p[2] for p in window), "<i4"))
                pieces.append(placed)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array(range(next_id, next_id + len(ready)), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())),
                    pa.array(pieces, pa.list_(pa.struct([("id", doc_type), *_PIECE_FIELDS]))),
                    pa.array([kind for kind, _ in ready], pa.string()),
                ],
                ["sequence_id", "ids", "pieces", "kind"],
            )
            next_id += len(ready)
            ready.clear()
            return batch

        def close_block(kind: str | None) -> None:
            block = blocks.pop(kind)
            ready.extend((kind, [block[i] for i in w]) for w in packed_windows([len(p[2]) // 4 for p in block], capacity))
            filled[kind] = 0

        doc_type = pa.null()
        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc, text, kind in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw = encoder.encode(text.as_py()) + end
                n, start = len(raw) // 4, 0
                while n - start >= capacity:
                    ready.append((kind, [(doc, start, raw[4 * start : 4 * (start + capacity)], n)]))
                    start += capacity
                while start < n:
                    length = min(n - start, piece_tokens, target - filled[kind])
                    blocks[kind].append((doc, start, raw[4 * start : 4 * (start + length)], n))
                    start, filled[kind] = start + length, filled[kind] + length
                    if filled[kind] == target:
                        close_block(kind)
                if len(ready) >= 1024:
                    yield finished()
        for kind in list(blocks):
            close_block(kind)
        if ready:
            yield finished()

    piece = f"struct<id:{id_type},start:bigint,length:bigint,offset:bigint,doc_tokens:bigint,ids_crc32:bigint>"
    packed = rows.mapInArrow(pack, f"sequence_id bigint, ids array<int>, pieces array<{piece}>, kind string")
    return packed.withColumnRenamed("kind", apart_by) if apart_by else packed.drop("kind")
