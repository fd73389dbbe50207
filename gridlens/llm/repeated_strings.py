"""Remove byte strings that already occur in a document with a smaller id.

Every window of ``length`` bytes belongs to one anchor: the short string in
it with the least hash.  Equal windows have equal anchors, so documents
only need to be compared where they share an anchor.  Stretches around
shared anchors are dealt out by anchor, and each task finds the windows
they have in common from Burrows-Wheeler transforms: the stretches form
shards, each shard is sorted and transformed by itself, and the transforms
are merged by refining their interleave one byte at a time.  After
``length`` steps the rows between two boundaries share a prefix of that
many bytes, without all suffixes being sorted again.  Stretches that share
no window with another one, by a hash of each, are left out before.

Most shared stretches are equal copies.  Where a task that cuts them out has
already seen the same bytes in a smaller document, it marks the copy as
removed and sends no bytes, so a very common passage reaches the task of its
anchor a few times per task instead of once per document.

Later copies of whole texts are found first, by digest, and removed whole,
so that they are never compared.

Defined cases: a null text counts as empty.  Rows with a null id are kept
whole and compared with nothing.  Rows that repeat an id are one document:
what they share with each other stays.  An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.exact_dedup import copy_groups, text_digest
from gridlens.llm.tools import stored

LENGTH = 50
ANCHOR = 20
#: Bytes of distinct stretches that are merged at a time, and shards that they form.
BLOCK_BYTES = 500_000
SHARDS = 4
#: Distinct stretches that a task remembers while it cuts them out.
REMEMBERED = 200_000

_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def _string_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on."""
    out, power, done = None, _BYTE_HASH[raw], 0
    for bit in range(width.bit_length()):
        size = 1 << bit
        if width & size:
            shift = np.uint64(pow(_FACTOR, size, 1 << 64))
            out = power if out is None else out[: len(power) - done] * shift + power[done:]
            done += size
        power = power[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[size:]
    out = out[: len(raw) - width + 1]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(_FACTOR)
    return out ^ (out >> np.uint64(29))


def _anchor_hashes(raw: np.ndarray, anchor: int) -> np.ndarray:
    """The hash of each possible anchor; 48 bits, which take less room in a shuffle."""
    return _string_hashes(raw, anchor) & ~np.uint64(0xFFFF)


def anchored_runs(raw: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor's hash, first window, number of windows) of each run of windows with one anchor.

    A run has at most as many windows as can hold one anchor.
    """
    least, span = _anchor_hashes(raw, anchor), length - anchor + 1
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = np.arange(len(least)) - np.repeat(first, np.diff(np.append(first, len(least))))
    first = np.flatnonzero(place % span == 0)
    return least[first].view(np.int64), first, np.diff(np.append(first, len(least)))


def anchors_at(raw: np.ndarray, windows: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """The anchor's hash of each of some windows, given in order."""
    out = [np.zeros(0, np.uint64)]
    for some in np.split(windows, range(1 << 16, len(windows), 1 << 16)):
        if len(some):
            hashes = np.append(_anchor_hashes(raw[some[0] : some[-1] + length], anchor), np.uint64(0))
            edges = np.stack([some, some + length - anchor + 1], axis=1).ravel() - some[0]
            out.append(np.minimum.reduceat(hashes, edges)[::2])
    return np.concatenate(out).view(np.int64)


class _Shard:
    """Sorted suffixes of some strings and their Burrows-Wheeler transform; 0 ends a string."""

    def __init__(self, strings: list[bytes], number: int):
        lengths = np.array([len(s) for s in strings])
        widest = int(lengths.max())
        symbols = np.zeros((len(strings), widest + 8), np.int64)
        inside = np.arange(widest + 8) < lengths[:, None]
        symbols[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
        seven = sum(symbols[:, j : j + widest + 1] << (9 * (6 - j)) for j in range(7))
        string, offset = np.nonzero(np.arange(widest + 1) <= lengths[:, None])
        keys = [np.where(offset + k <= widest, seven[string, np.minimum(offset + k, widest)], 0) for k in range(0, widest + 1, 7)]
        order = np.lexsort([string, *reversed(keys)])
        self.string, self.offset = string[order] + number, offset[order]
        before = symbols[string[order], np.maximum(self.offset - 1, 0)]
        self.transform = np.where(self.offset == 0, 0, before).astype(np.uint16)
        self.strings = len(strings)


def merged_intervals(shards: list[_Shard], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, interval) of all suffixes in order; one interval shares ``depth`` bytes."""
    sizes, ends = [len(s.transform) for s in shards], np.repeat(range(len(shards)), [s.strings for s in shards]).astype(np.uint8)
    interleave = np.repeat(range(len(shards)), sizes).astype(np.uint8)
    interval, symbols = np.zeros(len(interleave), np.int32), np.empty(len(interleave), np.uint16)
    for _ in range(depth):
        for i, shard in enumerate(shards):
            symbols[interleave == i] = shard.transform
        rows = np.flatnonzero(symbols)
        rows = rows[np.argsort(symbols[rows], kind="stable")]
        symbol, source = symbols[rows], interval[rows]
        opens = np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (source[1:] != source[:-1])])
        interleave = np.concatenate([ends, interleave[rows]])
        interval = np.concatenate([np.arange(len(ends)), len(ends) - 1 + np.cumsum(opens)]).astype(np.int32)
    string, offset = np.empty(len(interleave), np.int64), np.empty(len(interleave), np.int64)
    for i, shard in enumerate(shards):
        string[interleave == i], offset[interleave == i] = shard.string, shard.offset
    return string, offset, interval


def sharing(strings: list[bytes], length: int) -> list[bytes]:
    """The strings that have a window in common with another one or with themselves, by its hash."""
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    hashes = _string_hashes(np.frombuffer(b"".join(strings), np.uint8), length)
    inside = owner[: len(hashes)] == owner[length - 1 :]
    hashes, owner = hashes[inside], owner[: len(hashes)][inside]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    return [strings[i] for i in np.unique(owner[np.concatenate([order[1:][same], order[:-1][same]])]).tolist()]


def repeated_in(stretches: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(row, first byte, end) covered by windows that a smaller document has too.

    ``stretches`` are (document, row, position, bytes), all with different
    bytes or of the smallest document that has them.
    """
    owners = {text: doc for doc, _, _, text in stretches}
    strings = sharing(list(owners), length)
    if not strings:
        return []
    owner = np.array([owners[s] for s in strings])
    per_shard = -(-len(strings) // SHARDS)
    shards = [_Shard(strings[i : i + per_shard], i) for i in range(0, len(strings), per_shard)]
    string, offset, interval = merged_intervals(shards, length)
    starts = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    least = np.repeat(np.minimum.reduceat(owner[string], starts), np.diff(np.append(starts, len(string))))
    hit = least < owner[string]
    removed: dict[int, list[int]] = {}
    for i, j in zip(string[hit].tolist(), offset[hit].tolist(), strict=True):
        removed.setdefault(i, []).append(j)
    places = {strings[i]: joined((j, j + length) for j in sorted(found)) for i, found in removed.items()}
    return [(row, at + a, at + b) for _, row, at, text in stretches for a, b in places.get(text, ())]


def without_equal(stretches: list[tuple[int, int, int, bytes]]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, bytes]]]:
    """Whole stretches that a smaller document has too, and those left to compare.

    ``stretches`` are all of one anchor, so where their bytes are all equal
    nothing is left.
    """
    owners: dict[bytes, int] = {}
    for doc, _, _, text in stretches:
        owners[text] = min(owners.get(text, doc), doc)
    removed = [(row, at, at + len(text)) for doc, row, at, text in stretches if doc > owners[text]]
    return removed, [s for s in stretches if s[0] == owners[s[3]]] if len(owners) > 1 else []


def joined(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ordered spans, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _compressed(raw: Column) -> Column:
    """The bytes as a zstandard frame, so that shuffles of whole texts stay small."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array([compressor.compress(text.as_py()) for text in texts], pa.binary())

    return compress(raw)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows, found = [], []
            for row, doc, text, copied in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), batch.column(3).to_pylist(), strict=True):
                if copied or doc is None:
                    continue
                raw = np.frombuffer(expand(text.as_py()), np.uint8)
                for start in range(0, len(raw) - length + 1, 1 << 24):  # bounds the memory
                    anchor, first, count = anchored_runs(raw[start : start + (1 << 24) + length - 1], length, ANCHOR)
                    found.append((anchor, (first + start) << 8 | count))
                    rows.append(np.full(len(anchor), row))
            if found:
                columns = [np.concatenate(c) for c in ([f[0] for f in found], rows, [f[1] for f in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "row", "run"])

    return texts.mapInArrow(scan, "anchor long, row long, run long")


def _stretches(marked: DataFrame, length: int) -> DataFrame:
    """The bytes of each shared run; null where the task has met them in a smaller document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, owners = zstandard.ZstdDecompressor().decompress, {}
        for batch in batches:
            for row, doc, text, runs in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), batch.column(4), strict=True):
                if not runs.is_valid:
                    continue
                raw, places = expand(text.as_py()), np.sort(runs.values.to_numpy())
                anchors = anchors_at(np.frombuffer(raw, np.uint8), places >> 8, length, ANCHOR)
                parts = [raw[a : a + n] for a, n in zip((places >> 8).tolist(), ((places & 255) + length - 1).tolist(), strict=True)]
                for i, part in enumerate(parts):
                    if owners.setdefault(part, doc) < doc:
                        parts[i] = None
                    else:
                        owners[part] = doc
                if len(owners) > REMEMBERED:
                    owners.clear()
                # Runs without bytes need no partner, so they are dealt out by their document.
                anchors = np.where([part is None for part in parts], row, anchors)
                columns = [anchors, np.full(len(parts), doc), np.full(len(parts), row), places]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array(parts, pa.binary())], ["anchor", "id", "row", "run", "stretch"]
                )

    return marked.mapInArrow(cut, "anchor long, id long, row long, run long, stretch binary")


def _spans(stretches: DataFrame, length: int) -> DataFrame:
    """Removed spans, from stretches that are ordered by anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found, held, size = [], [], 0
        for _, group in groupby(rows, key=itemgetter(0)):
            open_ = []
            for _, doc, row, run, text in group:
                if text is None:
                    found.append((row, run >> 8, (run >> 8) + (run & 255) + length - 1))
                else:
                    open_.append((doc, row, run >> 8, text))
            removed, rest = without_equal(open_)
            found += removed
            held += rest
            size += sum(len(text) for *_, text in rest)
            if size >= BLOCK_BYTES:
                found += repeated_in(held, length)
                held, size = [], 0
            if len(found) >= 100_000:
                yield _span_batch(found)
                found = []
        yield _span_batch(found + (repeated_in(held, length) if held else []))

    return stretches.mapInArrow(find, "row long, first long, end long")


def _span_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["row", "first", "end"])


def _utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest) of each text that a smaller id has too."""
    backwards = docs.filter(F.col(id_col).isNotNull()).select(F.bitwise_not(F.col(id_col).cast("long")).alias("id"), F.col(text_col).alias("text"))
    groups = copy_groups(backwards, "id", "text")  # keeps the largest id
    return stored(groups.filter("id < keep_id").select(F.bitwise_not("id").alias("id"), "digest").distinct())


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept (binary) and kept_sha256.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts in a document with a smaller id.
    """
    if not ANCHOR < length <= 255:
        raise ValueError(f"length must be from {ANCHOR + 1} to 255")
    row = F.xxhash64("id", "digest").alias("row")  # tells texts apart that share an id
    source = (
        docs.select(F.col(id_col).cast("long").alias("id"), _compressed(_utf8(F.col(text_col))).alias("raw"), text_digest(F.col(text_col)).alias("digest"))
        .select(row, "id", "raw")
        .repartition("row")
        .join(_later_copies(docs, id_col, text_col).select(row, F.lit(True).alias("copied")), "row", "left")
    )
    # Texts are shuffled once: each use has the same columns and rows.
    same = Window.partitionBy("anchor")
    anchors = _anchors(source, length).withColumns({"least": F.min("row").over(same), "most": F.max("row").over(same)})
    runs = anchors.filter("least < most").groupBy("row").agg(F.collect_list("run").alias("runs"))
    stretches = _stretches(source.join(runs, "row", "left").select("row", "id", "raw", "copied", "runs"), length)
    spans = _spans(stretches.repartition("anchor").sortWithinPartitions("anchor"), length)
    removed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, copied, spans in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                raw = expand(text.as_py())
                whole = copied and len(raw) >= length
                gone = [(0, len(raw))] if whole else joined((s["first"], s["end"]) for s in spans or ())
                edges = [0, *(x for span in gone for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(raw), len(raw) - len(kept), len(gone), kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    out = source.join(removed, "row", "left").select("id", "raw", "copied", "spans")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return out.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
