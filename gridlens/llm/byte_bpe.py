"""Byte-level BPE encoding and decoding, done in SQL inside each task.

A text is cut into words by the vocabulary's split pattern.  Each task
encodes the words that it has not met before with one recursive DuckDB
query: a word is a run of (position, token) rows; every step joins
neighbouring tokens with the merge table and contracts the leftmost pair
of least rank in each word, until no pair can merge.  Decoding joins the
ids with the vocabulary and puts each document's bytes together with an
ordered aggregate.

Words of 100 bytes and more are encoded in parts that are then joined, so
memory and time grow with a word's length, not with its square.

Defined cases: a null text counts as empty and has no tokens.  Lone
surrogates cannot occur in Spark strings.  Repeated rows and null ids are
handled like others.  An id outside the vocabulary fails when decoded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Generator, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tools import held_by_worker

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A state row is a token of a word with the token that follows it.  ``best`` packs the rank, the position and the
#: bytes of each word's leftmost pair of least rank into one number; a word without such a pair is finished.
ENCODE_SQL = """
WITH RECURSIVE state(word, step, pos, token, following, next_pos) AS (
    SELECT word, 0, pos, token, lead(token) OVER in_word, lead(pos) OVER in_word
    FROM word_bytes WINDOW in_word AS (PARTITION BY word ORDER BY pos)
    UNION ALL (
        WITH best AS (
            SELECT word, min((m.token::BIGINT << 44) | (pos::BIGINT << 8) | (next_pos - pos)) AS best
            FROM state JOIN merges m ON m.pair = (state.token::BIGINT << 16) | following
            GROUP BY word
        ), contracted AS (
            SELECT word, (best >> 44)::INT AS merged, ((best >> 8) & 68719476735)::INT AS place,
                   place + (best & 255)::INT AS gone
            FROM best
        )
        SELECT s.word, s.step + 1, s.pos,
               CASE WHEN s.pos = place THEN merged ELSE s.token END,
               CASE WHEN s.pos = place THEN g.following WHEN s.next_pos = place THEN merged ELSE s.following END,
               CASE WHEN s.pos = place THEN g.next_pos ELSE s.next_pos END
        FROM state s JOIN contracted c USING (word) JOIN state g ON g.word = c.word AND g.pos = c.gone
        WHERE s.pos <> gone
    )
)
SELECT word, list(token ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

#: Longer words are cut into parts of PART bytes, which are encoded like words and then joined.
LONG_WORD = 100
PART = 32
#: Tokens on each side of a seam that are encoded together again.
SEAM = 3
#: Rows that one query may make: a word of n bytes makes up to n * n / 2.
QUERY_ROWS = 1_000_000

DECODE_SQL = """
SELECT doc, string_agg(v.hex, '' ORDER BY pos) AS hex
FROM tokens JOIN vocabulary v USING (token) GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token: (pair, token)."""
    pairs = [
        (ranks[whole[:cut]] << 16 | ranks[whole[cut:]], rank)
        for whole, rank in ranks.items()
        for cut in range(1, len(whole))
        if whole[:cut] in ranks and whole[cut:] in ranks
    ]
    return pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "token": pa.array([t for _, t in pairs], pa.int32())})


class SqlBpe:
    """Encoder and decoder of one Python worker; remembers the words it has met."""

    def __init__(self, rank_file: bytes, pattern: str, held_words: int = 750_000, held_chunks: int = 200_000, words_per_query: int = 20_000):
        self._ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        if max(self._ranks.values(), default=0) >= 1 << 16:
            raise ValueError("ranks of 65536 and more are not supported")
        self._split, self._two_spaces = regex.compile(pattern), re.compile(r"\s\s|\A\s|\s\Z")
        self._held_words, self._held_chunks, self._per_query = held_words, held_chunks, words_per_query
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}
        self._db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "200MB", "temp_directory": ""})
        self._db.register("given_merges", merge_table(self._ranks))
        self._db.execute("CREATE TABLE merges AS SELECT * FROM given_merges")
        self._bytes = sorted(self._ranks, key=self._ranks.__getitem__)  # ranks count from 0
        tokens = pa.table(
            {"token": pa.array(self._ranks.values(), pa.int32()), "hex": [token.hex() for token in self._ranks]}
        )
        self._db.register("given_tokens", tokens)
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM given_tokens")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        chunks = [self._chunked(text) for text in texts]
        if unknown := set().union(*chunks).difference(self._chunks):
            self._learn(unknown)
        encoded = [b"".join(map(self._chunks.__getitem__, found)) for found in chunks]
        for held, most in ((self._chunks, self._held_chunks), (self._words, self._held_words)):
            if len(held) > most:
                held.clear()
        return encoded

    def _chunked(self, text: str) -> list[str]:
        """Parts that the split pattern never joins: words with the one space before each."""
        if self._two_spaces.search(text):
            return self._split.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._split.findall(text)

    def _learn(self, chunks: set[str]) -> None:
        words = {chunk: self._split.findall(chunk) for chunk in chunks}
        unknown = sorted({w for found in words.values() for w in found}.difference(self._words))
        for start in range(0, len(unknown), self._per_query):
            some = unknown[start : start + self._per_query]
            self._words.update(zip(some, self._contract([word.encode() for word in some]), strict=True))
        for chunk, found in words.items():
            self._chunks[chunk] = b"".join([self._words[word] for word in found])

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word: its own rank if it is a token, else by repeated contraction."""
        ids = [np.array([self._ranks[w]], "<i4") if w in self._ranks else None for w in words]
        single = np.array([self._ranks[bytes([b])] for b in range(256)], "<i4")
        rest = [i for i, found in enumerate(ids) if found is None]
        tokens = {i: single[np.frombuffer(words[i], np.uint8)] for i in rest}
        if short := [i for i in rest if len(words[i]) < LONG_WORD]:
            for i, found in zip(short, self._run(ENCODE_SQL, [tokens[i] for i in short]), strict=True):
                ids[i] = found
        for i in (i for i in rest if len(words[i]) >= LONG_WORD):
            ids[i] = np.array(self._long(words[i]), "<i4")
        return [found.tobytes() for found in ids]

    def _long(self, word: bytes) -> list[int]:
        """Ids of a word of any length, in memory and time that grow with it.

        Contraction looks at neighbours only: a row of tokens is what a whole
        word contracts to if every two neighbours are what these two contract
        to.  So parts are encoded by themselves and joined two by two, and
        only tokens about a seam are contracted again.
        """
        known: dict[bytes, list[int]] = {}
        cuts = [word[i : i + PART] for i in range(0, len(word), PART)]
        self._learn_parts(known, cuts)
        parts = [known[cut] for cut in cuts]
        while len(parts) > 1:
            odd = parts[-1:] if len(parts) % 2 else []
            joins = [self._joined(parts[i], parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = [[] for _ in joins]
            asked = [(i, join, next(join)) for i, join in enumerate(joins)]
            while asked:  # one query answers all joins of a round
                self._learn_parts(known, [wanted for *_, wanted in asked])
                further = []
                for i, join, wanted in asked:
                    try:
                        further.append((i, join, join.send(known[wanted])))
                    except StopIteration as done:
                        parts[i] = done.value
                asked = further
            parts += odd
        return parts[0]

    def _joined(self, left: list[int], right: list[int]) -> Generator[bytes, list[int], list[int]]:
        """Join two encoded parts; yields bytes to encode and is sent their ids."""

        def text(tokens: list[int]) -> bytes:
            return b"".join(map(self._bytes.__getitem__, tokens))

        done, at = left[:], 0
        while at < len(right) and (yield text([done[-1], right[at]])) != [done[-1], right[at]]:
            window = done[-SEAM:] + right[at : at + SEAM]
            del done[-SEAM:]
            at += SEAM
            found = yield text(window)
            while done and (yield text([done[-1], found[0]])) != [done[-1], found[0]]:
                window = done[-SEAM:] + window
                del done[-SEAM:]
                found = yield text(window)
            done += found
        return done + right[at:]

    def _learn_parts(self, known: dict[bytes, list[int]], parts: list[bytes]) -> None:
        """Contract the parts that are not known yet, as parts of a longer word."""
        single = np.array([self._ranks[bytes([b])] for b in range(256)], "<i4")
        new = sorted(set(parts).difference(known), key=len)
        for part in _slices([len(p) * len(p) // 2 + 1 for p in new], QUERY_ROWS):
            some = new[part]
            known.update(zip(some, (i.tolist() for i in self._run(ENCODE_SQL, [single[np.frombuffer(p, np.uint8)] for p in some])), strict=True))

    def _run(self, query: str, words: list[np.ndarray]) -> list[np.ndarray]:
        """Contract words given as tokens."""
        lengths = np.array([len(w) for w in words])
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": (np.arange(lengths.sum()) - starts).astype(np.int32),
            "token": np.concatenate(words),
        }
        self._db.register("word_bytes", pa.table(rows))
        lists = self._db.sql(query).to_arrow_table().column("ids").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        return np.split(lists.values.to_numpy().astype("<i4"), lists.offsets.to_numpy()[1:-1])

    def decode(self, docs: np.ndarray, ids: np.ndarray, count: int) -> list[bytes]:
        """The bytes of documents 0 to count - 1, whose tokens stand in order."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._ranks):
            raise ValueError("an id is outside the vocabulary")
        self._db.register("tokens", pa.table({"doc": docs, "pos": np.arange(len(ids)), "token": ids}))
        texts = [b""] * count
        for doc, text in self._db.execute(DECODE_SQL).fetchall():
            texts[doc] = bytes.fromhex(text)
        return texts


def _slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``most``."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """One row per document: its id and ``ids``, an array of token ids.

    With ``decode``, ``decoded`` has the bytes that the ids stand for, as from
    :func:`decode_ids`, without a second Python worker that holds a vocabulary.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held_by_worker(SqlBpe, ranks.value, pattern)
        for batch in batches:
            for part in _slices(pc.binary_length(batch.column(1)).to_pylist(), 1_500_000):
                some = batch.slice(part.start, part.stop - part.start)
                encoded = bpe.encode(some.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
                flat = np.frombuffer(b"".join(encoded), "<i4")
                columns = {"id": some.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
                if decode:
                    docs_of_ids = np.repeat(np.arange(len(encoded)), np.diff(offsets))
                    columns["decoded"] = pa.array(bpe.decode(docs_of_ids, flat, len(encoded)), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, ids array<int>" + ", decoded binary" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(
    encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """One row per document: its id, ids and ``decoded``, the bytes that the ids stand for."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held_by_worker(SqlBpe, ranks.value, pattern)
        for batch in batches:
            lists = batch.column(1)
            for part in _slices(lists.value_lengths().to_pylist(), 500_000):
                some = batch.slice(part.start, part.stop - part.start)
                lengths = some.column(1).value_lengths().to_numpy()
                ids = some.column(1).flatten().to_numpy()
                texts = bpe.decode(np.repeat(np.arange(len(lengths)), lengths), ids, len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.binary())], ["id", "ids", "decoded"]
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {id_type}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
