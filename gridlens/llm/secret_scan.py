"""Find secrets in texts: known patterns, and strings that do not compress.

Three patterns are always reported: values assigned to a credential name,
access key ids, and long hexadecimal runs.  Beyond those, a long token that
follows a sensitive word, or adjoins such a token as the lines of a private
key do, is a candidate, and is reported when it is new to its surroundings:
zstandard, primed with a dictionary of common identifiers, compresses the
surrounding text with and without the token.  The extra bytes, as a share of
what a random string of the same length and alphabet adds there, show
whether it is made of known parts (a name, a path) or of random characters.

Defined cases: a null or empty text has no spans.  Repeated rows and null
ids are scanned like others.  Positions count code points, end exclusive.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tools import free_name

KINDS = ("assign", "access", "hex", "novel")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that make the text after them sensitive, in lower case.
SENSITIVE = (
    "passw", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "private", "credential", "authori", "bearer",
    "signature", "auth", "key",
)
SENSITIVE_REACH = 40
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: What may stand between two lines of one secret, also where line ends are written as escapes.
JOINT = re.compile(r"(?:\\[nrt]|[^A-Za-z0-9]){1,40}")
#: The start of a private key, with its header lines.
KEY_START = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*(?:[A-Za-z-]+: [^\n]*\n\s*)*")
#: A last line too short to be a candidate, after a full line of a wrapped secret.
TAIL = re.compile(r"""["',+\s]*(?:\n|\\n)["'\s]*(?!-----)([A-Za-z0-9+/_=-]{1,15})(?![A-Za-z0-9+/_=-])(?=["',;]*\s*(?:\n|\\[nr]|\Z))""")
PLAIN = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]+|[0-9]+")
FULL_LINE = 48
SURROUNDINGS = 160
#: Least share of a random string's cost; random tokens come to about 1, joined words to about 0.65.
MIN_NOVELTY = 0.75
#: Random strings that a token is compared with; their mean varies less.
RANDOM_STRINGS = 4

#: Parts of identifiers that are common in code and configuration.
IDENTIFIERS = (
    "access account action address admin amount api app application array async auth authorization backup base bearer "
    "bool branch bucket buffer build bytes cache callback certificate class client cluster code column commit config "
    "connection const container content context controller cookie count create credential database date default "
    "delete deploy description dev directory document domain email enable encoding endpoint environment error event "
    "example expires export false file filter folder format function generate get group handler hash header host http "
    "https identifier image import index info input instance int integration interface internal item json key label "
    "length level library list local location log login machine manager master message metadata method model module "
    "name namespace network node null number object option order output owner package page parameter parser password "
    "path pattern payload permission placeholder port prefix private process production profile project property "
    "provider proxy public query queue read record region release remote report repository request resource response "
    "result return role root route schema script secret section server service session setting signature size source "
    "staging start state static status storage string style subscription system table tag target task template tenant "
    "test text thread time timestamp title token true type update upload url user username utils uuid value variable "
    "version volume warning web webhook worker workspace write www 0123456789 2023 2024 2025 v1 v2"
)

#: Always among the surroundings, so that letters cost what they do in ordinary words also where little text is around.
ORDINARY = (
    "when the morning fog had lifted, several fishermen rowed across the bay to mend their nets; children followed along "
    "the shore, laughing and gathering smooth pebbles, while an old carpenter quietly finished another wooden bench. "
    "nobody hurried, because the market would not begin before noon and the bakery still smelled of warm bread, "
    "cinnamon and roasted almonds. by evening the square was crowded again with musicians, visitors and neighbours."
)

_LETTER = re.compile("[A-Za-z]")
_ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF")
_TOKEN_BYTES = bytes(
    120 if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_=-") else 32 for b in range(256)
)
_HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def random_like(token: str) -> list[str]:
    """Random strings of the token's length and alphabet; the same for the same token."""
    used = set(token)
    alphabet = next((a for a in _ALPHABETS if used <= set(a)), None)
    if alphabet is None:
        kinds = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
        alphabet = "".join(k for k in kinds if not used.isdisjoint(k)) + "".join(sorted(used & set("+/_=-")))
    draw = random.Random(token)
    return ["".join(draw.choices(alphabet, k=len(token))) for _ in range(RANDOM_STRINGS)]


class NoveltyScanner:
    """Spans of one text after another; holds the primed compressor."""

    def __init__(self, identifiers: str = IDENTIFIERS, min_novelty: float = MIN_NOVELTY):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=12, dict_data=primed, write_content_size=False)
        self._min_novelty = min_novelty

    def novelty(self, before: str, token: str, after: str) -> float:
        """Compressed bytes that the token adds, as a share of what random strings like it add."""
        around = (ORDINARY + before + after).encode("utf-8", "replace")
        alone, own, *others = (len(self._compressor.compress(around + t.encode())) for t in ("", token, *random_like(token)))
        return (own - alone) / max(1, sum(others) / len(others) - alone)

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """(start, kind, end) of every secret, by start, then kind."""
        raw, found = text.encode("utf-8", "replace"), []
        lowered = text.lower()
        if any(name in lowered for name in ASSIGNED_NAMES):
            found += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
        if b"x" * 24 in raw.translate(_HEX_BYTES):
            found += [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]
        if any(word in lowered for word in SENSITIVE) and b"x" * 16 in raw.translate(_TOKEN_BYTES):
            known, sensitive_to = list(found), -1
            key_starts = {m.end() for m in KEY_START.finditer(text)} if "PRIVATE KEY" in text else ()
            for m in CANDIDATE.finditer(text):
                start, end = m.span()
                context = text[max(0, start - SENSITIVE_REACH) : start].lower()
                adjoins = sensitive_to >= 0 and JOINT.fullmatch(text, sensitive_to, start)
                if not (adjoins or start in key_starts or any(word in context for word in SENSITIVE)):
                    continue
                sensitive_to = end
                if not _LETTER.search(m[0]):
                    continue
                if not any(s < end and start < e for s, _, e in known):
                    before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
                    if self.novelty(before, m[0], after) < self._min_novelty:
                        continue
                    found.append((start, "novel", end))
                tail = TAIL.match(text, end) if end - start >= FULL_LINE else None
                if tail and (not PLAIN.fullmatch(tail[1]) or "-----END" in text[tail.end() : tail.end() + 12]):
                    found.append((tail.start(1), "novel", tail.end(1)))
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoveltyScanner(min_novelty=min_novelty)
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in scanner.spans(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)


def redact_secrets(
    docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping spans become one mark.

    No document is dropped, and other columns are kept as they are.
    """
    clean = free_name(docs, "clean_text")

    @F.arrow_udf("string")
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoveltyScanner(min_novelty=min_novelty)
        for batch in texts:
            each = (text.as_py() for text in batch)
            yield pa.array([t if t is None else _redacted(t, scanner.spans(t), mark) for t in each], pa.string())

    out = docs.withColumn(clean, redact(F.col(text_col)))
    return out.select(*[F.col(clean if c == text_col else f"`{c}`").alias(c) for c in docs.columns])


def _redacted(text: str, spans: list[tuple[int, str, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
