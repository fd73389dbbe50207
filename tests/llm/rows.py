"""Small documents with odd rows, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, removed int, ROW string"

WORDS = "the river ran past a quiet town where nobody kept time and every clock had stopped at noon".split()


def prose(seed: int, words: int = 60) -> str:
    """Text that repeats nothing for long; the same for the same seed."""
    state, out = seed * 7919 + 1, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 8) % len(WORDS)] + chr(97 + (state >> 16) % 26))
    return " ".join(out)


def documents(spark, texts, ids=None):
    """Documents whose extra columns have names that operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t), "own", 7, None) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "é́ ß ﬁ 한글 😀", " x ", "a" * 30_000, "0" * 40, prose(1), prose(1), "no, no", "…"]
