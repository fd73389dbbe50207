"""Remove passages of lines that occur elsewhere in the corpus.

Blank and very short lines, such as closing brackets, occur in any two
programs and say nothing by themselves.  So only telling lines decide what
repeats: those with at least ``TELLING`` letters or digits.  Every two
telling lines that follow each other are compared, wherever they stand, by
the SHA-256 digest of their text and of all that stands between them.
Where such a stretch occurs more than once, that of the smallest id (and
first line) stays and the others are removed with the short lines inside
them.  A passage of two telling lines or more that an earlier document has
is thus removed from its first telling line to its last, whatever surrounds
it, and every distinct line stays somewhere.

Defined cases: a null text stays null and has no lines.  Empty lines count
as lines in n_lines and n_removed.  A single line that is repeated among
others stays, and so do short lines around a passage.  Two lines that
overlap their own first occurrence, as in three equal lines, stay.
Rows that repeat both id and text count as one document, and null ids come
first.  All columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.exact_dedup import text_digest
from gridlens.llm.tools import free_name


#: Letters and digits of a line that can tell one text from another.
TELLING = 8


def _pairs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per two telling lines that follow each other: row, places of both, digest."""
    numbered = F.transform("lines", lambda line, place: F.struct(place.alias("place"), line.alias("line")))
    telling = F.filter(numbered, lambda x: x["line"].rlike(rf"(?:[\p{{L}}\p{{N}}][^\p{{L}}\p{{N}}]*){{{TELLING}}}"))
    split = (
        docs.filter(F.contains(text_col, F.lit("\n")))
        .select(_row(id_col, text_col).alias("row"), F.split(text_col, "\n", -1).alias("lines"))
        .select("row", "lines", F.transform(telling, lambda x: x["place"]).alias("places"))
        .filter(F.size("places") > 1)
    )

    def both(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice("lines", start + 1, end - start + 1), "\n")
        return F.struct(start.alias("place"), end.alias("end"), text_digest(text).alias("digest"))

    others = F.size("places") - 1
    pairs = F.zip_with(F.slice("places", F.lit(1), others), F.slice("places", F.lit(2), others), both)
    return split.select("row", F.inline(pairs))


def _row(id_col: str, text_col: str):
    """Identifies a document also where ids are null or repeated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated passages, with n_lines and n_removed (lines before, and removed)."""
    pairs, at = _pairs(docs, id_col, text_col), F.struct("row", "place", "end")
    first = (
        pairs.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first <> last").drop("last")
    )
    overlaps = (F.col("row") == F.col("first.row")) & (F.col("place") <= F.col("first.end"))
    removed = pairs.join(first, "digest").filter(~overlaps).groupBy("row").agg(F.collect_set(F.struct("place", "end")).alias("pairs"))

    row, gone, lines = (free_name(docs, name) for name in ("row", "removed", "lines"))
    places = F.array_distinct(F.flatten(F.transform("pairs", lambda pair: F.sequence(pair["place"], pair["end"]))))
    marked = (
        docs.withColumn(row, _row(id_col, text_col))
        .join(removed.select(F.col("row").alias(row), places.alias(gone)), row, "left")
        .withColumn(lines, F.split(F.col(text_col), "\n", -1))
    )
    stays = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    left = F.array_join(F.transform(stays, lambda place: F.get(lines, place)), "\n")
    new_text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(left)
    return marked.select(
        *[new_text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size(lines), F.lit(0)).alias(free_name(docs, "n_lines")),
        F.coalesce(F.size(gone), F.lit(0)).alias(free_name(docs, "n_removed")),
    )
