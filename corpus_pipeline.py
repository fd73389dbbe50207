"""Prepare the documents table for language-model training, stage by stage.

Each stage is a function of the session, its documents and the folder of
the stored tables.  All but the last return documents with the columns
they came with; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from gridlens.llm.queries import WORD_TOKENIZER, documents
from gridlens.llm.tools import free_name, tokenizer_file
from gridlens.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in a missing language.

    A text that is null or has no letters has no language and goes.  The
    language stays null where no document has one to learn from.
    """
    profiles = language_id.fit_profiles(docs)
    found = free_name(docs, "found")
    language = F.nullif(language_id.language_of(F.col("text"), profiles), F.lit(language_id.UNKNOWN))
    kept = docs.filter(F.col("text").rlike(r"\p{L}")).withColumn(found, language)
    return kept.select(*[F.coalesce("lang", found).alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    redacted = secret_scan.redact_secrets(docs)
    length = F.length("text").cast("long")
    return redacted.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each of one language, with the documents' pieces in them."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), apart_by="lang")


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
