"""The corpus operators applied to the stored tables ``documents`` and ``embeddings``.

Each query is a function of the session and the folder that holds the
tables, and covers every row and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    repeated_strings,
    secret_scan,
    sequence_packing,
    sharding,
    vector_search,
)
from gridlens.llm.tools import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and spans, written as kind:start:end."""
    found = secret_scan.find_secrets(documents(spark, tables_dir))
    known = F.filter("spans", lambda s: s["kind"] != "novel")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), count("novel"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return near_dedup.near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    packed = packing.pack_documents(documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER))
    pieces = packed.select("sequence_id", F.explode("pieces").alias("p"))
    return pieces.select(
        F.col("p.id").alias("doc_id"), "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes."""
    return sharding.byte_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of the ids is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_id.fit_profiles(docs.filter(~held_out), sample_key=F.col("doc_id"))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that they decode to."""
    decoded = byte_bpe.encode_texts(documents(spark, tables_dir), tokenizer_file(BYTE_RANKS), decode=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.copy_groups(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the blocks of lines that occur elsewhere."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    found = repeated_strings.drop_repeated_strings(documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands when documents fill as few sequences as possible."""
    packed = sequence_packing.pack_into_fewest(documents(spark, tables_dir), tokenizer_file(BYTE_TOKENIZER))
    return packed.drop("ids")
