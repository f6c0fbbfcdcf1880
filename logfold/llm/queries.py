"""The operators applied to the whole tables of a data folder.

Each function takes (spark, tables_dir) and returns one row per document, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm import (
    decontaminate,
    language_id,
    line_dedup,
    mixture,
    near_duplicates,
    quality,
    substring_dedup,
    suffix_dedup,
    surrogates,
    token_counts,
    token_file,
    whitening,
)
from logfold.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that five or more documents hold."""
    out = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    out = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each document that a benchmark item has too, and how many items those are."""
    out = decontaminate.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights by source takes."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in a newly written token file, with their checksum as read back."""
    return token_file.encode_corpus(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measurements, failed rules as bits, and the verdict of the current policy."""
    base = F.col("failed").bitwiseAND(quality.mask(quality.BASE)) != 0
    return quality.ledger(read_table(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & quality.passes("2")).alias("kept"), "failed")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier in the corpus."""
    out = suffix_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram pieces in each document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), ranked=True)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of each document's n-gram set and the smallest doc_id among its near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), os.environ.get("SURROGATE_SECRET", "surrogates"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 16 directions of most variance, scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; `held_out` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learn(docs.where(~held_out))
    return language_id.name_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
