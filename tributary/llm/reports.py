"""The operators applied to a folder that holds ``documents.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    byte_bpe, exact_dedup, fill_in_middle, lm_scores, ngram_join, piece_bpe, quality_rules, sentence_spans, source_mix,
    suffix_dedup, token_counts, toxicity, vector_codes,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_groups(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mix_sources(_documents(spark, folder)).withColumnRenamed("id", "doc_id").drop("source")


def good_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that ``labels.parquet`` marks as of good quality."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    judged = quality_rules.judged(_documents(spark, folder), good_document_ids(spark, folder))
    return judged.withColumnRenamed("id", "doc_id").drop("stratum")


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(_documents(spark, folder), ranks).withColumnRenamed("id", "doc_id")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and in tokens of the piece model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_documents(spark, folder), model).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under models of four fifths of them."""
    held_out = "crc32(cast(id AS string)) % 5 = 1"
    return lm_scores.scored_documents(_documents(spark, folder), held_out).withColumnRenamed("id", "doc_id")


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Byte ranges of documents whose sentences repeat an earlier document's."""
    return sentence_spans.repeated_spans(_documents(spark, folder)).withColumnsRenamed(
        {"id": "doc_id", "first_id": "first_doc_id"}
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Byte ranges of documents that repeat a long passage of another document."""
    return suffix_dedup.repeated_passages(_documents(spark, folder)).withColumnsRenamed(
        {"id": "doc_id", "first_id": "first_doc_id"}
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(_documents(spark, folder), labels, "crc32(cast(id AS string)) % 4 = 2")
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int")).withColumnRenamed("id", "doc_id")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids in the piece model and of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_bpe.round_trip_digests(_documents(spark, folder), model).withColumnRenamed("id", "doc_id")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector in ``embeddings.parquet``, with what the codes lose."""
    coded, codebooks = vector_codes.compressed_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.lit(vector_codes.codebook_digest(codebooks))
    return coded.withColumn("codebooks_sha256", digest).withColumnRenamed("id", "vec_id")


def fill_in_middle_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, and digests of both ways."""
    return fill_in_middle.transformation_digests(_documents(spark, folder)).withColumnRenamed("id", "doc_id")
