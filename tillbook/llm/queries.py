"""Queries that run the corpus operators with production settings on the full tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe
from tillbook.llm.chat import format_chats
from tillbook.llm.decontamination import flag_leaks
from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.lm_scoring import cross_entropy_difference
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.neighbours import build_index, nearest_neighbours
from tillbook.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from tillbook.llm.sharding import assign_shards, assign_shard
from tillbook.llm.tables import is_holdout, read_table, read_training_labels
from tillbook.llm.token_files import read_documents, write_token_files
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.storage.scratch import create_scratch_folder

NUM_SHARDS = 40
EOS_TOKEN_ID = 2
QUERY_ID_STEP = 100
RECORD_OVERHEAD_BYTES = 16


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding the held-out fold from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(
        documents, fit_quality_model(documents, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path()
    return bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), tokenizer_path),
        tokenizer_path,
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with changed values, and list the matched items."""
    return flag_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and the removed line numbers."""
    return drop_duplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the corpus and the positives outside the held-out fold."""
    positive_labels = read_training_labels(spark, folder).filter("label = 1")
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), positive_labels
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 equally weighted shards, and its shard after adding one more."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    records = assign_shards(documents, "doc_id", [1.0] * NUM_SHARDS).selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
    )
    return records.withColumn(
        "grown_shard", assign_shard("doc_id", [1.0] * (NUM_SHARDS + 1))
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    destination = f"{create_scratch_folder(spark, 'tokens')}/documents"
    write_token_files(
        read_table(spark, folder, "documents"),
        destination,
        get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    return read_documents(spark, destination, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
