"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the corpus directory containing ``labels`` and
``benchmark``. All stages but the last preserve the input schema. Null text is treated as empty, other columns pass
through unchanged, and empty input produces empty output. See each operator for its handling of null and duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe
from tillbook.llm.decontamination import drop_leaks
from tillbook.llm.frames import unpack_row
from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality import fit_quality_model, filter_by_quality
from tillbook.llm.tables import read_table, read_training_labels
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.storage.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Without labels, all are kept."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines and drop documents that become blank as a result.

    Documents with no removed lines pass through unchanged, even if empty. ``n_chars`` is recomputed for the rest.
    """
    passthrough_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = drop_duplicate_lines(
        docs.select("doc_id", "text", passthrough_columns)
    )
    is_unchanged = F.size("removed_lines") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unpack_row(
        deduplicated_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. If the benchmark is empty, all are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, get_tokenizer_path()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a new directory, ``<output>/<stage>``, which the next stage reads. ``output`` defaults
    to a scratch directory on the cluster's shared storage that exists for the lifetime of the application.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
