"""Document quality scoring with a sparse rule ensemble over full-text statistics."""

from __future__ import annotations

import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import hash_sample, unpack_row, pack_row, sanitized_text
from tillbook.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillbook.llm.workers import prepare_workers

MIN_SCORE = 0.3
"""Minimum score to keep a document. Below 0.5 because dropping a good document costs more than keeping a bad one."""

# Punctuation used in ordinary prose. All other ASCII punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, _PROSE_PUNCTUATION, _SYMBOLS)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Quality model features. Shares are fractions of a text's bytes, words or non-blank lines, or 0 if it has none."""

    words: float
    word_length: float
    words_per_line: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    repeated_line_share: float
    finished_line_share: float


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute the quality features over the full text."""
    text_bytes, words = text.encode(), text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    per_word = 1 / max(1, len(words))
    per_line = 1 / max(1, len(lines))
    byte_shares = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
        / max(1, len(text_bytes))
    )
    return TextStatistics(
        len(words),
        len("".join(words)) * per_word,
        len(words) * per_line,
        *byte_shares,
        distinct_word_share=len(word_counts) * per_word,
        top_word_share=max(word_counts.values(), default=0) * per_word,
        doubled_word_share=sum(map(operator.eq, words, words[1:])) * per_word,
        repeated_line_share=(len(lines) - len(set(lines))) * per_line,
        finished_line_share=sum(line[-1] in '.?!"' for line in lines) * per_line,
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Train a quality classifier on ``labels`` (``doc_id``, ``label`` 0 or 1), using only text features.

    Up to ``max_examples`` labelled ids with the lowest hashes are used, and their features are collected to the driver.
    Labels that are null or match no document are ignored. Duplicate ids are reduced to their minimum label and
    features. Unless both classes are present, the model has no rules and always predicts the smoothed positive rate.
    """
    prepare_workers(documents.sparkSession)
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sampled_labels = F.broadcast(
        hash_sample(deduplicated_labels, "doc_id", max_examples)
    )
    with_statistics = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("found", _statistics_column())
    )
    examples = with_statistics.groupBy("doc_id", "label").agg(
        F.min("found").alias("found")
    )
    table = examples.select("doc_id", "label", "found.*").toArrow().sort_by("doc_id")
    statistics = {name: table[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(
        statistics, table["label"].to_numpy().astype(float), trees, depth, penalty
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace a ``score`` column with the probability of label 1, without a shuffle.

    Every row is scored independently, regardless of its id or length. Null text is treated as an empty string.
    """
    return unpack_row(_score_documents(documents, model), score=F.col("score"))


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, unchanged."""
    return unpack_row(
        _score_documents(documents, model).filter(F.col("score") >= min_score)
    )


def _score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    prepare_workers(documents.sparkSession)
    with_statistics = documents.select(
        pack_row(), _statistics_column().alias("statistics")
    )
    return with_statistics.select(
        "row", model.probability(F.col("statistics")).alias("score")
    )


def _statistics_column() -> Column:
    statistics_udf = F.arrow_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
    )
    # Mark the UDF as nondeterministic so the optimiser does not inline it into every condition of every rule.
    return statistics_udf.asNondeterministic()(sanitized_text())


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    names = TextStatistics._fields
    statistics = np.array(
        [compute_text_statistics(text.as_py()) for text in texts], float
    ).reshape(-1, len(names))
    return pa.StructArray.from_arrays(list(statistics.T), names)
