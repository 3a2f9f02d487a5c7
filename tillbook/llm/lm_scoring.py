"""Score documents by the cross-entropy difference between a target n-gram model and a corpus-wide background model.

See Moore and Lewis, "Intelligent selection of language model training data" (2010). Both models use the same order,
smoothing and vocabulary, and background counts are scaled to the size of the target. Scoring is leave-one-out, so no
document benefits from its own counts.

The models cover every n-gram in the corpus and stay distributed. Documents are partitioned into blocks of a few
megabytes, and each block is scored using the corpus-wide counts of its own n-grams, fetched by ``corpus_counts``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    HASH_STEP,
    lengths_to_offsets,
    mix64,
    parent_indices,
    token_hashes,
)
from tillbook.llm.corpus_counts import (
    CorpusTotals,
    decode_reply_counts,
    aggregate_block_counts,
)
from tillbook.llm.frames import select_id_and_text
from tillbook.llm.workers import prepare_workers
from tillbook.operators.joins import salted_join
from tillbook.storage.scratch import materialize

BLOCK_BYTES = 3 * 2**20

_BYTES_PER_ROW = 32

# Byte classes: 0 = whitespace, 1 = letters and digits in any script, 2 = ASCII punctuation.
_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_END_OF_TEXT = np.uint64(0)

_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Settings for an interpolated language model over n-grams up to ``order``.

    Each context is smoothed with ``prior`` pseudo-counts from the next lower order. Unigrams use add-one smoothing.
    """

    order: int = 2
    prior: float = 100.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("order and prior must be positive")


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, model: NgramModel = NgramModel()
) -> DataFrame:
    """Score every row against the documents whose ``doc_id`` is listed in ``target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_entropy`` and ``background_entropy`` in bits per token,
    and ``score`` (target minus background entropy). Lower scores mean greater similarity to the target.

    Tokens are lowercased words, runs of punctuation and an end-of-text marker, which is the only token in a null or
    empty text. Texts are not truncated, and duplicate rows are each counted and scored. Rows with a null id are never
    in the target. If the target is empty, all scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(documents.sparkSession)
    texts = select_id_and_text(documents)
    row_bytes = F.octet_length("text") + _BYTES_PER_ROW
    id_stats = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("bytes"), F.count("*").alias("count")
    )
    total_bytes, has_hot_key = id_stats.selectExpr(
        "sum(bytes)", f"bool_or(count > 1 AND bytes > {BLOCK_BYTES})"
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    blocks = _assign_blocks(texts, target, num_blocks, has_hot_key).groupBy("block")
    replies, totals = aggregate_block_counts(
        blocks, num_blocks, lambda block: _BlockNgrams(block, model.order).tally()
    )

    def score_group(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return _score_block(
            model,
            totals,
            _BlockNgrams(block, model.order),
            *decode_reply_counts(block_replies),
        )

    return blocks.cogroup(replies).applyInArrow(score_group, _SCORES_SCHEMA)


def _assign_blocks(
    texts: DataFrame, target: DataFrame, num_blocks: int, has_hot_key: bool
) -> DataFrame:
    """Assign each text a ``block`` by id hash. Target ids are added as marker rows with null text to avoid a join.

    If one id's rows would exceed the block size, rows are instead flagged by a salted join and assigned individually.
    """
    target_ids = (
        target.selectExpr("bigint(doc_id) AS doc_id")
        .filter("doc_id IS NOT NULL")
        .distinct()
    )

    def with_block(df: DataFrame, key_expr: str) -> DataFrame:
        return df.withColumn(
            "block", F.expr(f"int(pmod(xxhash64({key_expr}), {num_blocks}))")
        )

    if not has_hot_key:
        return with_block(
            texts.unionByName(target_ids, allowMissingColumns=True), "doc_id"
        )
    flagged = salted_join(
        texts, target_ids.withColumn("is_marked", F.lit(True)), ["doc_id"], "left"
    )
    assigned = materialize(with_block(flagged, "monotonically_increasing_id()"))
    return assigned.unionByName(
        assigned.filter("is_marked").drop("text"), allowMissingColumns=True
    ).drop("is_marked")


class _BlockNgrams:
    """Index of the n-grams in a block's documents.

    ``keys`` holds the sorted distinct n-gram hashes; unigram hashes are odd. ``at[n - 1, i]`` is the index into
    ``keys`` of the n-gram ending at token i. The first tokens of a text use a start-of-text marker as context.
    """

    def __init__(self, block: pa.Table, order: int):
        has_text = block["text"].is_valid()
        documents = block.filter(has_text)
        target_ids = block["doc_id"].filter(pc.invert(has_text))
        self.doc_ids = documents["doc_id"]
        self.in_target = np.asarray(
            pc.is_in(self.doc_ids, target_ids.combine_chunks()), bool
        )

        tokens, lengths = token_hashes(
            pc.utf8_lower(documents["text"].combine_chunks()), _BYTE_CLASSES
        )
        tokens = np.insert(tokens, np.cumsum(lengths), _END_OF_TEXT)
        self.lengths = lengths + 1
        self.edges = lengths_to_offsets(self.lengths)
        ngrams = [tokens | 1]
        for n in range(2, order + 1):
            contexts = np.roll(ngrams[-1], 1)
            contexts[self.edges[:-1]] = n
            ngrams.append(mix64(contexts * HASH_STEP + tokens) << 1)
        self.keys, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
        self.at = inverse.reshape(order, len(tokens))

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``keys`` and their counts, both in the whole block and in its target documents."""
        key_indices = (self.at, self.at[:, np.repeat(self.in_target, self.lengths)])
        return self.keys, np.array(
            [np.bincount(idx.ravel(), minlength=len(self.keys)) for idx in key_indices]
        )


def _score_block(
    model: NgramModel,
    totals: CorpusTotals,
    block: _BlockNgrams,
    background_counts: np.ndarray,
    target_counts: np.ndarray,
) -> pa.Table:
    vocab_size, background_tokens, target_tokens = totals
    doc_indices = parent_indices(block.lengths)
    doc_counts = [
        _occurrence_counts(doc_indices * len(block.keys) + idx) for idx in block.at
    ]

    def cross_entropy(
        counts: np.ndarray, total_tokens: int, in_model: np.ndarray, scale: float
    ) -> np.ndarray:
        adjusted = [
            scale * (counts[idx] - held_out * in_model[doc_indices])
            for idx, held_out in zip(block.at, doc_counts)
        ]
        probability = (adjusted[0] + 1) / (
            scale * (total_tokens - block.lengths * in_model) + vocab_size
        )[doc_indices]
        for lower_order_counts, ngram_counts in pairwise(adjusted):
            context_counts = np.roll(lower_order_counts, 1)
            # The start-of-text count equals the end-of-text count, since each text has one of each.
            context_counts[block.edges[:-1]] = adjusted[0][block.edges[1:] - 1]
            probability = (ngram_counts + model.prior * probability) / (
                context_counts + model.prior
            )
        return -np.add.reduceat(np.log2(probability), block.edges[:-1]) / block.lengths

    target = background = np.zeros(0)
    if len(doc_indices):
        all_docs = np.ones(len(block.lengths), bool)
        target = cross_entropy(target_counts, target_tokens, block.in_target, 1.0)
        background = cross_entropy(
            background_counts,
            background_tokens,
            all_docs,
            target_tokens / background_tokens,
        )
    columns = [
        block.doc_ids,
        block.in_target,
        block.lengths,
        target,
        background,
        target - background,
    ]
    return pa.table(
        columns,
        names=[
            "doc_id",
            "in_target",
            "n_tokens",
            "target_entropy",
            "background_entropy",
            "score",
        ],
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[inverse]
