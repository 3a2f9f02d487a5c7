"""Word shingle sets, stored as sorted 64-bit hashes, and their MinHash half keys."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    HASH_STEP,
    to_list_array,
    lengths_to_offsets,
    mix64,
    span_indices,
    token_hashes,
    window_hashes,
)
from tillbook.llm.frames import map_text_batches

_IS_WORD_BYTE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))


def shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each text's ``doc_id`` and distinct ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = _compute_shingles(batch["text"], shingle_size)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), sizes),
            }
        )

    return map_text_batches(
        texts, shingle_batch, "doc_id bigint, shingles array<bigint>"
    )


def minhash_sketches(
    texts: DataFrame, shingle_size: int, num_half_keys: int, hashes_per_half: int
) -> DataFrame:
    """Return each text's ``doc_id``, ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``half_keys``."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=(num_half_keys, hashes_per_half), dtype=np.uint32
        )
        | 1
    )

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = _compute_shingles(batch["text"], shingle_size)
        has_shingles = sizes > 0
        starts = lengths_to_offsets(sizes[has_shingles])[:-1]
        fingerprints = np.zeros((len(sizes), 2), np.uint64)
        fingerprints[has_shingles] = np.column_stack(
            [np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))]
        )
        half_keys = _compute_half_keys(shingles, starts, multipliers)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(
                    [pair.tobytes() for pair in fingerprints], pa.binary()
                ),
                "half_keys": to_list_array(
                    half_keys.ravel().view(np.int64), has_shingles * num_half_keys
                ),
            }
        )

    return map_text_batches(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, fingerprint binary, half_keys array<bigint>",
    )


def _compute_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and their sizes. Short, non-blank texts are padded to form one shingle."""
    tokens, lengths = token_hashes(pc.ascii_lower(texts), _IS_WORD_BYTE)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    tokens = np.insert(tokens, np.repeat(lengths_to_offsets(lengths)[1:], padding), 0)
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    shingles = window_hashes(tokens, shingle_size)[
        span_indices(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, offsets))


def _compute_half_keys(
    shingles: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the half keys as an array of shape (sets, half keys).

    Each odd multiplier permutes the odd 32-bit integers and yields one MinHash value per set.
    """
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(odd_hashes)
    half_keys = np.tile(np.arange(len(multipliers), dtype=np.uint64), (len(starts), 1))
    for factors in multipliers.T:
        min_hashes = [
            np.minimum.reduceat(np.multiply(odd_hashes, factor, out=permuted), starts)
            for factor in factors
        ]
        half_keys = mix64(half_keys * HASH_STEP + np.column_stack(min_hashes))
    return half_keys
