"""Vectorized operations on batches of texts or lists, stored as a flat NumPy array and the length of each segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2**20
"""Bytes of text that a task processes at a time. Its temporary arrays are a few dozen times as large."""

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most ``BATCH_BYTES`` of ``text``. A longer text gets its own slice."""
    offsets, start = text_bytes(batch["text"])[1], 0
    while start < len(batch):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1,
        )
        yield batch[start:end]
        start = end


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def token_hashes(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit token hashes and the token count per text. A token is a run of bytes of the same nonzero class."""
    data, offsets = text_bytes(texts)
    classes = translate(data, byte_classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]] > 0)
    starts = boundaries[token_indices]
    return _span_hashes(data, starts, boundaries[token_indices + 1] - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` tokens."""
    num_windows = max(0, len(tokens) - size + 1)
    hashes = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        hashes *= HASH_STEP
        hashes += tokens[offset : offset + num_windows]
    return mix64(hashes)


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte words, each keyed by the number of bytes remaining."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_words(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * HASH_STEP
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_word_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_word_counts)
    word_offsets = 8 * span_indices(1, extra_word_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_words(starts[span_ids] + word_offsets, lengths[span_ids] - word_offsets),
    )
    return hashes
