"""Encode texts in cached chunks, so that a worker encodes a common word only once.

A chunk ends before a space that follows a visible character, or before a punctuation mark that follows an ASCII letter.
No word of the supported tokenizers crosses such a boundary, so concatenating the chunks' ids gives the text's ids.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from itertools import islice

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import text_bytes, translate

CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 32

# Bit flags: 1 allows a split before a space, 2 before punctuation. The bytes on both sides must allow the split.
_CAN_SPLIT_AFTER = bytes(
    (33 <= byte < 127) + 2 * (chr(byte) in string.ascii_letters) for byte in range(256)
)
_CAN_SPLIT_BEFORE = bytes(
    (chr(byte) == " ") + 2 * (chr(byte) in ".,;:!?") for byte in range(256)
)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts as a flat array, and each text's offsets into it."""
    data, offsets = text_bytes(texts)
    can_split_after = translate(data, _CAN_SPLIT_AFTER).copy()
    # These are the UTF-8 lead bytes of the two-byte characters from U+00C0 onwards, none of which is whitespace.
    can_split_after[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split_after[:-1] & translate(data, _CAN_SPLIT_BEFORE)[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def is_joinable(chunk: str) -> bool:
    """Return whether the chunk keeps both its boundaries when concatenated with other joinable chunks in any order."""
    return chunk[0] == " " and (
        "!" <= chunk[-1] <= "~" or "\u00c0" <= chunk[-1] <= "\u07ff"
    )


class ChunkEncoder(ABC):
    """Encodes texts as values of type ``dtype``, caching the results for up to ``CACHED_CHUNKS`` short chunks."""

    dtype = np.dtype("<i4")

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the encoded values of each chunk, packed as bytes."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded values of all texts as a flat array, and the number of values per text."""
        chunks, text_offsets = split_chunks(texts)
        dict_array = chunks.dictionary_encode()
        packed = self._recall(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, chunk_offsets = text_bytes(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return (
            data.view(self.dtype),
            np.diff(chunk_offsets[text_offsets]) // self.dtype.itemsize,
        )

    def _recall(self, chunks: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, chunks))
        cache_misses = [i for i, encoded in enumerate(packed) if encoded is None]
        for i, encoded in zip(
            cache_misses, self.encode_chunks([chunks[i] for i in cache_misses])
        ):
            packed[i] = encoded
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[i]] = encoded
        if len(self._known) > CACHED_CHUNKS:
            # Evict the newest entries: common chunks appear early, so later ones are the least likely to be reused.
            self._known = dict(islice(self._known.items(), CACHED_CHUNKS * 3 // 4))
        return packed
