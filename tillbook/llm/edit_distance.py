"""Bounded edit distance checks for near-duplicate lines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

SKETCH_BITS_PER_EDIT = 4
"""One edit removes at most two character bigrams and adds at most two."""

# Odd 32-bit multipliers for hashing a character bigram.
_FIRST = np.uint32(0x9E3779B1)
_SECOND = np.uint32(0x85EBCA77)


def bigram_sketches(lines: Sequence[str]) -> np.ndarray:
    """Return a 64-bit sketch per line, in which each character bigram flips one bit. Lines must be non-empty."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(np.fromiter(map(len, lines), np.int64, len(lines)))
    masks = np.uint64(1) << (
        (code_points * _FIRST + np.roll(code_points, -1)) * _SECOND >> 26
    )
    masks[offsets[1:] - 1] = 0
    return np.bitwise_xor.reduceat(masks, offsets[:-1])


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only a band of 2 * max_edits + 1 diagonals is computed, one column at a time, using bit vectors of deltas.
    See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    width = 2 * max_edits + 1
    padded = [None] * max_edits + list(longer)
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (max_edits + distance)
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask & ~vert_neg
    for column, char in enumerate(shorter):
        matches = sum(
            1 << bit
            for bit, row_char in enumerate(padded[column : column + width])
            if row_char == char
        )
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_shifted = diag_zero >> 1
        vert_pos = (horiz_neg | ~(diag_shifted | horiz_pos)) & band_mask
        vert_neg = diag_shifted & horiz_pos
    return True


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if left[low:mid] == right[low:mid] else (low, mid - 1)
    return low
