"""Convert texts to templates with typed slots for numbers, names and units, and hash their sliding windows.

Tokens are words, numbers, single ideographs, and currency or percent signs adjacent to a number. Token values ignore
case, Unicode compatibility forms, punctuation and whitespace. Any capitalised word is a potential name.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    span_indices,
    window_hashes,
)
from tillbook.llm.chunks import ChunkEncoder

WORD, NAME, NUMBER, UNIT = range(4)
KIND_BITS = 3
"""Bit mask for a token's kind. The remaining bits hold the hash of its value."""

MIN_FIXED_WORDS = 3
"""Minimum non-slot words a template window needs to seed a match. With fewer it is too generic and only extends one."""

WINDOW_COLUMNS = (
    "tokens int, position int, size int, window bigint, slots array<bigint>"
)

_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)

# Units of length, mass, volume, time, speed, temperature, money and proportion. Each may also end in "s".
_UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms second sec minute min hour hr day week month year
    mph kph knot celsius fahrenheit kelvin degree
    $ € £ ¥ cent dollar euro yen rupee % percent""".split()
)

_TOKEN = regex.compile(
    r"\d+(?:[.,]\d+)*|[$€£¥](?=\d)|(?<=\d)[$€£¥%]|\p{Han}|[[\p{L}\p{M}]--\p{Han}]+",
    regex.VERSION1,
)


class TemplateEncoder(ChunkEncoder):
    """Encodes texts as typed tokens."""

    dtype = np.dtype("<u8")

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [
            b"".join(
                map(
                    _encode_typed_token,
                    _TOKEN.findall(unicodedata.normalize("NFKC", chunk)),
                )
            )
            for chunk in chunks
        ]

    def windows(
        self,
        batch: pa.RecordBatch,
        sizes: Sequence[int],
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> pa.RecordBatch:
        """Return one row per window that passes ``hash_filter``, with ``text`` replaced by the ``WINDOW_COLUMNS``.

        Each window is hashed verbatim, with empty ``slots``. A window that contains slots is also hashed as a template.
        """
        tokens, lengths = self.encode(batch["text"])
        offsets = lengths_to_offsets(lengths)
        window_batches = []
        kinds = _resolve_token_kinds(tokens, offsets)
        values = tokens & ~np.uint64(KIND_BITS)
        slot_positions = np.flatnonzero(kinds != WORD)
        slots = (values[slot_positions] | kinds[slot_positions]).view(np.int64)

        for size, is_template, hashes in _iter_window_hashes(values, kinds, sizes):
            starts = (
                np.arange(len(hashes))
                if hash_filter is None
                else np.flatnonzero(hash_filter(hashes))
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            first_slot = np.searchsorted(slot_positions, starts)
            slot_count = (
                np.searchsorted(slot_positions, starts + size) - first_slot
            ) * is_template
            columns = {
                name: batch[name].take(row_indices)
                for name in batch.column_names
                if name != "text"
            } | {
                "tokens": lengths[row_indices].astype(np.int32),
                "position": (starts - offsets[row_indices]).astype(np.int32),
                "size": np.full(len(starts), size, np.int32),
                "window": hashes[starts].view(np.int64),
                "slots": to_list_array(
                    slots[span_indices(first_slot, slot_count)], slot_count
                ),
            }
            should_emit = slot_count > 0 if is_template else True
            window_batches.append(
                pa.record_batch(columns).filter(
                    should_emit & (starts + size <= offsets[row_indices + 1])
                )
            )
        return pa.concat_batches(window_batches)


def _encode_typed_token(token: str) -> bytes:
    value = token.casefold()
    if token[0].isdigit() or value in _NUMBER_WORDS:
        kind = NUMBER
    elif value in _UNITS or value.removesuffix("s") in _UNITS:
        kind = UNIT
    else:
        kind = NAME if token[0].isupper() and not token.isupper() else WORD
    return (xxhash.xxh3_64_intdigest(value.encode()) & ~KIND_BITS | kind).to_bytes(
        8, "little"
    )


def _resolve_token_kinds(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each token's kind, treating a unit as a plain word unless it is adjacent to a number in the same text."""
    kinds = tokens.astype(np.uint8) & KIND_BITS
    unit_positions = np.flatnonzero(kinds == UNIT)
    after_number = (kinds[unit_positions - 1] == NUMBER) & ~np.isin(
        unit_positions, offsets
    )
    before_number = (kinds.take(unit_positions + 1, mode="clip") == NUMBER) & ~np.isin(
        unit_positions + 1, offsets
    )
    kinds[unit_positions[~(after_number | before_number)]] = WORD
    return kinds


def _iter_window_hashes(
    values: np.ndarray, kinds: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, bool, np.ndarray]]:
    template = np.where(kinds == WORD, values, _PLACEHOLDERS[kinds])
    for size in sizes:
        yield size, False, window_hashes(values, size)
        yield size, True, window_hashes(template, size)
