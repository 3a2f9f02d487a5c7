"""Byte-pair encoding and decoding that match the output of the ``tokenizers`` library.

Supports byte-level vocabularies, with or without an end-of-word suffix. The tokenizer file's normalizer and
pre-tokenizer split text into words; merging and decoding are implemented here, vectorized over whole batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from tillbook.llm.chunks import ChunkEncoder
from tillbook.llm.frames import select_id_and_text, map_text_batches
from tillbook.llm.merges import MergeTable
from tillbook.llm.vocabulary import load_tokenizer
from tillbook.llm.workers import prepare_workers

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_FIRST_UNUSED_CODE_POINT = 256 + len(_NON_PRINTABLE_BYTES)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the ``doc_id`` and ``token_ids`` of every row, regardless of its id or length. Does not shuffle.

    Null or empty text yields no ids. Special tokens are not added, but any that appear in the text get their own id.
    Other columns are ignored, and empty input returns no rows.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(BpeEncoder(tokenizer_path))

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": to_list_array(*encoder.value.encode(batch["text"])),
            }
        )

    return map_text_batches(
        select_id_and_text(documents),
        encode_batch,
        "doc_id bigint, token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are kept in the output. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    prepare_workers(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(BpeDecoder(tokenizer_path))

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return decoder.value.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("token_ids"))


class BpeEncoder(ChunkEncoder):
    """BPE encoder that flattens the characters of many words into one array and applies merges to all at once."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        tokenizer = load_tokenizer(tokenizer_path)
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in spec["model"]["merges"]
        ]
        self._merges = MergeTable(np.array(rules, np.int64).reshape(-1, 3))

        # Map each added token to a one-character word outside the byte alphabet, so that merges leave it unchanged.
        added_tokens = dict(enumerate(spec["added_tokens"], _FIRST_UNUSED_CODE_POINT))
        self._added_letters = {
            token["content"]: chr(code_point)
            for code_point, token in added_tokens.items()
        }
        longest_first = sorted(self._added_letters, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Lookup table from code point to two token ids: within a word, and at the end of a word.
        self._symbols = np.zeros(
            (_FIRST_UNUSED_CODE_POINT + len(added_tokens), 2), self.dtype
        )
        for char in _CHAR_TO_BYTE:
            self._symbols[ord(char)] = vocab[char], vocab[char + word_suffix]
        for char, token in added_tokens.items():
            self._symbols[char] = token["id"]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            words.extend(self._words(chunk))
            chunk_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = 1

        tokens, word_indices = self._merges.merge(
            self._symbols[code_points, is_word_end], parent_indices(lengths)
        )
        packed = tokens.tobytes()
        byte_offsets = (
            np.searchsorted(word_indices, chunk_offsets) * self.dtype.itemsize
        )
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _words(self, chunk: str) -> Iterator[str]:
        for part in self._added_pattern.split(chunk):
            if part in self._added_letters:
                yield self._added_letters[part]
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                yield word


class BpeDecoder:
    """BPE decoder that restores bytes if the tokenizer has a ByteLevel decoder, or joins tokens with spaces if none."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        decoder = json.loads(tokenizer.to_str())["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder['type']}")
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        to_bytes = _token_to_bytes if decoder else str.encode
        tokens = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._separator = b"" if decoder else b" "

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 bytes are replaced with U+FFFD."""
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        if tokens.null_count:
            lengths = np.diff(
                lengths_to_offsets(np.asarray(tokens.is_valid()))[
                    lengths_to_offsets(lengths)
                ]
            )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), lengths), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["model"]["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("only BPE over bytes is supported")
    options = [option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"][option]]
    options += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in spec["added_tokens"])
    ]
    if options:
        raise ValueError(f"unsupported tokenizer options: {', '.join(options)}")
