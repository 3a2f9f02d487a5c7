"""Locate and load tokenizer files in the JSON format of the ``tokenizers`` library.

A tokenizer is loaded on the driver and broadcast to the executors; its size is independent of the corpus.
"""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.chunks import split_chunks

WORD_BPE = "word_bpe_49k.json"

_PROBE_TEXT = "It's a  test,isn't it? Café 12.5\n\n (x) e.g. END. "


def get_tokenizer_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Raise if chunking changes how it encodes a probe text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    chunks = split_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    if encode(_PROBE_TEXT) != [
        token_id for chunk in chunks for token_id in encode(chunk)
    ]:
        raise ValueError(f"{path} doesn't end its words at spaces and punctuation")
    return tokenizer
