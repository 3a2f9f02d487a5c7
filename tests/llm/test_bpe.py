"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import json
import random
import string
from functools import cache
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm import bpe, chunks, queries
from tillbook.llm.arrays import to_list_array
from tillbook.llm.merges import MergeTable
from tillbook.llm.token_files import LibraryEncoder
from tillbook.llm.vocabulary import WORD_BPE, get_tokenizer_path
from tillbook.operators.relations import create_small_df

VOCABULARIES = [WORD_BPE, "byte_bpe_50k.json"]
FRAGMENTS = st.sampled_from(
    [*" \n\t.,!'sdaAé1\u00a0\u0301\u2003Σ", "'ll", "<|endoftext|>", "the"]
)


@cache
def loaded(kind, name):
    return kind(get_tokenizer_path(name))


def reference_encode(name, text):
    return (
        loaded(Tokenizer.from_file, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_decode(name, ids):
    return loaded(Tokenizer.from_file, name).decode(ids, skip_special_tokens=False)


def test_merges_apply_by_rank_left_to_right_within_word_boundaries():
    a, b, aa, ab, aaa = range(5)
    table = MergeTable(np.array([(a, b, ab), (a, a, aa), (aa, a, aaa)]))
    words = [[a, a, a, a, a], [a], [b], [a, a, b]]
    tokens, word_indices = table.merge(
        np.concatenate(words), np.repeat(range(4), [len(word) for word in words])
    )
    assert list(zip(word_indices, tokens)) == [
        (0, aa),
        (0, aaa),
        (1, a),
        (2, b),
        (3, a),
        (3, ab),
    ]


def test_rejects_merge_ranked_before_its_inputs():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("kind", [bpe.BpeEncoder, LibraryEncoder])
@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, kind, texts):
    actual = to_list_array(*loaded(kind, name).encode(pa.array(texts)))
    assert actual.to_pylist() == [reference_encode(name, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "ha", "oool", "!!!!!?.", "-" * 40 + "=", "éあ"]
)
def test_long_word_encoding_matches_reference_in_bounded_passes(name, letters):
    word = "".join(random.Random(0).choices(letters, k=50_000))
    with patch.object(
        MergeTable, "_pair_ranks", autospec=True, side_effect=MergeTable._pair_ranks
    ) as pair_ranks_spy:
        actual = loaded(bpe.BpeEncoder, name).encode(pa.array([word]))[0]
    assert actual.tolist() == reference_encode(name, word)
    assert pair_ranks_spy.call_count < 500


def test_full_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 20)
    encoder = bpe.BpeEncoder(get_tokenizer_path())
    for seed in (1, 2, 1):
        assert encoder.encode(pa.array([prose(seed)]))[0].tolist() == reference_encode(
            WORD_BPE, prose(seed)
        )
        assert len(encoder._known) <= 20


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 160_000),
        prose(2, 2000).replace(" ", "").replace(".", ""),
    ]
    input_rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    path = get_tokenizer_path(name)
    actual = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, input_rows)), path), path
    ).toArrow()
    expected = [reference_encode(name, text) for _, text in input_rows]
    assert actual["doc_id"].to_pylist() == [doc_id for doc_id, _ in input_rows]
    assert actual["token_ids"].to_pylist() == expected
    assert actual["decoded"].to_pylist() == [
        reference_decode(name, ids) for ids in expected
    ]
    if name != WORD_BPE:
        assert actual["decoded"].to_pylist() == [text or "" for _, text in input_rows]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decodes_null_unknown_and_incomplete_ids(spark, name):
    token_ids_df = create_small_df(
        spark,
        [(None,), ([],), ([500, None, -1, 10**6, 127, 501],)],
        "token_ids array<int>",
    )
    decoded_df = bpe.decode(token_ids_df, get_tokenizer_path(name))
    assert rows(decoded_df, "decoded") == [
        ("",),
        ("",),
        (reference_decode(name, [500, 127, 501]),),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            bpe.decode(
                bpe.encode(documents(spark, []), get_tokenizer_path()),
                get_tokenizer_path(),
            )
        )
        == []
    )


def test_rejects_tokenizer_whose_words_span_chunks(tmp_path):
    spec = json.loads(loaded(Tokenizer.from_file, "byte_bpe_50k.json").to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="doesn't end its words"):
        bpe.BpeEncoder(str(tmp_path / "other.json"))


def test_sample_data_digests_match_reference(spark, small_dir):
    def compute_digests(doc_id, text):
        ids = reference_encode(WORD_BPE, text)
        hash_inputs = " ".join(map(str, ids)), reference_decode(WORD_BPE, ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = map(compute_digests, *sample(small_dir, "documents", "doc_id", "text"))
    assert rows(queries.bpe_round_trip(spark, small_dir)) == sorted(expected)
