"""Token files round-trip the exact token IDs produced by the tokenizers library, in order."""

import random
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm import queries
from tillbook.llm.token_files import (
    LibraryEncoder,
    TokenFile,
    read_documents,
    read_index,
    write_token_files,
)
from tillbook.llm.vocabulary import get_tokenizer_path


def expected_token_records(docs, end_id=2):
    """Return the expected (doc_id, start, ids) records for ordered (doc_id, text) pairs."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    return list(
        zip((doc_id for doc_id, _ in docs), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize("length, end_id", [(1, 2), (7, 70_000), (512, 2)])
def test_edge_case_documents_round_trip_across_multiple_files(
    spark, tmp_path, configure, length, end_id
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "200"})
    # Token ID 2 also encodes a "#" within a word.
    texts = [
        *EDGE_CASE_TEXTS,
        "#=#=",
        prose(1, 160_000 if length > 100 else 500),
        *map(prose, range(20)),
    ]
    docs = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(documents(spark, docs[::-1])),
        str(output_dir),
        get_tokenizer_path(),
        end_id,
        length,
        3,
    )
    expected = expected_token_records(docs, end_id)
    actual = read_documents(spark, str(output_dir)).toArrow().sort_by("start")
    assert list(zip(*actual.to_pydict().values())) == expected

    tables = [
        pa.ipc.open_stream(path).read_all()
        for path in sorted(output_dir.glob("*.arrows"))
    ]
    assert len(tables) == 3 and {
        table["input_ids"].type.list_size for table in tables
    } == {length}
    ids, mask = (
        pa.concat_tables(tables)[name].combine_chunks().values
        for name in ("input_ids", "attention_mask")
    )
    assert ids.filter(mask).to_pylist() == [
        token for _, _, tokens in expected for token in tokens
    ]
    assert mask.false_count <= 3 * (length - 1)
    assert [
        row.sequences for row in read_index(spark, str(output_dir)).collect()
    ] == list(map(len, tables))


def test_batch_encoding_uses_one_call_and_matches_per_word_encoding():
    # Build random words from characters that the normaliser merges, splits, reorders or drops.
    fragments = [
        *"aZ9'.\t\n\u00a0\u0130\u03a3\u0301\u0323\u0344\u0958\u1100\u1161\U0001f600",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    encoder = LibraryEncoder(get_tokenizer_path())
    words = [
        " " + "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(5000)
    ] + fragments
    expected = [
        encoder._tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode_chunks(words)
    ] == expected
    encoder.encode_chunks([" one", " caf\u00e9"])
    encoder._tokenizer.encode.assert_called_with(
        " one caf\u00e9", add_special_tokens=False
    )


def test_sequences_are_zero_copy_views_of_memory_mapped_file(spark, tmp_path):
    write_token_files(
        documents(spark, [prose(1, 5000)]),
        str(tmp_path / "out"),
        get_tokenizer_path(),
        2,
        64,
    )
    ((_, _, expected_ids),) = expected_token_records([(0, prose(1, 5000))])
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(str(next((tmp_path / "out").glob("*.arrows"))))
    ids, mask = token_file[40]
    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert ids.tolist() == expected_ids[40 * 64 : 41 * 64] and mask.true_count == 64
    assert (
        token_file[len(token_file) - 1][1].true_count
        == (len(expected_ids) - 1) % 64 + 1
    )


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "out"), get_tokenizer_path(), 2
    )
    assert rows(read_documents(spark, str(tmp_path / "out"))) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path / "out"), get_tokenizer_path(), 2
        )


def test_sample_checksums_match_reference_tokenizer(spark, small_dir):
    expected = expected_token_records(
        sorted(zip(*sample(small_dir, "documents", "doc_id", "text")))
    )
    assert rows(queries.stored_tokens(spark, small_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
