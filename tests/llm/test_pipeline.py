"""End-to-end tests that each corpus pipeline stage removes exactly the expected content."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import sorted_rows, rows, to_tuples
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.operators.relations import create_small_df

FOOTER = "Subscribe to our letter today."
QUESTION = prose(500, 20)


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(texts, labels):
        tables = {
            "documents": with_conflicting_columns(documents(spark, texts)).withColumn(
                "n_chars", F.length("text").cast("bigint")
            ),
            "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
            "benchmark": create_small_df(
                spark, [(1, QUESTION)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_writes_expected_output(spark, corpus_of, tmp_path):
    clean_docs = {doc_id: prose(doc_id) for doc_id in range(30)}
    clean_docs |= {30: None, 31: "", 32: prose(32, 160_000), None: prose(33)}
    # These texts are deliberately corrupted.
    low_quality_docs = {
        doc_id: prose(doc_id).replace(" ", "### ") for doc_id in range(100, 120)
    }
    injected_docs = {
        200: f"{prose(200)}\n{FOOTER}",
        201: f"{prose(201)}\n{FOOTER.replace('.', '?')}",
        202: clean_docs[1],
        203: f"{clean_docs[2]} Just a little more.",
        204: f"{prose(204)} {QUESTION}",
    }
    labels = [(doc_id, 1) for doc_id in range(33)] + [
        (doc_id, 0) for doc_id in low_quality_docs
    ]
    corpus_dir = corpus_of(
        [*(clean_docs | low_quality_docs | injected_docs).items(), (5, clean_docs[5])],
        labels,
    )
    encoded_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages"))

    def assert_stage_output(stage, texts):
        actual = pq.read_table(tmp_path / "stages" / stage)
        assert (
            actual.schema.names
            == pq.read_table(tmp_path / "documents.parquet").schema.names
        )
        assert set(actual["removed_lines"].to_pylist()) == {"my removed_lines"}
        expected = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in [*texts.items(), (5, clean_docs[5])]
        ]
        assert sorted_rows(
            to_tuples(actual.select(["doc_id", "text", "n_chars"]))
        ) == sorted_rows(expected)

    expected_docs = clean_docs | injected_docs
    assert_stage_output("quality_classifier", expected_docs)
    expected_docs[201] = prose(201)
    for stage, dropped_id in (
        ("line_dedup", 202),
        ("minhash_near_dedup", 203),
        ("benchmark_decontamination", 204),
    ):
        del expected_docs[dropped_id]
        assert_stage_output(stage, expected_docs)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert dict(rows(encoded_df, "doc_id", "token_ids")) == {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in expected_docs.items()
    }


def test_exact_duplicate_with_short_line_is_fully_removed(spark, corpus_of):
    original = f"{prose(1)}\n\nThe end.\n{prose(2)}"
    encoded_df = corpus_pipeline.run(
        spark, corpus_of([original, prose(3), original, original], [])
    )
    assert rows(encoded_df, "doc_id") == [(0,), (1,)]


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert rows(corpus_pipeline.run(spark, corpus_of([], []))) == []
