"""Tests that cross-entropy difference scores match two leave-one-out n-gram models built in pure Python."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import sorted_rows, rows
from tillbook.llm import corpus_counts, lm_scoring, queries
from tillbook.llm.lm_scoring import NgramModel, cross_entropy_difference
from tillbook.llm.tables import is_holdout
from tillbook.operators.relations import create_small_df


def ids(spark, values):
    return create_small_df(spark, [(value,) for value in values], "doc_id bigint")


def ngrams(text, order):
    lowered = pc.utf8_lower(pa.scalar(text or "")).as_py()
    tokens = (
        ["<s>"] * (order - 1)
        + re.findall(r"[a-z0-9\x80-\U0010ffff]+|[!-/:-@\[-`{-\x7f]+", lowered)
        + ["</s>"]
    )
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def reference_cross_entropy(doc_ngrams, corpus, scale, vocab_size, model):
    counts = Counter(
        ngram[start:] for doc in corpus for ngram in doc for start in range(model.order)
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    bits = 0
    for ngram in doc_ngrams:
        probability = (scale * counts[ngram[-1:]] + 1) / (
            scale * context_counts[()] + vocab_size
        )
        for order in range(2, model.order + 1):
            ngram_count = scale * counts[ngram[-order:]]
            context_count = scale * context_counts[ngram[-order:-1]]
            probability = (ngram_count + model.prior * probability) / (
                context_count + model.prior
            )
        bits -= math.log2(probability)
    return bits / len(doc_ngrams)


@pytest.mark.parametrize(
    "model, copies, fan_out",
    [
        (NgramModel(1), 1, 100),
        (NgramModel(), 18, 100),
        (NgramModel(3, 2.5), 1, 100),
        (NgramModel(), 18, 2),
    ],
    ids=["single tokens", "a heavy id", "three tokens", "through relays"],
)
def test_scores_match_reference_across_blocks_and_shards(
    spark, monkeypatch, model, copies, fan_out
):
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 700)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed % 7, 20 + seed) for seed in range(25))]
    input_rows = [*enumerate(texts), *[(12, texts[12])] * copies, (None, texts[14])]
    target_ids = list(range(0, len(texts), 3))
    target_df = ids(spark, [*target_ids, 3, None, *range(100, 150)])
    actual = rows(
        cross_entropy_difference(
            with_conflicting_columns(documents(spark, input_rows)), target_df, model
        )
    )

    corpus = [
        (doc_id, ngrams(text, model.order)) for doc_id, text in sorted_rows(input_rows)
    ]
    vocab_size = len({ngram[-1] for _, doc in corpus for ngram in doc})
    scale = sum(len(doc) for doc_id, doc in corpus if doc_id in target_ids) / sum(
        len(doc) for _, doc in corpus
    )
    for index, ((doc_id, doc_ngrams), row) in enumerate(
        zip(corpus, actual, strict=True)
    ):
        other_docs = corpus[:index] + corpus[index + 1 :]
        in_domain = reference_cross_entropy(
            doc_ngrams,
            [doc for other_id, doc in other_docs if other_id in target_ids],
            1,
            vocab_size,
            model,
        )
        general = reference_cross_entropy(
            doc_ngrams, [doc for _, doc in other_docs], scale, vocab_size, model
        )
        assert row[:3] == (doc_id, doc_id in target_ids, len(doc_ngrams))
        assert row[3:] == pytest.approx((in_domain, general, in_domain - general))


def test_text_exceeding_block_size_is_fully_counted_and_empty_target_scores_zero(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 500_000)
    scored_df = cross_entropy_difference(
        documents(spark, [prose(1, 200_000), "a"]), ids(spark, [])
    )
    assert rows(scored_df, "doc_id", "n_tokens", "score") == [
        (0, 220_001, 0),
        (1, 2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(cross_entropy_difference(documents(spark, []), ids(spark, [1]))) == []


XFAIL_BELOW_THRESHOLD = pytest.mark.xfail(
    raises=AssertionError,
    reason="the medium sample, with 11 bad documents, reaches 0.898",
)


@pytest.mark.parametrize(
    "corpus", [pytest.param("medium_dir", marks=XFAIL_BELOW_THRESHOLD), "large_dir"]
)
def test_high_quality_holdout_documents_score_below_low_quality_ones(
    spark, request, corpus
):
    data_dir = request.getfixturevalue(corpus)
    scores = dict(
        rows(
            queries.language_model_scores(spark, data_dir).filter(is_holdout()),
            "doc_id",
            "score",
        )
    )
    labels = dict(zip(*sample(data_dir, "labels", "doc_id", "quality")))
    low_quality_scores, high_quality_scores = (
        [score for doc_id, score in scores.items() if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.9
