"""Tests that verbatim and value-substituted benchmark items are flagged but near misses are not. Items are synthetic."""

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm import decontamination, queries
from tillbook.llm.decontamination import (
    OverlapConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
    find_representatives,
)
from tillbook.operators.relations import create_small_df

QUESTION_TEMPLATE = "{} walks {} {} and pays {} for a map, then {} joins for {} {}. How far has {} walked by then?"
QUESTION = QUESTION_TEMPLATE.format("Anna", 12, "km", "$3.50", "Ben", 5, "km", "Anna")
PASSAGE = prose(1, 40)
MEAN_PROMPT = "Find the mean of"


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def around(text):
    return f"{prose(2)} {text} {prose(3)}"


def format_number_list(prefix, numbers):
    return f"{prefix} {', '.join(map(str, numbers))}"


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_detects_leaks_and_ignores_near_misses(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    cases = {
        QUESTION: (1, 24, 0),
        QUESTION.upper(): (1, 24, 0),
        QUESTION.lower().replace(" ", " \n").replace(",", " —"): (1, 24, 0),
        QUESTION_TEMPLATE.format(
            "Émile", "1,200", "miles", "€8", "Dora", "seven", "miles", "Émile"
        ): (1, 24, 7),
        # Invalid substitutions: one name to two, two names to one, an inconsistent unit, and numbers to ordinary words.
        QUESTION_TEMPLATE.format(
            "Carl", 9, "miles", "€8", "Dora", 7, "miles", "Finn"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carl", 9, "miles", "€8", "Carl", 7, "miles", "Carl"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carl", 9, "miles", "€8", "Dora", 7, "hours", "Carl"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carl", "many", "miles", "dearly", "Dora", "some", "miles", "Carl"
        ): None,
        " ".join(PASSAGE.split()[5:18]): (2, 13, 0),
        " ".join(PASSAGE.split()[5:17]): None,
        "which river runs through old Tarsk": (3, 6, 0),
        "which river runs through old": None,
        "too short to tell": None,
    }
    items = [
        (1, QUESTION),
        (9, QUESTION),
        (2, PASSAGE),
        (3, "Which river runs through old Tarsk?"),
    ]
    items += [(4, "too short to tell"), (5, None), (6, "")]
    leaks_df = find_leaks(
        documents(spark, list(map(around, cases))),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert rows(leaks_df, "doc_id", "item_id", "covered_tokens", "changed_slots") == [
        (doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak
    ]


def test_mostly_numeric_windows_extend_but_never_create_or_invalidate_matches(spark):
    items = [
        format_number_list(MEAN_PROMPT, range(12, 40, 3)),
        format_number_list("Sort", range(20)),
        format_number_list(PASSAGE, [*range(9), 0]),
    ]
    cases = {
        format_number_list(MEAN_PROMPT, range(50, 60)): (0, 14, 10),
        format_number_list("Scores", range(100, 400)): None,
        f"{format_number_list(MEAN_PROMPT, range(50, 55))} and {format_number_list('also', range(60, 80))}": None,
        format_number_list(PASSAGE, [*range(50, 59), 50]): (2, 50, 9),
        format_number_list(PASSAGE, range(50, 60)): (2, 45, 5),
    }
    leaks_df = find_leaks(
        documents(spark, list(map(around, cases))),
        benchmark(spark, list(enumerate(items))),
    )
    assert rows(leaks_df, "doc_id", "item_id", "covered_tokens", "changed_slots") == [
        (doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak
    ]


def test_handles_edge_case_rows_long_texts_and_items_split_across_documents(spark):
    item = prose(4, 14)
    halves = [" ".join(item.split()[:7]), " ".join(item.split()[7:])]
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (50, f"{prose(5, 200_000)} {item}"),
    ]
    input_rows += [(51, item), (51, item), (None, item)]
    actual = flag_leaks(
        with_conflicting_columns(documents(spark, input_rows)).coalesce(1),
        benchmark(spark, [(None, item)]),
    ).collect()
    assert len(actual) == len(input_rows)
    spans = [
        (row.doc_id, leak.start, leak.end)
        for row in actual
        if row.contaminated
        for leak in row.leaks
    ]
    assert sorted(spans, key=str) == [
        (50, 200_000, 200_014),
        (51, 0, 14),
        (51, 0, 14),
        (None, 0, 14),
    ]


@pytest.fixture
def joined_pairs(monkeypatch):
    """Record the number of distinct (document, item) pairs joined by each search."""
    counts, original_hits = [], decontamination._hits

    def hits_spy(*args):
        hits_df = original_hits(*args)
        counts.append(hits_df.select("doc_id", "item_id").distinct().count())
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", hits_spy)
    return counts


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_boilerplate_counts_as_overlap_without_join_explosion(
    spark, monkeypatch, joined_pairs, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    instruction = "Read the passage below and answer with a single letter."
    items = {
        item_id: f"{instruction} {prose(100 + item_id, 20)}" for item_id in range(40)
    }
    item_prefix = " ".join(items[7].split()[:13])
    texts = [
        (doc_id, f"{instruction} Good luck! {prose(doc_id)}") for doc_id in range(60)
    ]
    docs = documents(
        spark,
        [
            *texts,
            (70, items[5]),
            (71, item_prefix),
            (71, item_prefix),
            (None, item_prefix),
        ],
    )
    for config in (OverlapConfig(), OverlapConfig(boilerplate_items=41)):
        leaks_df = find_leaks(docs, benchmark(spark, items.items()), config)
        assert set(rows(leaks_df, "doc_id", "item_id", "covered_tokens")) == {
            (70, 5, 30),
            (71, 7, 13),
            (None, 7, 13),
        }
    assert joined_pairs[0] < 2 * 63 and joined_pairs[1] == 63 * 40


def test_reports_all_question_variants_regardless_of_group_size(spark):
    def make_variant(index, final_name=None):
        name = "An" + "n" * index + "a"
        return QUESTION_TEMPLATE.format(
            name,
            100 + index,
            "km",
            f"${200 + index}",
            f"{name}ben",
            index,
            "km",
            final_name or name,
        )

    items = [
        (item_id, make_variant(item_id, "Finn" if item_id > 20 else None))
        for item_id in range(1, 24)
    ]
    items = benchmark(spark, [*items, (50, PASSAGE)])
    assert rows(find_representatives(items)) == [
        (item_id, 21 if item_id > 20 else 1) for item_id in range(1, 24)
    ]

    docs = documents(
        spark, [make_variant(30), make_variant(30, "Dora"), make_variant(9)]
    )
    expected_ids = [range(1, 21), range(21, 24), range(1, 21)]
    ungrouped_leaks = rows(find_leaks(docs, items, OverlapConfig(boilerplate_items=24)))
    assert [leak[:2] for leak in ungrouped_leaks] == [
        (doc_id, item_id) for doc_id, ids in enumerate(expected_ids) for item_id in ids
    ]
    assert rows(find_leaks(docs, items)) == ungrouped_leaks


def test_representatives_preserve_leaks_when_items_differ_beyond_boilerplate(spark):
    texts = [
        format_number_list(MEAN_PROMPT, range(start, start + 6)) for start in range(3)
    ]
    texts += [f"{format_number_list(MEAN_PROMPT, range(10, 15))} and 20, 21, 22"]
    texts += [
        f"{QUESTION} {prose(20 + index, 8).lower()} says Anna" for index in range(3)
    ]
    items = benchmark(spark, list(enumerate(texts)))
    variant = QUESTION_TEMPLATE.format(
        "Carl", 9, "miles", "€8", "Dora", 7, "miles", "Carl"
    )
    docs = [
        (0, format_number_list(MEAN_PROMPT, range(1, 7))),
        (1, f"{format_number_list(MEAN_PROMPT, range(50, 55))} and 60, 61, 62"),
        (2, prose(2)),
    ]
    # The trailing name is an inconsistent substitution for the first item with this question, but not the other two.
    docs = documents(
        spark, [*docs, (None, f"{variant} {prose(20, 8).lower()} says Finn")]
    )
    grouped_config = OverlapConfig(boilerplate_items=3)
    leaks = rows(find_leaks(docs, items, grouped_config))
    expected_ids = {0: [0, 1, 2], 1: [0, 1, 2, 3], None: [5, 6]}
    assert [leak[:2] for leak in leaks] == [
        (doc_id, item_id) for doc_id, ids in expected_ids.items() for item_id in ids
    ]
    assert leaks == rows(find_leaks(docs, items))
    assert rows(drop_leaks(docs, items, grouped_config), "doc_id") == [(2,)]


def test_handles_empty_tables(spark):
    assert rows(flag_leaks(documents(spark, [QUESTION]), benchmark(spark, []))) == [
        (0, False, [])
    ]
    assert (
        rows(flag_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)]))) == []
    )


def test_sample_data_matches_13_gram_overlap_reference(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, *sample(medium_dir, "benchmark", "text"))
    )
    texts = sorted(zip(*sample(medium_dir, "documents", "doc_id", "text")))
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts
    ]
    assert any(is_leak for _, is_leak in expected)
    assert (
        rows(queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
