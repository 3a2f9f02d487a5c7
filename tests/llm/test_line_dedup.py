"""Tests that line deduplication matches a brute-force comparison of each line with all earlier lines."""

import random
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm import queries
from tillbook.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    within_edit_distance,
)
from tillbook.llm.line_dedup import (
    LineMatchConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
)


def is_within_edit_distance(left, right, max_edits):
    """Check the edit distance by recursively trying each edit operation at the first mismatch."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_duplicates(texts, config):
    duplicates = []
    seen_lines = set()
    seen_long_lines = set()
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r"):
                is_long = len(line) >= config.min_length
                is_near_duplicate = is_long and any(
                    is_within_edit_distance(line, other, config.max_edits)
                    for other in seen_long_lines
                )
                if line in seen_lines or is_near_duplicate:
                    duplicates.append((doc_id, line_no, line in seen_lines))
                seen_lines.add(line)
                if is_long:
                    seen_long_lines.add(line)
    return duplicates


def mutate_line(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🌿"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("limit", range(4))
def test_banded_edit_distance_matches_reference_on_all_short_strings(limit):
    strings = [
        "".join(letters) for size in range(7) for letters in product("ab", repeat=size)
    ]
    assert all(
        within_edit_distance(a, b, limit) == is_within_edit_distance(a, b, limit)
        for a, b in product(strings, strings)
    )


def test_edit_distance_and_sketch_bound_on_mutated_lines():
    rng = random.Random(0)
    for seed in range(1000):
        num_edits = rng.randrange(6)
        original = prose(seed, 15)
        mutated = mutate_line(original, num_edits, rng)
        assert within_edit_distance(original, mutated, 3) == is_within_edit_distance(
            original, mutated, 3
        )
        original_sketch, mutated_sketch = bigram_sketches([original, mutated]).tolist()
        assert (
            original_sketch ^ mutated_sketch
        ).bit_count() <= SKETCH_BITS_PER_EDIT * num_edits


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(0, 1),
        LineMatchConfig(1, 2),
        LineMatchConfig(),
        LineMatchConfig(3, 4),
    ],
    ids=str,
)
def test_matches_brute_force_on_mutated_lines_of_varying_length(spark, match):
    rng = random.Random(match.max_edits)
    lines = [
        mutate_line(prose(size)[:size], rng.randrange(4), rng)
        for size in range(1, 140)
        for _ in range(6)
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
        *EDGE_CASE_TEXTS,
    ]
    assert rows(
        find_duplicate_lines(documents(spark, texts), match)
    ) == brute_force_duplicates(texts, match)


def test_splits_oversized_buckets_without_losing_matches(spark, as_on_a_cluster):
    rng = random.Random(1)
    texts = [f"Sent by user {rng.randrange(10**5):05}." for _ in range(150)] + [
        "One line, everywhere."
    ] * 70
    texts += [mutate_line(text, 2, rng) for text in texts[:12]]
    config = LineMatchConfig(max_bucket=60)
    assert rows(
        find_duplicate_lines(documents(spark, texts), config)
    ) == brute_force_duplicates(texts, config)


def test_short_lines_are_removed_only_on_exact_match(spark, as_on_a_cluster):
    texts = [f"{prose(doc_id)}\nRead more\n\nPage {doc_id}" for doc_id in range(40)]
    actual = rows(drop_duplicate_lines(documents(spark, texts)))
    deduplicated_rows = [
        (doc_id, f"{prose(doc_id)}\n\nPage {doc_id}", [1], 0) for doc_id in range(1, 40)
    ]
    assert actual == [(0, texts[0], [], 0), *deduplicated_rows]


def test_rewrites_text_and_preserves_other_columns(spark):
    notice = "All rights reserved 2019."
    long_line = prose(1, 200_000)
    blank_line = " " * 20
    input_rows = [
        (1, f"{notice}\nshort\n{blank_line}\n{long_line}"),
        (
            2,
            f"short\n\n{notice.replace('19', '20')}\n{blank_line}\nX{long_line}X\n{long_line[:-9]}\n",
        ),
        *[(3, f"A line of its very own.\n{notice}")] * 2,
        (4, notice),
        (5, None),
        (None, notice),
    ]
    df = with_conflicting_columns(documents(spark, input_rows))
    deduplicated_df = drop_duplicate_lines(df)
    assert deduplicated_df.columns == [*df.columns, "near_repeats"]
    assert rows(
        deduplicated_df, "doc_id", "text", "removed_lines", "near_repeats", "removed"
    ) == [
        (*input_rows[0], [], 0, "my removed"),
        (2, f"\n{blank_line}\n{long_line[:-9]}\n", [0, 2, 4], 2, "my removed"),
        *[(3, "A line of its very own.", [1], 0, "my removed")] * 2,
        (4, "", [0], 0, "my removed"),
        (5, None, [], 0, "my removed"),
        (None, notice, [], 0, "my removed"),
    ]


def test_sample_data_matches_brute_force(spark, small_dir):
    texts = [
        text
        for _, text in sorted(zip(*sample(small_dir, "documents", "doc_id", "text")))
    ]
    actual = rows(
        queries.deduplicated_lines(spark, small_dir), "doc_id", "removed_lines"
    )
    removed = [
        (doc_index, line_no)
        for doc_index, (_, line_numbers) in enumerate(actual)
        for line_no in line_numbers
    ]
    assert removed and removed == [
        (doc_index, line_no)
        for doc_index, line_no, _ in brute_force_duplicates(texts, LineMatchConfig())
    ]
