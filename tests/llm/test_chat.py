"""Tests for prefix deduplication of conversation snapshots and chat formatting. All chat turns are synthetic."""

import random

import pyarrow.parquet as pq

from tests.llm.corpora import run_reference_query, prose, with_conflicting_columns
from tests.support import assert_tables_equal, physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.chat import ChatTemplate, format_chats, maximal_conversations
from tillbook.operators.relations import create_small_df


def make_messages_df(spark, messages):
    return create_small_df(
        spark, messages, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(conv_id, texts):
    return [
        (conv_id, 10 * conv_id + turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def test_drops_prefixes_and_duplicates_but_keeps_branches_and_reorderings(spark):
    dialogues = ["a", "ab", "abcd", "abcd", "abx", "cba", "cbad", "b"]
    messages = [
        message
        for conv_id, texts in enumerate(dialogues)
        for message in make_conversation(conv_id, texts)
    ]
    assert rows(maximal_conversations(make_messages_df(spark, messages))) == [
        (2, 4, 2),
        (4, 3, 1),
        (6, 4, 1),
        (7, 1, 1),
    ]


def test_renders_expected_text_and_spans_without_python_udfs(spark):
    formatted_df = format_chats(
        make_messages_df(spark, make_conversation(1, ["Hi 🌿", "Hello"]))
    )
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\nHi 🌿<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.trained_spans] == [
        "Hello<|im_end|>\n"
    ]
    assert "Python" not in physical_plan(formatted_df) and "Arrow" not in physical_plan(
        formatted_df
    )


def test_nulls_ties_and_duplicates_match_reference_sql(spark, as_on_a_cluster):
    rng = random.Random(0)
    messages = [
        (
            conv_id,
            *map(
                rng.choice,
                ([turn, turn, 0, None], ["assistant", None], ["a", "", None]),
            ),
        )
        for conv_id in [None, *range(150)]
        for turn in range(rng.randint(1, 5))
    ]
    df = make_messages_df(
        spark, [*messages, *messages[::7], (999, 0, "assistant", prose(1, 200_000))]
    )
    actual = format_chats(with_conflicting_columns(df)).toArrow().sort_by("conv_id")
    assert 20 < len(actual) < 120
    expected = run_reference_query("formatted_chats", conversations=df.toArrow())
    assert actual.to_pylist() == expected.sort_by("conv_id").to_pylist()


def test_long_conversation_is_hashed_across_tasks_and_rendered_in_parts(
    spark, as_on_a_cluster
):
    texts = [str(turn) for turn in range(250)]
    df = make_messages_df(
        spark,
        make_conversation(1, texts)
        + make_conversation(2, texts[:249])
        + make_conversation(3, ["other"] * 100),
    )
    actual = rows(
        format_chats(df, ChatTemplate("", ":", ";"), turns_per_part=100),
        "conv_id",
        "part",
        "text",
    )
    assert [row[:2] for row in actual] == [(1, 0), (1, 1), (1, 2), (3, 0)]
    assert "".join(row[2] for row in actual[:3]) == "".join(
        f"{role}:{text};" for _, _, role, text in make_conversation(1, texts)
    )


def test_deduplicates_across_short_and_long_conversations(spark, as_on_a_cluster):
    duplicated_messages = make_conversation(4, "xy") * 30
    df = make_messages_df(
        spark,
        make_conversation(1, "abc")
        + make_conversation(2, "abcdefg")
        + make_conversation(3, "xy")
        + duplicated_messages,
    )
    actual = rows(
        format_chats(df, turns_per_part=4), "conv_id", "turns", "copies", "part"
    )
    assert actual == [(2, 7, 1, 0), (2, 7, 1, 1), (3, 2, 2, 0)]


def test_texts_are_shuffled_once(spark, as_on_a_cluster):
    assert (
        physical_plan(
            format_chats(make_messages_df(spark, make_conversation(1, "ab")))
        ).count("hashpartitioning(")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(make_messages_df(spark, []))) == []


def test_sample_data_matches_reference_sql(spark, small_dir):
    expected = run_reference_query(
        "formatted_chats",
        conversations=pq.read_table(f"{small_dir}/conversations.parquet"),
    )
    actual = queries.formatted_chats(spark, small_dir).toArrow()
    assert_tables_equal(
        actual.drop_columns("trained_spans"), expected.drop_columns("trained_spans")
    )
