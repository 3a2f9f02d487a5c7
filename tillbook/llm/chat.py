"""Turning chat logs into training texts, in built-in functions only.

Services often log the whole history with every request, so that one dialogue appears once for each of its turns.
Rolling hashes of all turn prefixes find these snapshots, and only conversations that no other continues are rendered.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Messages are
ordered by turn, null last, then by role and the MD5 of their text. Only that order matters, not the turn numbers.
Repeated rows count once. A null role is "unknown", a null text is empty, and a row without ``conv_id`` belongs to no
conversation. No task holds all of a long conversation. An empty log gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.key_sets import KeySet
from tillbook.operators.ordering import (
    partition_by_range,
    with_running_totals_over_slices,
)
from tillbook.storage.scratch import materialize

TURNS_PER_PART = 1024
"""A conversation of more rows than this is long: it is hashed across tasks and rendered in several rows."""

_SORT_COLUMNS = ["turn", "role", "digest"]
_PREFIX_KEY = ["position", "running_high", "running_low"]
_HASHED_COLUMNS = ["conv_id", "turns", *_SORT_COLUMNS, *_PREFIX_KEY]


@dataclass(frozen=True)
class ChatTemplate:
    """The text around each message, and the role whose messages a model is trained on. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def maximal_conversations(log: DataFrame) -> DataFrame:
    """The ``conv_id`` and number of ``turns`` of the conversations that are no prefix of a longer one.

    Of equal conversations the least id stays; ``copies`` says how many there were.
    """
    return _filter_maximal(
        _prefixes_and_parts(_prepare_messages(log), TURNS_PER_PART)[0]
    )


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the ``maximal_conversations``: their columns, a ``part`` number, its ``text`` and its ``trained_spans``.

    A conversation of more than ``turns_per_part`` messages goes on in further rows, whose texts add up to the whole.
    Spans run from ``start`` to before ``end``, in characters from 0, and cover a message with its closing mark.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    prefixes, messages = _prefixes_and_parts(_prepare_messages(log), turns_per_part)
    every_part = F.expr(f"explode(sequence(0L, (turns - 1) DIV {turns_per_part}))")
    wanted = materialize(_filter_maximal(prefixes)).withColumn("part", every_part)
    # The wanted parts travel with the messages as rows without text. A join would shuffle the texts a second time.
    parts = messages.unionByName(wanted, allowMissingColumns=True).groupBy(
        "conv_id", "part"
    )
    gathered = parts.agg(
        F.max("turns").alias("turns"),
        F.max("copies").alias("copies"),
        F.sort_array(
            F.collect_set(F.when(F.isnotnull("text"), F.struct(*_SORT_COLUMNS, "text")))
        ).alias("messages"),
    )
    return gathered.filter("turns IS NOT NULL").select(
        "conv_id",
        "turns",
        "copies",
        "part",
        F.array_join(
            F.transform(
                "messages",
                lambda message: F.concat(*_render_header_and_body(message, template)),
            ),
            "",
        ).alias("text"),
        _trained_spans(F.col("messages"), template).alias("trained_spans"),
    )


def _prepare_messages(log: DataFrame) -> DataFrame:
    filled = log.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def _prefixes_and_parts(
    messages: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Each message's ``position`` with a 128-bit hash of its conversation up to there, and the messages by ``part``.

    Short and long conversations get the same hashes, so a short snapshot is found in a long conversation.
    """
    sizes = messages.groupBy("conv_id").count()
    long = KeySet(
        materialize(sizes.filter(F.col("count") > turns_per_part).select("conv_id"))
    )
    short = (long.others(messages) if long else messages).withColumn(
        "part", F.lit(0).cast("bigint")
    )
    if not long:
        return _hash_prefixes_single_task(short), short

    spread = long.matching(messages)
    prefixes = _hash_prefixes_distributed(spread)
    parts = prefixes.selectExpr(
        "conv_id", *_SORT_COLUMNS, f"(position - 1) DIV {turns_per_part} AS part"
    )
    placed = spread.distinct().join(parts, ["conv_id", *_SORT_COLUMNS])
    return _hash_prefixes_single_task(short).unionByName(prefixes), short.unionByName(
        placed
    )


def _rolling_hash_terms() -> dict[str, Column]:
    """What a message adds to each half of the rolling hash. Sums can be taken in slices, which a chain can't."""
    return {
        half: F.xxhash64(F.lit(half), "position", "role", "digest").cast("decimal(20)")
        for half in ("high", "low")
    }


def _hash_prefixes_single_task(messages: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    once = messages.select("conv_id", *_SORT_COLUMNS).repartition("conv_id").distinct()
    placed = once.withColumns(
        {
            "position": F.row_number().over(in_order).cast("bigint"),
            "turns": F.count("*").over(whole),
        }
    )
    running = {
        f"running_{half}": F.sum(term).over(in_order)
        for half, term in _rolling_hash_terms().items()
    }
    return placed.withColumns(running).select(_HASHED_COLUMNS)


def _hash_prefixes_distributed(messages: DataFrame) -> DataFrame:
    sliced = partition_by_range(
        messages.select("conv_id", *_SORT_COLUMNS).distinct(),
        ["conv_id", *_SORT_COLUMNS],
    )
    counted = with_running_totals_over_slices(
        sliced, _SORT_COLUMNS, {"turns": F.lit(1)}, ["conv_id"]
    )
    placed = counted.withColumnsRenamed(
        {"running_turns": "position", "total_turns": "turns"}
    )
    return materialize(
        with_running_totals_over_slices(
            placed, ["position"], _rolling_hash_terms(), ["conv_id"]
        ).select(_HASHED_COLUMNS)
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    whole = prefixes.filter("position = turns").groupBy(_PREFIX_KEY)
    distinct = whole.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    continued = prefixes.filter("position < turns").select(_PREFIX_KEY).distinct()
    return distinct.join(continued, _PREFIX_KEY, "left_anti").selectExpr(
        "conv_id", "position AS turns", "copies"
    )


def _render_header_and_body(
    message: Column, template: ChatTemplate
) -> tuple[Column, Column]:
    """A rendered message as its header and the rest."""
    header = F.concat(
        F.lit(template.before_role), message["role"], F.lit(template.after_role)
    )
    return header, F.concat(message["text"], F.lit(template.after_text))


def _trained_spans(messages: Column, template: ChatTemplate) -> Column:
    def advance(so_far: Column, message: Column) -> Column:
        header, rest = _render_header_and_body(message, template)
        start = so_far["end"] + F.length(header)
        end = start + F.length(rest)
        extended = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == template.trained_role, extended).otherwise(
            so_far["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    nothing = F.expr(
        "named_struct('end', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return F.aggregate(messages, nothing, advance)["spans"]
