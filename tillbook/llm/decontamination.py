"""Detect benchmark contamination in documents, including items whose numbers, names or units were substituted.

Document and item token windows are joined on their hashes, both verbatim and as templates. Aligned template windows
count only if their slot substitutions are consistent: each item value always maps to the same replacement, and
distinct names stay distinct. At least one window must have enough fixed words to anchor the match. Windows that are
mostly slots then extend it; they are looked up only at the anchor's offset, since any numeric table would match them.

A size-capped Bloom filter prunes non-matching windows before the join, so the search scans the corpus once and never
shuffles document text, regardless of benchmark size.

Instructions and templates shared by many items are boilerplate. Items with the same boilerplate are joined through one
representative (``stand_in``), so a document that quotes it fans out to all of them only if it qualifies as a leak.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    select_id_and_text,
    filter_groups,
    map_text_batches,
    unpack_row,
    pack_row,
    sanitized_text,
)
from tillbook.llm.templates import (
    KIND_BITS,
    MIN_FIXED_WORDS,
    NAME,
    WINDOW_COLUMNS,
    TemplateEncoder,
)
from tillbook.operators.joins import BROADCAST_ROWS, broadcast_if_small, salted_join
from tillbook.storage.scratch import materialize

MAX_FILTER_WORDS = 2**22
"""Caps the Bloom filter at 32 MiB. Saturation lets more false positives into the join but never drops a match."""

_MIN_FILTER_WORDS = 2**12
_FILTER_SHIFTS = (40, 46, 52, 58)

_ITEM_COLUMNS = ["item_id", "item_digest", "item_tokens"]
_IS_ANCHOR = f"(size(item_slots) = 0 OR size - size(item_slots) >= {MIN_FIXED_WORDS})"

# Wrapping the id in a struct makes it a null-safe join key.
_DOCUMENT_STRUCT = "struct(doc_id) AS document"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens or a ``min_share`` fraction of the item.
    Items shorter than a window must match in full. Items under ``shortest_item`` tokens are too short to indicate
    contamination and are ignored. A window shared by at least ``boilerplate_items`` items is treated as boilerplate,
    which affects performance only, not results.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_item: int = 5
    boilerplate_items: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window:
            raise ValueError(
                "the shortest item must have at least one token, and no more than a window"
            )

    def needed_tokens(self) -> Column:
        """Return how many of an item's ``item_tokens`` must be covered to count as a leak."""
        return F.ceil(
            F.least(F.lit(self.min_tokens), F.col("item_tokens") * self.min_share)
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document contains the benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each result reports how many of the ``item_tokens``
    matched (``covered_tokens``), the token span in the document (``start``, ``end``), and how many of the item's
    values were substituted (``changed_slots``).

    Texts are searched in full; null and empty texts never match. Rows with the same ``doc_id``, including null, are
    treated as one document. Identical items are deduplicated, keeping the lowest id. Other columns are ignored. The
    result is empty if either input is empty.
    """
    leaks, members = _search_leaks(documents, benchmark, config)
    if members is not None:
        # Items with the same shape differ only in their slot values, which correspond by position.
        member_value = "member.slots[array_position(stand_in_slots, swap.old) - 1]"
        member_swap = f"named_struct('old', {member_value}, 'new', swap.new)"
        member_cols = {name: F.col("member")[name] for name in _ITEM_COLUMNS}
        member_cols["fillings"] = F.expr(
            f"transform(fillings, swaps -> transform(swaps, swap -> {member_swap}))"
        )
        expanded = salted_join(leaks.filter("as_stand_in"), members, ["item_digest"])
        expanded = expanded.filter(
            "NOT array_contains(compared_apart, member.item_digest)"
        ).withColumns(member_cols)
        leaks = leaks.filter("NOT as_stand_in").unionByName(
            expanded.select(leaks.columns)
        )
    changed_slots = "array_max(transform(fillings, swaps -> size(filter(swaps, swap -> swap.old != swap.new))))"
    return leaks.selectExpr(
        "doc_id",
        "item_id",
        "item_tokens",
        "covered_tokens",
        f"{changed_slots} AS changed_slots",
        "start",
        "end",
    )


def find_representatives(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Map each ``item_id`` that has boilerplate to ``stand_in_id``, the lowest id with the same boilerplate."""
    boilerplate = _find_boilerplate(
        materialize(_item_windows(benchmark, config)), config
    )
    return boilerplate.selectExpr(
        "item_id", "stand_in.item_id AS stand_in_id"
    ).distinct()


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``leaks`` array (see ``find_leaks``) for every input row."""
    leaks = find_leaks(documents, benchmark, config)
    leaks_array = F.sort_array(
        F.collect_list(F.struct(*leaks.drop("doc_id").columns))
    ).alias("leaks")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(leaks_array)
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, F.expr("doc_id <=> leaking_id"), "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` reports and return the rest unchanged."""
    leaks, _ = _search_leaks(documents, benchmark, config)
    contaminated_ids = materialize(leaks.selectExpr("doc_id AS leaking_id").distinct())
    contaminated_ids = broadcast_if_small(contaminated_ids, contaminated_ids.count())
    packed = documents.select(pack_row(), "doc_id")
    return unpack_row(
        packed.join(contaminated_ids, F.expr("doc_id <=> leaking_id"), "left_anti")
    )


def _search_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaks and a mapping from each representative's ``item_digest`` to each ``member`` of its group.

    The mapping is None if there is no boilerplate. A leak flagged ``as_stand_in`` applies to every member except those
    compared with the document individually (``compared_apart``), and always applies to at least one.
    """
    expected = materialize(_item_windows(benchmark, config))
    counts_by_size = dict(expected.groupBy("size").count().collect())
    num_windows = sum(counts_by_size.values())
    found = _document_windows(
        documents,
        sorted(counts_by_size) or [config.window],
        _bloom_filter(expected, num_windows),
    )
    boilerplate = _find_boilerplate(expected, config)
    matches = _aggregate_matches(
        _hits(found, expected, boilerplate, num_windows <= BROADCAST_ROWS)
    )
    is_leak = (F.col("covered_tokens") >= config.needed_tokens()) & (
        F.size("fillings") > 0
    )
    if boilerplate.isEmpty():
        return matches.filter(is_leak), None

    matches = materialize(matches.selectExpr("*", _DOCUMENT_STRUCT))
    members = _representative_members(boilerplate)
    groups = members.selectExpr(
        "member.item_digest", "item_digest AS stand_in_digest", "members"
    )
    direct_comparisons = (
        salted_join(
            matches.filter("NOT as_stand_in").select("document", "item_digest"),
            groups,
            ["item_digest"],
        )
        .groupBy("document", F.col("stand_in_digest"))
        .agg(
            F.collect_set("item_digest").alias("compared_apart"),
            F.max("members").alias("members"),
        )
        .selectExpr(
            "document", "stand_in_digest AS item_digest", "compared_apart", "members"
        )
    )
    leaks = matches.filter(is_leak).join(
        direct_comparisons, ["document", "item_digest"], "left"
    )
    leaks = leaks.filter(
        "NOT as_stand_in OR members IS NULL OR size(compared_apart) < members"
    ).drop("members")
    return (
        materialize(
            leaks.withColumn(
                "compared_apart", F.expr("coalesce(compared_apart, array())")
            )
        ),
        members,
    )


def _aggregate_matches(hits: DataFrame) -> DataFrame:
    """Aggregate coverage and slot substitutions (``fillings``) over consistent alignments, per document and item."""
    alignment_keys = [
        F.expr("position - item_position"),
        F.expr("size(slots) > 0"),
        "as_stand_in",
        "is_extended",
    ]
    alignments = hits.groupBy("doc_id", *_ITEM_COLUMNS, *alignment_keys).agg(
        F.expr(
            "flatten(collect_set(sequence(item_position, item_position + size - 1))) AS covered"
        ),
        F.expr(
            "array_distinct(flatten(collect_set(zip_with(item_slots, slots, (old, new) -> (old, new))))) AS swaps"
        ),
        F.expr("min(position) AS start"),
        F.expr("max(position + size) AS end"),
    )
    names = f"filter(swaps.new, value -> value & {KIND_BITS} = {NAME})"
    is_consistent = f"size(array_distinct(swaps.old)) = size(swaps) AND size(array_distinct({names})) = size({names})"
    covered = "collect_set(IF(is_consistent, array_distinct(covered), NULL))"
    return (
        alignments.withColumn("is_consistent", F.expr(is_consistent))
        .groupBy("doc_id", *_ITEM_COLUMNS, "as_stand_in")
        .agg(
            F.expr(f"size(array_distinct(flatten({covered}))) AS covered_tokens"),
            F.expr("collect_set(IF(is_consistent, swaps, NULL)) AS fillings"),
            F.expr("min(IF(is_consistent, start, NULL)) AS start"),
            F.expr("max(IF(is_consistent, end, NULL)) AS end"),
        )
    )


def _representative_members(boilerplate: DataFrame) -> DataFrame:
    """Return one row per group ``member``, keyed by its representative's ``item_digest``.

    Each row includes the group size (``members``) and the boilerplate slot values of both member and representative.
    """
    slots = "flatten(sort_array(collect_list(struct(item_position, window, item_slots))).item_slots)"
    items = boilerplate.groupBy(*_ITEM_COLUMNS, "stand_in").agg(
        F.expr(f"array_distinct({slots}) AS slots")
    )
    items = items.select(
        "stand_in.item_digest", F.struct(*_ITEM_COLUMNS, "slots").alias("member")
    )
    representative_slots = "first(member.slots) FILTER (WHERE member.item_digest = item_digest) AS stand_in_slots"
    return materialize(
        filter_groups(items, "item_digest", representative_slots, having="true")
    )


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    items = benchmark.groupBy(sanitized_text()).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    windows = map_text_batches(
        items.select("item_id", F.xxhash64("text").alias("item_digest"), "text"),
        partial(
            TemplateEncoder().windows,
            sizes=range(config.shortest_item, config.window + 1),
        ),
        f"item_id bigint, item_digest bigint, {WINDOW_COLUMNS}",
    )
    renames = {name: f"item_{name}" for name in ("tokens", "position", "slots")}
    return windows.filter(f"size = least(tokens, {config.window})").withColumnsRenamed(
        renames
    )


def _find_boilerplate(expected: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the boilerplate item windows, each with its item's representative (``stand_in``).

    Items share a representative if their boilerplate has the same shape: the same windows at the same relative offsets,
    the same pattern of repeated slot values, and the same coverage threshold. Nothing else affects whether a document
    matches it.
    """
    item_count = "count(DISTINCT item_digest) AS items"
    common_windows = filter_groups(
        expected, "window", item_count, having=f"items >= {config.boilerplate_items}"
    )
    common_windows = materialize(common_windows.select(expected.columns))
    shape_hash = F.xxhash64(
        "parts.window",
        F.expr("transform(parts.item_position, at -> at - parts[0].item_position)"),
        F.expr("transform(slots, value -> array_position(slots, value))"),
        config.needed_tokens(),
    )
    item_shapes = (
        common_windows.groupBy(_ITEM_COLUMNS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_position, window, item_slots))) AS parts"
            )
        )
        .withColumn("slots", F.flatten("parts.item_slots"))
        .select("item_id", "item_digest", shape_hash.alias("shape"))
    )
    items = filter_groups(
        item_shapes,
        "shape",
        "min(struct(item_id, item_digest)) AS stand_in",
        having="true",
    )
    return materialize(
        common_windows.join(items.select("item_digest", "stand_in"), "item_digest")
    )


def _hits(
    found: DataFrame, expected: DataFrame, boilerplate: DataFrame, may_broadcast: bool
) -> DataFrame:
    """Join document windows (``found``) to item windows (``expected``) on their hash.

    Boilerplate is compared once per representative (``as_stand_in``), and again only for items that also match the
    document outside their boilerplate. Anchors are emitted both on their own and, flagged ``is_extended``, with their
    aligned windows, so inconsistent substitutions in an extension don't invalidate the anchor match.
    """
    extensible_items = expected.filter(f"NOT {_IS_ANCHOR}").select("item_digest")
    has_boilerplate = not boilerplate.isEmpty()
    may_extend = not extensible_items.isEmpty()
    if has_boilerplate or may_extend or not may_broadcast:
        found = materialize(found)

    def join_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(windows), "window")
            if may_broadcast
            else salted_join(df, windows, ["window"])
        )

    def tag_windows(windows: DataFrame, is_representative: bool) -> DataFrame:
        return windows.select(
            *expected.columns, F.lit(is_representative).alias("as_stand_in")
        )

    item_windows = tag_windows(expected, False)
    if has_boilerplate:
        rare_windows = tag_windows(
            expected.join(boilerplate, ["item_digest", "window"], "left_anti"), False
        )
        representative_windows = tag_windows(
            boilerplate.filter("item_digest = stand_in.item_digest"), True
        )
        item_windows = item_windows.unionByName(representative_windows)
        direct_hits = materialize(join_windows(found, rare_windows.filter(_IS_ANCHOR)))
        pairs = direct_hits.selectExpr(_DOCUMENT_STRUCT, "item_digest")
        if may_extend:
            extension_windows = (
                rare_windows.filter(f"NOT {_IS_ANCHOR}")
                .select("window", "item_digest")
                .distinct()
            )
            extension_candidates = join_windows(
                found.select("doc_id", "window").distinct(), extension_windows
            )
            pairs = pairs.union(
                extension_candidates.selectExpr(_DOCUMENT_STRUCT, "item_digest")
            )
        probes = salted_join(
            pairs.distinct(),
            tag_windows(boilerplate.filter(_IS_ANCHOR), False),
            ["item_digest"],
        )
        boilerplate_hits = probes.join(
            found.distinct().selectExpr("*", _DOCUMENT_STRUCT), ["document", "window"]
        )
        representative_hits = join_windows(
            found, representative_windows.filter(_IS_ANCHOR)
        )
        anchors = direct_hits.unionByName(representative_hits).unionByName(
            boilerplate_hits.select(direct_hits.columns)
        )
    else:
        anchors = join_windows(found, item_windows.filter(_IS_ANCHOR))

    anchors = anchors.withColumn("is_extended", F.lit(False))
    if not may_extend:
        return anchors
    anchors = materialize(anchors)
    templates = item_windows.filter("size(item_slots) > 0").join(
        extensible_items.distinct(), "item_digest", "left_semi"
    )
    return anchors.unionByName(_extended(anchors, found, templates))


def _extended(anchors: DataFrame, found: DataFrame, templates: DataFrame) -> DataFrame:
    """Return hits for the item ``templates`` that occur in a document at the position implied by an anchor."""
    keys = ["item_digest", "as_stand_in"]
    offsets = anchors.filter("size(slots) > 0").selectExpr(
        _DOCUMENT_STRUCT, *keys, "position - item_position AS shift"
    )
    probes = salted_join(offsets.distinct(), templates, keys).withColumn(
        "position", F.expr("item_position + shift")
    )
    hits = probes.join(
        found.distinct().selectExpr("*", _DOCUMENT_STRUCT),
        ["document", "position", "window"],
    )
    return hits.withColumn("is_extended", F.lit(True)).select(anchors.columns)


def _bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each hash sets four bits of the word indexed by its low bits."""
    size = min(MAX_FILTER_WORDS, max(_MIN_FILTER_WORDS, 4 << num_windows.bit_length()))
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(window, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    masks = (
        windows.groupBy(F.expr(f"window & {size - 1} AS word"))
        .agg(F.expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return words


def _bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    bits = words[hashes & (len(words) - 1)]
    is_candidate = bits != 0
    indices = np.flatnonzero(is_candidate)
    bits, hashes = bits[indices], hashes[indices]
    is_candidate[indices] = np.all(
        [bits >> (hashes >> shift & 63) & 1 for shift in _FILTER_SHIFTS], axis=0
    )
    return is_candidate


def _document_windows(
    documents: DataFrame, sizes: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (TemplateEncoder(), bloom_filter)
    )

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, words = broadcast_state.value
        return encoder.windows(batch, sizes, partial(_bloom_might_contain, words))

    return map_text_batches(
        select_id_and_text(documents),
        extract_windows,
        f"doc_id bigint, {WINDOW_COLUMNS}",
    ).drop("tokens", "size")
