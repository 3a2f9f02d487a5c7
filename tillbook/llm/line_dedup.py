"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Each line is split into ``max_edits + 1`` segments, so any near duplicate contains one segment unchanged at nearly the
same position. Lines are bucketed by segment content, index and length, and candidates are verified within each bucket.
See Li et al., "Pass-Join: a partition-based method for similarity joins" (2011).

Exact duplicates are collapsed first, and only hashes are grouped until a line is known to share a bucket. Oversized
buckets are split before searching, by removing the text their lines share and segmenting the remainder again. Candidate
pairs are never emitted; verification of a line stops at its first match with an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    within_edit_distance,
)
from tillbook.llm.frames import select_id_and_text, filter_groups, unpack_row, pack_row
from tillbook.llm.workers import prepare_workers
from tillbook.operators.joins import salted_join
from tillbook.operators.relations import union_by_name
from tillbook.operators.skew import hot_keys_from_counts
from tillbook.storage.scratch import materialize

_LINE_KEY = ["doc_id", "line_no"]
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching duplicate lines.

    Identical lines always match. Lines of at least ``min_length`` characters also match within ``max_edits`` edits.
    Buckets larger than ``max_bucket`` are split further, which affects performance only, not results.
    """

    max_edits: int = 2
    min_length: int = 16
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError(
                "the edits must be at least 0, and fewer than the least length"
            )


def find_duplicate_lines(
    documents: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and ``is_exact`` for every line that duplicates an earlier one.

    Lines are split on line feeds and may be any length. They are ordered by (``doc_id``, ``line_no``), and the earlier
    line may itself be a duplicate. Blank lines, null texts and null ids are skipped. Rows with the same id are treated
    as one document, so their lines at the same ``line_no`` are not duplicates of each other. Other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    lines = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.btrim("line", F.lit(" \t\r")) != "")
    )
    is_long = f"length(line) >= {config.min_length}"
    keyed = _with_probe_keys(
        lines.selectExpr("*", "line AS rest", "0L AS bucket"), config.max_edits
    )
    hashed = materialize(
        keyed.selectExpr(
            *_LINE_KEY,
            "unhex(md5(line)) AS digest",
            f"IF({is_long}, keys, NULL) AS keys",
        )
    )
    distinct = materialize(
        hashed.groupBy("digest").agg(
            F.min(F.struct(*_LINE_KEY)).alias("first"),
            F.count("*").alias("members"),
            F.first("keys").alias("keys"),
        )
    )

    duplicated = distinct.filter("members > 1").select("digest", "first")
    occurrences = salted_join(
        hashed.drop("keys"),
        duplicated,
        ["digest"],
        hot=hot_keys_from_counts(distinct, ["digest"], "members"),
    )
    exact_duplicates = occurrences.filter(
        F.struct(*_LINE_KEY) != F.col("first")
    ).selectExpr(*_LINE_KEY, "true AS is_exact")

    bucket_members = materialize(
        _filter_shared_buckets(distinct.select("first.*", "keys"), config.max_edits)
    )
    candidates = bucket_members.join(lines.filter(is_long), _LINE_KEY).distinct()
    near_duplicates = _find_near_duplicates(
        candidates.withColumn("rest", F.col("line")), config
    )
    return exact_duplicates.unionByName(
        near_duplicates.withColumn("is_exact", F.lit(False))
    )


def drop_duplicate_lines(
    documents: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each row's ``text``.

    All rows are kept, even if their text becomes empty; null text stays null. Adds or overwrites ``removed_lines``
    (the sorted line numbers) and ``near_repeats`` (how many of them were near rather than exact duplicates).
    """
    removals = materialize(
        find_duplicate_lines(documents, config)
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_set(line_no)) AS removed"),
            F.expr("count_if(NOT is_exact) AS near"),
        )
    )
    # Bind the split text to a lambda argument so it is evaluated once per document rather than once per line.
    deduplicated_text = r"""transform(
        array(split(row.text, '\n')),
        lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')
    )[0]"""
    return unpack_row(
        documents.select(pack_row(), "doc_id").join(removals, "doc_id", "left"),
        text=F.expr(
            f"IF(removed IS NULL OR row.text IS NULL, row.text, {deduplicated_text})"
        ),
        removed_lines=F.expr("coalesce(removed, array())"),
        near_repeats=F.expr("coalesce(near, 0)"),
    )


def _probes(max_edits: int) -> list[tuple[int, str, str]]:
    """Return the substrings to probe as (segment index, width column, start SQL), with the line's own segments first.

    In any match, some unchanged segment has no more edits than segments on either side of it. This bounds its shift
    relative to the nearer end of the line.
    """
    segment_shifts = [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(
            -min(segment, max_edits - segment), min(segment, max_edits - segment) + 1
        )
    ]

    def start_sql(segment: int, width: str) -> str:
        return (
            f"{segment} * {width}"
            if 2 * segment <= max_edits
            else f"size - {max_edits + 1 - segment} * {width}"
        )

    return [
        (segment, width, f"{start_sql(segment, width)} + {shift + 1}")
        for width in ("width", "shorter_width")
        for segment, shift in sorted(segment_shifts, key=lambda pair: abs(pair[1]))
    ]


def _with_segment_widths(df: DataFrame, max_edits: int) -> DataFrame:
    """Add ``size`` (the length of ``rest``), its segment ``width``, and ``shorter_width``.

    ``shorter_width`` is the segment width of the shortest possible match, or null if it equals ``width``. Widths are
    rounded down to four significant bits so that long lines of similar length share one index.
    """

    def width_sql(size: str) -> str:
        exact_width = f"int(greatest({size}, 0) DIV {max_edits + 1})"
        dropped_bits = f"greatest(0, length(bin({exact_width})) - 4)"
        return f"shiftleft(shiftright({exact_width}, {dropped_bits}), {dropped_bits})"

    min_size = f"size - {max_edits}"
    with_width = df.withColumn("size", F.length("rest")).withColumn(
        "width", F.expr(width_sql("size"))
    )
    return with_width.withColumn(
        "shorter_width", F.expr(f"nullif({width_sql(min_size)}, width)")
    )


def _with_probe_keys(df: DataFrame, max_edits: int) -> DataFrame:
    """Add ``keys``, with one hash per probe of ``rest``, scoped to the current ``bucket``. Unused probes are null."""
    key_exprs = (
        f"IF({width} IS NULL, NULL, xxhash64(bucket, {segment}, {width}, substr(rest, {start}, {width})))"
        for segment, width, start in _probes(max_edits)
    )
    return _with_segment_widths(df, max_edits).selectExpr(
        *df.columns, f"array({', '.join(key_exprs)}) AS keys"
    )


def _filter_shared_buckets(keyed: DataFrame, max_edits: int) -> DataFrame:
    """Explode to one row per ``probe``, keeping buckets with multiple ``members`` that include a line's own segment."""
    entries = keyed.selectExpr(
        "* EXCEPT (keys)", "posexplode(keys) AS (probe, bucket)"
    ).filter("bucket IS NOT NULL")
    has_candidates = f"members > 1 AND least_probe <= {max_edits}"
    return filter_groups(
        entries, "bucket", "min(probe) AS least_probe", having=has_candidates
    ).drop("least_probe")


def _find_near_duplicates(members: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` for each line that matches an earlier line in any of its buckets."""
    segments = ", ".join(
        f"struct({start} AS start, {width} AS width)"
        for _, width, start in _probes(config.max_edits)
    )
    # Stop splitting at width 0: such lines differ in only a few characters, so the alphabet bounds the bucket size.
    is_oversized = F.expr(f"members > {config.max_bucket} AND segment.width > 0")
    leaf_buckets = []
    while True:
        segmented = _with_segment_widths(members, config.max_edits).withColumn(
            "segment", F.expr(f"array({segments})[probe]")
        )
        remainder = F.when(
            is_oversized, F.expr("overlay(rest, '', segment.start, segment.width)")
        )
        members = materialize(
            segmented.select("bucket", *_LINE_KEY, "line", remainder.alias("rest"))
        )
        leaf_buckets.append(members.filter("rest IS NULL").drop("rest"))
        oversized = members.filter("rest IS NOT NULL")
        if oversized.isEmpty():
            break
        keyed = _with_probe_keys(_strip_bucket_affixes(oversized), config.max_edits)
        members = _filter_shared_buckets(
            materialize(keyed.drop("bucket")), config.max_edits
        )
    sorted_lines = (
        union_by_name(leaf_buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket", *_LINE_KEY)
    )
    return sorted_lines.mapInArrow(
        partial(_search_buckets, config.max_edits), "doc_id bigint, line_no int"
    ).distinct()


def _strip_bucket_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``. This preserves edit distances."""

    def prefix_len_sql(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
        return f"int(least(array_position(array_append({char_matches}, false), false) - 1, min(length(rest))))"

    suffix_len = f"least({prefix_len_sql('reverse(rest)')}, min(length(rest)) - {prefix_len_sql('rest')}) AS tail"
    with_affixes = filter_groups(
        members, "bucket", f"{prefix_len_sql('rest')} AS head", suffix_len
    )
    return with_affixes.selectExpr(
        "bucket",
        *_LINE_KEY,
        "line",
        "substr(rest, head + 1, length(rest) - head - tail) AS rest",
    )


def _search_buckets(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            buckets, doc_ids, line_numbers, lines = (
                np.asarray(column).tolist() for column in batch.columns
            )
            yield from zip(
                buckets,
                zip(doc_ids, line_numbers),
                lines,
                bigram_sketches(lines).tolist(),
            )

    duplicates = (
        key
        for _, bucket in groupby(iter_rows(), itemgetter(0))
        for key in _search_bucket(list(bucket), max_edits)
    )
    while line_keys := list(islice(duplicates, _ROWS_PER_BATCH)):
        doc_ids, line_numbers = zip(*line_keys)
        yield pa.record_batch(
            [pa.array(doc_ids, pa.int64()), pa.array(line_numbers, pa.int32())],
            _LINE_KEY,
        )


def _search_bucket(bucket: list[tuple], max_edits: int) -> Iterator[tuple[int, int]]:
    """Yield the key of each line in a sorted bucket that matches an earlier line.

    Bigram sketches prune most candidates before the edit distance check.
    """
    _, line_keys, lines, sketches = zip(*bucket)
    sketches = np.array(sketches, np.uint64)
    for i in range(1, len(lines)):
        is_candidate = (
            np.bitwise_count(sketches[:i] ^ sketches[i])
            <= SKETCH_BITS_PER_EDIT * max_edits
        )
        for j in is_candidate.nonzero()[0]:
            if line_keys[j] != line_keys[i] and within_edit_distance(
                lines[j], lines[i], max_edits
            ):
                yield line_keys[i]
                break
