"""Compute corpus-wide counts for the n-grams in each block of a corpus.

Each block sends its packed n-gram counts to the shards that own their hash ranges, and receives the global sums. So
even the most frequent n-gram costs one entry per block, and a task holds about two blocks' worth of data at a time.

If millions of blocks each wrote to millions of shards, a request would hold a single n-gram. So no sender writes to
more than ``MAX_FAN_OUT`` shards. When more are needed, relays merge the requests of several senders for a wide hash
range, forward them to the narrower ranges, and route the replies back to the senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.storage.scratch import materialize

MAX_FAN_OUT = 8192
"""With 3 MB blocks, no relays are needed up to 50 GB of text, and one level up to 400 TB. Does not affect counts."""

_BLOCKS_PER_SHARD = 2
_REQUEST_SCHEMA = "shard int, sender int, ngrams binary"
_REPLY_SCHEMA = "shard int, sender int, counts binary"


class CorpusTotals(NamedTuple):
    """The vocabulary size of the corpus, and the total token counts of the corpus and the target."""

    vocabulary: int
    background_tokens: int
    target_tokens: int


def aggregate_block_counts(
    blocks: GroupedData,
    num_blocks: int,
    count_ngrams: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> tuple[GroupedData, CorpusTotals]:
    """Return the replies, to be cogrouped with the blocks and read by ``decode_reply_counts``, and the corpus totals.

    ``blocks`` must be grouped by ``block``. ``count_ngrams`` returns a block's sorted distinct hashes (odd for
    unigrams) and a two-row array of their background and target counts.
    """
    num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
    num_levels = next(level for level in count(1) if MAX_FAN_OUT**level >= num_shards)
    fan_out = math.ceil(num_shards ** (1 / num_levels))

    def build_block_requests(block: pa.Table) -> pa.Table:
        return _build_requests(*count_ngrams(block), block["block"][0].as_py(), fan_out)

    replies, totals = _compute_replies(
        blocks.applyInArrow(build_block_requests, _REQUEST_SCHEMA),
        fan_out,
        1,
        num_levels,
    )
    return replies.groupBy("sender"), totals


def decode_reply_counts(replies: pa.Table) -> np.ndarray:
    """Return the corpus-wide background and target counts for one sender's hashes, in hash order."""
    parts = [_unpack(reply.as_py(), 2) for reply in replies.sort_by("shard")["counts"]]
    return np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)


def _compute_replies(
    requests: DataFrame, fan_out: int, level: int, num_levels: int
) -> tuple[DataFrame, CorpusTotals]:
    """Return one reply per request, and the totals. Each level splits every parent range into ``fan_out`` shards."""
    if level == num_levels:
        schema = ", ".join(
            [_REPLY_SCHEMA, *(f"{name} bigint" for name in CorpusTotals._fields)]
        )
        replies = materialize(
            requests.groupBy("shard").applyInArrow(_aggregate_shard, schema)
        )
        return replies.drop(*CorpusTotals._fields), CorpusTotals(
            *replies.groupBy().sum(*CorpusTotals._fields).first()
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        merged = _MergedCounts(relay_requests)
        return _build_requests(
            merged.keys,
            merged.sums,
            relay_requests["relay"][0].as_py(),
            fan_out ** (level + 1),
        )

    def route_replies(relay_requests: pa.Table, relay_replies: pa.Table) -> pa.Table:
        return _MergedCounts(relay_requests).replies(decode_reply_counts(relay_replies))

    relays = (
        materialize(requests)
        .selectExpr("*", f"int(sender DIV {fan_out}) AS relay")
        .groupBy("shard", "relay")
    )
    replies, totals = _compute_replies(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        fan_out,
        level + 1,
        num_levels,
    )
    by_relay = replies.selectExpr(
        "*", f"int(shard DIV {fan_out}) AS wider_shard"
    ).groupBy("wider_shard", "sender")
    return (
        materialize(
            relays.cogroup(by_relay).applyInArrow(route_replies, _REPLY_SCHEMA)
        ),
        totals,
    )


def _build_requests(
    keys: np.ndarray, counts: np.ndarray, sender: int, num_shards: int
) -> pa.Table:
    """Build one request row per shard, with the sorted keys in that shard's hash range and their counts."""
    shards, starts = np.unique((keys >> 32) * num_shards >> 32, return_index=True)
    parts = np.split(np.array([keys.view(np.int64), *counts]), starts, axis=1)[1:]
    return pa.table(
        {
            "shard": shards.astype(np.int32),
            "sender": np.full(len(shards), sender, np.int32),
            "ngrams": pa.array([_pack(part) for part in parts], pa.binary()),
        }
    )


class _MergedCounts:
    """The sorted distinct ``keys`` of several requests, and the ``sums`` of their counts."""

    def __init__(self, requests: pa.Table):
        self._addresses = requests.select(["shard", "sender"])
        parts = [_unpack(request.as_py(), 3) for request in requests["ngrams"]]
        self._edges = lengths_to_offsets([part.shape[1] for part in parts])
        requested_keys, *counts = np.concatenate(parts, axis=1)
        parts.clear()
        self.keys, self._at = np.unique(
            requested_keys.view(np.uint64), return_inverse=True
        )
        self.sums = np.array([np.bincount(self._at, row) for row in counts], np.int64)

    def replies(self, counts: np.ndarray) -> pa.Table:
        """Build one reply per request with the counts for its keys. ``counts`` must be aligned with ``keys``."""
        payloads = [
            _pack(counts[:, self._at[start:end]])
            for start, end in pairwise(self._edges)
        ]
        return self._addresses.append_column("counts", pa.array(payloads, pa.binary()))


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    """Reply to all requests for one shard. The first reply also holds the shard's partial ``CorpusTotals``."""
    merged = _MergedCounts(requests)
    replies = merged.replies(merged.sums)
    is_unigram = merged.keys & 1 == 1
    totals = np.zeros((len(CorpusTotals._fields), len(requests)), np.int64)
    totals[:, 0] = is_unigram.sum(), *merged.sums[:, is_unigram].sum(axis=1)
    return pa.table(
        [*replies.columns, *totals],
        names=[*replies.column_names, *CorpusTotals._fields],
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress int64 rows. This compresses well as the high bytes of counts and sorted keys repeat."""
    byte_view = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(len(values), -1, 8)
    )
    return zstandard.compress(np.ascontiguousarray(byte_view.swapaxes(1, 2)), 1)


def _unpack(packed: bytes, num_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        num_rows, 8, -1
    )
    return (
        np.ascontiguousarray(byte_planes.swapaxes(1, 2))
        .view("<i8")
        .reshape(num_rows, -1)
    )
