"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from __future__ import annotations

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules stored as sorted pair keys, so one vectorized binary search ranks every pair in a batch."""

    def __init__(self, rules: np.ndarray):
        """Build the table from ``rules``, which has one (left id, right id, merged id) row per merge in rank order."""
        left, right, merged = rules.astype(np.int64).T
        ranks = np.arange(len(rules), dtype=np.int32)
        last_producer_rank = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(last_producer_rank, merged, ranks)
        # Merging all occurrences of a pair at once matches sequential merging only if rules are in dependency order.
        if (
            np.maximum(last_producer_rank[left], last_producer_rank[right]) >= ranks
        ).any():
            raise ValueError(
                "every merge must rank after the merges that make its parts"
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self._merged = merged.astype(np.int32)
        self._reach = _max_token_length(rules)

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a flat array of symbols with ascending ``word_ids``, returning the tokens and their word ids.

        Each pass merges all occurrences of each word's lowest-ranked pair and sets aside words with no merges left.
        To keep the number of passes low for long words, it also merges pairs that no other merge can preempt.
        """
        symbols = symbols.copy()
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            should_merge = is_active & (ranks == min_ranks)
            if lengths.max() > 2 * self._reach:
                should_merge |= _is_safe_to_merge(ranks, self._reach)
            merge_positions = _drop_overlaps(np.flatnonzero(should_merge))
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = -1
            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            word_ids = word_ids[active_positions]
            ranks = ranks[active_positions]

            is_merged = ranks < 0
            stale_positions = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[stale_positions] = self._pair_ranks(
                symbols, word_ids, stale_positions
            )
        tokens, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return tokens[order], word_ids[order]

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the within-word pair starting at each position, or ``_NO_MERGE`` if it has none."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        rule_idx = np.searchsorted(self._keys, keys)
        has_rule = (
            (self._keys[rule_idx] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(has_rule, self._ranks[rule_idx], _NO_MERGE)


def _max_token_length(rules: np.ndarray) -> int:
    """Return the maximum number of base symbols that can merge into one token."""
    lengths: dict[int, int] = {}
    for left, right, merged in rules.tolist():
        lengths[merged] = max(
            lengths.get(merged, 0), lengths.get(left, 1) + lengths.get(right, 1)
        )
    return max(lengths.values(), default=1)


def _is_safe_to_merge(ranks: np.ndarray, max_token_length: int) -> np.ndarray:
    """Return a mask of the pairs guaranteed to merge because no pair within ``max_token_length`` ranks lower.

    Any token that consumed one of the pair's symbols first would have to originate from such a lower-ranked pair. In a
    run like "aaaa", the first pair determines which of the others merge, so they are safe only if it is too.
    """
    window_min = np.pad(ranks, max_token_length, constant_values=_NO_MERGE)
    width = 1
    while step := min(width, 2 * max_token_length + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    is_local_min = (ranks == window_min) & (ranks != _NO_MERGE)
    run_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    return is_local_min & np.repeat(
        is_local_min[run_starts], np.diff(run_starts, append=len(ranks))
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in "aaaa", by keeping every other position of each consecutive run from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
