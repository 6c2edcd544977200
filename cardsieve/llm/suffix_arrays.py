"""Per-shard suffix array construction and merging of sorted suffix runs across shards."""

from __future__ import annotations

import numpy as np

from cardsieve.llm.arrays import find_sorted, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
MAX_TEXT_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 5


def eight_byte_view(text: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the 64-bit integer at each byte offset of ``text`` except the last seven."""
    return np.ndarray(len(text) - 7, f"{byte_order}u8", text, strides=1)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the groups that are still tied, by
    the rank of a later suffix, which doubles the sorted prefix length.
    """
    n = len(text)
    if n > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds {MAX_TEXT_BYTES} bytes at most, not {n}")
    sorted_depth = min(depth, _INITIAL_DEPTH)
    slots = np.arange(n)
    prefixes = eight_byte_view(np.pad(text, (0, 7)), ">") >> (64 - 8 * sorted_depth)
    prefix_lengths = np.minimum(n - slots, sorted_depth)
    keys = prefixes << (3 + _POSITION_BITS) | (
        prefix_lengths << _POSITION_BITS | slots
    ).view(np.uint64)
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    while True:
        keys.sort()
        suffix_array[slots] = suffixes = (keys & _POSITION_MASK).view(np.int64)
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if sorted_depth == depth or not len(tied):
            return suffix_array
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        step = min(sorted_depth, depth - sorted_depth)
        slots, suffixes = slots[tied], suffixes[tied]
        next_ranks = rank.take(suffixes + step, mode="clip")
        keys = (
            (group_ranks[tied] << _POSITION_BITS | next_ranks) << _POSITION_BITS
            | suffixes
        ).view(np.uint64)
        sorted_depth += step


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted predecessor.

    Lengths are capped at ``depth``. Uses Kasai's algorithm, which visits suffixes in text order:
    when a suffix and its predecessor both advance by one matching byte, their LCP shrinks by one.
    Only the last suffix of each such chain is compared with its predecessor.
    """
    n = len(text)
    padded = np.pad(text, (0, depth + 8))
    predecessors = np.full(n, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_chained = np.zeros(n, bool)
    is_chained[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == padded[predecessors[:-1]]
    )
    chain_ends = np.flatnonzero(~is_chained)
    end_lcp = _common_prefix_lengths(
        eight_byte_view(padded), chain_ends, predecessors[chain_ends], depth
    )
    end_lcp = np.minimum(end_lcp, n - np.maximum(chain_ends, predecessors[chain_ends]))
    lengths = np.repeat(
        chain_ends + end_lcp, np.diff(chain_ends, prepend=-1)
    ) - np.arange(n)
    return np.minimum(lengths, depth)[suffix_array]


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active_pairs = active_pairs[diff_bits == 0]
    return lengths


def merge_runs(
    strings: np.ndarray, run_ids: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Merge each group's sorted runs, dropping strings that also appear in an earlier run.

    ``strings`` is a byte matrix sorted by ``group_ids``, then ``run_ids`` (zero-based within each
    group), then value. Runs are merged pairwise until one remains per group, using binary search
    to locate the later run's strings in the earlier run. Returns the indices of the retained rows,
    contiguous per group and in ascending order of value.
    """
    # Prefix each string with its pair id so a single search covers all pairs.
    key_dtype = np.dtype([("pair", ">u4"), ("bytes", np.uint8, strings.shape[1:])])
    keys = np.empty(len(strings), f"S{key_dtype.itemsize}")
    keys.view(key_dtype)["bytes"] = strings
    rows, merged = np.arange(len(strings)), []
    while len(rows):
        needs_merge = np.bincount(group_ids[rows], run_ids[rows])[group_ids[rows]] > 0
        merged.append(rows[~needs_merge])
        keys.view(key_dtype)["pair"] = np.cumsum(
            run_start_mask(group_ids[rows], run_ids[rows] >> 1)
        )
        is_later = run_ids[rows] & 1 == 1
        is_earlier = needs_merge & ~is_later
        earlier_keys = keys[is_earlier]
        later_keys = keys[is_later]
        insert_indices, found = find_sorted(earlier_keys, later_keys)
        keys = np.insert(earlier_keys, insert_indices[~found], later_keys[~found])
        rows = np.insert(
            rows[is_earlier], insert_indices[~found], rows[is_later][~found]
        )
        run_ids = run_ids >> 1
    return np.concatenate([rows, *merged])
