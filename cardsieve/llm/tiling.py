"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets, find_runs
from cardsieve.llm.folding import KarpRabin


class Tile(NamedTuple):
    """A contiguous span of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are unmarked (not yet part of a tile)."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hashes = KarpRabin(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        unmarked_cumsum = lengths_to_offsets(self.free)
        starts = np.flatnonzero(
            unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
        )
        return starts, self._hashes.of(starts, starts + length)

    def token_before(self, start: int) -> int | None:
        """Return the token before ``start`` if it exists and is unmarked, otherwise None."""
        return int(self.tokens[start - 1]) if start and self.free[start - 1] else None


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked tokens, down to ``min_length``.

    Tiles never overlap and may appear in any order. Ties in length are broken by the earliest
    start in the pattern, then in the text.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_length and sequences[0].free.any():
        tiles += _mark_tiles(
            _find_maximal_matches(*sequences, search_length), *sequences, search_length
        )
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    """Find matches of at least ``length`` unmarked tokens that cannot be extended either way."""
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        starts_by_hash[window_hash][pattern.token_before(start)].append(start)
    text_starts, text_hashes = text.free_windows(length)
    is_candidate = np.isin(text_hashes, pattern_hashes)

    matches = []
    for start, window_hash in zip(
        text_starts[is_candidate].tolist(), text_hashes[is_candidate].tolist()
    ):
        for prev_token, starts in starts_by_hash[window_hash].items():
            if prev_token is None or prev_token != text.token_before(start):
                matches += [
                    _extend_match(pattern, text, pattern_start, start)
                    for pattern_start in starts
                ]
    return [match for match in matches if match.length >= length]


def _extend_match(
    pattern: _TokenSequence, text: _TokenSequence, pattern_start: int, text_start: int
) -> Tile:
    max_length = min(len(pattern.tokens) - pattern_start, len(text.tokens) - text_start)
    pattern_span = slice(pattern_start, pattern_start + max_length)
    text_span = slice(text_start, text_start + max_length)
    is_match = (
        (pattern.tokens[pattern_span] == text.tokens[text_span])
        & pattern.free[pattern_span]
        & text.free[text_span]
    )
    return Tile(
        pattern_start,
        text_start,
        max_length if is_match.all() else int(is_match.argmin()),
    )


def _mark_tiles(
    matches: list[Tile], pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    queue = [(-match.length, match) for match in matches]
    tiles = []
    heapq.heapify(queue)
    while queue:
        pattern_start, text_start, length = match = heapq.heappop(queue)[1]
        is_unmarked = (
            pattern.free[pattern_start : pattern_start + length]
            & text.free[text_start : text_start + length]
        )
        if is_unmarked.all():
            pattern.free[pattern_start : pattern_start + length] = text.free[
                text_start : text_start + length
            ] = False
            tiles.append(match)
            continue
        for offset, run_length in zip(
            *(array.tolist() for array in find_runs(is_unmarked))
        ):
            if is_unmarked[offset] and run_length >= min_length:
                heapq.heappush(
                    queue,
                    (
                        -run_length,
                        Tile(pattern_start + offset, text_start + offset, run_length),
                    ),
                )
    return tiles
