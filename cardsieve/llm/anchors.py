"""Minimizer anchors: keys shared by identical text windows, and usually by adjacent windows.

A window's anchor is its minimizer, the minimum hash of its byte n-grams. This splits text into
*segments* of consecutive windows with the same anchor, and a window can only match windows that
share its anchor. If two windows are identical, their anchor appears in at least two segments.

N-grams known to be frequent are ranked last (Chikhi et al., 2014). Windows around a line shared by
many documents then take their anchors from the surrounding text, which avoids a single hot key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)
from cardsieve.llm.suffix_arrays import eight_byte_view

# A window's index within its segment must fit in one byte.
MAX_SEGMENT_WINDOWS = 256
MIN_COMMON_COUNT = 4

_TABLE_BITS = 19
_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Runs of windows in text order, each with a start offset, window count and anchor."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Segments:
        """Return the segments selected by ``rows``."""
        return Segments(*(column[rows] for column in self))


def build_common_string_filter(sample: bytes, length: int) -> np.ndarray:
    """Build a hash bitmap of the frequent n-grams in ``sample``. False positives are possible."""
    is_common = np.zeros(1 << _TABLE_BITS, bool)
    if len(sample) >= length:
        hashes = np.sort(_string_hashes(np.frombuffer(sample, np.uint8), length)[0])
        starts, counts = find_runs(hashes)
        is_common[_table_indices(hashes[starts[counts >= MIN_COMMON_COUNT]])] = True
    return is_common


def find_segments(
    text: np.ndarray, offsets: np.ndarray, length: int, is_common: np.ndarray
) -> Segments:
    """Group all ``length``-byte windows within the texts delimited by ``offsets`` into segments."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for first in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        # Overlap batches by one window to detect an anchor change at the batch boundary.
        start = max(first - 1, 0)
        stop = min(first + _WINDOWS_PER_BATCH, len(text) - length + 1)
        text_starts = offsets[slice(*np.searchsorted(offsets, [start, stop]))] - start
        hashes, width = _string_hashes(text[start : stop + length - 1], length)
        ranks = hashes >> 1 | is_common[_table_indices(hashes)].astype(np.uint64) << 63
        run_starts, run_anchors = _find_anchor_changes(
            ranks, length - width + 1, text_starts
        )
        change_points.append(run_starts[first - start :] + start)
        anchors.append(run_anchors[first - start :])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, window_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    starts, stops = boundaries[:-1], boundaries[1:]
    in_bounds = starts < window_ends[np.searchsorted(offsets, starts, "right") - 1]
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    n_chunks = -((starts - stops) // MAX_SEGMENT_WINDOWS)
    starts = np.repeat(starts, n_chunks) + MAX_SEGMENT_WINDOWS * concat_ranges(
        0, n_chunks
    )
    n_windows = np.minimum(np.repeat(stops, n_chunks) - starts, MAX_SEGMENT_WINDOWS)
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return Segments(starts, n_windows, mix64(anchors))


def window_hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the full ``length``-byte window at each offset in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = eight_byte_view(text)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (hashes ^ (hashes >> 32) ^ words[starts + offset]) * GOLDEN_GAMMA
    return mix64(hashes)


def _string_hashes(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Return the n-gram hash at every byte offset, and the n-gram width.

    N-grams of about a third of the window length rarely repeat by chance, but are still shared by
    many consecutive windows.
    """
    hashes = eight_byte_view(text) * GOLDEN_GAMMA
    width = 8
    while 6 * width <= length:
        prefix_hashes = hashes[:-width]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[width:]
        hashes *= GOLDEN_GAMMA
        width *= 2
    return hashes, width


def _table_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TABLE_BITS)).view(np.int64)


def _find_anchor_changes(
    ranks: np.ndarray, ngrams_per_window: int, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows that start a segment, and their anchors."""
    minimizers, span = ranks, 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    # A run with one anchor can contain duplicate windows only if that anchor re-enters the window.
    # Splitting at the first re-entry creates two segments, which marks the anchor as repeated.
    is_start = run_start_mask(minimizers)
    is_start[text_starts] = True
    candidates = np.flatnonzero(
        is_start | (ranks[ngrams_per_window - 1 :] == minimizers)
    )
    starts = candidates[is_start[candidates] | np.roll(is_start[candidates], 1)]
    return starts, minimizers[starts]
