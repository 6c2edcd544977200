"""Case folding of texts into code point arrays, and rolling hashes over those arrays."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# No letter, mark or digit lies beyond the first four planes of Unicode, and few in the fourth.
_CODE_POINTS = 0x34000
# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF


def build_character_table(categories: str) -> np.ndarray:
    """Map each code point in the Unicode ``categories`` to its lowercase, and all others to 0."""
    characters = map(chr, range(_CODE_POINTS))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in categories else "\0"
        for c in characters
    )
    return np.frombuffer("".join(folded).encode("utf-32-le"), "<u4")


# Letters, combining marks and digits.
WORD_CHARACTERS = build_character_table("LMN")


class FoldedTexts:
    """A small batch of texts concatenated as lowercase ``codes``, with 0 for non-word characters.

    Each text is preceded by a 0 separator, whose index is in ``offsets``. The array ends with a 0.
    """

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_pylist()
        self.texts = [text.decode(errors="replace") for text in raw]
        self.offsets = lengths_to_offsets([len(text) + 1 for text in self.texts])
        joined = " ".join(["", *self.texts, ""]).encode("utf-32-le")
        self.codes = WORD_CHARACTERS.take(np.frombuffer(joined, "<u4"), mode="clip")

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start and stop offsets in ``codes``, and the word count per text."""
        in_word = self.codes != 0
        is_spaced = in_word & (
            (self.codes < _UNSPACED_FIRST) | (self.codes > _UNSPACED_LAST)
        )
        is_boundary = ~(is_spaced[:-1] & is_spaced[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        stops = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        return starts, stops, np.diff(np.searchsorted(starts, self.offsets))


class KarpRabin:
    """A polynomial rolling hash that uses prefix sums to hash any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of ``values[start:stop]`` for each offset pair."""
        aligned = (self._sums[stops] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(aligned * np.uint64(pow(int(self._powers[-1]), -1, 1 << 64)))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` elements, in order."""
        return self.of(slice(max(len(self._sums) - length, 0)), slice(length, None))
