"""Text encoding with the ``tokenizers`` library, caching the token IDs of each distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardsieve.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    value_lengths,
    iter_slices,
)

MAX_CACHE_BYTES = 40 << 20
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_ENCODED_BYTES_AT_ONCE = 1 << 14


class Encoder:
    """Caching encoder that matches tokenizing each full text without adding special tokens.

    Byte-level BPE never merges across pre-tokenizer boundaries. For these tokenizers, texts are
    split into pieces at context-independent boundaries, and the token IDs of recent pieces are
    cached. Other tokenizers receive the full texts. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = _get_special_tokens_if_splittable(json.loads(tokenizer_json))
        self._known = pa.table(self._encode_each(pa.array([], pa.binary())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token IDs and token count per text."""
        text, offsets = flatten_bytes(texts)
        splits = np.flatnonzero(self._borders(texts, text, offsets))
        pieces = to_binary_array(text, np.diff(splits)).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            np.diff(id_offsets[np.searchsorted(splits, offsets)]) // 4,
        )

    def _borders(
        self, texts: pa.Array, text: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the byte offsets where a piece starts or ends."""
        is_boundary = np.zeros(len(text) + 1, bool)
        if self._special is not None:
            is_visible = ~np.isin(np.arange(256), _SPACE_LEADS)[text]
            is_letter = (text | 0x20) - ord("a") < 26
            # Split at the last space or newline before a word. The newline becomes its own piece.
            is_line_end = (text[:-1] == ord("\n")) & is_visible[1:]
            is_boundary[:-2] = is_line_end | (text[:-1] == ord(" ")) & is_visible[1:]
            is_boundary[np.maximum(offsets - 1, 0)] = False
            # Split where a letter is followed by a non-letter ASCII character.
            is_boundary[1:-1] |= is_line_end | is_letter[:-1] & ~is_letter[1:] & (
                text[1:] < 0x80
            )
            for token in self._special:
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, re.escape(token))
                ):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return is_boundary

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of distinct pieces as raw bytes.

        When the cache is full, entries not needed by this call are evicted.
        """
        piece_indices = pc.index_in(self._known["piece"], pieces)
        hits = self._known.filter(piece_indices.is_valid()).combine_chunks()
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._known = hits
        row_indices = np.full(len(pieces), -1)
        row_indices[piece_indices.drop_null().to_numpy()] = np.arange(len(hits))
        misses = pieces.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(hits) + np.arange(len(misses))
        batch_slices = iter_slices(value_lengths(misses), _ENCODED_BYTES_AT_ONCE)
        encoded_batches = (
            self._encode_each(misses[batch_slice]) for batch_slice in batch_slices
        )
        new_entries = pa.Table.from_batches(
            encoded_batches, hits.schema
        ).combine_chunks()
        # Concatenating tables appends a chunk, so the cache is never duplicated in memory.
        self._known = pa.concat_tables([self._known, new_entries])
        return (
            pa.concat_tables([hits, new_entries])["ids"]
            .combine_chunks()
            .take(row_indices)
        )

    def _encode_each(self, pieces: pa.Array) -> pa.RecordBatch:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )
        return pa.record_batch({"piece": pieces, "ids": ids})


def _get_special_tokens_if_splittable(config: dict) -> list[str] | None:
    """Return the tokenizer's added tokens if it is plain byte-level BPE, otherwise None."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    return (
        [token["content"] for token in config["added_tokens"]]
        if is_splittable
        else None
    )
