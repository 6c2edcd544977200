"""Exact substring deduplication using sharded suffix arrays.

Searching every shard for the suffixes of every other shard would be quadratic in the corpus size.
Instead, each text window has an anchor (see :mod:`cardsieve.llm.anchors`), and only suffixes with
the same anchor are compared. No match is missed, and all matches are verified byte for byte.

1. Hash-partition documents into *bundles* of a few megabytes. This is the only full-text shuffle.
2. Shuffle the anchors to find those that occur more than once. Text with any other is unique.
3. Split the remaining text into *shards* and find the duplicates within each using its suffix and
   LCP arrays. Emit each segment's remaining suffixes, in suffix array order, as a sorted *run*.
4. Merge each anchor's runs across shards by binary search, earliest first. To limit skew, even a
   passage found in a third of all documents is sent only once per shard, and an anchor with many
   distinct contexts is split by the hash of the whole window.
5. Shuffle the duplicate windows back to their bundles and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.anchors import (
    Segments,
    build_common_string_filter,
    find_segments,
    window_hashes,
)
from cardsieve.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    find_sorted,
    flatten_bytes,
    flatten_values,
    value_lengths,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    iter_slices,
)
from cardsieve.llm.documents import document_id, text_or_empty
from cardsieve.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from cardsieve.schema import require_columns
from cardsieve.session import parallelism

MIN_LENGTHS = range(8, 4097)
SAMPLED_TEXTS = 1000
MAX_SAMPLED_TEXT_BYTES = 8192

_MERGE_BATCH_BYTES = 1 << 22

_ANCHORS_SCHEMA = (
    "bucket int, anchor array<bigint>, context array<int>, n_contexts array<int>, "
    "repeats array<boolean>, bundle int"
)
_SHARED_ANCHORS_SCHEMA = "bundle int, anchor array<bigint>, n_parts array<int>"
_SORTED_SEGMENTS_SCHEMA = (
    "bundle int, doc_id bigint, position bigint, n_repeated bigint, bytes binary, "
    "runs array<struct<run_key: bigint, suffixes: binary>>"
)
_REPEATS_SCHEMA = "bundle int, position bigint, n_repeated bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, kept binary, "
    "removed_spans array<struct<start: bigint, stop: bigint>>"
)


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 100,
    *,
    bundle_bytes: int = 8 << 20,
    shard_bytes: int = 1 << 20,
    runs_per_merge: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Texts
    are compared as UTF-8 bytes. Matches may overlap but never span documents, and are always
    evaluated against the original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the remaining bytes as ``kept``, the
    maximal ``removed_spans`` as byte offsets, and ``text``, which is ``kept`` with U+FFFD for any
    partially removed character. Null text is treated as empty and null ids sort first. Rows with
    the same id are ordered by text, so a duplicate row counts as a later occurrence. Other columns
    are ignored, and empty input gives an empty result.

    Each task holds one bundle in memory, or one text if that is larger. The keyword-only arguments
    tune work unit sizes and never affect the result.
    """
    if min_length not in MIN_LENGTHS:
        raise ValueError(
            f"min_length must lie between {MIN_LENGTHS[0]} and {MIN_LENGTHS[-1]}"
        )
    require_columns(documents, "doc_id", "text")
    texts = documents.select(
        document_id(), text_or_empty().cast("binary").alias("text")
    )
    n_bytes, sample = _get_size_and_sample(texts)
    is_common = build_common_string_filter(sample, min_length)
    n_bundles = max(parallelism(documents.sparkSession), n_bytes // bundle_bytes)
    bundle_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_bundles)).cast("int")
    bundles = texts.withColumn("bundle", bundle_id).groupBy("bundle")

    anchors = bundles.applyInArrow(
        lambda rows: _list_anchors(_Bundle(rows), min_length, is_common, n_bundles),
        _ANCHORS_SCHEMA,
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        lambda rows: _find_shared_anchors(rows, runs_per_merge), _SHARED_ANCHORS_SCHEMA
    )
    segments = bundles.cogroup(shared_anchors.groupBy("bundle")).applyInArrow(
        lambda rows, anchor_rows: _sort_shards(
            _Bundle(rows), anchor_rows, min_length, is_common, shard_bytes
        ),
        _SORTED_SEGMENTS_SCHEMA,
    )
    repeats = (
        segments.select("*", F.inline("runs"))
        .drop("runs")
        .repartition("run_key")
        .sortWithinPartitions("run_key", "doc_id", "position")
        .mapInArrow(lambda batches: _merge_shards(batches, min_length), _REPEATS_SCHEMA)
    )
    result = bundles.cogroup(repeats.groupBy("bundle")).applyInArrow(
        lambda rows, repeat_rows: _remove_repeated_spans(
            _Bundle(rows), repeat_rows, min_length
        ),
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _get_size_and_sample(texts: DataFrame) -> tuple[int, bytes]:
    """Return the total size in bytes and a concatenated sample of the texts.

    The sample is only used for anchor selection, which affects load balancing but never results.
    """
    size = F.octet_length("text")
    fraction = SAMPLED_TEXTS / max(texts.count(), 1)
    flagged = texts.withColumn(
        "is_drawn", (F.rand(0) < fraction) & (size <= MAX_SAMPLED_TEXT_BYTES)
    )
    sampled_texts = F.collect_list(F.when(F.col("is_drawn"), F.col("text")))
    n_bytes, sample = flagged.agg(F.sum(size), sampled_texts).first()
    return n_bytes or 0, b"".join(sample)


class _Bundle:
    """A bundle's texts, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        rows = rows.sort_by(sort_keys, null_placement="at_start")
        self.number = rows["bundle"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.text, self.offsets = flatten_bytes(rows["text"].combine_chunks())

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _group_by_destination(
    key_column: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination, with each column's values collected into a list."""
    order = np.argsort(destinations)
    starts, lengths = find_runs(destinations[order])
    lists = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.table({key_column: destinations[order[starts]].astype(np.int32), **lists})


def _list_anchors(
    bundle: _Bundle, length: int, is_common: np.ndarray, n_buckets: int
) -> pa.Table:
    """List the bundle's distinct anchors, each with its context count and one context hash."""
    starts, n_windows, anchors = find_segments(
        bundle.text, bundle.offsets, length, is_common
    )
    prefix_hashes = window_hashes(bundle.text, starts, 8)
    suffix_hashes = window_hashes(bundle.text, starts + n_windows + length - 9, 8)
    contexts = (prefix_hashes + 3 * suffix_hashes).astype(np.int32)
    order = np.lexsort([contexts, anchors])
    anchors = anchors[order]
    contexts = contexts[order]
    group_starts, counts = find_runs(anchors)
    rows = _group_by_destination(
        "bucket",
        anchors[group_starts] % n_buckets,
        anchor=anchors[group_starts].view(np.int64),
        context=contexts[group_starts],
        n_contexts=np.bincount(
            parent_indices(counts), run_start_mask(anchors, contexts)
        ).astype(np.int32),
        repeats=counts > 1,
    )
    return rows.append_column("bundle", [np.full(len(rows), bundle.number, np.int32)])


def _find_shared_anchors(rows: pa.Table, runs_per_merge: int) -> pa.Table:
    """Return each bundle's repeated anchors and the number of partitions for their runs."""
    anchors = flatten_values(rows["anchor"])
    contexts = flatten_values(rows["context"])
    order = np.lexsort([contexts, anchors])
    anchors = anchors[order]
    contexts = contexts[order]
    group_ids = np.cumsum(run_start_mask(anchors)) - 1
    is_shared = (
        np.bincount(group_ids, 1 + flatten_values(rows["repeats"])[order])[group_ids]
        > 1
    )
    n_new_contexts = flatten_values(rows["n_contexts"])[order] * run_start_mask(
        anchors, contexts
    )
    n_parts = np.ceil(np.bincount(group_ids, n_new_contexts) / runs_per_merge).astype(
        np.int32
    )[group_ids]
    bundle_ids = np.repeat(rows["bundle"].to_numpy(), value_lengths(rows["anchor"]))[
        order
    ]
    return _group_by_destination(
        "bundle",
        bundle_ids[is_shared],
        anchor=anchors[is_shared],
        n_parts=n_parts[is_shared],
    )


def _sort_shards(
    bundle: _Bundle,
    shared_anchors: pa.Table,
    length: int,
    is_common: np.ndarray,
    shard_bytes: int,
) -> pa.Table:
    """Split the segments with a repeated anchor into shards and sort each shard."""
    segments = find_segments(bundle.text, bundle.offsets, length, is_common)
    anchors = flatten_values(shared_anchors["anchor"]).view(np.uint64)
    order = np.argsort(anchors)
    indices, is_shared = find_sorted(anchors[order], segments.anchor)
    segments = segments.take(is_shared)
    n_parts = flatten_values(shared_anchors["n_parts"])[
        order[indices[is_shared]]
    ].astype(np.uint64)
    shards = list(
        iter_slices(_bytes_needed(segments, length), shard_bytes, shard_bytes)
    ) or [slice(0)]
    return pa.concat_tables(
        _sort_shard(bundle, segments.take(shard), n_parts[shard], length)
        for shard in shards
    )


def _bytes_needed(segments: Segments, length: int) -> np.ndarray:
    """Return the number of bytes each segment adds to a shard.

    This is one byte per window, plus the last window's tail unless the next segment is contiguous.
    """
    is_contiguous = segments.start + segments.n_windows == np.roll(segments.start, -1)
    return segments.n_windows + np.where(is_contiguous, 0, length - 1)


def _sort_shard(
    bundle: _Bundle, segments: Segments, n_parts: np.ndarray, length: int
) -> pa.Table:
    """Return the duplicate windows within the shard, and the remaining windows as sorted runs."""
    sizes = _bytes_needed(segments, length)
    positions = concat_ranges(segments.start, sizes)
    segment_ids = parent_indices(sizes)
    text = bundle.text[positions]
    suffix_array = build_suffix_array(text, length)
    substring_ids = np.cumsum(build_lcp_array(text, suffix_array, length) < length)
    is_window = (positions < np.repeat(segments.start + segments.n_windows, sizes))[
        suffix_array
    ]
    windows = suffix_array[is_window]
    is_first = run_start_mask(substring_ids[is_window])

    repeat_positions = np.sort(positions[windows[~is_first]])
    range_starts, n_repeated = find_runs(
        repeat_positions - np.arange(len(repeat_positions))
    )
    unique_windows = windows[is_first]
    return pa.concat_tables(
        [
            _build_known_repeat_rows(
                bundle, repeat_positions[range_starts], n_repeated
            ),
            _build_run_rows(
                bundle,
                segments,
                n_parts,
                segment_ids[unique_windows],
                positions[unique_windows],
                length,
            ),
        ]
    )


def _build_known_repeat_rows(
    bundle: _Bundle, positions: np.ndarray, n_repeated: np.ndarray
) -> pa.Table:
    """Encode known duplicates as empty runs that pass through the merge, keyed to avoid skew."""
    zeros = np.zeros_like(positions)
    empty = to_binary_array(bundle.text[:0], zeros)
    runs = to_struct_array(run_key=positions << 32 | bundle.number, suffixes=empty)
    return _build_segment_rows(
        bundle, positions, n_repeated, empty, to_list_array(runs, zeros + 1)
    )


def _build_run_rows(
    bundle: _Bundle,
    segments: Segments,
    n_parts: np.ndarray,
    segment_ids: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> pa.Table:
    """Group suffix-ordered windows into one sorted run per segment and partition."""
    part_ids = np.zeros(len(positions), np.uint64)
    is_split = (n_parts > 1)[segment_ids]
    part_ids[is_split] = window_hashes(bundle.text, positions[is_split], length)
    part_ids[is_split] %= n_parts[segment_ids[is_split]]
    order = np.argsort(segment_ids << 32 | part_ids.view(np.int64), kind="stable")
    segment_ids = segment_ids[order]
    positions = positions[order]
    part_ids = part_ids[order]

    run_starts, n_suffixes = find_runs(segment_ids, part_ids)
    runs = to_struct_array(
        run_key=(segments.anchor[segment_ids[run_starts]] + part_ids[run_starts]).view(
            np.int64
        ),
        suffixes=to_binary_array(
            (positions - segments.start[segment_ids]).astype(np.uint8), n_suffixes
        ),
    )
    first_runs, n_runs = find_runs(segment_ids[run_starts])
    starts, n_windows, _ = segments.take(segment_ids[run_starts[first_runs]])
    n_bytes = n_windows + length - 1
    text = to_binary_array(bundle.text[concat_ranges(starts, n_bytes)], n_bytes)
    return _build_segment_rows(
        bundle, starts, np.zeros_like(starts), text, to_list_array(runs, n_runs)
    )


def _build_segment_rows(
    bundle: _Bundle,
    positions: np.ndarray,
    n_repeated: np.ndarray,
    text: pa.Array,
    runs: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "bundle": np.full(len(positions), bundle.number, np.int32),
            "doc_id": bundle.doc_ids.take(bundle.document_at(positions)),
            "position": positions,
            "n_repeated": n_repeated,
            "bytes": text,
            "runs": runs,
        }
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows across runs sorted by run key, then by document id and position."""
    merger = _RunMerger(length)
    for batch in batches:
        is_known_repeat = batch["n_repeated"].to_numpy() > 0
        yield batch.filter(is_known_repeat).select(["bundle", "position", "n_repeated"])
        pending_runs = batch.filter(~is_known_repeat)
        for rows in iter_slices(
            value_lengths(pending_runs["suffixes"]) * length, _MERGE_BATCH_BYTES
        ):
            yield merger.repeats_in(pending_runs[rows])


class _RunMerger:
    """Merges runs batch by batch, carrying the last key's merged run over to the next batch."""

    def __init__(self, length: int):
        self._length = length
        self._key = 0
        self._merged = np.empty(0, f"S{length}")

    def repeats_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch["run_key"].to_numpy()
        text, text_offsets = flatten_bytes(batch["bytes"])
        suffixes, suffix_offsets = flatten_bytes(batch["suffixes"])
        row_indices = parent_indices(np.diff(suffix_offsets))
        window_starts = text_offsets[row_indices] + suffixes
        windows = sliding_window_view(text, self._length)[window_starts]
        _, n_runs = find_runs(keys)
        unique_indices = merge_runs(
            windows,
            concat_ranges(0, n_runs)[row_indices],
            parent_indices(n_runs)[row_indices],
        )

        strings = windows.view(self._merged.dtype).ravel()
        window_keys = keys[row_indices[unique_indices]]
        prev_key_indices = np.flatnonzero(window_keys == self._key)
        insert_indices, found = find_sorted(
            self._merged, strings[unique_indices[prev_key_indices]]
        )
        if keys[-1] == self._key:
            new_strings = strings[unique_indices[prev_key_indices[~found]]]
            self._merged = np.insert(self._merged, insert_indices[~found], new_strings)
        else:
            self._key, self._merged = (
                keys[-1],
                strings[unique_indices[window_keys == keys[-1]]],
            )

        repeat_offsets = np.sort(
            np.delete(window_starts, np.delete(unique_indices, prev_key_indices[found]))
        )
        range_starts, n_repeated = find_runs(
            repeat_offsets - np.arange(len(repeat_offsets))
        )
        row_indices = (
            np.searchsorted(text_offsets, repeat_offsets[range_starts], "right") - 1
        )
        positions = (
            batch["position"].to_numpy()[row_indices]
            + repeat_offsets[range_starts]
            - text_offsets[row_indices]
        )
        return pa.record_batch(
            {
                "bundle": batch["bundle"].take(row_indices),
                "position": positions,
                "n_repeated": n_repeated,
            }
        )


def _remove_repeated_spans(bundle: _Bundle, repeats: pa.Table, length: int) -> pa.Table:
    """Merge duplicate windows into maximal spans and remove them from each document."""
    repeats = repeats.sort_by("position")
    starts = repeats["position"].to_numpy()
    stops = starts + repeats["n_repeated"].to_numpy() + length - 1
    is_span_start = run_start_mask(bundle.document_at(starts)) | (
        starts > np.roll(stops, 1)
    )
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(bundle.text)]]
    )
    is_kept = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    doc_indices = bundle.document_at(starts)
    n_bytes = np.diff(bundle.offsets)
    n_removed = np.bincount(doc_indices, stops - starts, len(n_bytes)).astype(np.int64)
    doc_offsets = bundle.offsets[doc_indices]
    spans = to_struct_array(start=starts - doc_offsets, stop=stops - doc_offsets)
    return pa.table(
        {
            "doc_id": bundle.doc_ids,
            "n_bytes": n_bytes,
            "kept": to_binary_array(bundle.text[is_kept], n_bytes - n_removed),
            "removed_spans": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(n_bytes))
            ),
        }
    )
