"""Tests for suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import queries
from cardsieve.llm.anchors import build_common_string_filter, find_segments
from cardsieve.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from cardsieve.llm.substring_dedup import remove_repeated_substrings
from cardsieve.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcabc" * 3])
).map(b"".join)


def reference_substring_dedup(rows, length):
    """Return the ID, original size, remaining bytes and removed spans for each row."""
    seen, result = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in sorted(
        encoded, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                remaining,
                [run.span() for run in re.finditer(b"\1+", removed_mask)],
            )
        )
    return sorted(result, key=repr)


def run_substring_dedup(documents, length, **sizes):
    rows = remove_repeated_substrings(documents, length, **sizes).collect()
    records = [
        (r.doc_id, r.n_bytes, bytes(r.kept), list(map(tuple, r.removed_spans)))
        for r in rows
    ]
    return sorted(records, key=repr)


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(raw, depth):
    text = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    assert suffix_array.tolist() == sorted(
        range(len(raw)), key=lambda pos: raw[pos : pos + depth]
    )
    prefixes = [raw[pos : pos + depth] for pos in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1), min_size=1)
)
def test_merge_runs_keeps_first_occurrence_of_duplicates(groups):
    rows = [
        (group, run, value)
        for group, runs in enumerate(groups)
        for run, values in enumerate(runs)
        for value in sorted(values)
    ]
    group, run, value = np.array(rows).T
    merged_indices = merge_runs(
        np.column_stack(np.divmod(value, 3)).astype(np.uint8), run, group
    )
    first_index = {(row[0], row[2]): i for i, row in reversed(list(enumerate(rows)))}
    assert sorted(merged_indices, key=lambda i: group[i]) == [
        first_index[key] for key in sorted(first_index)
    ]


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.sampled_from([8, 20, 50, 100]),
)
def test_duplicate_windows_share_an_anchor_with_multiple_segments(texts, length):
    raw = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    text = np.frombuffer(raw, np.uint8)
    is_common = build_common_string_filter(texts[0], length)
    start, n_windows, anchors = find_segments(text, offsets, length, is_common)
    starts = concat_ranges(start, n_windows).tolist()
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - length + 1)
    ]
    anchor_by_window = {}
    for pos, anchor in zip(starts, anchors[parent_indices(n_windows)]):
        if raw[pos : pos + length] in anchor_by_window:
            assert (
                anchor_by_window[raw[pos : pos + length]] == anchor
                and (anchors == anchor).sum() > 1
            )
        anchor_by_window[raw[pos : pos + length]] = anchor


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    passage = generate_text(rng, 60, "cc")
    phrase = generate_text(rng, 12)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 101,
        "b" * 100,
        "xy" * 40_000,
        long_text,
        f"{long_text[70_000:]}!",
    ]
    texts += [passage[:60], passage[60:120]]
    for _ in range(300):
        shared = rng.choice([passage, passage[rng.randrange(300) :], phrase, phrase])
        texts.append(
            f"{generate_text(rng, rng.randrange(9))} {shared} {generate_text(rng, 5)}"
        )
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (None, passage),
        (None, None),
        (2000, phrase * 3),
        (2000, phrase * 3),
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (100, {}),
        (100, {"bundle_bytes": 20_000, "shard_bytes": 700, "runs_per_merge": 3}),
        (30, {}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, corpus, length, sizes):
    documents = with_conflicting_columns(table(spark, corpus))
    assert run_substring_dedup(documents, length, **sizes) == reference_substring_dedup(
        corpus, length
    )


def test_anchor_runs_can_span_arrow_batches(spark, corpus, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert run_substring_dedup(
        table(spark, corpus), 100, shard_bytes=700
    ) == reference_substring_dedup(corpus, 100)


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    documents = table(spark, [(1, "12345678é"), (2, "12345678è!")])
    cleaned = remove_repeated_substrings(documents, 8)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (1, "12345678é"),
        (2, "�!"),
    ]


def test_empty_table(spark):
    assert run_substring_dedup(table(spark, []), 100) == []


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, remaining, spans in reference_substring_dedup(rows, 100)
    ]
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == sorted(
        expected
    )
