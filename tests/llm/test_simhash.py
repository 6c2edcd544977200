"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cardsieve.llm import queries
from cardsieve.llm.simhash import (
    build_block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - 3, 1)) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[start : start + 4]), 42)
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, left in fingerprints.items()
        for b, right in fingerprints.items()
        if ((left ^ right) % (1 << 64)).bit_count() <= radius
    ]


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    result = queries.simhash_dedup(spark, sample_dir)
    assert collect_sorted_rows(result, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 512), (4, 3), (2, 8), (0, 8)])
def test_tiling_preserves_connected_components_in_skewed_buckets(
    spark, radius, tile_size
):
    rng = random.Random(2)
    values = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(5))]
    for _ in range(400):
        flipped_bits = rng.sample(range(63), rng.randint(1, 7))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    nodes = {value: value for value in values}
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            table(spark, zip(nodes), "node bigint"), radius, tile_size
        )
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, find_pairs_within_radius(nodes, radius))


@pytest.mark.parametrize("n_fingerprints", [10**3, 10**7, 10**10, 10**12])
def test_block_masks_tolerate_any_four_bit_flips(n_fingerprints):
    masks = build_block_masks(n_fingerprints, 4, 512)
    rng = random.Random(3)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(4), 300_000)
    short_text = generate_text(random.Random(5), 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text.upper()} more"),
    ]
    rows += [
        (30, short_text),
        (30, short_text),
        (None, short_text),
        (None, "only this one"),
    ]
    documents = with_conflicting_columns(table(spark, rows))

    groups = find_near_duplicate_groups(documents).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in groups} == {
        (doc_id, fingerprint(text)) for doc_id, text in rows
    }
    duplicates = {
        (r.doc_id, r.component_id, r.group_size) for r in groups if r.group_size > 1
    }
    blank_group = {(doc_id, 0, 4) for doc_id in range(4)}
    assert duplicates == blank_group | {
        (20, 20, 2),
        (21, 20, 2),
        (30, 30, 3),
        (None, 30, 3),
    }

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        0,
        4,
        5,
        6,
        7,
        20,
        30,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
