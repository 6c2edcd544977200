"""Tests for greedy string tiling and decontamination against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import decontamination, queries
from cardsieve.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from cardsieve.llm.tiling import find_greedy_tiles
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_greedy_tiling(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_pos in range(len(pattern)):
            for text_pos in range(len(text)):
                pairs = zip(
                    [*pattern[pattern_pos:], "end"],
                    text[text_pos : text_pos + len(pattern)] + ["over"],
                )
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                best = max(
                    best, (pattern_pos, text_pos, length), key=lambda tile: tile[2]
                )
        pattern_pos, text_pos, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = [-1] * length, [-2] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_length):
    actual = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == reference_greedy_tiling(pattern, text, min_length)


@pytest.mark.parametrize("large", [False, True])
def test_finds_all_pairs_meeting_coverage_threshold(
    spark, set_conf, monkeypatch, large
):
    if large:
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
    rng = random.Random(11)
    prefix = "which of the following is true of"
    items = [
        f"{prefix * (n % 2)} {generate_text(rng, rng.randint(2, 20))}"
        for n in range(10)
    ]
    texts = []
    for _ in range(60):
        item_tokens = tokens(rng.choice(items))
        starts = rng.choices(range(len(item_tokens)), k=3) + [0]
        parts = [
            " ".join(item_tokens[start : start + rng.randint(2, 9)]) for start in starts
        ]
        texts.append(rng.choice([" ", " gap "]).join(parts))
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(tokens, items)):
            tiles = sorted(reference_greedy_tiling(item, tokens(text), 4))
            if (covered := sum(tile[2] for tile in tiles)) >= max(
                len(item) / 2, min(len(item), 8)
            ):
                expected.append((doc_id, item_id, covered / len(item), tiles))
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    matches = find_benchmark_items(table(spark, enumerate(texts)), benchmark)
    assert (
        collect_sorted_rows(matches, "key.doc_id", "item_id", "coverage", "tiles")
        == expected
        != []
    )


def test_handles_reordered_passages_and_edge_cases(spark):
    rng = random.Random(12)
    sentences = [generate_text(rng, 5) for _ in range(6)]
    item = ". ".join(sentences)
    reordered = "!\n".join(reversed(sentences)).upper()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text(rng, 200_000)} {reordered}"),
    ]
    rows += [
        (21, f"{sentences[0]} " * 9),
        (22, item),
        (22, item),
        (22, "clean"),
        (None, item),
    ]
    rows += [(23, "前文。天地玄黄宇宙洪荒。后文")]
    documents = with_conflicting_columns(table(spark, rows))
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, "a"),
        (None, "天地玄黄，宇宙洪荒"),
    ]
    matches = find_benchmark_items(documents, table(spark, items, ITEMS_SCHEMA))

    flagged = flag_contaminated(documents, matches)
    assert flagged.count() == len(rows)
    assert collect_sorted_rows(
        flagged.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == [
        *((doc_id, 2, 1, 1.0) for doc_id in (None, 20, 22, 22)),
        (23, 1, None, 1.0),
    ]
    cleaned = drop_contaminated(documents, matches)
    assert cleaned.columns == documents.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(cleaned, "doc_id")] == [
        *range(len(EDGE_CASE_TEXTS)),
        21,
        22,
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, rows, items):
    documents = table(spark, rows)
    matches = find_benchmark_items(documents, table(spark, items, ITEMS_SCHEMA))
    flagged = flag_contaminated(documents, matches)
    assert collect_sorted_rows(flagged, "contaminated", "n_items") == [
        (False, 0)
    ] * len(rows)


def test_query_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    items = [
        tokens(row.text) for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    documents = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    normalized = {doc_id: " ".join(tokens(text)) for doc_id, text in documents}
    expected = [
        (doc_id, any(" ".join(item) in text for item in items))
        for doc_id, text in normalized.items()
    ]
    assert (
        collect_sorted_rows(
            queries.decontamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
