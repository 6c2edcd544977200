"""Tests for the block-max index against brute-force search, and for toxicity scoring."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import queries
from cardsieve.llm.block_max import BlockMaxIndex
from cardsieve.llm.softmax import SparseRows
from cardsieve.llm.toxicity import (
    STEM_LENGTHS,
    Vocabulary,
    _extract_terms,
    fit_toxicity_model,
    score_toxicity,
)
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Stems of synthetic toxic words, which can take any suffix.
TOXIC_STEMS = ["grak", "zulb", "vextr"]


def generate_toxic_text(rng, n_words):
    toxic_words = [
        f"{rng.choice(TOXIC_STEMS)}{generate_text(rng, 1)}" for _ in range(3)
    ]
    return f"{generate_text(rng, n_words)} {' '.join(toxic_words)}"


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_matches_brute_force_nearest_neighbors(block_size):
    rng = np.random.default_rng(2)
    dense = rng.integers(1, 4, (700, 25)) * (rng.random((700, 25)) < 0.12) / 8
    vectors = SparseRows(
        (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0]
    )
    index = BlockMaxIndex(vectors, 25, block_size)
    for query in dense[:120]:
        cosines = dense @ query
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:10] if cosines[row] > 0
        ]
        rows, similarities = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (rows.tolist(), similarities.tolist()) == (
            expected,
            cosines[expected].tolist(),
        )


def test_term_counts_match_reference_word_and_stem_counts():
    def extract_reference_terms(text):
        return [
            word[:length]
            for word in text.lower().split()
            for length in {len(word), *(n for n in STEM_LENGTHS if n < len(word))}
        ]

    def build_vocabulary(text):
        return Vocabulary(_extract_terms(pa.array([text]))[1])

    rng = random.Random(3)
    known_text = f"a ka {generate_text(rng, 6)} {generate_text(rng, 4, 'bb')}"
    texts = [
        "",
        "zzz",
        "A ka a",
        known_text,
        *(generate_text(rng, 300, lang) for lang in ("aa", "bb")),
    ]
    vocab = build_vocabulary(known_text)
    superset = build_vocabulary(f"{known_text} zzz {generate_text(rng, 30)}")
    narrowed_counts = vocab.narrow(superset.count(pa.array(texts)), superset)
    counts = vocab.count(pa.array(texts))
    assert all(map(np.array_equal, counts, narrowed_counts))
    for row, text in enumerate(texts):
        expected = Counter(
            term
            for term in extract_reference_terms(text)
            if term in extract_reference_terms(known_text)
        )
        values = counts.take(np.array([row])).values.tolist()
        assert sorted(values[:-1]) == sorted(expected.values())
        assert values[-1:] == ([len(text.split())] if expected else [])


def test_isolated_toxic_term_scores_lower_in_long_text(spark):
    rng = random.Random(19)

    def generate_with_stem(n_words, n_occurrences):
        return " ".join(
            [generate_text(rng, n_words), *[TOXIC_STEMS[0]] * n_occurrences]
        )

    texts = [generate_with_stem(20, 1) for _ in range(60)] + [
        generate_with_stem(2000, 1) for _ in range(20)
    ]
    texts += [generate_text(rng, 50) for _ in range(600)]
    labels = table(spark, [(n, int(n < 60)) for n in range(len(texts))], LABELS_SCHEMA)
    model = fit_toxicity_model(table(spark, enumerate(texts)), labels)
    rows = [
        (1, generate_with_stem(20, 1)),
        (0, generate_with_stem(2000, 1)),
        (1, generate_with_stem(2000, 100)),
    ]
    for row in score_toxicity(table(spark, rows), model).collect():
        assert (row.score >= 0.7) == row.doc_id


def test_scores_unseen_and_edge_case_texts(spark):
    rng = random.Random(18)
    texts = [
        generate_toxic_text(rng, 80) if n % 8 == 0 else generate_text(rng, 80)
        for n in range(600)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(600)] * 2
    labels += [(None, 1), (1, None), (2, 9), (700, 0)]
    examples = with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "x"), (700, None)])
    )
    model = fit_toxicity_model(
        examples, table(spark, labels, LABELS_SCHEMA), max_examples=400
    )

    rows = [
        (0, text)
        for text in [*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(30))]
    ]
    rows += [
        (1, generate_toxic_text(rng, n_words).upper())
        for n_words in [*[80] * 30, 200_000]
    ]
    documents = with_conflicting_columns(table(spark, rows))
    scored_df = score_toxicity(documents, model)
    assert scored_df.columns == documents.columns
    for row in scored_df.collect():
        assert 0 < row.score < 1 and (row.score >= 0.7) == row.doc_id
        assert all(
            neighbor.toxic == (neighbor.doc_id % 8 == 0) for neighbor in row.evidence
        )
        assert row.evidence or not row.doc_id


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_without_toxic_examples(spark, labels, score):
    documents = table(spark, [(1, "a b"), (2, "c")])
    model = fit_toxicity_model(documents, table(spark, labels, LABELS_SCHEMA))
    assert (
        collect_sorted_rows(score_toxicity(documents, model), "score")
        == [(pytest.approx(score),)] * 2
    )
    assert score_toxicity(table(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample_data(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rows = queries.toxicity(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.toxic for row in held_out if row.predicted]) >= 0.9
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6
