"""Tests for document frequencies against counts computed in Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cardsieve.llm.frequencies import compute_idf
from cardsieve.llm.language_id import fit_language_model
from cardsieve.llm.softmax import SparseRows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *["a b a"] * 5, "b " * 400_000 + "c"]]
)
def test_idf_counts_all_rows_without_truncating_text(spark, texts):
    letters = "abcq"

    def count_letters(values):
        dense = np.array(
            [[text.count(letter) for letter in letters] for text in values.to_pylist()]
        )
        return SparseRows(
            (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0]
        )

    documents = with_conflicting_columns(table(spark, [(1, text) for text in texts]))
    doc_frequencies = [
        sum(letter in (text or "") for text in texts) for letter in letters
    ]
    expected = [1 + math.log((1 + len(texts)) / (1 + n)) for n in doc_frequencies]
    assert compute_idf(documents, count_letters, len(letters)) == pytest.approx(
        expected
    )


def test_language_model_idf_is_independent_of_sample_size(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 10, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    documents = table(spark, rows, "doc_id bigint, text string, lang string")
    sampled_model, full_model = (
        fit_language_model(documents, max_examples=n) for n in (3, 30)
    )
    assert np.array_equal(sampled_model.idf, full_model.idf)
