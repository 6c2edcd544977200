"""Tests for language identification: feature extraction, training and held-out accuracy."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.documents import document_key
from cardsieve.llm.folding import FoldedTexts
from cardsieve.llm.language_id import (
    count_ngrams,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from cardsieve.llm.sampling import sample_examples
from cardsieve.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [
        (n, generate_text(rng, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        (None, None, "aa"),
        (500, "123", "digits"),
        (501, "unlabelled", None),
        *rows[:3] * 50,
    ]
    return fit_language_model(with_conflicting_columns(table(spark, rows, SCHEMA)))


def test_counts_ngrams_per_text_without_truncation():
    texts = ["Ab, ab!", "", "ka to " * 200_000 + "zu", "é"]
    counts = count_ngrams(FoldedTexts(pa.array(texts)))
    for row, text in enumerate(texts):
        expected = Counter()
        for word, frequency in Counter(
            text.lower().replace(",", "").strip("!").split()
        ).items():
            padded = f" {word} "
            for length in (1, 2, 3):
                for start in range(len(padded) - length + 1):
                    expected[padded[start : start + length]] += frequency
        del expected[" "]
        assert sorted(counts.take(np.array([row])).values) == sorted(expected.values())


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    features = np.column_stack([labels, 3 + rng.integers(200, size=600)]).ravel()
    examples = SparseRows(np.full(600, 2), features, np.ones(1200))
    weights = Ftrl(l1=1.0).fit(examples.take, labels, 3, 203)
    assert (examples.times(weights).argmax(axis=1) == labels).all()
    assert np.count_nonzero(weights[:, 3:]) < 10


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=row) for row in np.exp(log_softmax(logits))])
    assert fit_temperature(logits * 5, labels, np.ones(4000)) == pytest.approx(
        5, rel=0.1
    )


def test_sampling_caps_size_and_keeps_all_rare_label_examples(spark):
    rows = [(n, f"text {n % 500}", "common") for n in range(1500)]
    documents = table(
        spark, [*rows, (2000, "one", "rare"), (2001, "two", "rare")], SCHEMA
    )
    labelled = documents.select(document_key(), F.col("lang").alias("label"))
    sampled = sample_examples(documents, labelled, max_examples=52)
    label_stats = sampled.groupBy("label").agg(
        F.count("*"), F.countDistinct("text"), F.sum("weight")
    )
    assert collect_sorted_rows(label_stats) == [
        ("common", 50, 50, 500.0),
        ("rare", 2, 2, 2.0),
    ]


def test_handles_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(17)
    mixed_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 200_000, 'cc')}"
    )
    rows = [(None, text, "cc") for text in [*EDGE_CASE_TEXTS, "ξξξ ψψψ"]]
    rows += [(1, generate_text(rng, 8, lang), lang) for lang in [*SYLLABLES] * 10]
    documents = with_conflicting_columns(
        table(spark, [*rows, (2, mixed_text, "cc")], SCHEMA)
    )
    for row in identify_languages(documents, model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert row.lang_pred == row.lang or row.doc_id is None
    filtered = filter_by_language_score(documents, model)
    assert (
        filtered.columns == documents.columns
        and filtered.filter("doc_id > 0").count() == 31
    )
    assert (
        filtered.filter("text IS NULL OR text IN ('', '12 34', 'ξξξ ψψψ')").count() == 0
    )


def test_empty_training_set(spark):
    model = fit_language_model(table(spark, [], SCHEMA))
    documents = table(spark, [(1, "word"), (2, "7")])
    assert (
        collect_sorted_rows(identify_languages(documents, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language_score(documents, model)) == [
        (1, "word")
    ]
    assert identify_languages(table(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents")
    rows = queries.language_id(spark, sample_dir).join(documents, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
