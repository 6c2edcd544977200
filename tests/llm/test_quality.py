"""Tests for quality metrics against brute force, and for the cutoffs' false rejection bound."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.quality import (
    CUTOFFS,
    choose_cutoffs,
    apply_quality_rules,
    max_allowed_failures,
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

SCHEMA = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(tokens) < 50 or 2 * len(repeated_indices) > len(tokens),
    )


def test_metrics_for_unlabelled_edge_case_rows(spark):
    rng = random.Random(13)
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\n \nx\n \nx \nx", "b " * 9999]
    texts.append(generate_text(rng, 200_000))
    texts += ["".join(rng.choices("ab#é  \n", k=rng.randrange(400))) for _ in range(80)]
    rows = [(None, "no id", None), *((n, text, "aa") for n, text in enumerate(texts))]
    rows.append(rows[-1])
    documents = with_conflicting_columns(table(spark, rows, SCHEMA))
    scored = apply_quality_rules(documents, table(spark, [], LABELS))
    assert collect_sorted_rows(scored, "doc_id", *METRIC_COLUMNS, "kept") == [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text, _ in rows
    ]


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n):
        total, k = 0, -1
        while 100 * (total := total + comb(n, k + 1) * 3 ** (n - k - 1)) <= 4**n:
            k += 1
        return k

    sizes = [0, 1, 16, 17, 40, 500, 6000]
    bounds = table(spark, zip(sizes), "n bigint").select(
        "n", max_allowed_failures(F.col("n"), 0.25, 0.01)
    )
    assert collect_sorted_rows(bounds) == [(n, compute_exact_bound(n)) for n in sizes]


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    """Severity is uniform on [0, 2] for good documents. Bad documents overlap that range so
    heavily that minimizing classification error alone would give a cutoff near 1."""
    rng = random.Random(14)
    rows = [(group, rng.uniform(0, 2), 1) for group in range(40) for _ in range(300)]
    rows += [(group, rng.uniform(1, 2.2), 0) for group in range(40) for _ in range(600)]
    rows += [(99, 0.1, 1), (99, 7.0, 0)] * 20
    holdout = table(spark, rows, "group int, severity double, quality int")
    cutoffs = dict(
        collect_sorted_rows(
            choose_cutoffs(holdout, max_false_rejection=0.2, error_rate=0.05)
        )
    )
    assert set(cutoffs) == set(range(40))
    assert all(1 - cutoff / 2 <= 0.2 for cutoff in cutoffs.values())
    # At significance level 0.05 / 41, up to 39 rejections out of 300 support a rate below 0.2.
    for group, cutoff in cutoffs.items():
        good_severities = sorted(
            severity for key, severity, quality in rows if (key, quality) == (group, 1)
        )
        assert cutoff == min(
            candidate for candidate in CUTOFFS if candidate >= good_severities[-40]
        )


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng = random.Random(15)
    rows = []
    labels = [(None, 1), (0, None), (1, 7), (10**6, 0)]
    for lang, n_texts in (("aa", 200), (None, 200), ("few", 20), ("shouting", 200)):
        for i in range(n_texts):
            text = generate_text(rng, 60)
            is_upper = i % 4 == 0
            labels.append((len(rows), int(lang == "shouting" or not is_upper)))
            rows.append((len(rows), text.upper() if is_upper else text, lang))
    scored = apply_quality_rules(
        table(spark, rows, SCHEMA), table(spark, labels * 2, LABELS)
    )
    rejected = scored.filter(~F.col("kept")).groupBy("stratum", "worst_rule").count()
    assert collect_sorted_rows(rejected) == [
        (None, "capitals", 50),
        ("aa", "capitals", 50),
    ]


def test_empty_table(spark):
    assert (
        apply_quality_rules(
            table(spark, [], SCHEMA), table(spark, [(1, 1)], LABELS)
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    scored = queries.quality_rules(spark, sample_dir)
    documents = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(scored, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in documents
    ]
    labelled = scored.join(read_table(spark, sample_dir, "labels"), "doc_id")
    calibrated = labelled.filter("NOT base_failed AND cutoff IS NOT NULL")
    pass_rates = dict(
        collect_sorted_rows(
            calibrated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates == pytest.approx({0: 0, 1: 1}, abs=0.05)
