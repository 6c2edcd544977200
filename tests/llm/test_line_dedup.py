"""Tests for line deduplication against brute-force and SQL references."""

from __future__ import annotations

import random

import pytest

from cardsieve.llm import queries
from cardsieve.llm.__main__ import main
from cardsieve.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns, words


def reference_line_dedup(rows, window):
    seen, result = set(), []
    for doc_id, text in rows:
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            content = "\n".join(lines[start : start + window])
            if content in seen and words(content):
                removed_indices.update(range(start, start + window))
            seen.add(content)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                None if text is None else cleaned_text,
                len(lines),
                len(removed_indices),
            )
        )
    return result


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(3, "10m"), (3, "-1"), (1, "10m")]
)
def test_matches_brute_force(spark, set_conf, window, broadcast_bytes):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(7)
    lines = ["", " ", "a", "a ", "b", "c", "é", "d\r", "e f"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    texts += ["menu\n" * 20_000, "\n".join(str(n % 30_000) for n in range(50_000))]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts]))
    cleaned = remove_repeated_lines(table(spark, rows), window)
    columns = ["doc_id", "text", "n_lines", "n_removed_lines"]
    assert collect_sorted_rows(cleaned, *columns) == reference_line_dedup(rows, window)


def test_reports_removed_spans_and_preserves_ids_and_extra_columns(spark):
    first_text = "a\nb\nc\nd"
    later_text = "x\na\nb\nc\nd\na\nb\nc\ny\nb\nc\nd"
    documents = with_conflicting_columns(
        table(spark, [(None, first_text), (None, first_text), (5, later_text)])
    )
    cleaned = remove_repeated_lines(documents)
    assert cleaned.columns == [*documents.columns, "n_removed_lines"]
    assert collect_sorted_rows(cleaned, "doc_id", "text", "key", "removed_lines") == [
        (None, first_text, "own", []),
        (None, first_text, "own", []),
        (5, "x\ny", "own", [(1, 8), (9, 12)]),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["line_dedup", sample_dir, output])
    assert_matches_sql(spark.read.parquet(output), sample_dir, queries.LINE_DEDUP_SQL)
