"""Corpus-wide deduplication of repeated line sequences, such as menus and licence blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let
from cardsieve.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_document_results,
)
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns
from cardsieve.sources.scratch import materialize, materialized

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate sequences of ``window`` consecutive lines after their first occurrence.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by document id, then
    by line number. Windows overlap and are all evaluated against the original input. Entirely blank
    windows are ignored, and texts with fewer than ``window`` lines are unchanged.

    Returns all rows and columns, with ``text`` set to the remaining lines. Adds or replaces
    ``n_lines``, ``n_removed_lines`` and ``removed_lines`` (merged, zero-based line ranges). Null
    text stays null and has no lines. Null ids sort first. Rows with the same id and text are
    treated as one document and get the same result. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window holds one line at least")
    require_columns(documents, "doc_id", "text")
    annotated = join_document_results(
        documents, find_repeated_line_spans(documents, window)
    )
    spans = F.coalesce("removed_lines", F.array().cast(_SPANS_TYPE))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    text = F.col("text").cast("string")
    remaining = let(_split_lines(), lambda lines: _remove_line_spans(lines, spans))
    return annotated.withColumns(
        {
            "text": F.when(F.size(spans) > 0, remaining).otherwise(text),
            "n_lines": F.when(text.isNull(), 0)
            .otherwise(F.size(_split_lines()))
            .cast("bigint"),
            "n_removed_lines": n_removed.cast("bigint"),
            "removed_lines": spans,
        }
    )


def find_repeated_line_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return ``removed_lines`` for each affected document ``key``. Shuffles hashes, not text."""
    hashes = let(_split_lines(), lambda lines: _window_hashes(lines, window))
    hashed = documents.select(
        document_key(), F.posexplode(hashes).alias("line", "digest")
    )
    with materialized(hashed.filter(F.col("digest").isNotNull())) as windows:
        # Counting needs no sort, so count first and find first occurrences only for duplicates.
        counts = windows.groupBy("digest").count()
        with materialized(
            counts.filter(F.col("count") > 1).select("digest")
        ) as repeated:
            duplicates = salted_join(
                windows, repeated, ["digest"], "left_semi", spread_by="key"
            )
            with materialized(duplicates) as occurrences:
                return materialize(_merge_duplicate_windows(occurrences, window))


def _merge_duplicate_windows(occurrences: DataFrame, window: int) -> DataFrame:
    position = F.struct("key", "line")
    first_seen = occurrences.groupBy("digest").agg(F.min(position).alias("first"))
    repeats = salted_join(occurrences, first_seen, ["digest"], spread_by="key").filter(
        position > F.col("first")
    )
    starts = repeats.groupBy("key").agg(
        F.sort_array(F.collect_list("line")).alias("starts")
    )
    spans = let(F.col("starts"), lambda values: _windows_to_spans(values, window))
    return starts.select("key", spans.cast(_SPANS_TYPE).alias("removed_lines"))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _window_hashes(lines: Column, window: int) -> Column:
    """Return a 128-bit hash of the window starting at each line, or null if blank or incomplete."""

    def hash_text(text: Column) -> Column:
        return F.when(
            text.rlike(WORD_PATTERN), F.unhex(F.substring(F.sha2(text, 256), 1, 32))
        )

    def hash_window(_: Column, index: Column) -> Column:
        text = F.array_join(F.slice(lines, index + 1, window), "\n")
        return F.when(index + window <= F.size(lines), let(text, hash_text))

    return F.transform(lines, hash_window)


def _windows_to_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be sorted."""

    def has_gap(start: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(F.get(starts, neighbour_index) - start) > window, F.lit(True)
        )

    first_starts = F.filter(starts, lambda start, index: has_gap(start, index - 1))
    last_starts = F.filter(starts, lambda start, index: has_gap(start, index + 1))
    return F.zip_with(
        first_starts, last_starts, lambda first, last: F.struct(first, last + window)
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.size(lines))
    slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(slices), "\n")
