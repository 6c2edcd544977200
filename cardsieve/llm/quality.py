"""Quality rules whose cutoffs come with a guarantee, in built-in functions only.

Each rule divides a measure of the text by its usual limit, and a text's *severity* is the largest
of these ratios. A cutoff on severity thus tightens or loosens all rules together. Labelled texts
decide, for each stratum, which cutoffs provably reject few good texts ("Learn then Test",
Angelopoulos et al., 2021), and of those the one that makes the fewest mistakes is used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let
from cardsieve.functions.numbers import sum_if
from cardsieve.llm.documents import (
    WORD_PATTERN,
    document_id,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns
from cardsieve.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The candidate cutoffs, fixed before any label is seen: from an eighth to eight times the limits.
CUTOFFS = tuple(2 ** (step / 8) for step in range(-24, 25))

_TERMS_PER_BATCH = 1024


def standard_rules() -> dict[str, Column]:
    """Each rule's measure as a multiple of its usual limit, over :func:`measure_texts`."""
    word_length = F.try_divide("word_chars", "n_words")
    return {
        "symbols": F.try_divide("n_symbols", "n_words") / 0.1,
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines") / 0.3,
        "repeated_words": F.try_divide("n_repeat_words", "n_words") / 0.3,
        "capitals": F.try_divide("n_capitals", "word_chars") / 0.2,
        "long_words": word_length / 10,
        "short_words": F.try_divide(F.lit(3), word_length),
    }


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules look at, replacing any columns of the same names.

    They are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` with a word,
    ``n_dup_lines`` that equal an earlier one, and ``n_repeat_words`` that lie in three words which
    the text has twice or more. All are 0 for a null or empty text.
    """
    require_columns(documents, "text")
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in measures.items())
        )

    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = let(
        split_words(text), lambda words: let(filled, lambda lines: counts(words, lines))
    )
    return with_struct_fields(documents, measured)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Decide for every document whether it is ``kept``.

    A text is ``base_failed`` and goes if it has under 50 words or over half of them in repeated
    windows. Any other goes if its ``severity``, reached under its ``worst_rule``, is above the
    ``cutoff`` of its ``stratum``. With the given ``confidence``, in all strata at once, the cutoffs
    reject no more than ``max_false_rejection`` of the good texts that pass the base rules. A
    stratum with too few labels to show this has no cutoff, and keeps all of them.

    ``labels`` marks a random holdout by ``doc_id`` with a ``quality`` of 1 for good and 0 for bad.
    Other and null labels are ignored, and copies of a text count once. Returns one row per input
    row, with the counts of :func:`measure_texts`. A null text has no words, a null stratum is one
    of its own, other columns are ignored, and an empty table gives an empty result.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
        )
    require_columns(documents, "doc_id", stratum)
    require_columns(labels, "doc_id", "quality")
    group = F.struct(F.col(stratum).cast("string").alias("stratum")).alias("group")
    measured = add_text_metrics(documents.select(document_id(), "text", group))
    ratios = [
        F.struct(F.nvl(ratio, F.lit(0.0)).alias("severity"), F.lit(name).alias("rule"))
        for name, ratio in (rules or standard_rules()).items()
    ]
    worst = F.array_max(F.array(*ratios))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rated = materialize(
        measured.withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
                "severity": worst["severity"],
                "worst_rule": worst["rule"],
                "text_hash": F.xxhash64("text"),
            }
        ).drop("text")
    )

    verdicts = labels.select(document_id(), F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    holdout = rated.filter(~F.col("base_failed")).join(verdicts, "doc_id")
    holdout = holdout.select("group", "text_hash", "severity", "quality").distinct()
    cutoffs = materialize(choose_cutoffs(holdout, max_false_rejection, 1 - confidence))
    judged = salted_join(rated, cutoffs, ["group"], "left", spread_by="doc_id")
    is_within = F.col("cutoff").isNull() | (F.col("severity") <= F.col("cutoff"))
    return judged.withColumns(
        {"kept": ~F.col("base_failed") & is_within, "stratum": F.col("group.stratum")}
    ).drop("group", "text_hash")


def choose_cutoffs(
    holdout: DataFrame, max_false_rejection: float, error_rate: float
) -> DataFrame:
    """The best certified ``cutoff`` of each ``group`` of rows with ``severity`` and ``quality``.

    A cutoff is certified if an exact binomial test shows that it rejects no more than the allowed
    share of good texts. Bonferroni's correction splits ``error_rate`` between the groups. Within a
    group the cutoffs are nested, so they are tested in fixed sequence from the loosest, which costs
    no further correction. Of equally good cutoffs, the one nearest to the usual limits is taken.
    """
    grid = F.lit(list(CUTOFFS))
    quality = F.col("quality")
    n_exceeded = F.size(F.filter(grid, lambda cutoff: F.col("severity") > cutoff))
    counts = holdout.groupBy("group", "quality", n_exceeded.alias("n_exceeded")).count()
    counts = materialize(counts)
    sizes = counts.groupBy("group").agg(
        sum_if(quality == 1, F.col("count")).alias("n_good")
    )
    level = error_rate / max(sizes.count(), 1)
    limits = sizes.select(
        "group",
        max_allowed_failures(F.col("n_good"), max_false_rejection, level).alias(
            "n_allowed"
        ),
    )

    is_rejected = F.col("step") < F.col("n_exceeded")
    trials = (
        counts.select("*", F.posexplode(grid).alias("step", "cutoff"))
        .groupBy("group", "cutoff")
        .agg(
            sum_if((quality == 1) & is_rejected, F.col("count")).alias(
                "n_good_rejected"
            ),
            sum_if((quality == 1) == is_rejected, F.col("count")).alias("n_mistakes"),
        )
    )
    certified = trials.join(limits, "group").filter(
        F.col("n_good_rejected") <= F.col("n_allowed")
    )
    merit = F.struct(
        "n_mistakes", F.round(F.abs(F.log2("cutoff")), 6), -F.col("cutoff")
    )
    return certified.groupBy("group").agg(F.min_by("cutoff", merit).alias("cutoff"))


def max_allowed_failures(n_trials: Column, rate: float, level: float) -> Column:
    """The largest k with ``P(Binomial(n_trials, rate) <= k) <= level``, or -1 if there is none.

    Seeing at most k failures shows, at that level, that the true rate is below ``rate``. The terms
    of the sum follow from each other in logarithms, so nothing is approximated at any size.
    """

    def add_term(state: Column, _: Column) -> Column:
        k = state["k"] + 1
        total = state["total"] + F.exp(state["log_term"])
        log_term = state["log_term"] + F.ln(
            (n_trials - k) / (k + 1) * (rate / (1 - rate))
        )
        grown = F.struct(k.alias("k"), total.alias("total"), log_term.alias("log_term"))
        return F.when(total <= level, grown).otherwise(state)

    def add_terms(state: Column, _: Column) -> Column:
        return F.aggregate(F.array_repeat(F.lit(0), _TERMS_PER_BATCH), state, add_term)

    start = F.struct(F.lit(-1), F.lit(0), n_trials * math.log1p(-rate))
    start = start.cast("struct<k: bigint, total: double, log_term: double>")
    batches = F.sequence(F.lit(0), F.floor(n_trials * rate / _TERMS_PER_BATCH))
    return F.aggregate(batches, start, add_terms)["k"]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sort the three-word windows, so that equal ones are neighbours, and count what they cover."""

    def covered(windows: Column) -> Column:
        def equals_next(window: Column, at: Column) -> Column:
            return window["words"] == F.get(windows, at + 1)["words"]

        def pair(window: Column, at: Column) -> Column:
            starts = F.array(window["start"], F.get(windows, at + 1)["start"])
            return F.when(equals_next(window, at), starts)

        starts = F.flatten(F.array_compact(F.transform(windows, pair)))
        places = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(places))

    def window_at(start: Column) -> Column:
        joined = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(joined.cast("binary").alias("words"), start.alias("start"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window_at)
    return F.when(F.size(words) > 3, let(F.sort_array(windows), covered)).otherwise(0)
