"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source is sharded by a seeded hash, which also handles skew when one source dominates the
corpus. Sainte-Lague apportionment allocates an integer block quota to each source, and then to each
of its shards. Each shard concatenates its documents in seeded order and splits them into blocks. It
is repeated in full as often as its quota allows, and the remainder is a seeded sample of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let
from cardsieve.functions.numbers import truncating_divide
from cardsieve.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from cardsieve.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    text_or_empty,
)
from cardsieve.schema import has_column, require_columns
from cardsieve.sources.scratch import materialize

# The block size is reduced until the smallest uncapped source gets this many blocks.
MIN_BLOCKS_PER_SOURCE = 128


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(
            F.col("source").eqNullSafe(source), _validate_weight(value)
        ).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([_validate_weight(weight) for weight in weights]), index % len(weights)
    )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Plan how much of each document to sample for a mix of ``fraction`` times the total words.

    Words are allocated to sources by ``weight``, an expression over one row per ``source``. No
    source or document is used more than ``max_repeats`` times; any excess is redistributed.

    Returns one row per input row: ``doc_id``, its ``size`` in words, its source's ``source_size``
    and ``target``, and the number of words ``taken``. These consist of ``n_whole`` full copies of
    the document plus one copy of the ``extra`` word spans. Null text has no words, a null source is
    treated as its own source, and duplicate rows are separate documents. Other columns are ignored,
    and empty input returns an empty result. The plan is deterministic for the given rows and
    ``seed``, regardless of row order or partitioning.
    """
    if fraction < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_repeats and block_words positive"
        )
    require_columns(documents, "doc_id", "text", "source")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(documents.select(document_key(), _source_column(), size))
    # Shard count and shard size both scale with the square root of the row count, so stay small.
    n_shards = math.isqrt(doc_sizes.count()) // 2 + 1
    shard = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(n_shards)).alias("number")
    doc_sizes = doc_sizes.withColumn("shard", F.struct("source", shard))
    shards = materialize(
        doc_sizes.groupBy("shard").agg(F.sum("size").alias("shard_size"))
    )

    sources = _compute_source_quotas(shards, weight, fraction, max_repeats, block_words)
    quotas = _compute_shard_quotas(shards, materialize(sources), max_repeats, seed)
    return _select_blocks(doc_sizes.join(quotas, "shard"), seed)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply ``plan``, returning one row per full document copy and one for any extra words.

    Rows keep their id and other columns, and ``n_chars``, if present, is recomputed for partial
    texts. The total word count matches the plan exactly. For rows with the same id, text and
    source, one arbitrary row supplies all copies.
    """
    join_key = F.struct("key", "source").cast(
        plan.select("key", "source").schema.toNullable()
    )
    join_key = join_key.alias("place")
    keyed = documents.select(
        document_key(), _source_column(), F.struct("*").alias("document")
    )
    planned = plan.filter(F.col("taken") > 0).select(
        join_key, "size", "n_whole", "extra"
    )
    selected = deduplicate_by_key(keyed.select(join_key, "document"), "place").join(
        planned, "place"
    )

    document = F.col("document")
    n_extra = F.aggregate(
        "extra.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    n_whole = (F.col("n_whole") + (n_extra == F.col("size")).cast("int")).cast("int")
    excerpt = let(
        _extract_excerpt(document["text"], F.col("extra")),
        lambda text: _with_text(documents, text),
    )
    excerpts = F.when(
        n_extra.between(1, F.col("size") - 1), F.array(excerpt)
    ).otherwise(F.array())
    return selected.select(
        F.inline(F.concat(F.array_repeat(document, n_whole), excerpts))
    )


def _validate_weight(weight: float) -> float:
    if not 0 <= weight < math.inf:
        raise ValueError(f"a weight must be finite and not negative, not {weight}")
    return float(weight)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _compute_source_quotas(
    shards: DataFrame,
    weight: Column,
    fraction: float,
    max_repeats: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's quota. Capped sources are used in full; the rest share the blocks."""
    global_window = Window.partitionBy()
    sources = shards.groupBy("shard.source").agg(
        F.sum("shard_size").alias("source_size")
    )
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * max_repeats}
    )
    sources = allocate_capped_shares(
        sources, F.sum("source_size").over(global_window) * float(fraction)
    )
    votes = F.when(F.col("is_capped"), 0.0).otherwise(F.col("target"))
    max_block_size = F.floor(
        F.min(F.when(votes > 0, votes)).over(global_window) / MIN_BLOCKS_PER_SOURCE
    )
    block_size = F.greatest(F.least(max_block_size, F.lit(block_words)), F.lit(1))
    sources = sources.withColumns({"votes": votes, "block": block_size})
    n_blocks = F.round(F.sum("votes").over(global_window) / F.col("block")).cast(
        "bigint"
    )
    return allocate_sainte_lague(
        sources.withColumn("seats", n_blocks), [], [F.asc_nulls_last("source")]
    )


def _compute_shard_quotas(
    shards: DataFrame, sources: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Return one row per source shard with the number of words to sample from it."""
    joined = shards.join(sources, shards["shard.source"].eqNullSafe(sources["source"]))
    joined = joined.withColumnRenamed("quota", "seats").withColumn(
        "votes", F.col("shard_size")
    )
    quotas = allocate_sainte_lague(
        joined, ["source"], [F.xxhash64(F.lit(seed), "shard"), F.col("shard")]
    )
    cap = F.col("shard_size") * max_repeats
    words = F.when(F.col("is_capped"), cap).otherwise(
        F.least(F.col("quota") * F.col("block"), cap)
    )
    size_cols = ["shard_size", "source_size", "target", "block"]
    return quotas.select("shard", *size_cols, words.alias("words"))


def _select_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Split documents at block boundaries and select blocks in seeded order."""
    shard_window = Window.partitionBy("shard")
    size = F.col("size")
    block_size = F.col("block")

    def sum_preceding(value: Column, *order: Column | str) -> Column:
        frame = shard_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(frame) - value

    copy_number = F.row_number().over(Window.partitionBy("shard", "key").orderBy("key"))
    with_offsets = df.withColumn("copy", copy_number).withColumn(
        "offset", sum_preceding(size, F.hash(F.lit(seed), "key"), "key", "copy")
    )
    offset = F.col("offset")
    block_id = F.col("number")
    last_word = offset + F.greatest(size - 1, F.lit(0))
    block_ids = F.sequence(
        truncating_divide(offset, block_size), truncating_divide(last_word, block_size)
    )
    start = F.greatest(offset, block_id * block_size)
    segments = with_offsets.withColumn("number", F.explode(block_ids)).withColumns(
        {
            "start": start - offset,
            "length": F.least(offset + size, (block_id + 1) * block_size) - start,
        }
    )

    shard_size = F.greatest("shard_size", F.lit(1))
    length = F.col("length")
    n_prior = sum_preceding(
        length, F.xxhash64(F.lit(seed), "shard", block_id), block_id, offset
    )
    sampled = segments.withColumns(
        {
            "n_whole": truncating_divide(F.col("words"), shard_size),
            "chosen": F.greatest(
                F.least(F.col("words") % shard_size - n_prior, length), F.lit(0)
            ),
        }
    )
    span = F.when(
        F.col("chosen") > 0, F.struct("start", F.col("chosen").alias("length"))
    )
    plan_cols = ["source", "size", "source_size", "target", "n_whole"]
    plan = sampled.groupBy("shard", "key", "copy", *plan_cols).agg(
        (F.col("n_whole") * size + F.sum("chosen")).alias("taken"),
        F.sort_array(F.collect_list(span)).alias("extra"),
    )
    return plan.select("key.doc_id", *plan_cols, "extra", "taken", "key")


def _extract_excerpt(text: Column, spans: Column) -> Column:
    """Concatenate the given word ``spans`` of ``text``, keeping each word's trailing whitespace."""
    words = F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)

    def slice_spans(tokens: Column) -> Column:
        return F.transform(
            spans, lambda span: F.slice(tokens, span["start"] + 1, span["length"])
        )

    return F.array_join(F.flatten(let(words, slice_spans)), "")


def _with_text(documents: DataFrame, text: Column) -> Column:
    updated = F.col("document").withField("text", text)
    if has_column(documents, "n_chars"):
        updated = updated.withField("n_chars", F.length(text))
    return updated
