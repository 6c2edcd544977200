"""Benchmark decontamination: detect benchmark items, including partial or reordered matches.

Tokens are case-folded words with punctuation removed. A *tile* is a contiguous match found by
greedy string tiling. A *seed* is a token n-gram of the minimum tile length, so every tile consists
of seeds that occur in both the document and the item.

1. Reduce each document to an *excerpt* in a single scan: the tokens covered by seeds that pass a
   Bloom filter built from the benchmark. Most documents have no excerpt.
2. Join excerpts to items on seed, and prune pairs that share too few to reach the threshold.
3. Tile the remaining candidate pairs and filter them by item coverage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    to_list_array,
    to_struct_array,
    map_slices,
    parent_indices,
    concat_ranges,
)
from cardsieve.llm.documents import (
    document_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from cardsieve.llm.folding import FoldedTexts, KarpRabin
from cardsieve.llm.tiling import find_greedy_tiles
from cardsieve.operators.skew import two_sided_salted_join, salted_join
from cardsieve.schema import require_columns
from cardsieve.session import parallelism
from cardsieve.sources.scratch import materialize, materialized

# The Bloom filter is sent to every task, so cap it at 32 MiB. A higher false positive rate only
# makes excerpts longer.
MAX_FILTER_WORDS = 1 << 22
_FILTER_WORDS_PER_SEED = 8
# Bit offsets into a seed's hash. Each selects one bit to set in the seed's 64-bit filter word.
_FILTER_SHIFTS = (40, 46, 52, 58)

_TILES = "array<struct<item_start: bigint, start: bigint, length: bigint>>"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    min_covered: int = 8,
) -> DataFrame:
    """Return one row per matching pair of document ``key`` and benchmark ``item_id``.

    A pair matches if tiles of at least ``min_tile`` tokens cover at least ``min_coverage`` of the
    item and at least ``min_covered`` tokens (the whole item, if it is shorter). ``coverage`` is the
    fraction covered, and ``tiles`` holds zero-based token offsets into the item and the document.
    Null items and items shorter than ``min_tile`` never match, as they are indistinguishable from
    ordinary text. Duplicate items count once.
    """
    if not 0 < min_coverage <= 1 or min_tile < 1:
        raise ValueError(
            "min_coverage must lie above 0 and up to 1, and a tile needs a token"
        )
    require_columns(documents, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    items = materialize(_tokenize_items(benchmark, min_coverage, min_tile, min_covered))
    seed_filter = _build_seed_filter(items)
    excerpt = map_slices(
        lambda texts: _extract_excerpts(texts, seed_filter, min_tile),
        text_or_empty(),
        "positions array<bigint>, tokens array<bigint>, seeds array<bigint>",
    )
    extracted = with_struct_fields(
        documents.select(document_key(), "text"), excerpt
    ).drop("text")
    with materialized(extracted.filter(F.size("seeds") > 0).distinct()) as excerpts:
        pairs = materialize(_find_candidate_pairs(excerpts, items, min_tile))
        pairs = salted_join(pairs, items.drop("seeds"), ["item"], spread_by="key")
        pairs = pairs.join(excerpts.drop("seeds"), "key")
        repartitioned = pairs.repartition(
            parallelism(documents.sparkSession), "key", "item"
        )
        tiled = with_struct_fields(
            repartitioned, F.struct(_compute_tiles(min_tile).alias("tiles"))
        )
        n_covered = F.aggregate(
            "tiles.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        coverage = (n_covered / F.size("item_tokens")).alias("coverage")
        matches = tiled.filter(n_covered >= F.col("needed"))
        return materialize(matches.select("key", "item.item_id", coverage, "tiles"))


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Annotate each document with its ``matches`` from :func:`find_benchmark_items`.

    Adds ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles`` of the item
    with the highest coverage (smallest id on ties, null if there is no match). Existing columns
    with those names are replaced. Null and empty texts are never flagged. Null ids, duplicate ids
    and duplicate rows are allowed. An empty benchmark flags nothing, and empty input returns an
    empty result.
    """
    best = F.min(
        F.struct((-F.col("coverage")).alias("place"), "item_id", "coverage", "tiles")
    )
    results = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    results = results.select(
        "key", F.lit(True).alias("contaminated"), "n_items", "best.*"
    )
    flagged = join_document_results(documents, materialize(results.drop("place")))
    return flagged.fillna({"contaminated": False, "n_items": 0})


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows with no ``matches`` from :func:`find_benchmark_items`, unchanged."""
    key = unique_column_name(documents, "_key")
    matched_keys = matches.select(F.col("key").alias(key)).hint("shuffle_hash")
    return (
        documents.withColumn(key, document_key())
        .join(matched_keys, key, "left_anti")
        .drop(key)
    )


def _tokenize_items(
    benchmark: DataFrame, min_coverage: float, min_tile: int, min_covered: int
) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        tokens, n_tokens, seeds, starts = _tokens_and_seeds(texts, min_tile)
        return to_struct_array(
            item_tokens=to_list_array(tokens, n_tokens),
            seeds=to_list_array(seeds[starts], np.maximum(n_tokens - min_tile + 1, 0)),
        )

    item = F.struct("item_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "item"
    )
    tokens = map_slices(
        tokenize, F.col("text"), "item_tokens array<bigint>, seeds array<bigint>"
    )
    items = with_struct_fields(
        benchmark.select(item, text_or_empty()).distinct(), tokens
    ).drop("text")
    length = F.size("item_tokens")
    coverage_tokens = F.ceil(F.round(length * min_coverage, 9))
    required_tokens = F.greatest(coverage_tokens, F.least(length, F.lit(min_covered)))
    return items.filter(F.size("seeds") > 0).withColumn("needed", required_tokens)


def _tokens_and_seeds(texts: pa.Array, min_tile: int) -> tuple[np.ndarray, ...]:
    """Return token hashes, token counts per text, seed hashes and valid seed start offsets.

    A seed is valid if it does not cross a text boundary.
    """
    folded = FoldedTexts(texts)
    starts, stops, n_tokens = folded.words()
    tokens = KarpRabin(folded.codes).of(starts, stops)
    seeds = KarpRabin(tokens).windows(min_tile)
    valid_starts = concat_ranges(
        np.cumsum(n_tokens) - n_tokens, np.maximum(n_tokens - min_tile + 1, 0)
    )
    return tokens.view(np.int64), n_tokens, seeds.view(np.int64), valid_starts


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_words = min(
        1 << (seeds.count() * _FILTER_WORDS_PER_SEED).bit_length(), MAX_FILTER_WORDS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    word_index = F.col("seed").bitwiseAND(n_words - 1).alias("word")
    bitmasks = (
        seeds.groupBy(word_index).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return words


def _extract_excerpts(
    texts: pa.Array, seed_filter: np.ndarray, min_tile: int
) -> pa.Array:
    tokens, n_tokens, seeds, starts = _tokens_and_seeds(texts, min_tile)
    for shift in _FILTER_SHIFTS:
        candidates = seeds[starts]
        words = seed_filter[candidates & (len(seed_filter) - 1)]
        starts = starts[words >> (candidates >> shift & 63) & 1 == 1]
    covered = np.unique(starts[:, None] + np.arange(min_tile))
    text_ids = parent_indices(n_tokens)
    n_covered = np.bincount(text_ids[covered], minlength=len(texts))
    positions = covered - (np.cumsum(n_tokens) - n_tokens)[text_ids[covered]]
    return to_struct_array(
        positions=to_list_array(positions, n_covered),
        tokens=to_list_array(tokens[covered], n_covered),
        seeds=to_list_array(
            seeds[starts], np.bincount(text_ids[starts], minlength=len(texts))
        ),
    )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_tile: int
) -> DataFrame:
    """Return the document-item pairs that share enough seeds to reach the coverage threshold.

    Uses prefix filtering: an item that requires n matching seeds is still found if any n - 1 are
    excluded from the join. Each item excludes the seeds that are most frequent across items, such
    as a boilerplate opening, which would otherwise pair every document containing that phrase with
    all of those items.
    """
    n_needed = F.ceil(F.col("needed") / min_tile).alias("n_needed")
    seeds = items.select("item", n_needed, F.posexplode("seeds").alias("start", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("n_uses"))
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.desc("n_uses"), "start"))
    item_seeds = materialize(
        salted_join(seeds, seed_counts, ["seed"], spread_by="item")
        .withColumn("left_out", (F.col("n_uses") > 1) & (rank < F.col("n_needed")))
        .withColumn(
            "n_needed", F.col("n_needed") - F.count_if("left_out").over(item_window)
        )
        .filter(~F.col("left_out"))
        .select("seed", "item", "n_needed")
    )
    doc_seeds = excerpts.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = two_sided_salted_join(
        doc_seeds, item_seeds, ["seed"], spread_by=("key", "item")
    )
    pair_counts = shared_seeds.groupBy("key", "item", "n_needed").count()
    return pair_counts.filter(F.col("count") >= F.col("n_needed")).select("key", "item")


def _compute_tiles(min_tile: int) -> Column:
    def tile_pair(
        item: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        # Mark each gap in the excerpt with a sentinel token that matches no word.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        tokens, positions = (
            np.insert(tokens, gaps, 0),
            np.insert(positions, gaps, -1).tolist(),
        )
        tiles = find_greedy_tiles(
            item.view(np.uint64), tokens.view(np.uint64), min_tile
        )
        return [
            (item_pos, positions[start], length)
            for item_pos, start, length in sorted(tiles)
        ]

    @F.arrow_udf(_TILES)
    def tile_pairs(items: pa.Array, tokens: pa.Array, positions: pa.Array) -> pa.Array:
        tiled = [
            tile_pair(*(values.values.to_numpy() for values in row))
            for row in zip(items, tokens, positions)
        ]
        fields = [(name, pa.int64()) for name in ("item_start", "start", "length")]
        return pa.array(tiled, pa.list_(pa.struct(fields)))

    return tile_pairs("item_tokens", "tokens", "positions")
