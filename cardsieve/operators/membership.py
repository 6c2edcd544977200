"""Filter a large table by a large set of IDs without shuffling the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.sources.scratch import materialize

# Up to this many IDs (2 MB) are broadcast directly.
MAX_BROADCAST_IDS = 250_000

# The Bloom filter uses 16 bits per ID, for a false positive rate of about 1 in 200.
IDS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 21

# Bit offsets into an ID's hash. Each selects one bit to set in the ID's filter word.
_SHIFTS = (40, 46, 52, 58)


def prefilter_by_ids(df: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    """Return all rows whose integer ``id_col`` is in ``lookup_df``, with possible false positives.

    The ID range is pushed down to the scan. Large ID sets use a size-bounded Bloom filter, or
    several filters in sequence if one is too small. A subsequent exact join then shuffles little
    more than the matching rows. ``lookup_df`` is scanned more than once.
    """
    key = F.col(id_col)
    ids = lookup_df.select(key)
    min_id, max_id, n_ids = ids.agg(F.min(key), F.max(key), F.count(key)).first()
    in_range_df = df.filter(key.between(min_id, max_id))
    if n_ids <= MAX_BROADCAST_IDS:
        return in_range_df.join(F.broadcast(ids), id_col, "left_semi").select(
            df.columns
        )

    n_filters = -(-n_ids // (IDS_PER_WORD * MAX_FILTER_WORDS))
    n_words = -(-n_ids // (IDS_PER_WORD * n_filters))
    bucket_conditions = [
        F.pmod(F.hash(key.cast("long")), F.lit(n_filters)) == i
        for i in range(n_filters)
    ]
    filtered_dfs = [
        _apply_bloom_filter(in_range_df.filter(cond), ids.filter(cond), id_col, n_words)
        for cond in bucket_conditions
    ]
    return (
        filtered_dfs[0]
        if n_filters == 1
        else reduce(DataFrame.union, map(materialize, filtered_dfs))
    )


def _apply_bloom_filter(
    df: DataFrame, ids: DataFrame, id_col: str, n_words: int
) -> DataFrame:
    id_hash = F.xxhash64(F.col(id_col).cast("long"))
    word_index = F.pmod(id_hash, F.lit(n_words)).alias("_word")
    bit_positions = (
        F.shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = ids.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word")
    return joined_df.filter(F.col("_bits").bitwiseAND(mask) == mask).select(df.columns)
