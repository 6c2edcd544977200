"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.session import parallelism, run_concurrently

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 1000
SAMPLED_SHARE = 0.01

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
# A stream cannot be sampled for hot keys, so every key gets this many salts.
STREAM_SALTS = 32

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def estimated_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``df``, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` fit ``spark.sql.autoBroadcastJoinThreshold``, going by their files' size.

    This runs no job. Spark's estimate takes no credit for filters, so materialize a small part of a
    large table before asking.
    """
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``df`` and return the hashes of the keys, including null, that would dominate a task.

    False positives and false negatives affect a join's load balance, never its result.
    """
    n_salts = _n_salts(df)
    sampled = df.sample(SAMPLED_SHARE, seed=0).select(
        F.xxhash64(*keys).alias("key_hash")
    )
    is_frequent = F.col("count") >= max(MIN_HOT_ROWS, n_salts) * SAMPLED_SHARE
    frequent_keys = sampled.rollup("key_hash").count().filter(is_frequent)
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    n_sampled = counts.pop(None, 0)
    return [
        key_hash for key_hash, count in counts.items() if count * n_salts >= n_sampled
    ]


def find_keys_to_salt(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Like :func:`find_hot_keys`, but return no keys if ``df`` is small enough to broadcast."""
    return [] if is_broadcastable(df) else find_hot_keys(df, keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Run ``left.join(right, on, how)``, salting the hot keys of ``left`` across all tasks.

    If ``right`` passes :func:`is_broadcastable`, it is broadcast and ``left`` is not shuffled.
    Otherwise hot keys are salted by the hash of ``spread_by``, a column of ``left`` that varies
    within the key, and only those keys' rows of ``right`` are replicated. Unlike a random salt, a
    hash is deterministic across task retries. Pass ``hot_keys`` if they are known or ``left`` is
    expensive to scan; without them, every key of a stream is treated as hot.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"the join type must be one of {', '.join(_JOIN_TYPES)}, not {how!r}"
        )
    _require_same_types(left, right, on)
    if is_broadcastable(right):
        return left.join(F.broadcast(right), list(on), how)
    if hot_keys is None and left.isStreaming:
        left, right = _with_salts(left, right, spread_by, F.lit(STREAM_SALTS), "_salt")
        return left.join(right, [*on, "_salt"], how).drop("_salt")
    if hot_keys is None:
        hot_keys = find_keys_to_salt(left, on)
    left, right, salt_cols = _salt_hot_keys(
        left, right, on, spread_by, hot_keys, "_salt"
    )
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Run an inner :func:`salted_join` where each row of ``left`` matches many rows of ``right``.

    The skew is in the output, so hot keys are redistributed even when both inputs are small.
    """
    if not hot_keys:
        return salted_join(left, right, on, spread_by=spread_by, hot_keys=())
    n_partitions = parallelism(left.sparkSession)
    if is_broadcastable(right):
        return left.repartition(n_partitions, spread_by).join(
            F.broadcast(right), list(on)
        )
    left, right, salt_cols = _salt_hot_keys(
        left, right, on, spread_by, hot_keys, "_salt"
    )
    # Assign salts to partitions round-robin, which balances better than hashing them.
    partition_id = F.pmod(
        F.hash(*on) + F.col("_salt").cast("long"), F.lit(n_partitions)
    ).cast("int")
    left, right = (
        df.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")
        for df in (left, right)
    )
    return left.join(right, ["_task", *on, *salt_cols]).drop("_task", *salt_cols)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Run an inner :func:`salted_join` where either side may have hot keys.

    Hot keys multiply the output rows, so if any exist, even small inputs are shuffled to balance
    the output.
    """
    _require_same_types(left, right, on)
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession, lambda df: find_hot_keys(df, on), [left, right]
    )
    left, right, left_salt_cols = _salt_hot_keys(
        left, right, on, spread_by[0], left_hot_keys, "_left_salt"
    )
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, on, spread_by[1], right_hot_keys, "_right_salt"
    )
    salt_cols = left_salt_cols + right_salt_cols
    if salt_cols:
        n_partitions = parallelism(left.sparkSession)
        left, right = (
            df.repartition(n_partitions, *on, *salt_cols) for df in (left, right)
        )
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Require matching join key types, since hot keys are identified by a type-dependent hash."""
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"the keys {', '.join(on)} must have the same types on both sides"
        )


def _n_salts(df: DataFrame) -> int:
    return SALTS_PER_TASK * parallelism(df.sparkSession)


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    hot_keys: Sequence[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both sides with the extra join keys: ``[salt_col]`` or ``[]``."""
    if not hot_keys:
        return skewed_df, replicated_df, []
    is_hot = F.xxhash64(*on).isin(list(hot_keys))
    n_salts = F.when(is_hot, _n_salts(skewed_df)).otherwise(1)
    return *_with_salts(skewed_df, replicated_df, spread_by, n_salts, salt_col), [
        salt_col
    ]


def _with_salts(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    spread_by: str,
    n_salts: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row and explode ``replicated_df`` over every salt."""
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.hash(spread_by), n_salts)),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        ),
    )
