"""Row numbers, running totals, offset pagination and n-tiles over groups of any size.

A window function processes each group in one task, which does not scale to heavily skewed groups.
This module splits the sort order into range partitions (*slices*) of roughly equal size, so a large
group spans many. A window numbers the rows within each slice, and a table with one row per slice
supplies the offsets. Slice boundaries are sampled; they affect load balance but never the results.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cardsieve.functions.expressions import (
    LOSSLESS_JSON_OPTIONS,
    all_of,
    prevent_pushdown,
    nested_literal,
    json_literal,
)
from cardsieve.functions.numbers import truncating_divide
from cardsieve.schema import require_columns

SLICE = "_slice"
MAX_SLICES = 1 << 16
MIN_SLICE_ROWS = 4096
SAMPLED_ROWS_PER_SLICE = 16


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort below all other values, as is Spark's default."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        return F.desc(self.name) if self.descending else F.asc(self.name)


def descending(name: str) -> SortKey:
    """Return a descending sort key for the column ``name``."""
    return SortKey(name, descending=True)


def normalize_sort_keys(keys: Sequence[SortKey | str]) -> list[SortKey]:
    """Convert plain column names in ``keys`` to ascending sort keys."""
    return [SortKey(key) if isinstance(key, str) else key for key in keys]


class RangePartitionedOrder:
    """An ordering of ``df`` by ``order_by`` per ``group_by`` group, range-partitioned into slices.

    ``order_by`` must be unique within a group. The key columns of ``df`` are scanned several times,
    so materialize it first if it is expensive to compute. Unless ``n_slices`` is given, the slice
    count and slice size both grow with the square root of the row count.

    For :meth:`tiles`, the optional ``weight`` column gives the number of consecutive rows that each
    row represents. A weighted row is assigned the tile of the first of those rows.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[SortKey | str],
        group_by: Sequence[str] = (),
        n_slices: int | None = None,
        n_rows: int | None = None,
        weight: str | None = None,
    ):
        self._rows = df
        self._weight = weight
        self._group = list(group_by)
        self._order = normalize_sort_keys(order_by)
        self._keys = normalize_sort_keys([*group_by, *order_by])
        require_columns(df, *(key.name for key in self._keys))
        self._key = _as_struct([F.col(key.name) for key in self._keys])
        self._key_type = df.select(self._key).schema[0].dataType
        self.n_rows = df.count() if n_rows is None else n_rows
        default_n_slices = min(
            math.isqrt(self.n_rows) // 8, self.n_rows // MIN_SLICE_ROWS
        )
        self._ends = self._choose_ends(min(n_slices or default_n_slices, MAX_SLICES))

    def with_slice(self, df: DataFrame | None = None) -> DataFrame:
        """Add the slice index to the ordered rows, or to another ``df`` with the same keys."""
        return self._sliced if df is None else self._assign(df)

    def running_totals(
        self, exprs: Mapping[str, Column], onto: DataFrame | None = None
    ) -> DataFrame:
        """Add a per-group cumulative sum, including the current row, for each named expression.

        ``onto`` may hold the same rows with extra columns, such as another ordering's row numbers.
        """
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals_df = self.with_slice(onto).withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
        )
        if not self._ends:
            return local_totals_df.drop(SLICE)
        # Safe to broadcast: at most one row per slice, and at most MAX_SLICES slices.
        joined_df = local_totals_df.join(
            F.broadcast(self._carried_over(exprs)), SLICE, "left"
        )
        offsets = F.col("_carry")
        is_same_group = all_of(
            F.col(name).eqNullSafe(offsets[name]) for name in self._group
        )
        totals = {
            n: F.col(n) + F.nvl(F.when(is_same_group, offsets[n]), F.lit(0))
            for n in exprs
        }
        return joined_df.withColumns(totals).drop(SLICE, "_carry")

    def row_numbers(
        self, name: str = "row_no", onto: DataFrame | None = None
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_totals({name: F.lit(1)}, onto)

    def page(self, start: int, length: int) -> DataFrame:
        """Return rows with ``start < row_no <= start + length``, shuffling only their slices."""
        first_slice = bisect_right(self._starts, start) - 1
        last_slice = bisect_left(self._starts, start + length) - 1
        pruned_df = self._assign(
            self._rows.filter(self._may_lie_in(first_slice, last_slice))
        )
        numbered_df = self._number(
            pruned_df.filter(F.col(SLICE).between(first_slice, last_slice))
        )
        end = min(start + length, self.n_rows)
        return numbered_df.filter(
            (F.col("row_no") > min(start, end)) & (F.col("row_no") <= end)
        )

    def tiles(self, n_tiles: int, name: str) -> DataFrame:
        """Add the tile number, ``floor(n_tiles * (row_no - 1) / n_rows) + 1``.

        If most slices fall within a single tile, only the remaining slices are shuffled and sorted.
        """
        n_rows = max(self._starts[-1], 1)
        tile_by_slice = []
        for start, end in pairwise(self._starts):
            first_tile = n_tiles * start // n_rows
            last_tile = n_tiles * (end - 1) // n_rows
            tile_by_slice.append(first_tile + 1 if first_tile == last_tile else None)
        tile = (truncating_divide((F.col("row_no") - 1) * n_tiles, n_rows) + 1).cast(
            "int"
        )
        if tile_by_slice.count(None) > len(tile_by_slice) / 2:
            return self._number(self._sliced).withColumn(name, tile).drop("row_no")
        tiled_df = self._sliced.withColumn(
            name, F.get(nested_literal(tile_by_slice, "array<int>"), SLICE)
        )
        multi_tile_df = self._number(tiled_df.filter(F.col(name).isNull())).withColumn(
            name, tile
        )
        single_tile_df = tiled_df.filter(F.col(name).isNotNull()).drop(SLICE)
        return single_tile_df.unionByName(multi_tile_df.drop("row_no"))

    def _choose_ends(self, n_slices: int) -> list[str]:
        """Sample the inclusive upper bound, as JSON, of every slice except the last.

        The slice count is rounded down to a power of two.
        """
        if n_slices < 2 or self.n_rows == 0:
            return []
        sample_size = n_slices * SAMPLED_ROWS_PER_SLICE
        sample_df = (
            self._rows.sample(min(1.0, sample_size / self.n_rows), seed=0)
            .orderBy(*(key.order() for key in self._keys))
            .limit(2 * sample_size)
            .select(F.to_json(self._key, LOSSLESS_JSON_OPTIONS))
        )
        keys = list(dict.fromkeys(key for (key,) in sample_df.collect()))
        n_slices = 1 << (max(1, min(n_slices, len(keys))).bit_length() - 1)
        return [keys[len(keys) * i // n_slices - 1] for i in range(1, n_slices)]

    def _pick(self, bounds: Sequence[str], index: Column | str = SLICE) -> Column:
        """Return the key at ``index`` in ``bounds``, or null if the index is out of range."""
        keys = json_literal(
            f"[{','.join(bounds)}]", f"array<{self._key_type.simpleString()}>"
        )
        return F.get(keys, index)

    def _lies_after(self, bound: Column) -> Column:
        """Check whether the row sorts after ``bound``, swapping operands for descending keys."""
        if not any(key.descending for key in self._keys):
            return F.col("_key") > bound
        pairs = [(F.col(key.name), bound[f"k{i}"]) for i, key in enumerate(self._keys)]
        operands = [
            pair[::-1] if key.descending else pair
            for pair, key in zip(pairs, self._keys)
        ]
        left, right = map(_as_struct, zip(*operands))
        return left > right

    def _may_lie_in(self, first_slice: int, last_slice: int) -> Column:
        """Build a range predicate on the leading key covering these slices, for file skipping."""
        # Parquet statistics may omit NaN, so a floating-point range could skip matching rows.
        if isinstance(self._key_type[0].dataType, (DoubleType, FloatType)):
            return F.lit(True)
        leading_key = self._keys[0]
        bounds = [
            self._pick(self._ends, F.lit(i))["k0"]
            for i in (first_slice - 1, last_slice)
        ]
        low, high = reversed(bounds) if leading_key.descending else bounds
        value = F.col(leading_key.name)
        return (low.isNull() | (value >= low)) & (
            high.isNull() | value.isNull() | (value <= high)
        )

    def _assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice by binary search, using one projection per iteration."""
        df = df.withColumns({"_key": self._key, SLICE: F.lit(0)})
        stride = len(self._ends) + 1
        while stride > 1:
            midpoint = self._pick(self._ends[stride // 2 - 1 :: stride])
            df = df.withColumn(
                SLICE, F.col(SLICE) * 2 + self._lies_after(midpoint).cast("int")
            )
            stride //= 2
        return df.drop("_key").withColumn(SLICE, prevent_pushdown(F.col(SLICE)))

    @cached_property
    def _sliced(self) -> DataFrame:
        return self._assign(self._rows)

    @cached_property
    def _starts(self) -> list[int]:
        """The starting row offset of each slice, followed by the total row count."""
        if self._group:
            raise ValueError("pages and tiles need an order without groups")
        size_expr = F.sum(self._weight) if self._weight else F.count("*")
        slice_sizes = dict(self._sliced.groupBy(SLICE).agg(size_expr).collect())
        return [
            0,
            *accumulate(slice_sizes.get(i, 0) for i in range(len(self._ends) + 1)),
        ]

    def _within_slice(self) -> WindowSpec:
        sort_exprs = [key.order() for key in self._order]
        return Window.partitionBy(SLICE, *self._group).orderBy(sort_exprs)

    def _number(self, complete_slices_df: DataFrame) -> DataFrame:
        offset = F.get(nested_literal(self._starts, "array<bigint>"), SLICE)
        if self._weight:
            running_window = self._within_slice().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            local_row_no = (
                F.sum(self._weight).over(running_window) - F.col(self._weight) + 1
            )
        else:
            local_row_no = F.row_number().over(self._within_slice())
        return complete_slices_df.withColumn("row_no", offset + local_row_no).drop(
            SLICE
        )

    def _carried_over(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Compute each slice's running-total offsets from the preceding slices.

        Only the last group of a slice can continue into the next.
        """
        sliced_df = self._sliced.withColumn("_end", self._pick(self._ends))
        in_last_group = F.col("_end").isNotNull() & all_of(
            F.col(name).eqNullSafe(F.col(f"_end.k{i}"))
            for i, name in enumerate(self._group)
        )
        totals_df = (
            sliced_df.filter(in_last_group)
            .groupBy(SLICE, *self._group)
            .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        )
        running_window = Window.partitionBy(*self._group).orderBy(SLICE)
        offsets = F.struct(
            *self._group,
            *(F.sum(name).over(running_window).alias(name) for name in exprs),
        )
        return totals_df.select(
            (F.col(SLICE) + 1).alias(SLICE), offsets.alias("_carry")
        )


def _as_struct(values: Sequence[Column]) -> Column:
    """Build a composite sort key. Structs compare field by field with nulls first, as rows sort."""
    return F.struct(*(value.alias(f"k{i}") for i, value in enumerate(values)))
