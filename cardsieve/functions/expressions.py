"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default JSON timestamp formats have only millisecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
}


def column_named(name: str) -> Column:
    """Reference a column by its literal name, since file headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def json_literal(text: str, data_type: str) -> Column:
    """Build a nested literal from JSON. Spark constant-folds it regardless of its size."""
    return F.from_json(
        F.lit(text), data_type, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from Python lists, dicts, numbers, strings, dates and datetimes."""
    return json_literal(json.dumps(value, default=lambda dt: dt.isoformat()), data_type)


def look_up(key_col: str, mapping: Mapping[int, object], data_type: str) -> Column:
    """Look up the integer column ``key_col`` in a small mapping, returning null if not found."""
    position = F.array_position(
        nested_literal(list(mapping), "array<bigint>"), F.col(key_col)
    ).cast("int")
    return F.get(
        nested_literal(list(mapping.values()), f"array<{data_type}>"), position - 1
    )


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so that filters do not recompute an expensive column.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not inline generator output, so the value is wrapped in a one-element explode.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
