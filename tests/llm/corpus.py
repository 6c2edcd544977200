"""Synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "se", "no", "hi", "yo"],
    "bb": ["sch", "ung", "ber", "lich", "ö", "ein", "zu", "pf"],
    "cc": ["да", "ло", "ник", "ост", "ви", "ра", "ч", "ум"],
}

# Null, empty and blank strings, unusual whitespace, a NUL, and characters of up to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n\n",
    "a",
    "12 34",
    "A\x00b É İ 😀 語",
    "x\r\ny",
]

# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = (
    "key _key _result _copy copy score evidence n_words size bundle shard node hashes label weight "
    "removed_lines n_lines tokens seeds group fold occurrence document place n_items contaminated"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random text in which word sequences rarely repeat."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with multiple partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column to ``docs`` for every name that an operator might use internally."""
    return docs.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
