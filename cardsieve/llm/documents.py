"""Helpers for document text, tokenization and join keys, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import prevent_pushdown
from cardsieve.schema import has_column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return the document join key, a struct of ``doc_id`` and ``text_hash``.

    The key is null-safe and distinguishes different texts that share an id. Rows with the same id
    and text are treated as one document. Keys sort by id, nulls first.
    """
    key = F.struct(document_id(), F.xxhash64(text_or_empty()))
    # Match the key's type in a written table, so joins need no cast and preserve partitioning.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("key")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``, deduplicating map-side before the shuffle."""
    rank_col = unique_column_name(df, "_copy")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while has_column(df, name):
        name = f"_{name}"
    return name


def with_struct_fields(documents: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` as columns, replacing any of the same name."""
    struct_col = unique_column_name(documents, "_result")
    return _unpack_struct(
        documents.withColumn(struct_col, prevent_pushdown(result)), struct_col
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per document ``key``.

    Result columns replace existing columns of the same name. Results grow with the corpus, so they
    are never broadcast. A shuffle hash join with ``results`` as the build side avoids sorting.
    """
    key = unique_column_name(documents, "_key")
    struct_col = unique_column_name(documents, "_result")
    fields = F.struct(*(column for column in results.columns if column != "key"))
    packed = results.select(F.col("key").alias(key), fields.alias(struct_col)).hint(
        "shuffle_hash"
    )
    joined = documents.withColumn(key, document_key()).join(packed, key, "left")
    return _unpack_struct(joined.drop(key), struct_col)


def _unpack_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
