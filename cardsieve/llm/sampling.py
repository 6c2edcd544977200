"""Bounded, stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.documents import document_key, text_or_empty
from cardsieve.operators.skew import salted_join
from cardsieve.sources.scratch import materialize, materialized

MAX_EXAMPLES = 1_000_000
_HASH_RANGE = 1 << 52


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct labelled texts, balanced across labels.

    ``labels`` maps a document ``key`` to its ``label``; null labels are ignored. Rare labels are
    included in full and their unused quota goes to the others. Sampling uses the text hash, so it
    is independent of ids, duplicates and partitioning. Returns ``doc_id``, ``text_hash``, ``text``,
    ``label`` and ``weight``, the number of distinct texts that each example represents.
    """
    if not 1 <= max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must lie between 1 and {MAX_EXAMPLES}")
    texts = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("label", "key.text_hash")
        .agg(F.min("key.doc_id").alias("doc_id"))
    )
    with materialized(texts) as distinct, materialized(
        distinct.groupBy("label").count()
    ) as counts:
        approx_rank = (
            F.pmod("text_hash", F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("count")
        )
        sampled = (
            salted_join(distinct, counts, ["label"], spread_by="text_hash")
            .orderBy(approx_rank, "label")
            .limit(max_examples)
        )
        weight = F.col("count") / F.count("*").over(Window.partitionBy("label"))
        key = F.struct("doc_id", "text_hash")
        weighted = materialize(
            sampled.select(key.alias("key"), "label", weight.alias("weight"))
        )
    # Safe to broadcast: the sample is limited to max_examples rows.
    examples = documents.select(document_key(), text_or_empty()).join(
        F.broadcast(weighted), "key"
    )
    return examples.dropDuplicates(["key", "label"]).select(
        "key.*", "text", "label", "weight"
    )
