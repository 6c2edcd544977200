"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves its input columns. See each operator for how it handles
nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.decontamination import drop_contaminated, find_benchmark_items
from cardsieve.llm.language_id import fit_language_model, filter_by_language_score
from cardsieve.llm.mixing import apply_mix, plan_mix, round_robin_weights
from cardsieve.llm.queries import SOURCE_WEIGHTS, round_trip_token_store
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.sources.scratch import materialize, materialized, create_scratch_folder
from cardsieve.sources.tables import read_table

TOKEN_STORE_CONFIG_KEY = "spark.cardsieve.tokenStore"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no identifiable language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain half or more of a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_items(docs, benchmark_df))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents to match source weights. Repeats keep their id."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a token store, then read it back and return its position and checksum.

    ``TOKEN_STORE_CONFIG_KEY`` sets the path; the default scratch folder lasts until the app exits.
    """
    path = spark.conf.get(TOKEN_STORE_CONFIG_KEY, None) or create_scratch_folder(
        spark, "tokens"
    )
    return round_trip_token_store(docs, path)


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES:
            # Delete each stage's materialized input as soon as its output is written.
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(docs)
