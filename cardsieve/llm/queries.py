"""Predefined ``(spark, data_dir)`` queries that run each operator on the ``documents`` table.

``data_dir`` also contains ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``,
``quality``, ``toxic``). A ``<QUERY>_SQL`` constant holds that query's equivalent in DuckDB SQL.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import find_benchmark_items, flag_contaminated
from cardsieve.llm.language_id import fit_language_model, identify_languages
from cardsieve.llm.line_dedup import remove_repeated_lines
from cardsieve.llm.mixing import plan_mix, round_robin_weights
from cardsieve.llm.pseudonyms import pseudonymize
from cardsieve.llm.quality import apply_quality_rules
from cardsieve.llm.simhash import find_near_duplicate_groups
from cardsieve.llm.substring_dedup import remove_repeated_substrings
from cardsieve.llm.token_store import (
    fetch_documents,
    open_token_store,
    read_stored_keys,
    write_token_store,
)
from cardsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_NAME = "byte_bpe_50k.json"
PSEUDONYM_KEY_CONF = "spark.cardsieve.pseudonymSecret"
DEMO_KEY = "a public key, for trials only"

log = logging.getLogger(__name__)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more across the corpus and summarize each document."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key configured in ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return pseudonymize(_read_documents(spark, data_dir).select("doc_id", "text"), key)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a mix with round-robin source weights 1, 2 and 3."""
    plan = plan_mix(
        _read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_whole"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group (Hamming radius 4)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(2, of=4)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with the highest coverage."""
    documents = _read_documents(spark, data_dir)
    matches = find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))
    flagged = flag_contaminated(documents, matches)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each back by key and summarize it."""
    return round_trip_token_store(
        _read_documents(spark, data_dir), create_scratch_folder(spark, "tokens")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter decision, with cutoffs certified per language."""
    results = apply_quality_rules(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_columns = ["stratum", "worst_rule", "severity", "cutoff"]
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", *reason_columns
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    nearest = F.get("evidence", 0)
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), window=3
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, place,
           line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS content
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) AS place, true AS gone
    FROM later),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def round_trip_token_store(
    documents: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return each document's offset and checksum.

    ``tokenizer_dir`` contains the tokenizer and defaults to the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_store(documents, path, tokenizer_file, end_id=0)
    store = open_token_store(documents.sparkSession, path)
    stored = fetch_documents(read_stored_keys(documents.sparkSession, store), store)
    checksum = F.crc32("ids").alias("ids_crc32")
    return stored.select("doc_id", "start", "n_tokens", checksum, "occurrence")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(fold: int, of: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")
