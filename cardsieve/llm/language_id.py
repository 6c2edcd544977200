"""Language identification from character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    SLICE_SIZE,
    to_binary_array,
    to_struct_array,
    map_slices,
    find_runs,
)
from cardsieve.llm.documents import document_key, text_or_empty, with_struct_fields
from cardsieve.llm.folding import FoldedTexts
from cardsieve.llm.frequencies import compute_idf
from cardsieve.llm.sampling import sample_examples
from cardsieve.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from cardsieve.schema import require_columns
from cardsieve.sources.scratch import materialized

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# Every nth example of each language is held out of training for temperature scaling.
CALIBRATION_STRIDE = 8

# Fetch the sample's counts in this many partitions, so only one full copy is held in memory.
_N_FETCHES = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by ``N_FEATURES`` times the number of languages.

    ``weights`` has one row per language, and a zero column followed by one column per active
    feature. ``columns`` maps each feature to its column in ``weights``.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's most likely language ``lang_pred`` and its probability ``score``."""
        folded = FoldedTexts(texts)
        lang_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            vectors = count_ngrams(folded).tf_idf(self.idf)
            logits = vectors._replace(features=self.columns[vectors.features]).times(
                self.weights
            )
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in folded.texts]
            )
            log_probs = log_softmax(logits[has_letter] / self.temperature)
            lang_index[has_letter] = log_probs.argmax(axis=1)
            score[has_letter] = np.exp(log_probs.max(axis=1))
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=names.take(lang_index), score=score)


def fit_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    max_examples: int = 8000,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Fit a classifier on the documents with a non-null ``label_col`` and at least one letter.

    N-gram document frequencies are computed over all such documents. The weights are fitted on a
    sample of at most ``max_examples`` distinct, untruncated texts, balanced across languages. If
    there are no examples, the model has no languages.
    """
    require_columns(documents, "doc_id", "text", label_col)
    usable = documents.where(
        F.col(label_col).isNotNull() & text_or_empty().rlike(LETTER_PATTERN)
    )
    labelled = usable.select(
        document_key(), F.col(label_col).cast("string").alias("label")
    )
    examples, counts = _vectorize_examples(
        sample_examples(documents, labelled, max_examples)
    )
    idf = compute_idf(
        usable, lambda texts: count_ngrams(FoldedTexts(texts)), N_FEATURES
    ).astype(np.float32)
    if not len(examples):
        return LanguageModel(
            (), idf, np.zeros(N_FEATURES, np.int32), np.zeros((0, 1)), 1.0
        )
    languages, starts, labels = np.unique(
        examples["label"], return_index=True, return_inverse=True
    )
    held_out = (np.arange(len(labels)) - starts[labels] + 1) % CALIBRATION_STRIDE == 0
    training, holdout = (
        examples["row"].to_numpy()[mask] for mask in (~held_out, held_out)
    )

    def vectorize(row_indices: np.ndarray) -> SparseRows:
        return counts.take(row_indices).tf_idf(idf)

    weights = optimizer.fit(
        lambda batch: vectorize(training[batch]),
        labels[~held_out],
        len(languages),
        N_FEATURES,
    )
    temperature = fit_temperature(
        vectorize(holdout).times(weights),
        labels[held_out],
        examples["weight"].to_numpy()[held_out],
    )
    is_active = weights.any(axis=0)
    columns = (np.cumsum(is_active) * is_active).astype(np.int32)
    active_weights = np.pad(weights[:, is_active], ((0, 0), (1, 0)))
    return LanguageModel(tuple(languages), idf, columns, active_weights, temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first, and identical texts get identical
    results. Existing columns with those two names are replaced; all rows and other columns are
    preserved. Requires no shuffle.
    """
    require_columns(documents, "text")
    prediction = map_slices(
        model.predict, text_or_empty(), "lang_pred string, score double"
    )
    return with_struct_fields(documents, prediction)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a probability of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages it cannot score texts, so only those
    without a letter are dropped.
    """
    if not model.languages:
        return documents.where(text_or_empty().rlike(LETTER_PATTERN))
    scored = identify_languages(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return scored.where((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "document.*"
    )


def count_ngrams(folded: FoldedTexts) -> SparseRows:
    """Count hashed n-grams per text. An n-gram may include word boundaries but not cross them."""
    n_texts = len(folded.texts)
    base_keys = np.arange(n_texts + 1, dtype=np.uint32) << FEATURE_BITS
    text_keys = np.repeat(base_keys[:-1], np.diff(folded.offsets))
    codes = np.pad(folded.codes, (0, MAX_NGRAM_LENGTH))
    keys, counts = _count_chunk_ngrams(codes, text_keys[: 2 * SLICE_SIZE])
    for start in range(2 * SLICE_SIZE, len(text_keys), 2 * SLICE_SIZE):
        chunk_keys, chunk_counts = _count_chunk_ngrams(
            codes[start:], text_keys[start : start + 2 * SLICE_SIZE]
        )
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
    features = (keys & (N_FEATURES - 1)).view(np.int32)
    return SparseRows(
        np.diff(np.searchsorted(keys, base_keys)), features, counts.astype(np.int32)
    )


def _count_chunk_ngrams(
    codes: np.ndarray, text_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, by text and feature, the n-grams that start in the first ``len(text_keys)`` codes."""
    shifted = [
        codes[offset : offset + len(text_keys)] for offset in range(MAX_NGRAM_LENGTH)
    ]
    hashes, within_word, keys = np.uint32(1), True, []
    for offset, code in enumerate(shifted):
        hashes = ((hashes ^ (hashes >> 15)) + code) * _HASH_MULTIPLIER
        if offset >= 2:
            within_word = within_word & (shifted[offset - 1] != 0)
        is_valid = within_word if offset >= 2 else (shifted[0] | code) != 0
        keys.append((text_keys | hashes >> (32 - FEATURE_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_starts, run_lengths = find_runs(keys)
    return keys[run_starts], run_lengths


def _vectorize_examples(sample: DataFrame) -> tuple[pd.DataFrame, SparseRows]:
    """Collect the examples in deterministic order, and their n-gram counts indexed by ``row``."""

    def encode_counts(texts: pa.Array) -> pa.Array:
        lengths, features, counts = count_ngrams(FoldedTexts(texts))
        return to_binary_array(np.column_stack([features, counts]).ravel(), 2 * lengths)

    encoded = map_slices(encode_counts, F.col("text"), "binary").alias("ngrams")
    buffer, lengths, examples = bytearray(), [], []
    with materialized(
        sample.select("label", "text_hash", "weight", encoded)
    ) as vectorized:
        for label, text_hash, weight, ngrams in vectorized.coalesce(
            _N_FETCHES
        ).toLocalIterator():
            examples.append((label, text_hash, weight, len(lengths)))
            lengths.append(len(ngrams) // 8)
            buffer += ngrams
    features, counts = np.frombuffer(buffer, np.int32).reshape(-1, 2).T
    ordered = pd.DataFrame(
        sorted(examples), columns=["label", "text_hash", "weight", "row"]
    )
    return ordered, SparseRows(np.array(lengths, np.int64), features, counts)
