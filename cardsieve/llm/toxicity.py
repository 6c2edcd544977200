"""Toxicity scoring with k-nearest neighbours over labelled texts.

A few abusive words make a text toxic but barely affect cosine similarity over the full vocabulary.
Texts are therefore compared on *discriminative terms* only: words and stems associated with the
toxic label. An extra word-count feature keeps a long text with an incidental match close to the
non-toxic examples that also have one. There is no built-in word list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import nested_literal
from cardsieve.functions.numbers import sum_if
from cardsieve.llm.arrays import (
    to_list_array,
    to_struct_array,
    find_sorted,
    flatten_values,
    value_lengths,
    map_slices,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    iter_slices,
)
from cardsieve.llm.block_max import BlockMaxIndex
from cardsieve.llm.documents import (
    document_id,
    document_key,
    text_or_empty,
    with_struct_fields,
)
from cardsieve.llm.folding import FoldedTexts, KarpRabin
from cardsieve.llm.frequencies import compute_idf
from cardsieve.llm.sampling import sample_examples
from cardsieve.llm.softmax import SparseRows
from cardsieve.schema import require_columns
from cardsieve.sources.scratch import materialized

# Prefix lengths used as stems of longer words, so that inflected forms share terms.
STEM_LENGTHS = range(3, 9)
# Minimum ratio of a discriminative term's rate in toxic examples to its rate in non-toxic ones.
MIN_LIFT = 10
N_FOLDS = 5

# These bits of a term's hash depend only on its *prefix*, the characters of the shortest stem.
_PREFIX_MASK = (1 << 18) - 1
_COUNT_BATCH_BYTES = 1 << 19
_SCORE_SCHEMA = "score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: boolean>>"


class Vocabulary:
    """Term hashes indexed in ascending order, followed by one word-count feature."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self.n_features = len(self.terms) + 1

    def count(self, texts: pa.Array) -> SparseRows:
        """Return term counts per text, plus the word count for texts with a matching term."""
        prefix_filter = np.zeros(_PREFIX_MASK + 1, bool)
        prefix_filter[self.terms & _PREFIX_MASK] = True
        text_idx, term_hashes, n_words = _extract_terms(texts, prefix_filter)
        term_idx, in_vocab = find_sorted(self.terms, term_hashes)
        keys, counts = np.unique(
            text_idx[in_vocab] << 32 | term_idx[in_vocab], return_counts=True
        )
        return self._rows(keys >> 32, keys & 0xFFFFFFFF, counts, n_words)

    def narrow(self, counts: SparseRows, superset: Vocabulary) -> SparseRows:
        """Project term counts from the ``superset`` vocabulary onto this one."""
        text_idx = parent_indices(counts.lengths)
        n_words = np.zeros_like(counts.lengths)
        is_word_count = counts.features == len(superset.terms)
        n_words[text_idx[is_word_count]] = counts.values[is_word_count]
        term_idx, in_vocab = find_sorted(
            self.numbers_in(superset)[:-1], counts.features
        )
        return self._rows(
            text_idx[in_vocab], term_idx[in_vocab], counts.values[in_vocab], n_words
        )

    def numbers_in(self, superset: Vocabulary) -> np.ndarray:
        """Return the index of each feature in the ``superset`` vocabulary."""
        return np.append(
            np.searchsorted(superset.terms, self.terms), len(superset.terms)
        )

    def _rows(
        self,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        counts: np.ndarray,
        n_words: np.ndarray,
    ) -> SparseRows:
        n_terms = np.bincount(text_idx, minlength=len(n_words))
        has_term = n_terms > 0
        ends = np.cumsum(n_terms)[has_term]
        features = np.insert(term_idx, ends, len(self.terms))
        return SparseRows(
            n_terms + has_term, features, np.insert(counts, ends, n_words[has_term])
        )


class KnnIndex:
    """Nearest-neighbour index over the TF-IDF vectors of labelled examples."""

    def __init__(self, counts: SparseRows, toxic: np.ndarray, idf: np.ndarray, k: int):
        self.toxic, self._idf, self._k = toxic, idf, k
        vectors = counts.tf_idf(self._idf)
        row_idx = parent_indices(vectors.lengths)
        is_word_count = vectors.features == len(idf) - 1
        top_entries = np.lexsort([-vectors.values, is_word_count, row_idx])[
            find_runs(row_idx)[0]
        ]
        sort_order = np.lexsort(
            [-vectors.values[top_entries], vectors.features[top_entries]]
        )
        self._examples = row_idx[top_entries[sort_order]]
        self._index = BlockMaxIndex(vectors.take(self._examples), len(idf))

    def search(self, counts: SparseRows) -> SparseRows:
        """Return each text's nearest examples and their cosine similarities, nearest first."""
        lengths, features, values = counts.tf_idf(self._idf)
        offsets = lengths_to_offsets(lengths)
        n_neighbours = np.zeros_like(lengths)
        rows = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        for text_idx in np.flatnonzero(lengths):
            entries = slice(offsets[text_idx], offsets[text_idx + 1])
            matches, similarities = self._index.nearest(
                features[entries], values[entries], self._k
            )
            n_neighbours[text_idx] = len(matches)
            rows.append(matches)
            cosines.append(similarities)
        return SparseRows(
            n_neighbours, self._examples[np.concatenate(rows)], np.concatenate(cosines)
        )

    def vote(self, neighbours: SparseRows) -> np.ndarray:
        """Return the fraction of toxic votes, weighted by squared cosine similarity.

        One extra non-toxic vote of weight 1 limits the influence of a few distant neighbours.
        """
        text_idx = parent_indices(neighbours.lengths)
        n_texts = len(neighbours.lengths)
        weights = neighbours.values**2
        toxic_votes = np.bincount(
            text_idx, weights * self.toxic[neighbours.features], n_texts
        )
        return toxic_votes / (1 + np.bincount(text_idx, weights, n_texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index with the logistic calibration that maps its votes to probabilities."""

    vocabulary: Vocabulary
    examples: KnnIndex
    example_ids: pa.Array
    intercept: float
    slope: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score``, with its nearest neighbours as ``evidence``."""
        neighbours = self.examples.search(self.vocabulary.count(texts))
        evidence = to_struct_array(
            doc_id=self.example_ids.take(neighbours.features),
            cosine=neighbours.values,
            toxic=self.examples.toxic[neighbours.features],
        )
        score = _sigmoid(self.intercept + self.slope * self.examples.vote(neighbours))
        return to_struct_array(
            score=score, evidence=to_list_array(evidence, neighbours.lengths)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a k-NN model on documents joined by ``doc_id`` to a ``toxic`` label of 0 or 1.

    Model size is bounded by sampling at most ``max_examples`` distinct, untruncated texts and
    selecting at most ``max_terms`` terms. Document frequencies are computed over all ``documents``,
    labelled or not. Votes are calibrated by cross-validation, with each fold's terms and neighbours
    taken only from the other folds. Invalid and null labels are ignored, and a text with both
    labels counts as an example of each class. With no examples, every score is 0.5.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(labels, "doc_id", "toxic")
    doc_labels = labels.select(document_id(), F.col("toxic").cast("int").alias("label"))
    labelled_df = documents.select(document_id(), document_key()).join(
        doc_labels.filter(F.col("label").isin(0, 1)).distinct(), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text_hash"), F.lit(N_FOLDS))
    sample_with_folds = sample_examples(
        documents, labelled_df, max_examples
    ).withColumn("fold", fold)
    with materialized(sample_with_folds) as sample_df:
        *fold_vocabs, final_vocab = vocabs = _select_discriminative_terms(
            sample_df, max_terms
        )
        union_vocab = Vocabulary(np.concatenate([vocab.terms for vocab in vocabs]))
        examples, counts = _vectorize_examples(sample_df, union_vocab)
    toxic = examples["label"].to_numpy() == 1
    folds = examples["fold"].to_numpy()
    idf = compute_idf(documents, union_vocab.count, union_vocab.n_features)
    # The word-count feature applies to every text, though it is only emitted when a term matches.
    idf[-1] = 1

    def build_index(vocab: Vocabulary, rows: np.ndarray) -> KnnIndex:
        projected_counts = vocab.narrow(counts.take(rows), union_vocab)
        return KnnIndex(
            projected_counts, toxic[rows], idf[vocab.numbers_in(union_vocab)], k
        )

    votes = np.zeros(len(examples))
    for fold_idx, vocab in enumerate(fold_vocabs):
        held_out = folds == fold_idx
        index = build_index(vocab, ~held_out)
        votes[held_out] = index.vote(
            index.search(vocab.narrow(counts.take(held_out), union_vocab))
        )
    intercept, slope = _calibrate(votes, toxic, examples["weight"].to_numpy())

    final_index = build_index(final_vocab, np.arange(len(examples)))
    return ToxicityModel(
        final_vocab, final_index, examples["doc_id"].combine_chunks(), intercept, slope
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and its supporting ``evidence``.

    The evidence lists the nearest examples with their ID, cosine similarity and label; ties are
    broken deterministically. Texts without discriminative terms, including null or empty ones, get
    no evidence and the lowest score. Existing ``score`` and ``evidence`` columns are replaced; all
    rows and other columns are preserved. Identical texts get identical results. No shuffle occurs.
    """
    require_columns(documents, "text")
    return with_struct_fields(
        documents, map_slices(model.predict, text_or_empty(), _SCORE_SCHEMA)
    )


def _extract_terms(
    texts: pa.Array, prefix_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index and hash of every word and stem, and the word count per text.

    ``prefix_filter`` marks the prefix hashes to keep, which prunes most words before stemming.
    """
    folded = FoldedTexts(texts)
    starts, stops, n_words = folded.words()
    hasher = KarpRabin(folded.codes)
    lengths = stops - starts
    prefixes = hasher.of(starts, starts + np.minimum(lengths, STEM_LENGTHS[0])).view(
        np.int64
    )
    prefixes &= _PREFIX_MASK
    words = (
        np.arange(len(starts))
        if prefix_filter is None
        else np.flatnonzero(prefix_filter[prefixes])
    )
    word_chunks = [words]
    hash_chunks = [hasher.of(starts[words], stops[words])]
    for stem_length in STEM_LENGTHS:
        words = words[lengths[words] > stem_length]
        word_chunks.append(words)
        hash_chunks.append(hasher.of(starts[words], starts[words] + stem_length))
    word_idx = np.concatenate(word_chunks)
    hashes = np.concatenate(hash_chunks).view(np.int64)
    return (
        parent_indices(n_words)[word_idx],
        hashes & ~_PREFIX_MASK | prefixes[word_idx],
        n_words,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies grouped by term, fold and label."""
    for batch in batches:
        for rows in iter_slices(value_lengths(batch["text"]), _COUNT_BATCH_BYTES):
            text_idx, term_hashes, _ = _extract_terms(batch["text"][rows])
            pairs = pa.table({"text": text_idx, "term": term_hashes})
            unique_pairs = pairs.group_by(
                ["text", "term"], use_threads=False
            ).aggregate([])
            fold_labels = pa.table(batch[rows].select(["fold", "label"])).take(
                unique_pairs["text"]
            )
            grouped = fold_labels.append_column("term", unique_pairs["term"]).group_by(
                ["term", "fold", "label"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).to_batches()


def _select_discriminative_terms(
    sample_df: DataFrame, max_terms: int
) -> list[Vocabulary]:
    """Return one vocabulary per held-out fold, followed by one for the full sample.

    A term's log-likelihood gain on the examples containing it must exceed the log of the total
    number of examples. This rarely happens by chance, regardless of the number of terms.
    """
    label, n_docs = F.col("label"), F.col("count_all")
    train_counts_by_fold = F.array(
        *(
            F.struct(
                sum_if((F.col("fold") != fold) & (label == 1), n_docs).alias("toxic"),
                sum_if((F.col("fold") != fold) & (label == 0), n_docs).alias("clean"),
            )
            for fold in range(N_FOLDS + 1)
        )
    )
    totals = (
        sample_df.withColumn("count_all", F.lit(1)).agg(train_counts_by_fold).first()[0]
    )
    class_sizes = nested_literal(
        [row.asDict() for row in totals], "array<struct<toxic: int, clean: int>>"
    )
    n_toxic, n_clean = (
        F.get(class_sizes, "left_out")[name] + 0.5 for name in ("toxic", "clean")
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    term_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    gain = sum(
        F.when(
            doc_freq > 0, doc_freq * F.ln(doc_freq / (term_rate * class_size))
        ).otherwise(0)
        for doc_freq, class_size in ((toxic_freq, n_toxic), (clean_freq, n_clean))
    )
    rank_window = Window.partitionBy("left_out").orderBy(F.desc("gain"), "term")
    top_terms = (
        sample_df.select("text", "fold", "label")
        .mapInArrow(
            _count_document_frequencies,
            "term bigint, fold bigint, label int, count_all bigint",
        )
        .groupBy("term")
        .agg(train_counts_by_fold.alias("holders"))
        .filter(F.col("holders")[N_FOLDS]["toxic"] > 1)
        .select("term", F.posexplode("holders").alias("left_out", "held"))
        .select("term", "left_out", "held.*")
        .withColumn("gain", gain)
        .filter(toxic_freq / n_toxic >= MIN_LIFT * clean_freq / n_clean)
        .filter(F.col("gain") > F.ln(n_toxic + n_clean))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy()
    held_out_folds = top_terms["left_out"].to_numpy()
    return [Vocabulary(terms[held_out_folds == fold]) for fold in range(N_FOLDS + 1)]


def _vectorize_examples(
    sample_df: DataFrame, vocab: Vocabulary
) -> tuple[pa.Table, SparseRows]:
    def count_terms(texts: pa.Array) -> pa.Array:
        lengths, terms, counts = vocab.count(texts)
        return to_struct_array(
            terms=to_list_array(terms, lengths), counts=to_list_array(counts, lengths)
        )

    term_counts = map_slices(
        count_terms, F.col("text"), "terms array<bigint>, counts array<bigint>"
    )
    examples = with_struct_fields(sample_df, term_counts).drop("text").toArrow()
    examples = examples.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    terms = examples["terms"]
    counts = examples["counts"]
    return examples, SparseRows(
        value_lengths(terms), flatten_values(terms), flatten_values(counts)
    )


def _calibrate(
    votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic fit to smoothed labels (Platt scaling).

    Falls back to an intercept-only model if the fitted slope is not positive.
    """
    if not len(votes):
        return 0.0, 0.0
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    base_rate = np.average(targets, weights=weights)
    intercept_only = params = np.array([math.log(base_rate / (1 - base_rate)), 0.0])
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    for _ in range(100):
        probabilities = _sigmoid(design_matrix @ params)
        gradient = design_matrix.T @ (weights * (probabilities - targets))
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(hessian, gradient)[0]
        # Clip the Newton step to avoid overshooting where the sigmoid saturates.
        params = params - step / max(1, np.abs(step).sum())
    return tuple((params if params[1] > 0 else intercept_only).tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
