"""Corpus-wide inverse document frequency (IDF) of classifier features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import value_lengths, iter_slices
from cardsieve.llm.documents import text_or_empty
from cardsieve.llm.softmax import SparseRows


def compute_idf(
    documents: DataFrame, vectorize: Callable[[pa.Array], SparseRows], n_features: int
) -> np.ndarray:
    """Compute the smoothed IDF of each feature produced by ``vectorize``.

    The formula is ``1 + ln((1 + rows) / (1 + rows with the feature))``. Duplicate rows are counted,
    and null text is treated as empty. Each task pre-aggregates its partition, so it shuffles at
    most one row per feature, and the driver collects at most one row per feature.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total row count.
        n_rows = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            n_rows[-1] += len(batch)
            for row_slice in iter_slices(value_lengths(batch["text"])):
                np.add.at(n_rows, vectorize(batch["text"][row_slice]).features, 1)
        features = np.flatnonzero(n_rows)
        yield pa.record_batch({"feature": features, "n_rows": n_rows[features]})

    counts = documents.select(text_or_empty()).mapInArrow(
        count_partition, "feature bigint, n_rows bigint"
    )
    totals = counts.groupBy("feature").agg(F.sum("n_rows").alias("n_rows")).toArrow()
    doc_freq = np.zeros(n_features + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["n_rows"].to_numpy()
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))
