"""Tests that tokenization keeps executor memory overhead low and frees it before later stages."""

from __future__ import annotations

import os
import random
import re
import string
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest

from cardsieve.llm import queries, token_store
from cardsieve.llm.token_files import TokenStore

ARROW_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_NAME)


def get_resident_memory_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def megabytes_kept_after_a_shard(folder, tokenizer_file):
    # Synthetic data: 6 MB of random letters, with few repeated words.
    rng = random.Random(3)
    letters = string.ascii_lowercase + "    "
    texts = ["".join(rng.choices(letters, k=2000)) for _ in range(3000)]
    zeros = [0] * len(texts)
    keys = {"doc_id": range(len(texts)), "occurrence": zeros, "shard": zeros}
    batch = pa.record_batch({**keys, "text": texts})
    tokenizer_json = Path(tokenizer_file).read_text()
    baseline_mb = get_resident_memory_mb()
    location_batches = token_store._write_shard(
        iter([batch]), TokenStore(folder, "<u2"), tokenizer_json, 0
    )
    assert sum(map(len, location_batches)) == len(texts)
    return get_resident_memory_mb() - baseline_mb


def test_worker_releases_memory_after_writing_shard(tmp_path, tokenizer_file):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(
            megabytes_kept_after_a_shard, tmp_path.as_uri(), tokenizer_file
        )
    assert future.result() < 30


@pytest.mark.parametrize(
    "setting, most_bytes", [(None, 4_300_000), ("1g", 4_300_000), ("1m", 1_200_000)]
)
def test_encoder_input_batch_size_is_bounded(
    spark, tmp_path, tokenizer_file, monkeypatch, set_conf, setting, most_bytes
):
    write_shard = token_store._write_shard

    def check_batch_size(batch):
        if batch.nbytes > most_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def write_shard_with_size_check(batches, *args):
        return write_shard(map(check_batch_size, batches), *args)

    monkeypatch.setattr(token_store, "_write_shard", write_shard_with_size_check)
    if setting:
        set_conf(ARROW_BATCH_BYTES_CONFIG_KEY, setting)
    documents = spark.range(100).selectExpr(
        "1L AS doc_id", "repeat(' a', 40000) AS text"
    )
    store = token_store.write_token_store(documents, str(tmp_path), tokenizer_file)
    assert sum(store.shard_sizes) == 100 * 40_001
    assert spark.conf.get(ARROW_BATCH_BYTES_CONFIG_KEY, None) == setting
