"""Tests that token stores round-trip exactly and token IDs match the reference tokenizer."""

from __future__ import annotations

import json
import os
import random
import zlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm import queries, tokenizing
from cardsieve.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from cardsieve.llm.token_store import (
    fetch_documents,
    open_token_store,
    read_stored_keys,
    write_token_store,
)
from cardsieve.llm.tokenizing import Encoder
from cardsieve.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1é語😀\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "The",
    "s",
    "ll",
]
edge_case_texts = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *TEXT_FRAGMENTS, "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text())


def encode_to_lists(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@settings(deadline=None, max_examples=600)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_to_lists(encoder, texts) == [ids_of(text) for text in texts]


def test_cache_overflow_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 5)
    for seed in range(3):
        text = generate_text(random.Random(seed), 50)
        assert encode_to_lists(encoder, [text]) == [ids_of(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    ).read_text()
    texts = ["It's  two\nWords.", "", "é"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_lists(Encoder(tokenizer_json), texts) == expected


@pytest.mark.parametrize("n", [1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(n):
    hashes = np.arange(n, dtype=np.uint64) * 3
    slots = slot_indices(hashes, find_pilots(hashes)[bucket_indices(hashes, n)], n)
    assert sorted(slots) == list(range(n))


def test_round_trips_edge_case_rows(spark, tmp_path, tokenizer_file, ids_of):
    rng = random.Random(6)
    path = str(tmp_path / "a store")
    rows = [(None, "no id"), (-(2**63), "least"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(9, "a"), (9, "a"), (9, "b"), (10, generate_text(rng, 200_000))]
    rows += [(doc_id, generate_text(rng, 9, "cc")) for doc_id in range(11, 99)]
    documents = with_conflicting_columns(table(spark, rows))
    write_token_store(documents, path, tokenizer_file, end_id=70_000)
    store = open_token_store(spark, path)
    expected = [[*ids_of(text), 70_000] for _, text in rows]

    shards = [
        store.shard_file(shard_id)
        for shard_id, size in enumerate(store.shard_sizes)
        if size
    ]
    payload = [np.fromfile(unquote(urlparse(uri).path), "<u4") for uri in shards]
    assert len(shards) > 1 and np.concatenate(payload).tolist() == sum(expected, [])

    keys = [
        (doc_id, [row[0] for row in rows[:i]].count(doc_id))
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert [store.get(*key).tolist() for key in keys] == expected
    assert all(store.get(doc_id) is None for doc_id in range(100, 300))
    assert store.get(9, occurrence=3) is None

    fetched = (
        fetch_documents(read_stored_keys(spark, store), store)
        .orderBy("start")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in fetched] == expected
    lookup_keys = table(spark, [(9,), (50,), (50,), (5000,)], "doc_id int")
    assert collect_sorted_rows(fetch_documents(lookup_keys, store), "doc_id") == [
        (9,),
        (50,),
        (50,),
    ]


def test_empty_store_round_trips_and_rejects_overwrite(spark, tmp_path, tokenizer_file):
    with pytest.raises(FileNotFoundError):
        open_token_store(spark, str(tmp_path))
    assert (
        queries.round_trip_token_store(table(spark, []), str(tmp_path)).collect() == []
    )
    assert open_token_store(spark, str(tmp_path)).get(1) is None
    assert json.loads((tmp_path / "manifest.json").read_text())["id_type"] == "<u2"
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, []), str(tmp_path), tokenizer_file)


def test_query_on_sample_data(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids), 0))
        start += len(ids)
    assert collect_sorted_rows(queries.token_ids(spark, sample_dir)) == expected
