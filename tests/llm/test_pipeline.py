"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

import random
from itertools import accumulate

import corpus_pipeline
from cardsieve.llm.token_store import open_token_store
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_produces_expected_output(spark, tmp_path, set_conf):
    set_conf(corpus_pipeline.TOKEN_STORE_CONFIG_KEY, str(tmp_path / "store"))
    rng = random.Random(19)
    item = generate_text(rng, 20)
    languages = ["aa", "bb", "cc"] * 20
    rows = [
        (n, generate_text(rng, 1500, lang), lang, lang, None)
        for n, lang in enumerate(languages)
    ]
    texts = {
        100: None,
        101: "1 2 3",
        102: rows[0][1],
        103: f"{rows[3][1]} ka",
        104: f"ka {item}",
    }
    rows += [
        *((doc_id, text, None, None, 0) for doc_id, text in texts.items()),
        rows[1],
    ]
    table(spark, [(1, item)], ITEMS_SCHEMA).write.parquet(
        table_path(tmp_path, "benchmark")
    )

    results = [with_conflicting_columns(table(spark, rows, SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, stored_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in results
    )
    assert filtered_ids == sorted([*range(60), 1, 102, 103, 104])
    assert (deduplicated_ids, decontaminated_ids, stored_ids) == (
        [*range(60), 104],
        [*range(60)],
        mixed_ids,
    )
    for source, share in (("aa", 1 / 6), ("bb", 2 / 6), ("cc", 3 / 6)):
        n_words = sum(
            len(words(row.text)) for row in results[4].collect() if row.source == source
        )
        assert abs(n_words / (60 * 1500) - share) < 0.01

    starts, token_counts = zip(*collect_sorted_rows(results[5], "start", "n_tokens"))
    assert list(starts) == [0, *accumulate(token_counts)][:-1]
    assert sum(open_token_store(spark, str(tmp_path / "store")).shard_sizes) == sum(
        token_counts
    )


def test_empty_tables(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(table_path(tmp_path, "documents"))
    table(spark, [], ITEMS_SCHEMA).write.parquet(table_path(tmp_path, "benchmark"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
