"""Tests for apportionment and source mixing against iterative reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.apportionment import allocate_sainte_lague
from cardsieve.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from cardsieve.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_apportionment(votes, seats):
    allocations = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        quotients = [
            Fraction(count, 2 * allocated + 1)
            for count, allocated in zip(votes, allocations)
        ]
        allocations[quotients.index(max(quotients))] += 1
    return allocations


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows):
    sizes, allocated = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
    assert allocated == pytest.approx(targets, rel=0.02)


def test_apportionment_matches_reference(spark):
    rng = random.Random(9)
    elections = [([53_000, 24_000, 23_000], 7), ([0, 0], 3), ([5, 5, 5], 4), ([1], 0)]
    for _ in range(60):
        votes = rng.choices([0, 1, 3, 9, 40, 41, 5000], k=rng.randint(1, 12))
        elections.append((votes, rng.choice([1, 2, 5, 13, 400])))
    rows = [
        (election_id, *party, seats)
        for election_id, (votes, seats) in enumerate(elections)
        for party in enumerate(votes)
    ]
    parties = table(spark, rows, "election int, party int, votes bigint, seats bigint")
    quotas = allocate_sainte_lague(parties, ["election"], [F.col("party")])
    expected = [
        quota for election in elections for quota in reference_apportionment(*election)
    ]
    assert [row[2] for row in collect_sorted_rows(quotas)] == expected and expected[
        :3
    ] == [3, 2, 2]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(10)
    sources = ["hot"] * 8 + ["B", "a", "é", "😀", "～", None]
    rows = [(None, text, "tiny") for text in EDGE_CASE_TEXTS] + [(1, None, "blank")]
    rows += [
        (2, generate_text(rng, 40_000), "hot"),
        *[(3, generate_text(rng, 90), "a")] * 3,
    ]
    for doc_id in range(3, 400):
        rows.append(
            (doc_id, generate_text(rng, rng.randrange(200)), rng.choice(sources))
        )
    return with_conflicting_columns(table(spark, rows, SCHEMA)).withColumn(
        "n_chars", F.length("text")
    )


@pytest.fixture(scope="module")
def plan(documents):
    return materialize(plan_mix(documents, round_robin_weights([1, 2, 3])))


def test_sources_meet_capped_targets(documents, plan):
    assert plan.count() == documents.count()
    assert_meets_targets(plan.collect())


def test_mix_word_counts_match_plan(documents, plan):
    mixed = apply_mix(documents, plan)
    word_counts = Counter()
    assert mixed.dtypes == documents.dtypes
    for row in mixed.collect():
        word_counts[row.doc_id, row.source] += len(words(row.text))
        assert row.n_chars == len(row.text)
    planned = (
        plan.filter("taken > 0").groupBy("doc_id", "source").sum("taken").collect()
    )
    assert word_counts == {
        (doc_id, source): n_words for doc_id, source, n_words in planned
    }


def test_plan_depends_on_seed_but_not_partitioning(documents, plan, set_conf):
    set_conf("spark.sql.shuffle.partitions", 3)
    weight = round_robin_weights([1, 2, 3])
    expected = collect_sorted_rows(plan, "doc_id", "taken")
    assert (
        collect_sorted_rows(
            plan_mix(documents.repartition(5), weight), "doc_id", "taken"
        )
        == expected
    )
    assert (
        collect_sorted_rows(plan_mix(documents, weight, seed=1), "doc_id", "taken")
        != expected
    )


def test_named_weights_exclude_unlisted_sources(spark):
    documents = table(
        spark, [(1, "a b", "x"), (2, "c " * 20, "y"), (3, "d", None)], SCHEMA
    )
    plan = plan_mix(documents, weights_by_name({"x": 1, None: 5}))
    assert collect_sorted_rows(plan, "doc_id", "target", "taken") == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 3, 3),
    ]


def test_empty_table(spark):
    documents = table(spark, [], SCHEMA)
    assert (
        apply_mix(documents, plan_mix(documents, round_robin_weights([1]))).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect())
