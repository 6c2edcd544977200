"""Query plans normally chosen only for large inputs give the same results on edge-case data.

Broadcast joins are disabled, every hot key is salted and every sort is range-partitioned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.jobs import merge
from cardsieve.operators import membership, ordering, requests, skew
from cardsieve.plans.catalog import all_queries, get_reference_sql
from tests.comparing import assert_same_table, run_duckdb_query

WITH_SQL = (
    "refresh_customer_risk",
    "browse_pages",
    "merge_reuploads",
    "merge_late_labels",
    "reupload_changes",
    "stream_label_match",
    "customer_spend_windows",
    "quarantine_bad_lines",
    "stream_ingest_uploads",
    "profile_uploads",
    "validate_uploads",
    "browse_counts",
    "browse_fraud_split",
    "number_all_rows",
    "numbered_by_time",
    "score_gains",
    "score_drift",
    "ranking_quality",
    "amount_stats_by_class",
    "known_terminal_fraud",
    "points_of_compromise",
    "unbacked_refunds",
)
WITHOUT_SQL = ("linked_fraud_groups", "unlabelled_anomaly_scores")


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_query(name):
        return all_queries()[name](session, odd_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 1)
        patch.setattr(requests, "MAX_UNSLICED_ROWS", 0)
        patch.setattr(skew, "MIN_HOT_ROWS", 1)
        patch.setattr(skew, "SAMPLED_SHARE", 1.0)
        patch.setattr(merge, "MAX_BROADCAST_IDS", 0)
        patch.setattr(membership, "MAX_BROADCAST_IDS", 0)
        return {name: pool.submit(run_query, name) for name in WITHOUT_SQL + WITH_SQL}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, odd_dir, name):
    assert_same_table(
        results[name].result(),
        run_duckdb_query(odd_dir, get_reference_sql(all_queries()[name])),
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_matches_small_data_plan(results, spark, odd_dir, name):
    assert_same_table(
        results[name].result(), all_queries()[name](spark, odd_dir).toArrow()
    )
