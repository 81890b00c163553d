"""Test that impression deduplication stays exact while unique rows skip the shuffle."""

import pytest

from tests.support import assert_same_table, make_bronze_df, index_by_key, run_sql
from touchledger.definitions import sql_definition
from touchledger.layers import silver
from touchledger.operators import screening


def test_only_duplicate_candidates_are_grouped(spark, monkeypatch):
    candidate_counts = []

    def screen_spy(*args):
        candidates_df, unique_df = screening.screen(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df, unique_df

    monkeypatch.setattr(silver, "screen", screen_spy)
    deduplicated_df = silver.deduplicate_impressions(
        make_bronze_df(spark, *({"timestamp": i % 995} for i in range(1000)))
    )
    assert (deduplicated_df.count(), candidate_counts) == (995, [10])


def test_keeps_distinct_rows_on_hash_collision(spark):
    rows = [
        {"cat1": None},
        {"cat2": None},
        {"cost": 0.0},
        {"cost": -0.0},
        {"cat1": None},
    ]
    rows_by_id = index_by_key(
        silver.deduplicate_impressions(make_bronze_df(spark, *rows)), "impression_id"
    )
    assert {
        impression_id: row["copies"] for impression_id, row in rows_by_id.items()
    } == {1: 2, 2: 1, 3: 2}


@pytest.mark.parametrize("words", [1, screening.SCREEN_WORDS])
def test_saturated_prefilter_does_not_change_result(
    awkward, awkward_data, monkeypatch, words
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", words)
    expected = run_sql(sql_definition("impression_content_dedup"), awkward_data)
    assert_same_table(silver.deduplicate_impressions(awkward.bronze), expected)
