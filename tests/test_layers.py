"""Tests for silver-layer cleaning and the gold tables, using hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_rows
from tests.support import (
    assert_same_table,
    make_bronze_df,
    index_by_key,
    column,
    records,
    make_silver_df,
)
from touchledger.layers.silver import clean, deduplicate_impressions
from touchledger.layers.touchpoints import campaign_touchpoints
from touchledger.layers.user_journeys import journey_segments, user_journeys
from touchledger.operators import sequences


def at(*timestamps):
    return [{"timestamp": timestamp} for timestamp in timestamps]


def column_ordered_by_id(df, name):
    return column(df, name, "impression_id")


class TestCleaning:
    def test_days_and_hours_round_half_to_even(self, spark):
        assert column_ordered_by_id(
            make_silver_df(spark, *at(43200, 43201, 129600)), "day_number"
        ) == [0, 1, 2]
        silver_df = make_silver_df(
            spark, *at(1800, 5400, 19800, 41400, 81000, 81001, 84600)
        )
        assert column_ordered_by_id(silver_df, "hour_of_day") == [
            0,
            2,
            6,
            12,
            22,
            23,
            24,
        ]
        periods = [
            "night",
            "night",
            "morning",
            "afternoon",
            "evening",
            "night",
            "night",
        ]
        assert column_ordered_by_id(silver_df, "time_period") == periods

    def test_floor_bucketing_counts_completed_days_and_hours(self, spark):
        silver_df = clean(
            make_bronze_df(spark, *at(43201, 86399, 86400)), bucketing="floor"
        )
        assert column_ordered_by_id(silver_df, "day_number") == [0, 0, 1]
        assert column_ordered_by_id(silver_df, "hour_of_day") == [12, 23, 0]

    def test_drops_unbilled_rows_and_keeps_duplicates(self, spark):
        silver_df = make_silver_df(
            spark, {"cost": 0.0}, {"cost": -1.0}, {"cost": None}, {}, {}
        )
        assert column_ordered_by_id(silver_df, "impression_id") == [4, 5]

    def test_sentinel_values_become_null_except_cpo(self, spark):
        silver_df = make_silver_df(
            spark, {"attribution": 1, "cpo": -1.0, "uid": "-1"}, {}
        )
        attributed, unattributed = records(silver_df, "impression_id")
        assert [name for name, value in attributed.items() if value is None] == [
            "conversion_timestamp",
            "conversion_id",
            "click_pos",
            "click_nb",
            "time_since_last_click",
        ]
        assert (
            attributed["cost_per_order_actual"]
            == attributed["cost_per_order_predicted"]
            == -1
        )
        assert (
            unattributed["cost_per_order_actual"],
            unattributed["cost_per_order_predicted"],
        ) == (None, 0.25)

    def test_deduplicates_on_all_columns_except_id(self, spark):
        uids = [None, "", None, "-1", "a", "A", "a ", "a"]
        deduplicated_df = deduplicate_impressions(
            make_bronze_df(spark, *({"uid": uid} for uid in uids))
        )
        assert column_ordered_by_id(deduplicated_df, "impression_id") == [
            1,
            2,
            4,
            5,
            6,
            7,
        ]
        assert column_ordered_by_id(deduplicated_df, "copies") == [2, 1, 1, 2, 1, 1]


@pytest.fixture
def silver(spark):
    def make_conversion(conversion_id, timestamp):
        return {
            "conversion": 1,
            "conversion_id": conversion_id,
            "conversion_timestamp": timestamp,
        }

    return make_silver_df(
        spark,
        {
            "campaign": "A",
            "timestamp": 0,
            "click": 1,
            "click_pos": 0,
            **make_conversion("9", 100),
        },
        {
            "campaign": "B",
            "timestamp": 10,
            "attribution": 1,
            **make_conversion("10", 86_400),
        },
        {"campaign": "A", "timestamp": 10, "conversion_timestamp": 999_999},
        {"campaign": None, "timestamp": 259_200},
        {"uid": "once"},
        {"uid": None, "campaign": None},
        {"uid": None, "timestamp": 5},
    )


class TestJourneys:
    def test_aggregates_multi_touch_journey(self, silver, either_way):
        journey = index_by_key(user_journeys(silver), "uid")["u"]
        expected = {
            "campaign_sequence": "A|B|A",
            "click_sequence": "1|0|0|0",
            "time_gaps_seconds": "0|10|0|259190",
            "conversion_ids": "10|9",
            "conversion_timestamp": 86_400,
            "unique_campaigns": 2,
            "first_touch_campaign": "A",
            "last_touch_campaign": None,
            "avg_days_between_touches": 1.0,
            "actual_cpo_sum": 0.25,
            "user_acquisition_cost": 4.0,
        }
        assert {name: journey[name] for name in expected} == expected

    def test_handles_single_touch_and_null_uid(self, silver):
        journeys = index_by_key(user_journeys(silver), "uid")
        single_touch = journeys["once"]
        null_user = journeys[None]
        assert (
            single_touch["time_gaps_seconds"],
            single_touch["avg_days_between_touches"],
        ) == ("0", 0)
        assert (
            single_touch["conversion_ids"]
            is single_touch["user_acquisition_cost"]
            is None
        )
        assert (null_user["total_impressions"], null_user["time_gaps_seconds"]) == (
            2,
            None,
        )

    def test_segments_contain_all_touches_in_order(self, awkward, either_way):
        segments_by_uid = group_rows(
            records(journey_segments(awkward.silver, 7), "segment_no"), "uid"
        )
        journeys = group_rows(awkward.billed, "uid")
        assert segments_by_uid.keys() == journeys.keys()
        for uid, touches in journeys.items():
            chunks = [touches[start : start + 7] for start in range(0, len(touches), 7)]
            for segment_no, (segment, chunk) in enumerate(
                zip(segments_by_uid[uid], chunks, strict=True), 1
            ):
                assert segment["segment_no"] == segment_no
                assert segment["first_timestamp"] == chunk[0]["timestamp"]
                assert segment["click_sequence"] == "|".join(
                    str(row["click"]) for row in chunk
                )

    def test_concatenated_segments_match_full_sequences(self, awkward, either_way):
        segments_by_uid = group_rows(
            records(journey_segments(awkward.silver, 3), "segment_no"), "uid"
        )
        for uid, journey in index_by_key(user_journeys(awkward.silver), "uid").items():
            for name in ("campaign_sequence", "click_sequence", "time_gaps_seconds"):
                parts = [
                    segment[name]
                    for segment in segments_by_uid[uid]
                    if segment[name] is not None
                ]
                assert ("|".join(parts) if parts else None) == journey[name]

    def test_fails_fast_when_journey_exceeds_row_size_limit(
        self, awkward, tiny_slices, monkeypatch
    ):
        monkeypatch.setattr(sequences, "MAX_ROW_BYTES", 100)
        with pytest.raises(sequences.SequenceTooLongError, match="journey_segments"):
            user_journeys(awkward.silver)

    def test_single_segment_matches_full_journey(self, awkward):
        segments_df = journey_segments(awkward.silver, len(awkward.rows))
        assert_same_table(segments_df.drop("segment_no"), user_journeys(awkward.silver))


class TestTouchpoints:
    def test_computes_journey_positions_and_flags(self, silver, either_way):
        actual = (
            campaign_touchpoints(silver).orderBy("impression_id").toArrow().to_pydict()
        )
        assert actual["touchpoint_position"] == [1, 2, 3, 4, 1, 1, 2]
        assert actual["position_normalized"] == [0.25, 0.5, 0.75, 1, 1, 0.5, 1]
        assert actual["campaign_exposure_count"] == [1, 1, 2, 1, 1, 1, 1]
        assert actual["cross_channel_flag"] == [
            False,
            True,
            True,
            None,
            False,
            False,
            False,
        ]
        assert actual["days_until_conversion"][::3] == [1, -2, None]
        assert actual["user_has_platform_attribution"] == [True] * 4 + [False] * 3
        assert actual["is_first_click_in_sequence"] == [True] + [None] * 6

    def test_row_count_and_spend_reconcile_after_repartition(self, sample):
        repartitioned_df = sample.silver.repartition(13)
        touchpoint_totals_df = campaign_touchpoints(repartitioned_df).agg(
            F.count("*"),
            F.sum("cost"),
            F.count_if("is_first_touch"),
            F.count_if("is_last_touch"),
        )
        journey_totals_df = user_journeys(repartitioned_df).agg(
            F.sum("total_impressions"), F.sum("total_cost"), F.count("*"), F.count("*")
        )
        num_users = len(group_rows(sample.billed, "uid"))
        expected = [
            len(sample.billed),
            sum(row["cost"] for row in sample.billed),
            num_users,
            num_users,
        ]
        assert list(touchpoint_totals_df.first()) == pytest.approx(expected)
        assert list(journey_totals_df.first()) == pytest.approx(expected)
