"""Report tests on small inputs, with hand-computed results for ties, nulls and thresholds."""

import pytest

from tests.support import add_parquet_file, make_impression, make_impressions_with_ids
from touchledger.catalog import all_queries
from touchledger.functions.clock import DAY, HOUR

CLICK = {"click": 1}
CONVERTED = {"conversion": 1}
CREDITED = {"conversion": 1, "attribution": 1}
UNBILLED = {"cost": 0.0, "click": 1, **CREDITED}


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given impressions and return a set of rows, rounded to six decimals."""

    def run_query(query_name, rows, *columns):
        add_parquet_file(tmp_path, "impressions", make_impressions_with_ids(rows))
        result = (
            all_queries()[query_name](spark, str(tmp_path))
            .select(*columns or "*")
            .collect()
        )
        rounded = {
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in result
        }
        assert len(rounded) == len(result)
        return rounded

    return run_query


def path(conversion_id, campaigns, **overrides):
    """Build one touch per campaign letter, all with the same timestamp. Uppercase means clicked."""
    common_fields = {"conversion_id": conversion_id, **overrides}
    return [
        {"campaign": letter.upper(), "click": int(letter.isupper()), **common_fields}
        for letter in campaigns
    ]


class TestQuality:
    def test_preview_keeps_unbilled_rows_and_sentinels(self, report):
        rows = [
            {"impression_id": impression_id, "cost": None}
            for impression_id in (2**40, 9, 7, 5, 3, 1)
        ]
        actual = report("bronze_preview", rows, "impression_id", "cost", "click_pos")
        assert actual == {
            (impression_id, None, -1) for impression_id in (1, 3, 5, 7, 9)
        }

    def test_cpo_profile_treats_minus_one_as_regular_value(self, report):
        rows = [{"cpo": -1.0, "cost": 0.0}, {"cpo": 2.0, "timestamp": DAY + DAY // 2}]
        assert report("bronze_cpo_profile", rows) == {(1.5, None, 0.5, -1, 2)}

    def test_row_can_fail_multiple_checks(self, report):
        rows = [{"uid": None, **CREDITED}, {"uid": "", "attribution": 1}, UNBILLED]
        assert dict(report("silver_quality_checks", rows)) == {
            "Total Records": "2",
            "Records with NULL uid": "1",
            "Records with cost = 0": "0",
            "Conversions without clicks": "1",
            "Attributed conversions without clicks": "2",
            "Conversions without conversion_id": "1",
            "Attribution without conversion": "1",
        }

    def test_conversion_retained_on_another_day_is_not_counted_as_lost(self, report):
        rows = [
            {"conversion_id": "kept", "timestamp": DAY + DAY // 2},
            {"conversion_id": "kept", "timestamp": DAY // 2, **UNBILLED},
            {"conversion_id": "lost", "cost": 0.0},
            {"cost": -1.0},
            {"cost": None, "conversion_id": "lost"},
        ]
        assert report("silver_drop_ledger", rows) == {
            (2, "kept", 1, 0, 0, 0),
            (0, "zero_cost", 2, 1, 1, 1),
            (0, "negative_cost", 1, 0, 0, 0),
            (0, "null_cost", 1, 0, 0, 1),
        }

    def test_conversion_window_end_is_inclusive(self, report):
        rows = [
            {"conversion_id": "sound", "conversion_timestamp": 30 * DAY, **CONVERTED},
            {
                "conversion_id": "sound",
                "conversion_timestamp": 30 * DAY,
                "uid": None,
                **CONVERTED,
            },
            {
                "conversion_id": "late",
                "conversion_timestamp": 30 * DAY + 1,
                **CONVERTED,
            },
            {"conversion_id": "torn", "conversion_timestamp": 5, **UNBILLED},
            {"conversion_id": "torn", "uid": "U"},
        ]
        assert report("conversion_id_consistency", rows) == {
            ("late", 1, 1, 1, 0, 0, 1, False),
            ("torn", 2, 2, 1, 1, 1, 0, True),
        }

    def test_click_with_same_timestamp_is_not_a_prior_click(self, report):
        rows = [
            *path("1", "AA", click_pos=0, click_nb=2),
            {"timestamp": 7, "click_nb": 0},
        ]
        assert report("click_context_audit", rows) == {
            (2, "click_pos", 0, 1),
            (3, "click_nb", 0, -1),
            (3, "time_since_last_click", -1, 7),
        }

    def test_updating_touch_uid_renumbers_both_journeys(self, report, tmp_path):
        update = make_impression(update_id=1, batch_no=1, impression_id=1, uid="b")
        add_parquet_file(tmp_path, "impression_updates", [update])
        columns = "impression_id", "uid", "touchpoint_position", "total_journey_length"
        actual = report(
            "campaign_touchpoints_refresh", [{"uid": uid} for uid in "aabc"], *columns
        )
        assert actual == {
            (1, "b", 1, 2),
            (2, "a", 1, 1),
            (3, "b", 2, 2),
            (4, "c", 1, 1),
        }


class TestTrafficAndPrices:
    def test_overview_distinct_counts_use_exact_values_and_exclude_nulls(self, report):
        rows = [
            {"uid": "7", "conversion_id": "1", **CREDITED},
            {"uid": "07", "conversion_id": "1", **CONVERTED, **CLICK},
            {"uid": None, "campaign": None, "timestamp": 5 * DAY // 2},
            UNBILLED,
        ]
        assert report("dataset_overview", rows) == {
            (3, 2, 1, 0, 216_000, 2.5, 2, 1, 2, 1, 1)
        }

    def test_null_and_minus_one_are_separate_feature_values(self, report):
        actual = report(
            "context_feature_rates", [{"cat1": None, **CLICK}, {"cat1": "-1"}]
        )
        assert actual == {
            ("cat1", None, 1, 1, 0, 1, 100, 0),
            ("cat1", "-1", 1, 0, 0, 1, 0, 0),
            *((f"cat{i}", "x", 2, 1, 0, 2, 50, 0) for i in range(2, 10)),
        }

    def test_hour_of_day_rounds_half_to_even(self, report):
        rows = [{"timestamp": int(hour * HOUR)} for hour in (0.5, 5.5, 6.5, 22.5, 23.5)]
        actual = report(
            "hourly_performance", rows, "hour_of_day", "time_period", "impressions"
        )
        assert actual == {
            (0, "night", 1),
            (6, "morning", 2),
            (22, "evening", 1),
            (24, "night", 1),
        }

    def test_day_of_week_aggregates_across_weeks(self, report):
        rows = [
            CONVERTED,
            {"timestamp": 7 * DAY},
            {"timestamp": DAY},
            {"timestamp": DAY},
        ]
        assert report("day_of_week_effect", rows) == {
            (0, 2, 2, 1, 2, 1, 50, 2),
            (1, 1, 2, 0, 2, 2, 0, 0),
        }

    def test_attribution_determines_row_type_even_without_conversion(self, report):
        rows = [{"attribution": 1, "cpo": -1.0}, {**CREDITED, "cpo": 3.0}, CONVERTED]
        assert report("cpo_by_row_type", rows) == {
            ("Attributed (Actual CPO)", 1, 2, 1, 1, -1, 3, 2.828427),
            ("Converted but Not Attributed", 2, 1, None, 0.25, 0.25, 0.25, None),
        }

    def test_outcome_ignores_attribution_without_conversion(self, report):
        rows = [
            *({**CLICK, "cpo": cpo} for cpo in (-1.0, 1.0, 2.0, 10.0)),
            {"attribution": 1},
        ]
        assert report("cpo_by_outcome", rows) == {
            ("Click, No Conversion", 4, 3, 1.5, 1),
            ("No Click, No Conversion", 1, 0.25, 0.25, 1),
        }


class TestCampaigns:
    @pytest.mark.parametrize(
        "name, order",
        [
            ("campaign_cost_efficiency", ["10", "9", None, "mid", "dear"]),
            ("least_efficient_campaigns", ["dear", "mid", "10", "9", None]),
        ],
    )
    def test_efficiency_ranking_requires_ten_attributions(self, report, name, order):
        costs = {"9": 1.0, None: 1.0, "10": 1.0, "mid": 2.0, "dear": 3.0}
        rows = [
            {"campaign": campaign, "cost": cost, **CREDITED}
            for campaign, cost in costs.items()
        ] * 10
        rows += [{"campaign": "unproven", **CREDITED}] * 9
        bins = {1.0: 0, 2.0: 25, 3.0: 49}
        assert report(name, rows, "campaign_rank", "campaign", "cpa", "cpa_bin") == {
            (rank, campaign, costs[campaign], bins[costs[campaign]])
            for rank, campaign in enumerate(order, 1)
        }

    def test_attribution_rate_can_exceed_100_percent(self, report):
        rows = [CREDITED] * 10 + [{"attribution": 1, **CLICK}] * 10
        rows += [{"campaign": "few", **CREDITED}] * 9 + [
            {"campaign": None, **CONVERTED}
        ] * 10
        assert report("campaign_attribution_rates", rows) == {
            ("A", 1, 20, 10, 20, 200, 50),
            (None, 2, 10, 10, 0, 0, 0),
        }

    def test_tied_conversion_rates_share_rank(self, report):
        rows = [
            *path("1", "Aa", **CREDITED),
            {"campaign": None, "uid": None, **CONVERTED},
        ]
        assert report("campaign_conversion_ranking", [*rows, {"campaign": "C"}]) == {
            ("A", 1, 2, 1, 1, 2, 2, 1, 2, 100, 2, 1),
            (None, 1, 1, 0, 0, 1, 0, 0, 1, 100, None, None),
            ("C", 3, 1, 1, 0, 0, 0, 0, 1, 0, None, None),
        }

    @pytest.mark.parametrize("dearest, is_outlier", [(7.0, False), (7.5, True)])
    def test_outlier_fence_and_quartile_bounds_are_inclusive(
        self, report, dearest, is_outlier
    ):
        costs = dict(zip("ABCDE", (1.0, 2.0, 3.0, 4.0, dearest)))
        rows = [
            {"campaign": campaign, "cost": cost} for campaign, cost in costs.items()
        ]
        columns = "campaign", "spend_tier", "cpm_fence", "is_cpm_outlier"
        assert report("campaign_spend_outliers", rows, *columns) == {
            ("A", "low", 7000, False),
            *((campaign, "mid", 7000, False) for campaign in "BCD"),
            ("E", "high", 7000, is_outlier),
        }

    def test_cost_deciles_break_ties_by_id(self, report):
        actual = report(
            "campaign_cost_deciles", [{"cost": 2.0}, CREDITED, {}], "decile", "cpa"
        )
        assert actual == {(1, 1), (4, None), (7, None)}


class TestJourneys:
    def test_null_uids_are_grouped_as_one_user(self, report):
        rows = [
            {"uid": None, **CLICK},
            {"uid": None, **CONVERTED},
            {"attribution": 1},
            UNBILLED,
        ]
        assert report("user_touch_totals", rows) == {
            (None, 2, 1, True, False, 2),
            ("u", 1, 0, False, True, 1),
        }

    def test_histogram_excludes_journeys_over_twenty_touches(self, report):
        rows = (
            [{"uid": "in"}] * 19 + [{"uid": "in", **CREDITED}] + [{"uid": "out"}] * 21
        )
        assert report("journey_length_histogram", rows) == {(20, True, 1, 1, 0, 20)}

    def test_single_touch_attribution_rate_is_null_without_conversions(self, report):
        rows = [
            CREDITED,
            {},
            {"uid": "a", "attribution": 1},
            {"uid": "b"},
            {"uid": None},
        ]
        assert report("single_vs_multi_touch", rows) == {
            ("Multi-Touch", 1, 1, 1, 100, 100, 25, 100),
            ("Single-Touch", 3, 0, 1, 0, None, 75, 0),
        }

    def test_diversity_counts_non_null_campaigns_capped_at_four(self, report):
        rows = [
            {"campaign": None},
            *path("-1", "abcd", uid="4"),
            *path("-1", "aa", uid="1"),
        ]
        rows += path("1", "abcde", uid="5", **CONVERTED)
        assert report("conversion_by_campaign_diversity", rows) == {
            ("0", 1, 0, 0, 0),
            ("1", 1, 0, 0, 0),
            ("4+", 2, 1, 50, 100),
        }

    def test_exposure_number_is_capped_at_twenty(self, report):
        rows = [
            {"timestamp": 9, **CLICK},
            *[{}] * 21,
            {"uid": None},
            {"campaign": None},
        ]
        actual = report(
            "exposure_frequency_response", rows, "exposure", "impressions", "clicks"
        )
        assert actual == {*((exposure, 1, 0) for exposure in range(1, 20)), (20, 3, 1)}

    def test_transitions_skip_touches_with_null_campaign(self, report):
        touches = [("A", 0), ("A", 2), (None, 3), ("B", 12)]
        rows = [
            {"campaign": campaign, "timestamp": ts, **CONVERTED}
            for campaign, ts in touches
        ]
        assert report("campaign_transitions", rows) == {
            ("A", "A", 1, 1, 0.5, 2, 1),
            ("A", "B", 1, 1, 0.5, 10, 1),
        }


class TestAttribution:
    def test_five_percent_clickless_conversions_are_not_flagged(self, report):
        rows = [{**CONVERTED, **CLICK}] * 19 + [CREDITED, {"attribution": 1, **CLICK}]
        assert report("attribution_summary", rows) == {
            (20, 2, 10, 19, 1, 1, 1, 5, False)
        }

    def test_click_position_bucket_depends_only_on_click_pos(self, report):
        rows = [
            CLICK,
            *({"click_pos": position, **CREDITED} for position in (0, 2, 3, -2, 4)),
        ]
        assert report("attribution_by_click_position", rows) == {
            ("No Click", 0, 1, 0, 0, None),
            ("First Click", 1, 1, 1, 1, 100),
            ("3rd-4th Click", 3, 3, 3, 3, 100),
            ("5+ Clicks", 4, 1, 1, 1, 100),
        }

    def test_last_path_length_bucket_starts_at_eleven(self, report):
        rows = [
            *path("ten", "a" * 10),
            *path("more", "a" * 10),
            *path("more", "a", **CREDITED),
        ]
        assert report("attribution_by_path_length", rows) == {
            ("6-10", 5, 1, 0, 0),
            ("10+", 6, 1, 1, 100),
        }

    def test_half_credit_on_clicks_is_a_positive_prediction(self, report):
        rows = [*path("credited", "aaB", **CREDITED), *path("not", "Aa")]
        assert report("attribution_model_agreement", rows) == {
            ("first_touch", 0, 1, 1, 0, 0, 0, 0, 0),
            ("last_touch", 1, 0, 0, 1, 1, 1, 1, 1),
            ("linear", 0, 1, 1, 0, 0, 0, 0, 0),
            ("shapley", 1, 1, 0, 0, 0.5, 1, 0.666667, 0.5),
        }

    def test_cpa_includes_spend_outside_conversion_paths(self, report):
        rows = [
            *path("1", "aaa"),
            *path("1", "b", cpo=2.0, **CREDITED),
            *path("-1", "aaa"),
        ]
        assert report("campaign_cpa_by_model", rows) == {
            ("A", "first_touch", 6, 1, 6, None, None),
            ("A", "last_touch", 6, 0, None, None, None),
            ("A", "linear", 6, 0.75, 8, None, None),
            ("A", "shapley", 6, 0.5, 12, None, None),
            ("B", "first_touch", 1, 0, None, 2, None),
            ("B", "last_touch", 1, 1, 1, 2, 100),
            ("B", "linear", 1, 0.25, 4, 2, -50),
            ("B", "shapley", 1, 0.5, 2, 2, 0),
        }

    def test_undervalued_campaigns_use_only_attributed_paths(self, report):
        rows = [
            *path("1", "Abbc", **CREDITED),
            *path("2", "bc", **CREDITED),
            *path("3", "bdA"),
        ]
        assert report("undervalued_campaigns", rows) == {
            ("B", 0, 0.833333, 0.833333, 3, 0.666667)
        }
