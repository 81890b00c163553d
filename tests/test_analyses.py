"""Test analysis thresholds, boundary conditions and verdicts against hand-computed results."""

import pytest

from tests.brute_force import group_rows, drop_null_rows
from tests.support import make_bronze_df, column, make_df, records, make_silver_df
from touchledger.attribution import baseline
from touchledger.campaigns import audience, performance, returns
from touchledger.journeys import paths, waits
from touchledger.pricing import bidding, distribution
from touchledger.quality import audits
from touchledger.traffic import rhythm


def collect_tuples(df, *order_by):
    return [tuple(row.values()) for row in records(df, *order_by)]


def test_day_with_only_unbilled_rows_is_reported_missing(spark):
    cost_by_day = {1: 1.0, 2: 0.0, 3: 1.0}
    silver_df = make_silver_df(
        spark,
        *({"timestamp": day * 86_400, "cost": cost_by_day[day]} for day in cost_by_day),
    )
    assert collect_tuples(rhythm.days_without_traffic(silver_df)) == [(0,), (2,)]


class TestPricing:
    def test_histogram_bins_include_lower_bound(self, spark):
        values = (-1.0, 0.0, 0.0179, 0.018, 0.5999999999999, 0.6)
        histogram_df = distribution.histogram(
            make_silver_df(spark, *({"cpo": cpo} for cpo in values))
        )
        assert column(histogram_df, "bin_no", "bin_no") == [-1, 0, 2, 3, 99]

    @pytest.mark.parametrize(
        "high, verdict", [(0.25, "campaign_level"), (0.5, "impression_level")]
    )
    def test_cpo_is_impression_level_only_if_it_varies_in_most_campaigns(
        self, spark, high, verdict
    ):
        prices = [("A", 0.25), ("A", 0.75), ("B", 0.25), ("B", high)]
        silver_df = make_silver_df(
            spark, *({"campaign": campaign, "cpo": cpo} for campaign, cpo in prices)
        )
        assert (
            distribution.variability(silver_df, more_rows_than=1).first().verdict
            == verdict
        )

    @pytest.mark.parametrize(
        "cpo, expected", [(3.0, (50, "conservative")), (2.0, (0, "aggressive"))]
    )
    def test_bidding_is_conservative_only_when_cpo_exceeds_actual_cost(
        self, spark, cpo, expected
    ):
        silver_df = make_silver_df(spark, {"attribution": 1, "cpo": cpo}, {})
        assert tuple(bidding.bidding_gap(silver_df).first())[-2:] == expected

    def test_correlation_is_null_for_constant_column(self, spark):
        silver_df = make_silver_df(spark, {"cpo": 0.1, "click": 1}, {"cpo": 0.3})
        actual = bidding.correlations(silver_df).first()
        assert list(actual) == [None, None, pytest.approx(-1), None, None]


class TestCampaigns:
    def test_volume_thresholds_are_exclusive(self, spark):
        silver_df = make_silver_df(
            spark, *({"campaign": campaign} for campaign in "ABBCCC")
        )
        assert column(
            performance.most_attributed(silver_df, more_rows_than=2), "campaign"
        ) == ["C"]
        assert collect_tuples(
            performance.find_low_volume_campaigns(silver_df, fewer_rows_than=2)
        ) == [("A", 1, 1)]

    def test_revenue_is_attributed_once_to_last_touch(self, spark):
        touchpoints = [
            {"campaign": campaign, "conversion_id": "o"} for campaign in ("A", None)
        ]
        order = {"conversion_id": "o", "uid": "u", "order_timestamp": 5, "revenue": 6.0}
        orders_df = make_df(spark, "conversion_orders", [order, order])
        assert collect_tuples(
            returns.return_on_ad_spend(make_silver_df(spark, *touchpoints), orders_df),
            "campaign",
        ) == [
            (None, 1, 1, 6, 6, 5, True, 3),
            ("A", 1, 0, 0, 0, -1, False, 3),
        ]

    def test_elasticity_is_half_when_conversions_scale_with_sqrt_of_spend(self, spark):
        rows = [
            {"timestamp": count * 86_400, "conversion": 1, "cost": float(count)}
            for count in (1, 2, 3)
            for _ in range(count)
        ]
        fit = returns.spend_elasticity(make_silver_df(spark, *rows)).first()
        assert (fit.elasticity, fit.diminishing) == (pytest.approx(0.5), True)

    def test_audience_overlap_counts_distinct_users(self, spark):
        exposures = [
            ("a", "9"),
            ("a", "9"),
            ("a", "10"),
            ("b", "9"),
            (None, "10"),
            (None, "9"),
        ]
        rows = [
            {"uid": uid, "campaign": campaign, "conversion": 1}
            for uid, campaign in exposures
        ]
        assert collect_tuples(
            audience.audience_overlap(make_silver_df(spark, *rows))
        ) == [("10", "9", 1, 2, 1, 0.5, 1)]


class TestPathsAndWaits:
    def test_patterns_collapse_consecutive_repeats_across_null_campaigns(
        self, spark, either_way
    ):
        campaigns = ["A", "A", None, "A", "B", "B", "A"]
        silver_df = make_silver_df(
            spark,
            *({"campaign": campaign, "conversion_id": "o"} for campaign in campaigns),
        )
        assert collect_tuples(paths.common_patterns(silver_df)) == [
            ("A -> B -> A", 1, 1, 0, 6, 100)
        ]

    def test_sample_returns_first_complete_paths_in_lexicographic_order(self, spark):
        silver_df = make_silver_df(
            spark,
            *(
                {"conversion_id": conversion_id}
                for conversion_id in ("9", "10", "8", "10")
            ),
        )
        sample_df = paths.sample_paths(silver_df, count=2).select(
            "conversion_id", "journey_path"
        )
        assert collect_tuples(sample_df, "conversion_id") == [
            ("10", "A -> A"),
            ("8", "A"),
        ]

    def test_segments_concatenate_to_full_path(self, awkward, either_way):
        with_campaign_df = awkward.silver.where("campaign is not null")
        segments = records(
            paths.conversion_paths(with_campaign_df, touches_per_segment=5),
            "segment_no",
        )
        touchpoints = drop_null_rows(awkward.billed, "conversion_id", "campaign")

        def concat_paths(rows, column_name):
            groups = group_rows(rows, "conversion_id").items()
            return {
                conversion_id: " -> ".join(row[column_name] for row in group)
                for conversion_id, group in groups
            }

        assert max(row["touchpoints_in_path"] for row in segments) == 5
        assert concat_paths(segments, "journey_path") == concat_paths(
            touchpoints, "campaign"
        )

    def test_conversion_lag_upper_bounds_are_inclusive(self, spark):
        rows = [
            {
                "uid": str(lag),
                "timestamp": 10,
                "conversion": 1,
                "conversion_timestamp": 10 + lag,
            }
            for lag in (-5, 3600, 3601, 604_800, 604_801)
        ]
        silver_df = make_silver_df(spark, *rows)
        assert collect_tuples(waits.conversion_lag_windows(silver_df)) == [
            ("0-1 hours", 1, 2, 40),
            ("1-6 hours", 2, 1, 20),
            ("3-7 days", 5, 1, 20),
            ("7+ days", 6, 1, 20),
        ]
        histogram_df = waits.conversion_lag_histogram(silver_df).select(
            "bin_no", "users"
        )
        assert collect_tuples(histogram_df, "bin_no") == [(-1, 1), (0, 2), (49, 1)]

    @pytest.mark.parametrize(
        "flags, verdict",
        [("101", "last_touch"), ("100", "first_touch"), ("010", "other")],
    )
    def test_detects_first_or_last_touch_attribution_bias(self, spark, flags, verdict):
        rows = [{"conversion_id": "o", "attribution": int(flag)} for flag in flags]
        rates_df = baseline.attribution_rate_by_journey_position(
            make_silver_df(spark, *rows)
        )
        assert column(rates_df, "verdict") == [verdict] * 3


def test_label_window_spans_30_days_to_one_second_before_order(spark):
    order = {
        "conversion_id": "o",
        "uid": "u",
        "order_timestamp": 2_592_001,
        "revenue": None,
    }
    bronze_df = make_bronze_df(
        spark, *({"timestamp": timestamp} for timestamp in (0, 1, 2_592_000, 2_592_001))
    )
    mislabelled_df = audits.find_mislabelled_conversions(
        bronze_df, make_df(spark, "conversion_orders", [order])
    )
    assert column(mislabelled_df, "timestamp", "timestamp") == [1, 2_592_000]
