"""Test error bounds of sketches and confidence intervals, and optimality of budget allocation."""

from math import ceil

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import group_rows, drop_null_rows
from tests.support import (
    assert_same_table,
    index_by_key,
    column,
    make_impression,
    records,
    run_sql,
    make_silver_df,
)
from touchledger.campaigns import audience, budget, spend, uncertainty
from touchledger.catalog import all_queries
from touchledger.definitions import expand_references, has_definition
from touchledger.quality.profiles import estimate_cardinalities


def test_cardinalities_are_within_five_percent(traffic):
    estimates = index_by_key(estimate_cardinalities(traffic.bronze), "column_name")
    assert len(estimates) == 12
    for name, estimate in estimates.items():
        missing_values = (None, "-1") if name == "conversion_id" else (None,)
        values = [row[name] for row in traffic.rows if row[name] not in missing_values]
        assert estimate["missing_rows"] == len(traffic.rows) - len(values)
        assert estimate["approx_distinct"] == pytest.approx(len(set(values)), rel=0.05)


def test_reach_is_within_five_percent(traffic):
    rows = [{**row, "day": round(row["timestamp"] / 86400)} for row in traffic.billed]
    rows_by_campaign_day = dict(
        group_rows(drop_null_rows(rows, "uid"), "campaign", "day")
    )
    estimates = index_by_key(
        audience.rolling_reach(traffic.silver), "campaign", "day_number"
    )
    assert estimates.keys() == rows_by_campaign_day.keys()
    for (campaign, day), estimate in estimates.items():
        assert estimate["impressions"] == len(rows_by_campaign_day[campaign, day])
        for name, start_day in (
            ("reach_day", day),
            ("reach_week", day - 6),
            ("reach_to_date", 0),
        ):
            window = [
                rows_by_campaign_day.get((campaign, window_day), [])
                for window_day in range(start_day, day + 1)
            ]
            users = {row["uid"] for daily_rows in window for row in daily_rows}
            assert estimate[name] == pytest.approx(len(users), rel=0.05)


def test_price_quantile_rank_error_is_within_half_a_percent(traffic):
    rows_by_campaign = group_rows(traffic.billed, "campaign")
    estimates = index_by_key(
        spend.estimate_price_quantiles(traffic.silver), "campaign", "measure"
    )
    assert len(estimates) == 2 * len(rows_by_campaign)
    for (campaign, measure), estimate in estimates.items():
        values = np.array([row[measure] for row in rows_by_campaign[campaign]])
        exact_stats = [
            estimate[name] for name in ("impressions", "min_value", "max_value")
        ]
        assert exact_stats == [len(values), values.min(), values.max()]
        for name, quantile in spend.PRICE_QUANTILES.items():
            assert (values < estimate[name]).sum() <= (quantile + 0.005) * len(
                values
            ) + 1
            assert (values <= estimate[name]).sum() >= (quantile - 0.005) * len(
                values
            ) - 1


class TestCpaIntervals:
    def check(self, silver_df, rows):
        """Compare intervals with a user-level bootstrap and return (mismatch count, campaign count)."""
        intervals = index_by_key(uncertainty.cpa_intervals(silver_df), "campaign")
        rng, n_mismatches = np.random.default_rng(1), 0
        for campaign, campaign_rows in group_rows(
            drop_null_rows(rows, "uid", "campaign"), "campaign"
        ).items():
            users = group_rows(campaign_rows, "uid").values()
            costs = np.array(
                [sum(row["cost"] for row in user_rows) for user_rows in users]
            )
            attributions = np.array(
                [sum(row["attribution"] for row in user_rows) for user_rows in users]
            )
            assert (campaign in intervals) == ((attributions > 0).sum() >= 5)
            if campaign in intervals:
                _, *counts, cpa, low, high = intervals[campaign].values()
                assert counts == [len(users), (attributions > 0).sum()]
                assert cpa == pytest.approx(costs.sum() / attributions.sum())
                resamples = (
                    rng.integers(len(users), size=len(users)) for _ in range(3000)
                )
                bootstrap_cpas = [
                    costs[indices].sum() / max(attributions[indices].sum(), 1e-9)
                    for indices in resamples
                ]
                bounds = np.percentile(bootstrap_cpas, [0.5, 6, 94, 99.5])
                n_mismatches += not (
                    bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
                )
        return n_mismatches, len(intervals)

    def test_matches_user_level_bootstrap(self, traffic):
        n_mismatches, n_campaigns = self.check(traffic.silver, traffic.billed)
        assert n_campaigns > 5 and n_mismatches <= ceil(0.05 * n_campaigns)

    def test_matches_bootstrap_when_users_far_outnumber_buckets(self, spark):
        rng = np.random.default_rng(2)
        rows = [
            make_impression(
                uid=str(uid), cost=rng.exponential(), attribution=int(uid < 600)
            )
            for uid in rng.integers(15_000, size=30_000)
        ]
        assert self.check(make_silver_df(spark, *rows), rows) == (0, 1)

    def test_is_independent_of_partitioning(self, awkward):
        repartitioned_intervals_df = uncertainty.cpa_intervals(
            awkward.silver.repartition(5)
        )
        assert_same_table(
            repartitioned_intervals_df, uncertainty.cpa_intervals(awkward.silver)
        )


class TestBudget:
    def test_response_curves_match_reference_sql(self, awkward, awkward_data):
        curves_sql = """
            select
                campaign,
                total_cost as spend,
                coalesce(credit, 0) as credit,
                least(greatest(coalesce(elasticity, 0.5), 0.1), 0.9) as response_exponent
            from (${campaign_totals})
            left join (${campaign_diminishing_returns}) using (campaign)
            left join (
                select campaign, sum(linear_credit) as credit
                from (${gold_attributed_conversions})
                group by campaign
            ) using (campaign)
            where campaign is not null
        """
        expected = run_sql(expand_references(curves_sql), awkward_data)
        assert_same_table(budget.response_curves(awkward.silver), expected)

    def test_allocation_is_optimal_within_constraints(self, traffic):
        plan = (
            budget.reallocate_budget(budget.response_curves(traffic.silver))
            .toArrow()
            .to_pandas()
        )
        spend_ratio = plan.new_spend / plan.spend
        assert plan.new_spend.sum() == pytest.approx(plan.spend.sum(), rel=1e-11)
        assert spend_ratio.between(0.5 - 1e-12, 2 + 1e-12).all()
        assert (spend_ratio[plan.credit == 0] == 1).all()
        expected = plan.credit * spend_ratio**plan.response_exponent
        assert list(plan.expected_conversions) == pytest.approx(list(expected))

        marginal_return = (plan.response_exponent * expected / plan.new_spend)[
            plan.credit > 0
        ]
        assert marginal_return[spend_ratio < 2 - 1e-9].max() <= marginal_return[
            spend_ratio > 0.5 + 1e-9
        ].min() * (1 + 1e-9)

    def test_spend_is_proportional_to_squared_credit_for_sqrt_response(self, spark):
        curves = {
            "spend": [25.0, 25.0],
            "credit": [3.0, 4.0],
            "response_exponent": [0.5, 0.5],
        }
        plan_df = budget.reallocate_budget(spark.createDataFrame(pa.table(curves)))
        assert column(plan_df, "new_spend", "credit") == pytest.approx([18, 32])


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if not has_definition(name)]
)
def test_queries_without_sql_definition_handle_empty_input(spark, empty_data, name):
    rows = records(all_queries()[name](spark, str(empty_data)))
    if name == "approx_column_cardinality":
        assert [(row["missing_rows"], row["approx_distinct"]) for row in rows] == [
            (0, 0)
        ] * 12
    else:
        assert rows == []
