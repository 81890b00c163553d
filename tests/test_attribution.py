"""Test attribution models that cannot be expressed in SQL against brute-force references."""

from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import group_rows, drop_null_rows
from tests.support import (
    assert_same_table,
    index_by_key,
    column,
    records,
    make_silver_df,
)
from touchledger.attribution import cooperation, decay, markov, rules


def test_rule_based_credits_sum_to_one_per_path(awkward):
    credit_sums = [F.sum(f"{model}_credit").alias(model) for model in rules.MODELS]
    path_totals_df = (
        rules.attributed_conversions(awkward.silver)
        .groupBy("conversion_id")
        .agg(*credit_sums)
    )
    for row in records(path_totals_df.drop("conversion_id")):
        assert list(row.values()) == pytest.approx([1] * 4)


def test_time_decay_is_invariant_to_timestamp_shift(awkward):
    shifted_df = awkward.silver.withColumn(
        "timestamp", F.col("timestamp") + 1_700_000_000_123
    )
    assert_same_table(
        rules.time_decay_credit(shifted_df), rules.time_decay_credit(awkward.silver)
    )


def test_shapley_credit_matches_brute_force(traffic):
    rows_with_campaign = drop_null_rows(traffic.billed, "campaign")
    conversion_rates = {
        campaign: len(drop_null_rows(rows, "conversion_id")) / len(rows)
        for campaign, rows in group_rows(rows_with_campaign, "campaign").items()
    }
    path_counts, credits = Counter(), Counter()
    for rows in group_rows(
        drop_null_rows(rows_with_campaign, "conversion_id"), "conversion_id"
    ).values():
        path_campaigns = list(group_rows(rows, "campaign"))
        shapley_values = brute_force.shapley_by_coalition_size(
            [conversion_rates[campaign] for campaign in path_campaigns]
        )
        path_counts.update(path_campaigns)
        credits.update(
            {
                campaign: value / sum(shapley_values)
                for campaign, value in zip(path_campaigns, shapley_values)
            }
        )

    actual = index_by_key(cooperation.shapley_credit(traffic.silver), "campaign")
    assert actual.keys() == path_counts.keys()
    for campaign, row in actual.items():
        expected = [
            path_counts[campaign],
            conversion_rates[campaign],
            credits[campaign],
        ]
        assert list(row.values())[1:] == pytest.approx(expected, rel=1e-8)


class TestMarkovRemoval:
    @pytest.mark.parametrize("tile_size", [8, 1024])
    def test_matches_brute_force_removal_effects(self, awkward, tiny_slices, tile_size):
        rows = drop_null_rows(awkward.billed, "uid", "campaign")
        journeys = group_rows(rows, "uid", "conversion_id")
        base_probability = brute_force.markov_conversion_probability(journeys)
        effects = {
            campaign: 1
            - brute_force.markov_conversion_probability(journeys, campaign)
            / base_probability
            for campaign in group_rows(rows, "campaign")
        }
        credit_scale = sum(
            conversion_id is not None for _, conversion_id in journeys
        ) / sum(effects.values())

        actual = index_by_key(
            markov.removal_effect_credit(awkward.silver, tile_size), "campaign"
        )
        assert actual.keys() == effects.keys()
        for campaign, effect in effects.items():
            expected = [base_probability, effect, effect * credit_scale]
            assert list(actual[campaign].values())[1:] == pytest.approx(
                expected, rel=1e-9
            )

    def test_campaigns_that_cannot_reach_conversion_have_zero_effect(self, spark):
        non_converting_rows = [
            {"uid": "lost", "campaign": campaign} for campaign in "ABCBCCB"
        ]
        silver_df = make_silver_df(spark, {"conversion_id": "1"}, *non_converting_rows)
        effects = column(
            markov.removal_effect_credit(silver_df), "removal_effect", "campaign"
        )
        assert effects == [pytest.approx(1), 0, 0]

    def test_returns_zeros_without_conversions(self, spark):
        assert tuple(
            markov.removal_effect_credit(make_silver_df(spark, {}, {})).first()
        ) == ("A", 0, 0, 0)


class TestDecayFit:
    def test_matches_unbinned_maximum_likelihood_fit(self, traffic):
        clicks = [
            row
            for row in drop_null_rows(traffic.billed, "conversion_id")
            if row["click"]
        ]
        last_clicks = [
            rows[-1] for rows in group_rows(clicks, "conversion_id").values()
        ]
        observed_rows = [
            row for row in last_clicks if row["conversion_timestamp"] > row["timestamp"]
        ]
        self.check(traffic.silver, drop_null_rows(observed_rows, "campaign"))

    def test_stays_exact_when_many_delays_share_a_bin(self, spark):
        rng = np.random.default_rng(0)
        rows = [
            {
                "campaign": "A",
                "click": 1,
                "timestamp": 0,
                "conversion_id": str(i),
                "conversion_timestamp": int(delay),
                "attribution": int(rng.random() < np.exp(-delay / 400_000)),
            }
            for i, delay in enumerate(rng.integers(500_000, 900_000, 20_000))
        ]
        self.check(make_silver_df(spark, *rows), rows)

    def check(self, silver_df, observed_rows):
        actual = index_by_key(decay.fit_decay(silver_df), "campaign")
        rows_by_campaign = group_rows(observed_rows, "campaign")
        assert actual.keys() == rows_by_campaign.keys()
        for campaign, rows in rows_by_campaign.items():
            delays = np.array(
                [row["conversion_timestamp"] - row["timestamp"] for row in rows]
            )
            is_attributed = np.array([row["attribution"] == 1 for row in rows])
            rate = self.most_likely_rate(delays / 86400, is_attributed)
            _, n_observations, n_attributed, *fit = actual[campaign].values()
            assert (n_observations, n_attributed) == (len(rows), is_attributed.sum())
            assert fit == (
                pytest.approx([rate, log(2) / rate], rel=1e-9) if rate else [rate, None]
            )

    def most_likely_rate(self, delay_days, is_attributed):
        def log_likelihood_gradient(rate):
            probabilities = np.exp(-rate * delay_days)
            return np.where(
                is_attributed,
                -delay_days,
                delay_days * probabilities / -np.expm1(-rate * delay_days),
            ).sum()

        if is_attributed.all() or not is_attributed.any():
            return 0 if is_attributed.all() else None
        return brute_force.find_decreasing_root(log_likelihood_gradient, 0, 1e9)
