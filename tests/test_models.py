"""Tests for the ML models: holdout accuracy, label leakage and convergence to the optimum."""

import json
import random
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.brute_force import (
    group_rows,
    drop_null_rows,
    mean_log_loss,
    roc_auc,
    shapley_of_game,
)
from tests.support import (
    index_by_key,
    column,
    make_impressions_with_ids,
    records,
    make_silver_df,
)
from touchledger.models import (
    classifier,
    effects,
    platform_credit,
    queries,
    response,
    sequence,
)
from touchledger.models.classifier import TRAINING_END
from touchledger.operators import newton


def high_cardinality_impressions() -> list[dict]:
    """Generate two impressions for each of 5,000 users across 2,500 campaigns."""
    rng = random.Random(0)
    rows = []
    for user in range(5000):
        outcome = (
            {"conversion": 1, "conversion_id": str(user)} if rng.random() < 0.3 else {}
        )
        for campaign in (user % 2500, rng.randrange(2500)):
            rows.append({"uid": str(user), "campaign": str(campaign), **outcome})
    return make_impressions_with_ids(rows)


@pytest.mark.parametrize("model", [effects, sequence])
def test_loss_function_unpickles_without_library_installed(model, tmp_path):
    command = [
        sys.executable,
        "-IB",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command, input=cloudpickle.dumps(model._log_loss), cwd=tmp_path, check=True
    )


class TestPredictions:
    @pytest.mark.parametrize(
        "query, outcome, least_auc",
        [
            (queries.click_model, "click", 0.62),
            (queries.conversion_model, "conversion", 0.58),
        ],
    )
    def test_scores_holdout_impressions(
        self, spark, sample, sample_data, tmp_path, query, outcome, least_auc
    ):
        scores_df = query(spark, str(sample_data / "sf0.01"), str(tmp_path))
        ids, labels, probs = scores_df.toArrow().to_pydict().values()
        holdout_rows = [
            row for row in sample.billed if row["timestamp"] >= TRAINING_END
        ]
        base_rate = np.mean(
            [row[outcome] for row in sample.billed if row["timestamp"] < TRAINING_END]
        )

        assert dict(zip(ids, labels)) == {
            row["impression_id"]: row[outcome] for row in holdout_rows
        }
        assert roc_auc(labels, probs) >= least_auc
        assert mean_log_loss(labels, probs) < mean_log_loss(labels, base_rate)
        evaluation = json.loads((tmp_path / "evaluation.json").read_text())
        assert evaluation["auc"] == pytest.approx(roc_auc(labels, probs))
        assert evaluation["log_loss"] == pytest.approx(mean_log_loss(labels, probs))

    def test_scores_holdout_paths(self, spark, sample, sample_data, tmp_path):
        scores_df = queries.attribution_label_model(
            spark, str(sample_data / "sf0.01"), str(tmp_path)
        )
        ids, labels, probs = scores_df.toArrow().to_pydict().values()
        paths = group_rows(
            drop_null_rows(sample.billed, "conversion_id"), "conversion_id"
        )
        assert dict(zip(ids, labels)) == {
            conversion_id: max(row["attribution"] for row in rows)
            for conversion_id, rows in paths.items()
            if rows[0]["timestamp"] >= TRAINING_END
        }
        assert roc_auc(labels, probs) >= 0.75
        predicted_positives = [
            label for label, prob in zip(labels, probs) if prob >= 0.5
        ]
        evaluation = json.loads((tmp_path / "evaluation.json").read_text())
        assert evaluation["precision_score"] == pytest.approx(
            np.mean(predicted_positives)
        )
        assert evaluation["recall_score"] == pytest.approx(
            sum(predicted_positives) / sum(labels)
        )

    @pytest.mark.parametrize(
        "score",
        [
            lambda silver_df: response.score_holdout_impressions(
                silver_df, "conversion"
            ),
            platform_credit.score_later_paths,
        ],
        ids=["impressions", "paths"],
    )
    def test_holdout_labels_do_not_leak(self, awkward, score):
        scores_df = score(awkward.silver)
        key_col, _, prob_col = scores_df.columns
        is_scored = F.col(key_col).isin(column(scores_df, key_col)).eqNullSafe(True)
        flipped_df = awkward.silver.withColumns(
            {name: F.col(name) != is_scored for name in ("conversion", "attribution")}
        )
        probs = column(scores_df, prob_col, key_col)
        assert probs and all(0 < prob < 1 for prob in probs)
        assert column(score(flipped_df), prob_col, key_col) == pytest.approx(
            probs, rel=1e-9
        )

    def test_repartitioning_training_data_does_not_change_scores(
        self, awkward, monkeypatch
    ):
        def predict_click_probs():
            scores_df = response.score_holdout_impressions(awkward.silver, "click")
            return column(scores_df, "click_probability", "impression_id")

        baseline_probs = predict_click_probs()
        monkeypatch.setattr(classifier, "MIN_TASK_ROWS", 200)
        assert predict_click_probs() == pytest.approx(baseline_probs)

    def test_categorical_encoding_has_no_collisions(self, spark):
        values = [None, "", *map(str, range(9998))]
        train_rows = [{"cat1": value, "click": i % 2} for i, value in enumerate(values)]
        holdout_rows = [
            {"cat1": value, "timestamp": TRAINING_END} for value in [*values, "unseen"]
        ]
        scores_df = response.score_holdout_impressions(
            make_silver_df(spark, *train_rows, *holdout_rows), "click"
        )
        *seen_probs, unseen_prob = column(
            scores_df, "click_probability", "impression_id"
        )
        assert max(seen_probs[::2]) < unseen_prob < min(seen_probs[1::2])

    def test_raises_when_fit_does_not_converge(self, awkward, monkeypatch):
        monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
        with pytest.raises(newton.ConvergenceError):
            response.score_holdout_impressions(awkward.silver, "click")

    @pytest.mark.parametrize("training", [[], [{"click": 0}] * 3, [{"click": 1}] * 3])
    def test_handles_empty_or_single_class_training_data(self, spark, training):
        silver_df = make_silver_df(
            spark, *training, {"timestamp": TRAINING_END, "campaign": None}
        )
        (prob,) = column(
            response.score_holdout_impressions(silver_df, "click"), "click_probability"
        )
        assert 0 < prob < 1


class TestCampaignEffects:
    def test_regularized_loss_gradient_is_zero(self, traffic):
        self.assert_at_the_minimum(traffic.silver, traffic.billed)

    def test_converges_with_high_cardinality_campaigns(self, spark):
        self.assert_at_the_minimum(
            make_silver_df(spark, *high_cardinality_impressions()),
            high_cardinality_impressions(),
        )

    def assert_at_the_minimum(self, silver_df, billed_rows):
        actual = index_by_key(effects.campaign_effects(silver_df), "campaign")
        user_groups = group_rows(
            drop_null_rows(billed_rows, "uid", "campaign"), "uid"
        ).values()
        campaign_sets = [{row["campaign"] for row in rows} for rows in user_groups]
        assert actual.keys() == set().union(*campaign_sets)
        features = np.array(
            [[name in campaigns for name in actual] for campaigns in campaign_sets],
            dtype=float,
        )
        labels = np.array(
            [max(row["conversion"] for row in rows) for rows in user_groups]
        )

        _, exposed, converters, odds_ratios, baseline_odds = zip(
            *(row.values() for row in actual.values())
        )
        residuals = (
            1 / (1 + np.exp(-features @ np.log(odds_ratios)) / baseline_odds[0])
            - labels
        )
        assert list(exposed) == list(features.sum(axis=0)) and list(converters) == list(
            labels @ features
        )
        assert (
            abs(residuals.sum()) < 1e-7
            and np.abs(residuals @ features + np.log(odds_ratios)).max() < 1e-7
        )

    def test_raises_when_fit_does_not_converge(self, awkward, monkeypatch):
        monkeypatch.setattr(newton, "MAX_STEPS", 1)
        with pytest.raises(newton.ConvergenceError):
            effects.campaign_effects(awkward.silver)

    def test_single_class_labels_yield_null_odds(self, spark):
        effects_df = effects.campaign_effects(
            make_silver_df(spark, {"uid": "a"}, {"uid": "b"})
        )
        assert tuple(effects_df.first()) == ("A", 2, 0, None, None)


class TestSequenceCredit:
    def test_generalizes_to_holdout_journeys(self, sample):
        journeys_df = sequence.encode(sample.silver)
        is_held_out = sequence.is_held_out(3)
        model = sequence.fit(journeys_df.where(~is_held_out))
        scores = (
            model.score_journeys(journeys_df.where(is_held_out)).toArrow().to_pydict()
        )
        labels = scores["converted"]
        probs = scores["conversion_probability"]
        assert roc_auc(labels, probs) >= 0.68
        assert mean_log_loss(labels, probs) < mean_log_loss(labels, np.mean(labels))

    def test_saves_holdout_scores_and_auc(self, spark, awkward, awkward_data, tmp_path):
        credits_df = queries.learned_sequence_credit(
            spark, str(awkward_data), str(tmp_path)
        )
        assert credits_df.count() == len(
            drop_null_rows(awkward.billed, "conversion_id")
        )
        scores = spark.read.parquet(str(tmp_path / "scores")).toArrow().to_pydict()
        expected = roc_auc(scores["converted"], scores["conversion_probability"])
        evaluation = json.loads((tmp_path / "evaluation.json").read_text())
        assert evaluation["auc"] == pytest.approx(expected)

    @pytest.mark.parametrize(
        "name, values", [("click", (0, 1)), ("campaign", ("A", "B"))]
    )
    def test_learns_touch_order(self, spark, name, values):
        """All users get the same two touches, but only one ordering leads to a conversion."""
        rows = [
            {
                "uid": str(user),
                "timestamp": step,
                name: values[step == user % 2],
                "conversion_id": str(user) if user % 2 else "-1",
            }
            for user in range(1000)
            for step in (0, 1)
        ]
        journeys_df = sequence.encode(make_silver_df(spark, *rows))
        scores_df = sequence.fit(journeys_df).score_journeys(journeys_df)
        by_outcome_df = scores_df.groupBy("converted").agg(
            F.avg("conversion_probability").alias("p")
        )
        unconverted_prob, converted_prob = column(by_outcome_df, "p", "converted")
        assert unconverted_prob < 0.1 and converted_prob > 0.9

    def test_learns_separate_weights_per_campaign(self, spark):
        model = sequence.fit(
            sequence.encode(make_silver_df(spark, *high_cardinality_impressions()))
        )
        factors = index_by_key(model.campaigns, "campaign")
        assert len(factors) == 2500
        for campaign, rows in group_rows(
            high_cardinality_impressions(), "campaign"
        ).items():
            if len(outcomes := {row["conversion"] for row in rows}) == 1:
                assert {factors[campaign]["factor_0"] > 1} == outcomes

    def test_credit_matches_shapley_values_of_predictions(self, spark, either_way):
        rng = random.Random(0)
        timestamps = [0, 0, 59, 60, 3600, 3660, 30_000, 90_000, 700_000]
        rows = make_impressions_with_ids(
            {
                "conversion_id": str(path_id),
                "timestamp": rng.choice(timestamps),
                "campaign": rng.choice(["A", "A", "B", "unseen", None]),
                "click": rng.randrange(2),
            }
            for path_id, length in enumerate([1, 2, 2, 3, 5, 7, 9])
            for _ in range(length)
        )
        factors_df = spark.createDataFrame(
            [("A", 0.5, 3.0, 1.5), ("B", 2.0, 0.25, 4.0)],
            "campaign string, factor_0 double, factor_1 double, factor_2 double",
        )
        model = sequence.SequenceModel(
            [rng.random() for _ in range(sequence.NUM_PATTERN_KINDS)], factors_df
        )

        paths = group_rows(rows, "conversion_id")
        coalitions = [
            coalition
            for touches in paths.values()
            for size in range(len(touches))
            for coalition in combinations(touches, size + 1)
        ]
        coalition_rows = [
            {**row, "conversion_id": str(i)}
            for i, coalition in enumerate(coalitions)
            for row in coalition
        ]
        games = {path_id: {} for path_id in paths}
        for score in records(
            model.score_journeys(
                sequence.encode(make_silver_df(spark, *coalition_rows))
            )
        ):
            coalition = coalitions[int(score["conversion_id"])]
            players = frozenset(row["impression_id"] for row in coalition)
            games[coalition[0]["conversion_id"]][players] = score[
                "expected_conversions"
            ]

        actual = index_by_key(
            model.credit(make_silver_df(spark, *rows)), "impression_id"
        )
        assert len(actual) == len(rows)
        for shapley_values in map(shapley_of_game, games.values()):
            total = sum(shapley_values.values())
            for impression_id, value in shapley_values.items():
                expected = [1 - np.exp(-total), total, value, value / total]
                assert list(actual[impression_id].values())[-4:] == pytest.approx(
                    expected, rel=1e-9
                )
