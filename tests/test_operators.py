"""Test the generic operators against plain Python references, with and without key slicing."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import shapley_by_coalitions
from tests.support import index_by_key, column, records
from touchledger.operators import joins, newton, reports
from touchledger.operators.asof import with_nearest_event
from touchledger.operators.distributions import area_under_roc, describe
from touchledger.operators.matrices import invert_diagonally_dominant
from touchledger.operators.running import (
    agg_preceding,
    agg_group,
    previous_row,
    with_window_columns,
)
from touchledger.operators.sequences import (
    SequenceAggregation,
    DelimitedSequence,
    Total,
    shift_array_right,
)
from touchledger.operators.shapley import with_shapley_value
from touchledger.operators.slicing import plan_slices
from touchledger.operators.sparse import SparseRows


def generate_skewed_rows(seed: int, count: int = 400) -> list[dict]:
    """Generate rows sorted by `time` and `id`, skewed toward two hot keys (one of them null)."""
    rng = random.Random(seed)
    rows = [
        {
            "key": rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            "time": rng.randrange(-3, 9),
            "id": row_id,
            "tag": rng.choice([None, "", "a", "a", "b"]),
            "value": rng.choice([None, *range(-4, 5)]),
        }
        for row_id in range(count)
    ]
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(0).sample(rows, len(rows)))
    )


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


def non_null_values(rows) -> list:
    return [row["value"] for row in rows if row["value"] is not None]


class TestSlicing:
    @pytest.mark.parametrize("partitions", [2, 4, 8, 16])
    def test_splits_hot_key_with_identical_timestamps(self, spark, partitions):
        key = F.when(F.col("id") % 3 != 0, F.col("id").cast("string"))
        ids_df = spark.range(900_000, numPartitions=partitions)
        df = ids_df.select("id", key.alias("key"), F.lit(5).alias("time"))
        slices = plan_slices(df, ["key"], ["time", "id"])
        slice_sizes = column(
            df.where(slices.is_cut).groupBy(slices.number).count(), "count"
        )
        assert sum(slice_sizes) == 300_000
        assert max(slice_sizes) < 900_000 / 16

    def test_does_not_split_uniformly_distributed_keys(self, spark):
        df = spark.range(900_000).withColumn("key", F.col("id") % 1000)
        assert plan_slices(df, ["key"], ["id"]) is None

    def test_slices_preserve_sort_order(self, spark, tiny_slices):
        df = table(spark, generate_skewed_rows(1))
        sliced_df = df.withColumn(
            "slice", plan_slices(df, ["key"], ["time", "id"]).number
        )
        groups = group_by_key(records(sliced_df, "time", "id"))
        for key in ("hot", None):
            slice_numbers = [row["slice"] for row in groups[key]]
            assert (
                slice_numbers == sorted(slice_numbers) and len(set(slice_numbers)) > 5
            )


class TestRunningColumns:
    @pytest.mark.parametrize("keys", [["key"], []])
    def test_window_columns_match_sequential_scan(self, spark, either_way, keys):
        rows = generate_skewed_rows(2)
        value = F.col("value")
        actual_df = with_window_columns(
            table(spark, rows),
            keys,
            ["time", "id"],
            sum_before=agg_preceding(F.sum, value),
            alike_before=agg_preceding(F.sum, F.lit(1), within=["tag"]),
            row_before=previous_row("tag", "id"),
            least=agg_group(F.min, value),
            size=agg_group(F.sum, F.lit(1)),
        )
        expected = {}
        for group in group_by_key(rows).values() if keys else [rows]:
            for i, row in enumerate(group):
                preceding = group[:i]
                expected[row["id"]] = {
                    **row,
                    "sum_before": (
                        sum(non_null_values(preceding))
                        if non_null_values(preceding)
                        else None
                    ),
                    "alike_before": sum(
                        other["tag"] == row["tag"] for other in preceding
                    )
                    or None,
                    "row_before": (
                        {name: preceding[-1][name] for name in ("tag", "id")}
                        if preceding
                        else None
                    ),
                    "least": min(non_null_values(group), default=None),
                    "size": len(group),
                }
        assert index_by_key(actual_df, "id") == expected


class TestFold:
    def test_concatenates_sequences_across_slices(self, spark, either_way):
        rows = generate_skewed_rows(3)
        # Add a long run of nulls so that some slices contribute no sequence elements.
        rows = [{**row, "tag": None} if row["time"] < 1 else row for row in rows]

        def id_deltas(steps):
            return F.zip_with(
                steps["id"],
                shift_array_right(steps["id"]),
                lambda curr, prev: curr - prev,
            )

        aggregation = SequenceAggregation(
            ["key"],
            ["time", "id"],
            ["tag"],
            totals={"greatest": Total(F.max, F.col("value"))},
            texts={
                "tags": DelimitedSequence(lambda steps: steps["tag"], "|"),
                "strides": DelimitedSequence(id_deltas, ", "),
            },
            sets={"tag_set": "tag"},
        )
        actual = index_by_key(aggregation.apply(table(spark, rows)), "key")

        assert actual.keys() == group_by_key(rows).keys()
        for key, group in group_by_key(rows).items():
            tags = [row["tag"] for row in group if row["tag"] is not None]
            deltas = [
                str(curr["id"] - prev["id"]) for prev, curr in zip(group, group[1:])
            ]
            assert actual[key]["tags"] == ("|".join(tags) if tags else None)
            assert actual[key]["strides"] == (", ".join(deltas) or None)
            assert sorted(actual[key]["tag_set"]) == sorted(set(tags))
            assert actual[key]["greatest"] == max(non_null_values(group), default=None)
            assert actual[key]["first_step"]["id"] == group[0]["id"]
            assert actual[key]["last_step"]["id"] == group[-1]["id"]


class TestNearestEvent:
    @pytest.mark.parametrize(
        "direction, sign, pick", [("before", -1, max), ("after", 1, min)]
    )
    def test_asof_join_matches_brute_force_search(
        self, spark, either_way, direction, sign, pick
    ):
        rows = generate_skewed_rows(4)
        events = generate_skewed_rows(5, 40)
        actual_df = with_nearest_event(
            table(spark, rows),
            table(spark, events).select("key", "time", "id"),
            key="key",
            row_id="id",
            row_time="time",
            event_time="time",
            direction=direction,
            max_distance=2,
        )

        def find_nearest_event(row):
            candidates = [
                (event["time"], event["id"])
                for event in events
                if row["key"] is not None and event["key"] == row["key"]
                if 0 < sign * (event["time"] - row["time"]) <= 2
            ]
            return dict(zip(("time", "id"), pick(candidates))) if candidates else None

        assert index_by_key(actual_df, "id") == {
            row["id"]: {**row, "match": find_nearest_event(row)} for row in rows
        }


class TestDistributions:
    def test_describe_matches_numpy(self, spark, either_way):
        rows = generate_skewed_rows(6)
        actual = index_by_key(
            describe(table(spark, rows), "value", "n", ["key"]), "key"
        )
        groups = {
            key: non_null_values(group) for key, group in group_by_key(rows).items()
        }
        assert actual.keys() == {key for key, values in groups.items() if values}
        for key, row in actual.items():
            values = groups[key]
            stddev = np.std(values, ddof=1) if len(values) > 1 else None
            quartiles = np.percentile(values, [0, 25, 50, 75, 100])
            expected = [len(values), np.mean(values), stddev, *quartiles]
            assert list(row.values())[1:] == pytest.approx(expected)

    def test_stddev_of_constant_is_exactly_zero(self, spark):
        df = spark.range(3).select(F.lit(0.1).alias("value"))
        assert describe(df, "value", "n").first().stddev_value == 0

    def test_area_under_roc_matches_pairwise_comparison(self, spark, either_way):
        rows = [{**row, "good": row["tag"] == "a"} for row in generate_skewed_rows(7)]
        actual = index_by_key(
            area_under_roc(table(spark, rows), "time", "good", ["key"]), "key"
        )
        for key, group in group_by_key(rows).items():
            pair_scores = [
                (np.sign(positive["time"] - negative["time"]) + 1) / 2
                for positive, negative in product(group, group)
                if positive["good"] and not negative["good"]
            ]
            assert actual[key]["auc"] == (
                pytest.approx(np.mean(pair_scores)) if pair_scores else None
            )


class TestReports:
    def test_top_breaks_ties_by_key_with_nulls_last(self, spark):
        scores = {"9": 1, None: 1, "10": 1, "low": 0, "high": 2}
        df = table(
            spark, [{"key": key, "score": score} for key, score in scores.items()]
        )
        top_df = reports.top(df, 4, "key", F.desc("score"), "rank")
        assert column(top_df, "key", "rank") == ["high", "10", "9", None]

    def test_tied_values_have_same_rank(self, spark, either_way):
        rows = generate_skewed_rows(8, 60)
        ranked_rows = records(
            reports.with_rank(table(spark, rows), F.col("time"), "rank")
        )
        assert len(ranked_rows) == len(rows)
        for row in ranked_rows:
            assert row["rank"] == 1 + sum(other["time"] < row["time"] for other in rows)

    def test_index_has_no_gaps(self, spark, either_way):
        indexed_df = reports.with_index(
            table(spark, generate_skewed_rows(9, 60)), "index"
        )
        assert column(indexed_df, "index", "index") == list(range(60))


class TestLookUp:
    @pytest.mark.parametrize(
        "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
    )
    def test_broadcasts_only_below_size_threshold(
        self, spark, monkeypatch, capsys, limit, join
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        lookup_df = table(spark, [{"id": 1, "note": "x" * 200}])
        joined_df = joins.lookup_join(spark.range(3), lookup_df, ["id"])
        joined_df.explain()
        assert join in capsys.readouterr().out
        assert column(joined_df, "note", "id") == [None, "x" * 200, None]


class TestShapleyValues:
    def players(self, spark, games):
        rows = [
            {"game": game_id, "seat": player_idx, "chance": prob}
            for game_id, probs in enumerate(games)
            for player_idx, prob in enumerate(probs)
        ]
        players_df = table(spark, rows)
        slices = plan_slices(players_df, ["game"], ["seat"])
        return with_shapley_value(players_df, ["game"], "chance", slices)

    def test_matches_brute_force_coalition_enumeration(self, spark, either_way):
        games = [[0.3], [1.0], [1.0, 1.0, 0.2], [1e-9, 0.5], [0.0, 0.9]]
        games.append([player_idx / 11 for player_idx in range(11)])
        actual = column(self.players(spark, games), "shapley_value", "game", "seat")
        expected = [value for probs in games for value in shapley_by_coalitions(probs)]
        assert actual == pytest.approx(expected, rel=1e-10)

    def test_values_sum_to_game_value_in_large_games(self, spark, either_way):
        games = [[1.0] * 2000, [0.001] * 500, np.linspace(0.01, 0.99, 3000).tolist()]
        grouped = self.players(spark, games).groupBy("game", "game_value")
        for row, probs in zip(
            records(grouped.sum("shapley_value"), "game"), games, strict=True
        ):
            assert row["game_value"] == pytest.approx(1 - np.prod(1 - np.array(probs)))
            assert row["sum(shapley_value)"] == pytest.approx(
                row["game_value"], rel=1e-8
            )


class TestLinearAlgebra:
    @pytest.mark.parametrize("tile_size", [4, 1024])
    def test_inverse_matches_numpy_and_preserves_zeros(self, spark, tile_size):
        rng = np.random.default_rng(0)
        transitions = rng.integers(0, 4, (11, 11)).astype(float)
        transitions[6:, :6] = 0
        matrix = np.diag(transitions.sum(axis=1) + 1) - transitions
        entries = [
            {"row": int(row), "column": int(col), "value": matrix[row, col] / 2}
            for row, col in np.argwhere(matrix)
        ]
        inverse_df = invert_diagonally_dominant(
            table(spark, entries * 2), 11, tile_size
        )
        actual = np.reshape(column(inverse_df, "value", "row", "column"), (11, 11))
        assert actual == pytest.approx(np.linalg.inv(matrix))
        assert not actual[6:, :6].any()

    def test_sparse_products_match_dense(self):
        rng = np.random.default_rng(1)
        dense = rng.normal(size=(30, 8)) * (rng.random((30, 8)) < 0.3)
        dense[4], dense[:, 2] = 0, 0
        nonzero_mask = dense != 0
        sparse = SparseRows(
            nonzero_mask.sum(axis=1),
            np.nonzero(nonzero_mask)[1],
            8,
            dense[nonzero_mask],
        )
        weights = rng.normal(size=30)
        vector = rng.normal(size=8)
        assert sparse.times(vector) == pytest.approx(dense @ vector)
        assert sparse.weighted_sum(weights) == pytest.approx(weights @ dense)
        gram = dense.T @ np.diag(weights) @ dense
        assert sparse.gram(weights) == pytest.approx(gram)
        assert sparse.gram_diagonal(weights) == pytest.approx(np.diag(gram))
        assert sparse.leading(5).gram(weights) == pytest.approx(gram[:5, :5])

    def test_newton_recovers_from_overshooting(self, spark):
        def pseudo_huber_loss(batch, weights):
            residuals = weights[0] - batch["id"].to_numpy()
            losses = np.sqrt(1 + residuals**2)
            ones = SparseRows(
                np.ones(len(residuals), int), np.zeros(len(residuals), int), 1
            )
            return newton.LossTerms(
                losses.sum(), [(residuals / losses).sum()], [(ones, losses**-3)]
            )

        examples_df = spark.range(5, numPartitions=2)
        actual = newton.minimize(
            examples_df, pseudo_huber_loss, np.array([6.0]), np.zeros(1), 1e-6
        )
        assert actual == pytest.approx([2.0])
