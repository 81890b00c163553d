"""Brute-force reference implementations of the jobs, operating on lists of bronze rows."""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from math import comb, prod

import numpy as np
import pandas as pd


def billed(impressions: Sequence[dict]) -> list[dict]:
    """Return the billed rows in touch order, with the "-1" conversion id replaced by null."""
    rows = [
        {
            **row,
            "conversion_id": (
                None if row["conversion_id"] == "-1" else row["conversion_id"]
            ),
        }
        for row in impressions
        if (row["cost"] or 0) > 0
    ]
    return sorted(rows, key=lambda row: (row["timestamp"], row["impression_id"]))


def drop_null_rows(rows: Sequence[dict], *columns: str) -> list[dict]:
    return [row for row in rows if all(row[column] is not None for column in columns)]


def group_rows(rows: Sequence[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys))].append(
            row
        )
    return groups


def find_decreasing_root(
    function: Callable[[float], float], low: float, high: float
) -> float:
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if function(middle) > 0 else (low, middle)
    return low


def shapley_by_coalitions(probabilities: Sequence[float]) -> list[float]:
    """Compute Shapley values by summing weighted marginal contributions over all coalitions."""
    n_players, values = len(probabilities), []
    for i, probability in enumerate(probabilities):
        others = [*probabilities[:i], *probabilities[i + 1 :]]
        contributions = (
            probability
            * prod(1 - other for other in coalition)
            / (n_players * comb(n_players - 1, size))
            for size in range(n_players)
            for coalition in combinations(others, size)
        )
        values.append(sum(contributions))
    return values


def shapley_by_coalition_size(probabilities: Sequence[float]) -> list[float]:
    """Compute Shapley values, using polynomial coefficients to sum the coalitions of each size."""
    n_players, values = len(probabilities), []
    for i, probability in enumerate(probabilities):
        coefficients = np.atleast_1d(np.poly(np.delete(probabilities, i) - 1))
        terms = (
            total / (n_players * comb(n_players - 1, size))
            for size, total in enumerate(coefficients)
        )
        values.append(probability * sum(terms))
    return values


def shapley_of_game(worth: Mapping[frozenset, float]) -> dict:
    """Compute each player's Shapley value, given the worth of every non-empty coalition."""
    players = max(worth, key=len)
    n_players = len(players)
    return {
        player: sum(
            (value - worth.get(coalition - {player}, 0.0))
            / (n_players * comb(n_players - 1, len(coalition) - 1))
            for coalition, value in worth.items()
            if player in coalition
        )
        for player in players
    }


def markov_conversion_probability(
    journeys: dict, removed_campaign: str | None = None
) -> float:
    """Return the conversion probability of the Markov chain built from the journeys.

    `journeys` is keyed by user and conversion id. Transitions into `removed_campaign`, if given,
    are redirected to the loss state.
    """
    transition_counts = Counter()
    for (_, conversion_id), rows in journeys.items():
        end_state = "loss" if conversion_id is None else "conversion"
        path = ["start", *(f"campaign {row['campaign']}" for row in rows), end_state]
        transition_counts.update(zip(path, path[1:]))
    states = sorted({"conversion", "loss"}.union(*transition_counts))
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transition_counts.items():
        target = (
            "loss"
            if removed_campaign is not None and target == f"campaign {removed_campaign}"
            else target
        )
        transition_matrix[states.index(source), states.index(target)] += count
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    expected_visits = np.linalg.inv(np.eye(len(states)) - transition_matrix)
    return expected_visits[states.index("start"), states.index("conversion")]


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    is_positive = np.asarray(labels) == 1
    mean_rank = pd.Series(scores).rank().to_numpy()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def mean_log_loss(
    labels: Sequence[int], probabilities: Sequence[float] | float
) -> float:
    probabilities = np.asarray(probabilities)
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()
