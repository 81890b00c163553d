"""A single-pass backtracking line search gives the same weights as one pass per step halving."""

import numpy as np
import pyarrow as pa
import pytest

from touchledger.models import sequence
from touchledger.operators import newton


def test_batched_line_search_gives_same_weights_in_fewer_passes(monkeypatch):
    rng = np.random.default_rng(0)
    campaigns = pa.array(["A", "B", "C"])
    journeys = [
        {
            "patterns": [
                {"kind": int(kind), "campaign": "ABC"[rng.integers(3)]}
                for kind in rng.choice(6, rng.integers(1, 4), replace=False)
            ],
            "count": 1 if i % 2 else int(rng.integers(1, 50)),
            "converted": bool(i % 2),
        }
        for i in range(2000)
    ]
    batch = pa.RecordBatch.from_pylist(journeys)
    pass_counts = []

    def sum_locally(examples, compute_stats, size):
        pass_counts[-1] += 1
        with np.errstate(all="ignore"):
            return compute_stats(examples)

    def fit(*line_search_args):
        pass_counts.append(0)
        initial_weights = np.repeat([-15.0, 0.0], [1, sequence.NUM_PATTERN_KINDS + 9])
        return newton.minimize(
            batch,
            lambda *args: sequence._log_loss(campaigns, *args),
            initial_weights,
            np.ones(len(initial_weights)),
            0.02,
            *line_search_args,
        )

    monkeypatch.setattr(newton, "_summed", sum_locally)
    expected_weights = fit()
    assert fit(
        lambda *args: sequence._line_search_losses(campaigns, *args)
    ) == pytest.approx(expected_weights)
    assert pass_counts[1] < pass_counts[0]


def test_unskewed_journeys_are_shuffled_once(awkward, capsys):
    sequence.journey_patterns(awkward.silver).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
