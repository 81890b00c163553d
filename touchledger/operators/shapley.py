"""Shapley values for any number of players, without enumerating coalitions or sampling permutations.

Each player succeeds independently with probability p, and a coalition's value is the probability
that at least one member succeeds. By the multilinear extension (Owen 1972), player i receives

    p_i * integral from 0 to 1 of the product over all j other than i of (1 - t * p_j) dt.

The logarithm of the product is a sum over the players, so each game needs only one sum per
Gauss-Legendre quadrature node. The cost is linear in the number of players.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.running import agg_group, with_sliced_window_columns
from touchledger.operators.slicing import SlicePlan

# The quadrature is exact for up to 24 players, and accurate to about 1e-10 for any number.
QUADRATURE_NODES = 16

# The integrand decays like exp(-t * sum of p); past this exponent the tail is below the error above.
DECAY_CUTOFF = 24


def with_shapley_value(
    players: DataFrame,
    game_keys: Sequence[str],
    probability_column: str,
    slice_plan: SlicePlan | None = None,
) -> DataFrame:
    """Add each player's `shapley_value`, and `game_value`, the sum of those values per game.

    Pass `slice_plan` if a game can have more players than one task should handle.
    """
    p = F.col(probability_column)
    with_mass = with_sliced_window_columns(
        players, game_keys, [], slice_plan, {"_mass": agg_group(F.sum, p)}
    )
    upper_limit = DECAY_CUTOFF / F.greatest("_mass", F.lit(DECAY_CUTOFF))

    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    log_terms = {
        f"_log_product_{i}": F.log1p(-upper_limit * float(node + 1) / 2 * p)
        for i, node in enumerate(nodes)
    }
    totals = {name: agg_group(F.sum, term) for name, term in log_terms.items()}
    # Spark returns null for log(0), but a player with p = 1 needs negative infinity.
    totals["_log_all_fail"] = agg_group(F.sum, F.coalesce(F.log1p(-p), F.lit(-np.inf)))
    with_totals = with_sliced_window_columns(
        with_mass, game_keys, [], slice_plan, totals
    )

    integral = upper_limit * sum(
        float(weight) / 2 * F.exp(F.col(name) - term)
        for weight, (name, term) in zip(weights, log_terms.items())
    )
    return with_totals.select(
        *players.columns,
        (p * integral).alias("shapley_value"),
        (-F.expm1("_log_all_fail")).alias("game_value"),
    )
