"""Fit a model with any number of features and training examples using Newton's method.

The full Hessian is never materialized. Each Newton step is solved by conjugate gradient, which only
needs Hessian-vector products: tasks compute partial sums over their examples, and Spark aggregates
them. A few dozen such passes give full precision even for features that occur only once.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.sparse import SparseRows, coalesce_batches
from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The preconditioner uses a dense Hessian block (8 MB) for this many leading weights, and only the
# diagonal for the rest. This affects the number of passes, never the result.
MAX_DENSE_HESSIAN_WEIGHTS = 1024

MAX_STEPS = 100

# Candidate step sizes for the backtracking line search, all evaluated in a single pass.
STEP_SIZES = 0.5 ** np.arange(12)

LinearOperator = Callable[[np.ndarray], np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge to the requested tolerance."""


class LossTerms(NamedTuple):
    """The total loss of a batch of examples at given weights, and its derivatives.

    The Hessian is the sum of `transpose(A) * diag(d) * A` over the pairs (A, d) in `curvature`.
    """

    loss: float
    gradient: np.ndarray
    curvature: Sequence[tuple[SparseRows, np.ndarray]]


Objective = Callable[[pa.RecordBatch, np.ndarray], LossTerms]

# Maps (batch, weights, search direction, step sizes) to the batch's loss at each step size.
LineSearchFn = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], np.ndarray
]


def minimize(
    examples: DataFrame,
    objective: Objective,
    start: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
    line_search_fn: LineSearchFn | None = None,
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized loss, `loss + penalties @ weights**2 / 2`.

    Stops at the first step that changes no weight by more than `tolerance`, and raises
    `ConvergenceError` if there is none within `MAX_STEPS`. `examples` is scanned once per pass, so
    materialize it, and put the weights of the most frequent features first.

    A step that increases the loss is halved until it no longer does. Each halving costs a full
    pass; with `line_search_fn`, one pass without derivatives evaluates all of them.
    """
    weights = start
    step = np.zeros_like(start)
    best_loss = np.inf
    num_weights = len(start)
    num_dense = min(len(start), MAX_DENSE_HESSIAN_WEIGHTS)

    def compute_loss_and_derivatives(
        point: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        terms = objective(batch, point)
        diagonal = sum(
            matrix.gram_diagonal(scales) for matrix, scales in terms.curvature
        )
        dense_block = sum(
            matrix.leading(num_dense).gram(scales) for matrix, scales in terms.curvature
        )
        return np.concatenate(
            [[terms.loss], terms.gradient, diagonal, np.triu(dense_block, 1).ravel()]
        )

    def hessian_vector_product(point: np.ndarray, vector: np.ndarray) -> np.ndarray:
        def batch_product(batch: pa.RecordBatch) -> np.ndarray:
            terms = objective(batch, point)
            return sum(
                matrix.weighted_sum(scales * matrix.times(vector))
                for matrix, scales in terms.curvature
            )

        return _summed(examples, batch_product, num_weights) + penalties * vector

    def find_step_size(
        point: np.ndarray, direction: np.ndarray, max_loss: float
    ) -> float:
        step_sizes = STEP_SIZES
        losses = _summed(
            examples,
            lambda batch: line_search_fn(batch, point, direction, step_sizes),
            len(step_sizes),
        )
        losses += [
            penalties @ (point + step_size * direction) ** 2 / 2
            for step_size in step_sizes
        ]
        return max(step_sizes[losses <= max_loss], default=step_sizes[-1] / 2)

    overshot = False
    for _ in range(MAX_STEPS):
        max_loss = best_loss + 1e-12 * abs(best_loss)
        if overshot and line_search_fn:
            step_size = find_step_size(weights, step, max_loss)
            step, overshot = step_size * step, step_size < 1
        candidate = weights + step
        sums = _summed(
            examples,
            partial(compute_loss_and_derivatives, candidate),
            1 + 2 * num_weights + num_dense**2,
        )
        (loss,), gradient, diagonal, dense_block = np.split(
            sums, [1, 1 + num_weights, 1 + 2 * num_weights]
        )
        loss += penalties @ candidate**2 / 2
        if not (loss <= max_loss and np.isfinite(sums).all()):
            step, overshot = step / 2, True
            continue
        weights, best_loss = candidate, loss
        preconditioner = _build_preconditioner(
            diagonal + penalties, dense_block.reshape(num_dense, num_dense)
        )
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, weights),
            preconditioner,
            -gradient - penalties * weights,
        )
        if np.abs(step).max() <= tolerance:
            return weights + step
    raise ConvergenceError(f"The fit was still moving after {MAX_STEPS} steps")


def _build_preconditioner(
    diagonal: np.ndarray, upper_triangle: np.ndarray
) -> LinearOperator:
    """Approximate the inverse Hessian, flipping negative curvature to keep it positive definite."""
    num_dense = len(upper_triangle)
    dense_block = upper_triangle + upper_triangle.T + np.diag(diagonal[:num_dense])
    try:
        np.linalg.cholesky(dense_block)
        inverse = np.linalg.inv(dense_block)
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(dense_block)
        inverse = eigenvectors / np.maximum(np.abs(eigenvalues), 1.0) @ eigenvectors.T
    tail_diagonal = np.maximum(np.abs(diagonal[num_dense:]), 1.0)
    return lambda vector: np.append(
        inverse @ vector[:num_dense], vector[num_dense:] / tail_diagonal
    )


def _solve_conjugate_gradient(
    matvec: LinearOperator, preconditioner: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    """Run preconditioned conjugate gradient, with a tolerance that tightens near the minimum."""
    step = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner(rhs)
    error = residual @ direction
    tolerance = error * np.clip(error, 1e-8, 1e-2)
    while error > tolerance:
        hessian_product = matvec(direction)
        curvature = direction @ hessian_product
        if curvature <= 0:
            return step if step.any() else direction
        step_size = error / curvature
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned_residual = preconditioner(residual)
        previous_error = error
        error = residual @ preconditioned_residual
        direction = preconditioned_residual + error / previous_error * direction
    return step


def _summed(
    examples: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_sum = np.zeros(size)
        for batch in coalesce_batches(batches):
            partition_sum += batch_fn(batch)
        indices = np.flatnonzero(partition_sum)
        yield pa.record_batch({"place": indices, "value": partition_sum[indices]})

    partial_sums = examples.mapInArrow(sum_partition, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
