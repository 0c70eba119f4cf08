"""Conjugate gradient solver for large sparse least squares, with vectors stored as DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.storage.scratch import checkpoint

# Every iteration should lower the loss. After this many without progress, rounding error dominates.
_IDLE_STEPS = 20


def solve_normal_equations(
    unknowns: DataFrame,
    keys: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[float, float], bool],
) -> DataFrame:
    """Solve ``A x = target`` and return ``unknowns`` with ``x`` in a ``solution`` column.

    ``unknowns`` has one row per key with its ``target`` and its ``diagonal`` entry in the positive
    definite matrix A. ``matvec`` takes a vector (keys and ``value``) and returns rows of keys and
    ``product``. Summing these per key and adding ``value`` times the unknown's ``own_weight`` gives
    the matrix-vector product. ``has_converged`` is called after each iteration with the squared
    residual norm and the reduction in loss since ``x = 0``.

    Uses the Jacobi-preconditioned method of Chronopoulos and Gear (1989), which needs one
    matrix-vector product and one set of sums per iteration. Only those sums are collected to the
    driver. There is no iteration limit; ``ArithmeticError`` is raised only if convergence stalls.
    """
    zero = F.lit(0.0)
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    product = F.col("product") + F.col("own_weight") * preconditioned_residual
    agg_exprs = [
        F.sum(F.col("residual") * preconditioned_residual).alias("energy"),
        F.sum(product * preconditioned_residual).alias("curvature"),
        F.sum(F.col("residual") ** 2).alias("residual"),
        F.sum(F.col("solution") * (F.col("target") + F.col("residual"))).alias("gain"),
    ]
    state = unknowns.withColumns(
        {
            "solution": zero,
            "residual": F.col("target"),
            "direction": zero,
            "image": zero,
        }
    )
    passthrough_cols = [
        F.max(name).alias(name) for name in state.columns if name not in keys
    ]
    energy, step_size = float("inf"), 1.0
    best_gain = 0.0
    min_residual = float("inf")
    stalled_iterations = 0
    while stalled_iterations < _IDLE_STEPS:
        vector = state.select(*keys, preconditioned_residual.alias("value"))
        state = checkpoint(
            state.unionByName(matvec(vector), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*passthrough_cols, F.sum("product").alias("product"))
        )
        totals = state.agg(*agg_exprs).first()
        if not totals.energy or has_converged(totals.residual, totals.gain):
            return state.select(*unknowns.columns, "solution")

        has_improved = totals.gain > best_gain or totals.residual < min_residual
        stalled_iterations = 0 if has_improved else stalled_iterations + 1
        best_gain = max(best_gain, totals.gain)
        min_residual = min(min_residual, totals.residual)

        momentum = totals.energy / energy
        energy = totals.energy
        step_size = energy / (totals.curvature - momentum * energy / step_size)
        direction = preconditioned_residual + momentum * F.col("direction")
        direction_product = product + momentum * F.col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": direction_product,
                "solution": F.col("solution") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_product,
            }
        ).drop("product")
    raise ArithmeticError(f"No more progress at a squared residual of {min_residual}")
