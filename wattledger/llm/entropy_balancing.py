"""Entropy balancing (Hainmueller, 2012): the sampling rates closest to 1 that meet token targets.

Among all capped rates that meet each constrained group's target, those that minimise the
token-weighted relative entropy are `min(cap, exp(sum of the multipliers of a row's groups))`.
The Lagrange multipliers minimise a convex dual, solved with damped Newton steps. Spark aggregates
the dual's value, gradient and sparse Hessian; only the step itself is computed on the driver.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    size,
    when,
)

from wattledger.errors import InputError

_TOLERANCE = 1e-9
# Feasible targets need about ten iterations. Infeasible ones have no minimum to converge to.
_MAX_ITERATIONS = 60
_DAMPING = 0.01


@dataclass(frozen=True)
class _DualEvaluation:
    """The dual evaluated at one point, with a COO Hessian (`rows`, `columns`, `curvatures`)."""

    value: float
    achieved: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray


def fit_sampling_rate(strata: DataFrame, targets: np.ndarray, cap: float) -> Column:
    """Fit a sampling rate expression for rows with a `size` and an array of their `groups`.

    Groups are indices into `targets`, which must be positive. Raises `InputError` if the targets
    are infeasible.
    """
    multipliers = np.zeros(len(targets))
    dual = _evaluate_dual(strata, multipliers, targets, cap)
    step_size = 1.0
    # By weak duality, the dual of feasible targets never falls below this.
    lower_bound = -dual.value * cap * math.log(cap) - _TOLERANCE * targets.sum()
    for _ in range(_MAX_ITERATIONS):
        relative_error = np.abs(dual.achieved - targets) / np.maximum(
            dual.achieved, targets
        )
        if relative_error.max(initial=0) <= _TOLERANCE:
            return _capped_rate(_log_rate(multipliers), cap)
        if dual.value < lower_bound:
            break
        step = step_size * _newton_step(dual, targets, _DAMPING * relative_error.max())
        # The step predicts a relative increase in rate, which exponentiating it would overshoot.
        trial_multipliers = multipliers + np.minimum(step, np.log1p(np.abs(step)))
        trial_dual = _evaluate_dual(strata, trial_multipliers, targets, cap)
        if trial_dual.value <= dual.value + 1e-12 * targets.sum():
            multipliers = trial_multipliers
            dual = trial_dual
            step_size = 1.0
        else:
            step_size /= 4
    raise InputError(f"the targets cannot all be met with rates of at most {cap}")


def _log_rate(multipliers: np.ndarray) -> Column:
    values = from_json(lit(json.dumps(multipliers.round(12).tolist())), "array<double>")
    return aggregate("groups", lit(0.0), lambda acc, group: acc + values[group])


def _capped_rate(log_rate: Column, cap: float) -> Column:
    return least(exp(log_rate), lit(float(cap)))


def _evaluate_dual(
    strata: DataFrame, multipliers: np.ndarray, targets: np.ndarray, cap: float
) -> _DualEvaluation:
    tokens = col("size") * _capped_rate(col("tilt"), cap)
    excess_log_rate = greatest(col("tilt") - math.log(cap), lit(0.0))
    sums = (
        strata.withColumn("tilt", _log_rate(multipliers))
        .withColumn("row", explode("groups"))
        .withColumn("column", explode("groups"))
        .groupBy("row", "column")
        .agg(
            F.sum(tokens).alias("tokens"),
            F.sum(when(excess_log_rate == 0, tokens).otherwise(0.0)).alias("curvature"),
            F.sum(tokens * (1 + excess_log_rate) / size("groups") ** 2).alias("value"),
        )
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    rows, columns, token_sums, curvatures, values = (
        column.to_numpy() for column in sums.columns
    )
    achieved = np.bincount(rows, token_sums * (rows == columns), len(targets))
    return _DualEvaluation(
        values.sum() - multipliers @ targets, achieved, rows, columns, curvatures
    )


def _newton_step(
    dual: _DualEvaluation, targets: np.ndarray, damping: float
) -> np.ndarray:
    """Solve the damped Newton system by conjugate gradients with a Jacobi preconditioner."""
    ridge = damping * np.maximum(dual.achieved, targets)

    def sum_hessian_rows(weights: np.ndarray) -> np.ndarray:
        return np.bincount(dual.rows, dual.curvatures * weights, len(targets))

    diagonal = sum_hessian_rows(dual.rows == dual.columns) + ridge
    step = np.zeros(len(targets))
    residual = targets - dual.achieved
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in targets:
        hessian_product = sum_hessian_rows(direction[dual.columns]) + ridge * direction
        alpha = error / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-16 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return step
