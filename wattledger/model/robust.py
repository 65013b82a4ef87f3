"""Huber regression for the price model, to limit the influence of zero-filled prices and outliers.

For fixed slopes, each state's optimal effect depends only on that state's rows, so it is solved
within a task. This leaves a convex problem in eight slopes, which damped Newton steps solve in a
few passes. Each pass returns only fixed-size aggregates: losses, gradients and Hessians.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, flatten

from wattledger.functions.reshape import unpivot_column_groups
from wattledger.model.least_squares import LeastSquaresFit
from wattledger.model.price_model import (
    PriceModel,
    add_state_effects,
    fit_shared_weights,
)
from wattledger.schemas import FEATURES, MEASURES, TARGETS
from wattledger.scratch import materialize

# Damping interpolates between the IRLS Hessian (1, guaranteed descent) and the exact Hessian (0,
# fast). It is divided by 10 after a step that reduces the loss, and multiplied by 10 otherwise.
_FIRST_DAMPING = 0.01
_LEAST_DAMPING = 0.001
# A target converges when the least-damped step predicts a relative loss reduction below this.
_TOLERANCE = 1e-6
# A total loss below this is treated as an exact fit, up to floating-point noise.
_NEGLIGIBLE_LOSS = 1e-6


class _StateBatch:
    """The training rows for a batch of states, as one matrix with each state's rows contiguous."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        rows = batch["months"].flatten().to_numpy().reshape(-1, len(MEASURES))
        self.features, self.prices = np.hsplit(rows, [len(FEATURES)])
        self.sizes = batch["months"].value_lengths().to_numpy() // len(MEASURES)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=0, dtype=float)

    def _per_row(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=0)

    def best_effects(
        self, target: int, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal state effects and remaining errors, using bracketed Newton steps."""
        residuals = self.prices[:, target] - weights[0] - self.features @ weights[1:]
        low = np.minimum.reduceat(residuals, self.starts)
        high = np.maximum.reduceat(residuals, self.starts)
        effects = self._sums(residuals) / self.sizes
        while True:
            errors = residuals - self._per_row(effects)
            neg_grad = self._sums(np.clip(errors, -1, 1))
            low = np.where(neg_grad > 0, effects, low)
            high = np.where(neg_grad < 0, effects, high)
            midpoint = (low + high) / 2
            unconverged = (
                (np.abs(neg_grad) > 1e-9) & (low < midpoint) & (midpoint < high)
            )
            if not unconverged.any():
                return effects, errors
            newton = effects + neg_grad / np.maximum(
                self._sums(np.abs(errors) <= 1), 1e-300
            )
            next_effects = np.where((low < newton) & (newton < high), newton, midpoint)
            effects = np.where(unconverged, next_effects, effects)

    def _scatter(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        weighted = values * weights[:, np.newaxis]
        totals = self._sums(weighted)
        means = totals / np.maximum(self._sums(weights), 1e-300)[:, np.newaxis]
        return weighted.T @ values - totals.T @ means

    def assess(
        self, trials: list[tuple[int, np.ndarray]], directions: np.ndarray
    ) -> np.ndarray:
        """Return each trial's loss, negative gradient and both Hessians in one flat array."""
        projected = (
            self.features - self._per_row(self.features[self.starts])
        ) @ directions
        sums = []
        for target, weights in trials:
            errors = self.best_effects(target, weights)[1]
            clipped = np.clip(errors, -1, 1)
            hessian = self._scatter(projected, np.abs(errors) <= 1)
            irls_hessian = self._scatter(projected, 1 / np.maximum(np.abs(errors), 1))
            sums += [
                [clipped @ (errors - clipped / 2)],
                clipped @ projected,
                hessian.ravel(),
                irls_hessian.ravel(),
            ]
        return np.concatenate(sums)


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss and its derivatives for one target, evaluated at `weights`."""

    target: int
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvatures: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        hessian = (1 - damping) * self.curvatures[0] + damping * self.curvatures[1]
        return np.linalg.lstsq(hessian, self.gradient, rcond=None)[0]

    def is_settled(self) -> bool:
        predicted_reduction = self.gradient @ self.step(_LEAST_DAMPING) / 2
        return predicted_reduction <= _TOLERANCE * max(self.loss, _NEGLIGIBLE_LOSS)


def _evaluate_trials(
    states: DataFrame, trials: list[tuple[int, np.ndarray]], directions: np.ndarray
) -> list[_LossEvaluation]:
    """Evaluate all (target, weights) trials in one pass over the states."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _StateBatch(batch).assess(trials, directions)
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partials = states.mapInArrow(compute_partial_sums, "place long, value double")
    totals = np.array(
        [total for _, total in sorted(partials.groupBy("place").sum("value").collect())]
    )
    dim = directions.shape[1]
    return [
        _LossEvaluation(
            *trial, sums[0], sums[1 : dim + 1], sums[dim + 1 :].reshape(2, dim, dim)
        )
        for trial, sums in zip(trials, totals.reshape(len(trials), -1), strict=True)
    ]


def _fit_robust_weights(states: DataFrame, start: LeastSquaresFit) -> np.ndarray:
    """Iterate until every target converges. Raises if even a fully damped step stalls."""
    best: dict[int, _LossEvaluation] = {}
    damping = dict.fromkeys(range(len(TARGETS)), _FIRST_DAMPING * 10)
    trials = list(enumerate(start.weights.T))
    while trials:
        results = _evaluate_trials(states, trials, start.directions)
        trials = []
        for result in results:
            target = result.target
            if target not in best or result.loss < best[target].loss:
                best[target], damping[target] = result, max(
                    damping[target] / 10, _LEAST_DAMPING
                )
            else:
                damping[target] *= 10
            if best[target].is_settled():
                continue
            if damping[target] > 1:
                raise ArithmeticError(f"the robust fit of {TARGETS[target]} stalled")
            slope_update = start.directions @ best[target].step(damping[target])
            trials.append((target, best[target].weights + np.r_[0, slope_update]))
    return np.column_stack([best[target].weights for target in range(len(TARGETS))])


def fit_plain_and_robust(split_df: DataFrame) -> tuple[PriceModel, PriceModel]:
    """Fit the least-squares model and a Huber model warm-started from it.

    The Huber loss is quadratic for errors up to one cent and linear beyond. Targets whose loss does
    not improve keep their least-squares coefficients.
    """
    initial_fit = fit_shared_weights(split_df)
    plain = add_state_effects(initial_fit, split_df)
    if initial_fit is None:
        return plain, plain
    # Each state has one row per month, so the year range bounds the size of the collected list.
    months = flatten(collect_list(array(*MEASURES))).alias("months")
    states = materialize(
        split_df.filter("NOT is_test").groupBy("state").agg(months), "state-months"
    )
    weights = _fit_robust_weights(states, initial_fit)

    def compute_state_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state_batch = _StateBatch(batch)
            effects = [
                state_batch.best_effects(*trial)[0] for trial in enumerate(weights.T)
            ]
            yield pa.record_batch([batch["state"], *effects], names=["state", *TARGETS])

    schema = ", ".join(["state string", *[f"{target} double" for target in TARGETS]])
    effects = materialize(
        states.mapInArrow(compute_state_effects, schema), "state-effects"
    )
    return plain, _select_best_per_target(split_df, plain, PriceModel(weights, effects))


def _select_best_per_target(
    split_df: DataFrame, plain: PriceModel, robust: PriceModel
) -> PriceModel:
    improved_df = compare_fits(split_df, plain, robust).filter(
        "robust_loss < plain_loss * (1 - 1e-9)"
    )
    improved_targets = [row.target for row in improved_df.collect()]
    if len(improved_targets) == len(TARGETS):
        return robust
    weights = np.where(
        np.isin(TARGETS, improved_targets), robust.weights, plain.weights
    )
    effects = plain.state_effects.drop(*improved_targets).join(
        robust.state_effects.select("state", *improved_targets), "state"
    )
    return PriceModel(
        weights, materialize(effects.select("state", *TARGETS), "state-effects")
    )


def compare_fits(
    split_df: DataFrame, plain: PriceModel, robust: PriceModel
) -> DataFrame:
    """Return both models' mean Huber training loss and the robust model's test MAE per target."""

    def training_loss_sql(model_name: str) -> str:
        error = f"abs({{}} - {model_name}_{{}})"
        return f"avg(if(is_test, null, if({error} <= 1, pow({error}, 2) / 2, {error} - 0.5d)))"

    metrics = unpivot_column_groups(
        "target",
        TARGETS,
        train_rows="count_if(NOT is_test)",
        plain_loss=training_loss_sql("plain"),
        robust_loss=training_loss_sql("robust"),
        test_mae="avg(if(is_test, abs({} - robust_{}), null))",
    )
    predictions = robust.predict(plain.predict(split_df, "plain_"), "robust_")
    return predictions.select(metrics).filter("train_rows > 0")
