"""Least squares with state fixed effects, for any number of states.

With one-hot encoded states, the normal equations grow quadratically with the number of states, and
MLlib's exact solver is limited to 4096 features. The state indicators only add a per-state
intercept, so the eight slopes can be computed from the within-state co-moments of features and
prices (Frisch-Waugh-Lovell). Spark aggregates these in one pass for all targets and any number of
fits. This leaves an 8x8 system to solve, and the state effects stay in a distributed table.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, collect_list, expr, flatten, posexplode

from wattledger.errors import InputError
from wattledger.schemas import FEATURES, MEASURES

TERMS = ("intercept", *FEATURES)
# Relative variation below this threshold is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquaresFit:
    """The fitted parameters shared by all states.

    `weights` has one row per entry in `TERMS` and one column per target. The columns of
    `directions` span the identifiable slope subspace, each scaled to unit within-state scatter.
    """

    train_rows: int
    weights: np.ndarray
    directions: np.ndarray


def linear_sql(weights: Sequence[str]) -> str:
    """Build the prediction SQL, excluding the state effect, from a weight for each of `TERMS`."""
    products = [
        f"{weight} * {name}" for weight, name in zip(weights[1:], FEATURES, strict=True)
    ]
    return f"({' + '.join([weights[0], *products])})"


def _scatter(deviations: np.ndarray) -> np.ndarray:
    rows = deviations.reshape(-1, len(MEASURES))
    return rows[:, : len(FEATURES)].T @ rows


def _partition_moments(months: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the partition keys, counts and means per state and key, and the scatter per key."""
    rows = months.flatten().to_numpy().reshape(-1, 1 + len(MEASURES))
    (keys, key_idx), values = np.unique(rows[:, 0], return_inverse=True), rows[:, 1:]
    group_idx = (
        months.value_parent_indices().to_numpy()[:: rows.shape[1]] * len(keys) + key_idx
    )
    counts = np.bincount(group_idx, minlength=len(months) * len(keys))[:, np.newaxis]
    sums = np.column_stack(
        [np.bincount(group_idx, column, len(counts)) for column in values.T]
    )
    means = sums / np.maximum(counts, 1)
    centred = values - means[group_idx]
    scatters = np.array([_scatter(centred[key_idx == i]) for i in range(len(keys))])
    shape = len(months), len(keys), -1
    return keys, counts.reshape(shape), means.reshape(shape), scatters


def _merged_moments(
    fit_id: int,
    states: pa.Array,
    counts: np.ndarray,
    means: np.ndarray,
    scatters: np.ndarray,
) -> pa.RecordBatch:
    month_counts = counts.sum(axis=1)
    state_means = (counts * means).sum(axis=1) / np.maximum(month_counts, 1)
    within = scatters.sum(axis=0) + _scatter(
        np.sqrt(counts) * (means - state_means[:, np.newaxis])
    )
    nonempty_idx = np.flatnonzero(month_counts)
    columns = {
        "fit": np.full(len(nonempty_idx), fit_id, np.int32),
        "state": states.take(nonempty_idx),
        "months": month_counts[nonempty_idx, 0],
        **dict(zip(MEASURES, state_means[nonempty_idx].T, strict=True)),
        "within": pa.array([within.ravel(), *[None] * (len(nonempty_idx) - 1)]),
    }
    return pa.record_batch(columns)


def state_moments(
    facts: DataFrame, key_col: Column, fits: Mapping[int, Collection[int]]
) -> DataFrame:
    """Return the number of training `months` and the mean of each measure per `fit` and `state`.

    `fits` maps each fit ID to the `key_col` values, such as years, that it trains on. The
    zero-filled facts are aggregated once per key, and each fit merges those partial aggregates.
    Some rows also hold `within`, the within-state scatter summed over a batch of states.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                keys, counts, means, scatters = _partition_moments(batch["months"])
                for fit_id, train_keys in fits.items():
                    if (mask := np.isin(keys, list(train_keys))).any():
                        train_moments = counts[:, mask], means[:, mask], scatters[mask]
                        yield _merged_moments(fit_id, batch["state"], *train_moments)

    # Each state has one row per month, so the year range bounds the size of the collected list.
    months = flatten(collect_list(array(key_col, *MEASURES))).alias("months")
    states = facts.repartition("state").groupBy("state").agg(months)
    mean_fields = ", ".join(f"{name} double" for name in MEASURES)
    schema = f"fit int, state string, months long, {mean_fields}, within array<double>"
    return states.mapInArrow(compute_moments, schema)


def _co_moments(state_stats: DataFrame) -> DataFrame:
    """Compute the within-state and between-state scatter per fit, feature and measure."""
    pairs = (
        state_stats.select("*", posexplode(array(*FEATURES)).alias("i", "x"))
        .select("*", posexplode(array(*MEASURES)).alias("j", "y"))
        .groupBy("fit", "i", "j")
    )
    return pairs.agg(
        expr("sum(months) AS months"),
        expr("count(*) AS states"),
        expr("max(abs(x)) AS magnitude"),
        expr(f"sum(within[i * {len(MEASURES)} + j]) AS within"),
        expr("count(*) * covar_pop(x, y) AS between"),
        expr("avg(y) AS mean"),
    )


def _check_finite(scatter: np.ndarray) -> None:
    non_finite = ~np.isfinite(scatter)
    invalid = (
        non_finite.diagonal() if non_finite.diagonal().any() else non_finite.any(axis=0)
    )
    if invalid.any():
        raise InputError(
            f"{', '.join(compress(MEASURES, invalid))}: values too large to fit to"
        )


def _min_norm_slopes(
    slopes: np.ndarray, null_basis: np.ndarray, between: np.ndarray
) -> np.ndarray:
    """Shift the slopes along `null_basis` to minimise the norm of all coefficients.

    The state effects absorb the shift, so the fitted values do not change. Directions that also
    leave the state effects unchanged are masked first, so rounding noise cannot drive the shift.
    """
    between_xx, between_xy = np.hsplit(between, [len(FEATURES)])
    eigenvalues, eigenvectors = np.linalg.eigh(null_basis.T @ between_xx @ null_basis)
    null_basis = null_basis @ eigenvectors
    shifts_states = eigenvalues > _NOISE_TOLERANCE
    state_rhs = (null_basis * shifts_states).T @ (between_xy - between_xx @ slopes)
    gram = null_basis.T @ null_basis + np.diag(eigenvalues * shifts_states)
    return slopes + null_basis @ np.linalg.solve(
        gram, state_rhs - null_basis.T @ slopes
    )


def _solve(moments: list[Row]) -> LeastSquaresFit:
    """Return the minimum-norm least-squares solution, excluding the intercept from the norm."""
    n_features = len(FEATURES)
    n_months = moments[0].months
    n_states = moments[0].states
    within, between, magnitudes, means = (
        np.reshape([row[name] for row in moments], (n_features, len(MEASURES)))
        for name in ("within", "between", "magnitude", "mean")
    )
    _check_finite(within + between)
    noise_floor = (_NOISE_TOLERANCE * magnitudes[:, 0]) ** 2
    varies_within = within.diagonal() > noise_floor * n_months
    varies_between = between.diagonal() > noise_floor * n_states

    # MWh and population differ by orders of magnitude, so solve using the correlation matrix.
    scaling = np.eye(n_features)[:, varies_within] / np.sqrt(
        within.diagonal()[varies_within]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaling.T @ within[:, :n_features] @ scaling
    )
    identified = eigenvalues > _NOISE_TOLERANCE
    directions = (
        scaling @ eigenvectors[:, identified] / np.sqrt(eigenvalues[identified])
    )
    slopes = directions @ (directions.T @ within[:, n_features:])

    null_basis = np.hstack(
        [
            scaling @ eigenvectors[:, ~identified],
            np.eye(n_features)[:, ~varies_within & varies_between],
        ]
    )
    if null_basis.size:
        null_basis /= np.abs(null_basis).T @ np.sqrt(
            within.diagonal() + between.diagonal()
        )
        slopes = _min_norm_slopes(slopes, null_basis, between)

    return LeastSquaresFit(
        n_months,
        np.vstack([means[0, n_features:] - means[0, :n_features] @ slopes, slopes]),
        directions,
    )


def solve_fits(state_stats: DataFrame) -> dict[int, LeastSquaresFit]:
    """Solve each fit in the output of `state_moments` and return the solutions by fit ID."""
    moments = sorted(
        _co_moments(state_stats).collect(), key=lambda row: (row.fit, row.i, row.j)
    )
    return {
        fit_id: _solve(list(rows))
        for fit_id, rows in groupby(moments, key=lambda row: row.fit)
    }
