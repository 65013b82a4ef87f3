"""NumPy kernels for top-k search of a state's historical months for a batch of scenarios.

Scenarios and months are matrices with one column per feature, population last. Months are sorted
by date. Each search returns the indices of the matched months and their scores, best first.
"""

import numpy as np

# A feature whose range is below this is treated as constant and gets a z-score of 0.
CONSTANT_RANGE_TOLERANCE = 1e-6
# A row whose z-score range is below this is treated as constant, so its correlation is undefined.
_FLAT_PROFILE_TOLERANCE = 1e-9
# Sentinel below any valid correlation, so that undefined correlations rank last.
_UNDEFINED_CORRELATION = -2.0

Matches = tuple[np.ndarray, np.ndarray]


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return each row's top `count` indices, breaking ties by lowest index. Mutates `scores`."""
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(count, scores.shape[1])), dtype=np.intp)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = scores.argmax(axis=1)
        scores[row_indices, top_indices[:, rank]] = -np.inf
    return top_indices


def _normalise_profiles(values: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Return z-scores against `months`, centered and L2-normalized so a dot product is Pearson's r.

    A row with constant z-scores becomes all NaN.
    """
    mean = months.mean(axis=-2, keepdims=True)
    has_variance = np.ptp(months, axis=-2, keepdims=True) >= CONSTANT_RANGE_TOLERANCE
    stddev = months.std(axis=-2, keepdims=True, ddof=min(1, months.shape[-2] - 1))
    deviations = np.where(has_variance, values - mean, 0.0)
    # Correlation is scale-invariant, so scale down extreme inputs to avoid overflow when squaring.
    deviations /= np.maximum(
        np.abs(deviations).max(axis=-1, keepdims=True) / 1e100, 1.0
    )
    z_scores = deviations / np.where(has_variance, stddev, 1.0)
    centered = z_scores - z_scores.mean(axis=-1, keepdims=True)
    row_has_variance = (
        np.ptp(z_scores, axis=-1, keepdims=True) >= _FLAT_PROFILE_TOLERANCE
    )
    return centered / np.where(
        row_has_variance, np.linalg.norm(centered, axis=-1, keepdims=True), np.nan
    )


def _top_k_correlations(correlations: np.ndarray, count: int) -> Matches:
    """Select top correlations, ranked at nine decimals so floating-point error can't break ties."""
    scores = np.fmax(correlations, _UNDEFINED_CORRELATION)
    top_indices = _top_k_indices(scores.round(9, out=scores), count)
    return top_indices, np.clip(
        np.take_along_axis(correlations, top_indices, axis=1), -1.0, 1.0
    )


def most_alike(scenarios: np.ndarray, months: np.ndarray, count: int) -> Matches:
    """Find the months whose z-scores have the highest Pearson correlation with each scenario's."""
    return _top_k_correlations(
        _normalise_profiles(scenarios, months) @ _normalise_profiles(months, months).T,
        count,
    )


def nearly_most_alike(scenarios: np.ndarray, months: np.ndarray, count: int) -> Matches:
    """Approximate `most_alike`: select candidates in float32, then rerank at full precision."""
    scenario_vecs = _normalise_profiles(scenarios, months)
    month_vecs = _normalise_profiles(months, months)
    approx_scores = (
        np.nan_to_num(scenario_vecs).astype(np.float32)
        @ np.nan_to_num(month_vecs).astype(np.float32).T
    )
    approx_scores[:, np.isnan(month_vecs[:, 0])] = _UNDEFINED_CORRELATION
    candidate_indices = np.sort(_top_k_indices(approx_scores, count), axis=1)
    order, correlations = _top_k_correlations(
        np.einsum("sf,smf->sm", scenario_vecs, month_vecs[candidate_indices]), count
    )
    return np.take_along_axis(candidate_indices, order, axis=1), correlations


def nearest_in_population(
    scenarios: np.ndarray, months: np.ndarray, count: int
) -> Matches:
    """Find the months closest in population to each scenario, with the absolute differences."""
    scenario_populations = scenarios[:, -1:]
    month_populations = months[:, -1]
    top_indices = _top_k_indices(
        -np.abs(month_populations - scenario_populations), count
    )
    return top_indices, np.abs(month_populations[top_indices] - scenario_populations)


def most_alike_in_pool(
    scenarios: np.ndarray, months: np.ndarray, count: int, pool: int
) -> Matches:
    """Rank the `pool` months nearest in population by correlation, standardizing within each pool."""
    candidate_indices = np.sort(
        nearest_in_population(scenarios, months, pool)[0], axis=1
    )
    candidates = months[candidate_indices]
    scenario_vecs = _normalise_profiles(scenarios[:, np.newaxis], candidates)[:, 0]
    order, correlations = _top_k_correlations(
        np.einsum(
            "sf,smf->sm", scenario_vecs, _normalise_profiles(candidates, candidates)
        ),
        count,
    )
    return np.take_along_axis(candidate_indices, order, axis=1), correlations
