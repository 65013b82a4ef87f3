"""Single-machine reference implementations for queries that cannot be expressed in SQL."""

from fractions import Fraction

import numpy as np
import pandas as pd

from tests.compare import run_sql
from wattledger.queries.model_sql import SPLIT_TRAIN_TEST
from wattledger.queries.panel_sql import STATE_MONTH_FACTS
from wattledger.schemas import FEATURES, FUELS, TARGETS


def split_facts(data_dir: str) -> pd.DataFrame:
    sql = f"SELECT * FROM ({STATE_MONTH_FACTS}) JOIN ({SPLIT_TRAIN_TEST}) USING (state, date)"
    return run_sql(sql, data_dir).to_pandas()


class DenseModel:
    """Minimum-norm least squares on a dense design matrix with one-hot encoded states."""

    def __init__(self, train: pd.DataFrame, states) -> None:
        self.states = sorted(set(states))
        x = self.design(train)
        y = train[list(TARGETS)].to_numpy()
        self.coefficients = self.solve(x, y)
        self.intercepts = y.mean(axis=0) - x.mean(axis=0) @ self.coefficients

    @staticmethod
    def solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Solve on scaled columns for accuracy, then remove the null space in original units."""
        x, y = x - x.mean(axis=0), y - y.mean(axis=0)
        norms = np.linalg.norm(x, axis=0)
        scale = np.where(norms > 1e-6, norms, 1.0)
        u, singular_values, vt = np.linalg.svd(
            x / scale, full_matrices=len(x) < x.shape[1]
        )
        rank = int((singular_values > 1e-6).sum())
        solution = (
            vt[:rank].T
            / scale[:, None]
            @ ((u[:, :rank] / singular_values[:rank]).T @ y)
        )
        null_basis = np.linalg.qr(vt[rank:].T / scale[:, None])[0]
        return solution - null_basis @ (null_basis.T @ solution)

    def design(self, df: pd.DataFrame) -> np.ndarray:
        one_hot = df["state"].to_numpy()[:, None] == np.array(self.states, dtype=object)
        return np.hstack([df[list(FEATURES)].to_numpy(float), one_hot])

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.design(df) @ self.coefficients + self.intercepts

    def table(self) -> pd.DataFrame:
        features = [
            "intercept",
            *FEATURES,
            *[f"state_{state}" for state in self.states],
        ]
        wide_df = pd.DataFrame(
            np.vstack([self.intercepts, self.coefficients]), columns=TARGETS
        )
        return wide_df.assign(feature=features).melt(
            "feature", None, "target", "coefficient"
        )


class ExactModel(DenseModel):
    """`DenseModel` in exact rational arithmetic, as the limit of a vanishing ridge penalty."""

    @staticmethod
    def solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        n_features = x.shape[1]
        xy = np.vectorize(Fraction)(np.hstack([x, y]))
        xy = xy - xy.sum(axis=0) / len(xy)
        augmented = xy[:, :n_features].T @ xy
        augmented[range(n_features), range(n_features)] += Fraction(1, 10**40)
        for pivot in range(n_features):
            augmented[pivot] /= augmented[pivot, pivot]
            other_rows = np.arange(n_features) != pivot
            augmented[other_rows] -= np.outer(
                augmented[other_rows, pivot], augmented[pivot]
            )
        return augmented[:, n_features:].astype(float)


def fit_dense_model(facts: pd.DataFrame) -> DenseModel:
    return DenseModel(facts[~facts.is_test], facts.state)


def compare_predictions(facts: pd.DataFrame) -> pd.DataFrame:
    predicted = fit_dense_model(facts).predict(facts)
    df = facts.melt(["state", "date", "is_test"], list(TARGETS), "target", "actual")
    df["predicted"] = predicted.T.ravel()
    df["relative_error"] = (df.actual - df.predicted).abs() / df.actual.replace(
        0, np.nan
    )
    return df


def rmse_and_r2(model: DenseModel, test: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    actual = test[list(TARGETS)].to_numpy()
    mse = ((actual - model.predict(test)) ** 2).mean(axis=0)
    return np.sqrt(mse), 1 - mse / actual.var(axis=0)


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(
        np.abs(residuals) <= 1, residuals**2 / 2, np.abs(residuals) - 0.5
    ).mean()


def huber_lower_bound(x: np.ndarray, prices: np.ndarray) -> float:
    """Return a dual lower bound on any linear model's mean Huber loss, computed with IRLS."""
    u, singular_values, _ = np.linalg.svd(
        x / np.abs(x).max(axis=0).clip(1), full_matrices=False
    )
    basis = u[:, singular_values > 1e-9]
    weights = np.ones(len(prices))
    bound = 0.0
    for _ in range(5000):
        weighted = basis.T * weights
        residuals = prices - basis @ np.linalg.solve(
            weighted @ basis, weighted @ prices
        )
        dual = weights * residuals / max(1, np.abs(weights * residuals).max())
        bound = max(bound, (dual * residuals - dual**2 / 2).mean())
        if huber_loss(residuals) <= bound * 1.00001:
            break
        weights = 1 / np.abs(residuals).clip(1)
    return bound


def assign_clusters(mixes: pd.DataFrame, max_iterations: int = 20) -> pd.DataFrame:
    mixes = mixes.dropna()
    points = mixes[list(FUELS)].to_numpy().clip(0, 1)
    centroids = np.eye(len(FUELS))
    labels = None
    for _ in range(max_iterations):
        labels = (
            np.linalg.norm(points[:, None] - centroids, axis=2).round(9).argmin(axis=1)
        )
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return mixes.assign(
        cluster_name=np.array(FUELS)[labels],
        distance=np.linalg.norm(points - centroids[labels], axis=1),
        cluster_size=np.bincount(labels)[labels],
    )
