"""Brute-force NumPy reference implementations of the statistics."""

import numpy as np
import pandas as pd

from apron.operators.linear_models import f_survival, t_critical


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the least-squares intercept followed by the minimum-norm slopes."""
    slopes = np.linalg.lstsq(_mean_centre(x), _mean_centre(y), rcond=1e-9)[0]
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


def assert_least_squares(table: pd.DataFrame, x: np.ndarray, y: np.ndarray) -> None:
    """Assert that ``table`` has the expected OLS statistics, one row per term, intercept first."""
    n = len(y)
    rank = np.linalg.matrix_rank(_mean_centre(x), rtol=1e-9)
    coefs = fit_least_squares(x, y)
    dof = n - rank - 1
    tss = np.sum(_mean_centre(y) ** 2)
    rss = np.sum((y - coefs[0] - x @ coefs[1:]) ** 2)
    expected = {
        "coef": coefs,
        "No_Observations": n,
        "Df_Model": rank,
        "Df_Residuals": dof,
    }
    if rank and tss and rss > 1e-9 * tss:
        slope_weights = np.linalg.pinv(_mean_centre(x), 1e-9)
        weights = np.vstack([1 / n - x.mean(axis=0) @ slope_weights, slope_weights])
        std_errors = np.sqrt(rss / dof * np.sum(weights**2, axis=1))
        t_stats = coefs / np.where(std_errors > 0, std_errors, np.nan)
        log_likelihood = -n / 2 * (np.log(2 * np.pi * rss / n) + 1)
        f_stat = (tss - rss) / rank / (rss / dof)
        expected |= {
            "R_squared": 1 - rss / tss,
            "Adj_R_squared": 1 - rss / tss * (n - 1) / dof,
            "F_statistic": f_stat,
            "Prob_F_statistic": f_survival(f_stat, rank, dof),
            "Log_Likelihood": log_likelihood,
            "AIC": 2 * (rank + 1) - 2 * log_likelihood,
            "BIC": (rank + 1) * np.log(n) - 2 * log_likelihood,
            "std_err": std_errors,
            "t": t_stats,
            "p_value": [f_survival(t**2, 1, dof) for t in t_stats],
            "conf_low": coefs - t_critical(0.05, dof) * std_errors,
            "conf_high": coefs + t_critical(0.05, dof) * std_errors,
        }
    for name in table.select_dtypes("number"):
        np.testing.assert_allclose(
            table[name], expected.get(name, np.nan), 1e-6, 1e-12, err_msg=name
        )


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * (abs_residuals - 5)
    ).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss found by iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([np.ones(len(y)), _mean_centre(x)])
    sqrt_weights = np.ones(len(y))
    for _ in range(1000):
        coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights, rcond=1e-9
        )[0]
        sqrt_weights = np.sqrt(10 / np.maximum(np.abs(y - design @ coefs), 10))
    return huber_loss(y - design @ coefs)


def is_near_bootstrap_interval(
    low, high, x: np.ndarray, y: np.ndarray, block_ids: np.ndarray
) -> bool:
    """Return whether each bound cuts off a 0.5% to 5% tail of the block-bootstrap correlations."""
    blocks = [
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ]
    draws = np.random.default_rng(0).integers(len(blocks), size=(4000, len(blocks)))
    resamples = (np.concatenate([blocks[i] for i in draw]) for draw in draws)
    corrs = [
        np.corrcoef(x[i], y[i])[0, 1]
        for i in resamples
        if np.ptp(x[i]) and np.ptp(y[i])
    ]
    quantiles = np.quantile(corrs, [0.005, 0.05, 0.95, 0.995])
    return quantiles[0] <= low <= quantiles[1] and quantiles[2] <= high <= quantiles[3]


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each cluster centroid, ordered by label."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.sum((points[:, None] - centroids) ** 2, axis=2)


def best_k_means_cost(points: np.ndarray, k: int) -> float:
    costs = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        distances = np.sum((points[:, None] - initial_centroids) ** 2, axis=2)
        for _ in range(200):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def _mean_centre(values: np.ndarray) -> np.ndarray:
    shifted = values - values[0]
    return shifted - shifted.mean(axis=0)
