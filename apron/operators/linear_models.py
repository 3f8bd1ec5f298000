"""Small dense linear algebra for fitting a linear model from one group's aggregates."""

import math
import sys
from collections.abc import Mapping
from decimal import Decimal, localcontext
from itertools import count

import numpy as np
from pyspark import cloudpickle

# Eigenvalues of a correlation matrix below this are rounding noise.
_RANK_TOLERANCE = 1e-9
_PERFECT_FIT_TOLERANCE = 1e-9
_MIN_PROBABILITY = 1e-300

# Tail probabilities cancel terms as large as the degrees of freedom, so doubles are too imprecise.
_TAIL_DIGITS = 60
# The denominators of the first terms of Stirling's series.
_STIRLING_DENOMINATORS = (12, -360, 1260, -1680)


def pseudo_inverse(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the Moore-Penrose inverse and the rank of a covariance matrix.

    The rank comes from the correlation matrix, so it doesn't depend on the variables' units.
    """
    inverse = np.zeros_like(matrix)
    non_constant = np.ix_(*[np.diag(matrix) > 0] * 2)
    scale = np.sqrt(np.diag(matrix[non_constant]))[:, None]
    if not scale.size:
        return inverse, 0
    eigenvalues, eigenvectors = np.linalg.eigh(matrix[non_constant] / scale / scale.T)
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    directions = eigenvectors[:, is_nonzero] / scale
    if not is_nonzero.all():
        basis = np.linalg.qr(eigenvectors[:, is_nonzero] * scale).Q
        directions = basis @ basis.T @ directions
    inverse[non_constant] = directions / eigenvalues[is_nonzero] @ directions.T
    return inverse, int(is_nonzero.sum())


def _log_gamma(z: Decimal, shift: int = 24) -> Decimal:
    """Compute log-gamma with Stirling's series, shifting the argument up for accuracy."""
    w = z + shift
    series = sum(
        1 / (denominator * w ** (2 * i + 1))
        for i, denominator in enumerate(_STIRLING_DENOMINATORS)
    )
    factor = (Decimal(math.tau) / w).sqrt() / math.prod(z + i for i in range(shift))
    return w * (w.ln() - 1) + series + factor.ln()


def _incomplete_beta(odds: Decimal, a: Decimal, b: Decimal) -> Decimal:
    """Evaluate the regularised incomplete beta at odds / (1 + odds) by its continued fraction."""
    x = odds / (1 + odds)
    tiny = Decimal(_MIN_PROBABILITY)
    fraction = Decimal(1)
    lentz_c = Decimal(1)
    lentz_d = Decimal(0)
    prev_delta = 1
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = (1 + term / lentz_c) or tiny
        lentz_d = 1 / ((1 + term * lentz_d) or tiny)
        fraction *= lentz_c * lentz_d
        delta = abs(lentz_c * lentz_d - 1)
        if delta + prev_delta < 1e-15:
            break
        prev_delta = delta
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    return (a * x.ln() - b * (1 + odds).ln() - log_beta).exp() / (a * fraction)


def f_survival(statistic: float, df_model: int, df_residuals: int) -> float:
    """Return the upper-tail probability of an F ``statistic``, for any degrees of freedom."""
    if not math.isfinite(statistic):
        return 0.0 if statistic > 0 else math.nan
    with localcontext(prec=_TAIL_DIGITS):
        a = Decimal(int(df_residuals)) / 2
        b = Decimal(int(df_model)) / 2
        ratio = Decimal(statistic) * b / a
        if ratio <= 0:
            return 1.0
        if ratio < (b + 1) / (a + 1):
            return float(1 - _incomplete_beta(ratio, b, a))
        p_value = float(_incomplete_beta(1 / ratio, a, b))
    return 0.0 if p_value < _MIN_PROBABILITY else p_value


def t_critical(alpha: float, dof: int) -> float:
    """Return the two-sided critical value of Student's t at significance level ``alpha``."""
    low, high = 0.0, 1.0
    while f_survival(high**2, 1, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-12 * high:
        mid = (low + high) / 2
        if f_survival(mid**2, 1, dof) > alpha:
            low = mid
        else:
            high = mid
    return (low + high) / 2


def build_symmetric_matrix(
    entries: Mapping[str, float], prefix: str, size: int
) -> np.ndarray:
    """Build a symmetric matrix from upper-triangle entries keyed ``{prefix}_{i}_{j}``."""
    return np.array(
        [
            [entries[f"{prefix}_{min(i, j)}_{max(i, j)}"] for j in range(size)]
            for i in range(size)
        ]
    )


def fit_least_squares(
    summary: Mapping[str, float], num_regressors: int, confidence: float = 0.95
) -> dict:
    """Regress the last variable of a moment summary on an intercept and the other variables.

    Collinear regressors get the minimum-norm slopes. With a constant outcome, no varying regressor
    or a perfect fit, the tests are undefined and only the counts and coefficients are returned.
    """
    n = summary["n"]
    variables = range(num_regressors + 1)
    non_constant = np.array(
        [summary[f"low_{i}"] < summary[f"high_{i}"] for i in variables]
    )
    means = np.array(
        [summary[f"mean_{i}" if non_constant[i] else f"low_{i}"] for i in variables]
    )
    scatter = (
        n
        * build_symmetric_matrix(summary, "cov", num_regressors + 1)
        * np.outer(non_constant, non_constant)
    )
    x_mean = means[:-1]
    cross_products = scatter[:-1, -1]
    ss_total = scatter[-1, -1]

    inverse, rank = pseudo_inverse(scatter[:-1, :-1])
    slopes = inverse @ cross_products
    coefs = np.array([means[-1] - x_mean @ slopes, *slopes]) + 0.0
    num_params, df_residuals = rank + 1, n - rank - 1
    counts = {"No_Observations": n, "Df_Residuals": df_residuals, "Df_Model": rank}

    ss_explained = slopes @ cross_products
    ss_residual = ss_total - ss_explained
    if (
        rank == 0
        or df_residuals <= 0
        or ss_residual <= _PERFECT_FIT_TOLERANCE * ss_total
    ):
        return {**counts, "terms": [{"coef": coef} for coef in coefs]}

    variance = ss_residual / df_residuals
    std_errs = np.sqrt(
        variance * np.array([1 / n + x_mean @ inverse @ x_mean, *np.diag(inverse)])
    )
    critical_value = t_critical(1 - confidence, df_residuals)
    f_statistic = ss_explained / rank / variance
    log_likelihood = -n / 2 * (math.log(2 * math.pi * ss_residual / n) + 1)
    return {
        **counts,
        "R_squared": ss_explained / ss_total,
        "Adj_R_squared": (ss_explained - rank * variance) / ss_total,
        "F_statistic": f_statistic,
        "Prob_F_statistic": f_survival(f_statistic, rank, df_residuals),
        "Log_Likelihood": log_likelihood,
        "AIC": 2 * num_params - 2 * log_likelihood,
        "BIC": num_params * math.log(n) - 2 * log_likelihood,
        "terms": [
            {
                "coef": coef,
                "std_err": std_err,
                "t": coef / std_err if std_err else None,
                "p_value": (
                    f_survival((coef / std_err) ** 2, 1, df_residuals)
                    if std_err
                    else None
                ),
                "conf_low": coef - critical_value * std_err,
                "conf_high": coef + critical_value * std_err,
            }
            for coef, std_err in zip(coefs, std_errs, strict=True)
        ],
    }


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
