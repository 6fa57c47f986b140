"""Brute-force reference implementations of the statistics, sharing no code with the library."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd


def _tail_integral(
    log_density: Callable[[np.ndarray], np.ndarray], start: float
) -> float:
    """Integrate the density from ``start`` to infinity using the trapezoid rule on a log scale."""
    offsets = np.exp(np.arange(-50, 50, 0.005))
    return float(np.sum(np.exp(log_density(start + offsets)) * offsets) * 0.005)


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi2_tail(x: float, dof: float) -> float:
    k = dof / 2
    return _tail_integral(lambda v: (k - 1) * np.log(v) - v - math.lgamma(k), x / 2)


def f_tail(f: float, dof_between: float, dof_within: float) -> float:
    a, b = dof_between / 2, dof_within / 2
    log_norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return _tail_integral(
        lambda v: log_norm + (a - 1) * np.log(v) - (a + b) * np.log1p(v), f * a / b
    )


def t_two_sided(t: float, dof: float) -> float:
    return f_tail(t * t, 1, dof)


def t_critical(dof: float) -> float:
    low, high = 1.0, 20.0
    for _ in range(45):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided(middle, dof) > 0.05 else (low, middle)
    return low


def welch_t_test(
    a: pd.Series, b: pd.Series
) -> tuple[float, float, float] | tuple[None, None, None]:
    """Return Welch's t statistic, degrees of freedom and p-value."""
    va, vb = a.var() / len(a), b.var() / len(b)
    if not va + vb > 0:
        return None, None, None
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, dof, t_two_sided(t, dof)


def anova(values: pd.Series, groups: pd.Series) -> tuple:
    """Return the between- and within-group sums of squares, eta squared, F and its p-value."""
    k = groups.nunique()
    means = values.groupby(groups).transform("mean")
    if k < 2 or values.nunique() < 2:
        return (None,) * 5
    ss_between = ((means - values.mean()) ** 2).sum()
    ss_within = ((values - means) ** 2).sum()
    if values.groupby(groups).nunique().max() == 1:
        return ss_between, 0.0, 1.0, None, None
    f = ss_between / (k - 1) / (ss_within / (len(values) - k))
    return (
        ss_between,
        ss_within,
        ss_between / (ss_between + ss_within),
        f,
        f_tail(f, k - 1, len(values) - k),
    )


def tie_term(values: pd.Series) -> float:
    ties = values.value_counts().to_numpy(float)
    return float(np.sum(ties**3 - ties))


def kruskal_wallis(values: pd.Series, groups: pd.Series) -> tuple:
    """Return the tie-corrected H statistic and its p-value."""
    if groups.nunique() < 2 or values.nunique() < 2:
        return None, None
    n = len(values)
    ranks = values.rank().groupby(groups)
    h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (n + 1)
    h = max(h, 0.0) / (1 - tie_term(values) / (n**3 - n))
    return h, chi2_tail(h, groups.nunique() - 1)


def shapiro_w(values: pd.Series) -> float:
    """Return the Shapiro-Wilk W using Royston's weights. Requires more than five values."""
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
    ]
    tail = scores[-2:] / np.linalg.norm(scores) + [
        np.polyval(c, n**-0.5) for c in corrections
    ]
    middle = (
        scores[2:-2] / np.linalg.norm(scores[2:-2]) * math.sqrt(1 - 2 * tail @ tail)
    )
    return np.corrcoef([*-tail[::-1], *middle, *tail], np.sort(values))[0, 1] ** 2


def chi_square(table: np.ndarray) -> tuple[int, float, float, float, float]:
    """Return the degrees of freedom, statistic, p-value, Cramér's V and minimum expected count."""
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    dof = (table.shape[0] - 1) * (table.shape[1] - 1)
    deviations = np.maximum(np.abs(table - expected) - 0.5 * (dof == 1), 0)
    chi2 = float(np.sum(deviations**2 / expected))
    v = math.sqrt(chi2 / table.sum() / (min(table.shape) - 1))
    return dof, chi2, chi2_tail(chi2, dof), v, float(expected.min())


def fisher_exact(a: int, b: int, c: int, d: int) -> float:
    """Return the two-sided p-value using exact integer arithmetic."""
    weights = [
        math.comb(a + b, x) * math.comb(c + d, a + c - x) for x in range(a + c + 1)
    ]
    return sum(w for w in weights if w <= weights[a]) / sum(weights)


def adjusted(p_values: Sequence[float | None]) -> list[tuple]:
    """Return the Bonferroni, Holm and Benjamini-Hochberg adjustments of each p-value."""
    sorted_p = sorted(p for p in p_values if p is not None)
    m = len(sorted_p)

    def adjust(p: float) -> tuple[float, float, float]:
        holm = max(q * (m - i) for i, q in enumerate(sorted_p) if q <= p)
        fdr_bh = min(q * m / (i + 1) for i, q in enumerate(sorted_p) if q >= p)
        return min(1.0, p * m), min(1.0, holm), min(1.0, fdr_bh)

    return [(None, None, None) if p is None else adjust(p) for p in p_values]


def design_matrix(covariates: Sequence[pd.Series], factors: pd.DataFrame) -> np.ndarray:
    """Stack an intercept, covariates and factor dummies (first level dropped; null is a level)."""
    dummies = pd.get_dummies(factors.fillna("~null"), drop_first=True)
    return np.column_stack([np.ones(len(factors)), *covariates, dummies]).astype(float)


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=None)[0]


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    base = np.abs(x) + 1
    return np.where(
        x >= 0, (base**power - 1) / power, -(base ** (2 - power) - 1) / (2 - power)
    )


def yeo_johnson_exponent(x: np.ndarray) -> float:
    """Find the maximum-likelihood exponent by coarse-to-fine grid search."""
    jacobian = np.mean(np.sign(x) * np.log1p(np.abs(x)))
    best = 0.7123456789
    for step in 10.0 ** -np.arange(1, 7):
        grid = best + step * np.arange(-16, 17)
        best = max(
            grid,
            key=lambda power: power * jacobian - np.log(yeo_johnson(x, power).std()),
        )
    return float(best)


def logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit by iteratively reweighted least squares and return the probability function."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty, weights = np.diag([0.0] + [1 / c] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        information = x.T * (p * (1 - p)) @ x
        weights = np.linalg.solve(
            information + penalty, information @ weights + x.T @ (y - p)
        )
    return lambda features: 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (1 + np.sign(scores[labels == 1, None] - scores[labels == 0]).mean()) / 2
    )


def pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.norm(x[:, None] - y, axis=2)


def cluster_means(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def inertia(x: np.ndarray, labels: np.ndarray) -> float:
    clusters = (x[labels == label] for label in np.unique(labels))
    return float(
        sum(np.sum((points - points.mean(axis=0)) ** 2) for points in clusters)
    )


def kmeans(x: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia labels from ten randomly initialised runs to convergence."""
    rng, runs = np.random.default_rng(k), []
    for _ in range(10):
        centroids, labels = rng.choice(np.unique(x, axis=0), k, replace=False), None
        while not np.array_equal(
            labels, new_labels := pairwise_distances(x, centroids).argmin(axis=1)
        ):
            labels, centroids = new_labels, cluster_means(x, new_labels)
        runs.append(labels)
    return min(runs, key=lambda labels: inertia(x, labels))


def silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point, point_label in zip(x, labels):
        distances = np.linalg.norm(x - point, axis=1)
        n_others = np.count_nonzero(labels == point_label) - 1
        a = distances[labels == point_label].sum() / max(n_others, 1)
        b = min(
            distances[labels == label].mean()
            for label in set(np.unique(labels)) - {point_label}
        )
        scores.append((b - a) / max(a, b) if n_others else 0.0)
    return float(np.mean(scores))


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    """Compute the adjusted Rand index by comparing all pairs of rows."""
    pair_indices = np.triu_indices(len(labels_a), 1)
    a, b = (
        (labels[:, None] == labels)[pair_indices] for labels in (labels_a, labels_b)
    )
    expected = a.mean() * b.mean()
    return float(((a & b).mean() - expected) / ((a.mean() + b.mean()) / 2 - expected))


def dbscan(
    ids: Sequence[str], x: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    """Return each point's ID, role and cluster, expanding clusters from core points in ID order."""
    adjacency = pairwise_distances(x, x) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    clusters = {}
    for seed in sorted(np.flatnonzero(is_core), key=lambda i: ids[i]):
        stack = [seed]
        while stack:
            if (i := stack.pop()) not in clusters:
                clusters[i] = ids[seed]
                stack += np.flatnonzero(adjacency[i] & is_core).tolist()
    rows = []
    for i, point_id in enumerate(ids):
        cluster_id = min(
            (clusters[j] for j in np.flatnonzero(adjacency[i] & is_core)), default=None
        )
        rows.append(
            (
                point_id,
                "core" if is_core[i] else "border" if cluster_id else "noise",
                cluster_id,
            )
        )
    return rows
