"""Single-machine reference implementations of textbook algorithms, for comparison in tests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def lloyd(
    points: np.ndarray, centres: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's k-means algorithm and return the final cluster labels and their centres."""
    labels = None
    for _ in range(max_iterations):
        previous_labels, labels = labels, squared_distances(points, centres).argmin(
            axis=1
        )
        centres = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centres)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centres


def min_kmeans_cost(points: np.ndarray, num_clusters: int, num_inits: int) -> float:
    """Return the lowest sum of squared errors over ``num_inits`` k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_inits):
        centres = rng.choice(points, 1)
        while len(centres) < num_clusters:
            weights = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            squared_distances(points, lloyd(points, centres)[1]).min(axis=1).sum()
        )
    return min(costs)


def dbscan(
    keys: Sequence[str], points: np.ndarray, radius: float, min_points: int
) -> dict[str, tuple]:
    """Run DBSCAN on all pairwise distances and return each key's role (core, border or noise) and cluster label."""
    adjacency = squared_distances(points, points) <= radius**2
    is_core = adjacency.sum(axis=1) >= min_points
    labels: dict[int, str] = {}
    for start in sorted(np.flatnonzero(is_core), key=lambda index: keys[index]):
        if start not in labels:
            members = adjacency[start] & is_core
            while not np.array_equal(
                members, expanded := adjacency[members].any(axis=0) & is_core
            ):
                members = expanded
            labels.update(dict.fromkeys(np.flatnonzero(members), keys[start]))
    result = {}
    for index, key in enumerate(keys):
        label = labels.get(index) or min(
            (labels[i] for i in np.flatnonzero(adjacency[index] & is_core)),
            default=None,
        )
        result[key] = (
            "core" if is_core[index] else "border" if label else "noise",
            label,
        )
    return result


def fit_balanced_logistic_regression(
    features: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit with Newton's method on standardized features. The intercept is the last coefficient and is not penalized."""
    std_devs = np.where(np.ptp(features, axis=0) == 0, np.inf, features.std(axis=0))
    design = np.column_stack(
        [(features - features.mean(axis=0)) / std_devs, np.ones(len(target))]
    )
    weights = 0.5 / np.where(target == 1, target.sum(), (1 - target).sum())
    ridge = np.diag([2 * penalty] * features.shape[1] + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - target)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design + ridge, gradient
        )
    return coefficients
