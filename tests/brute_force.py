"""NumPy reference implementations for verifying the distributed models."""

import numpy as np


def z_scores(points, like=None):
    like = points if like is None else like
    has_variance = np.ptp(like, axis=0) > 0
    return (
        (points - like.mean(axis=0))
        / np.where(has_variance, like.std(axis=0), 1)
        * has_variance
    )


def fit_least_squares(x, y):
    """Return the standardized coefficients, the intercept and a prediction function."""
    coefficients = np.linalg.lstsq(z_scores(x), y - y.mean(), rcond=1e-7)[0]
    return (
        coefficients,
        y.mean(),
        lambda features: z_scores(features, like=x) @ coefficients + y.mean(),
    )


def r2(actual, predicted):
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def forest_importances(x, y, num_trees=60):
    """Return each feature's share of the squared error reduction, averaged over fully grown bootstrapped trees."""
    rng, importances = np.random.default_rng(0), []
    for _ in range(num_trees):
        gains = np.zeros(x.shape[1])
        nodes = [rng.integers(len(y), size=len(y))]
        while nodes:
            indices = nodes.pop()
            order = indices[np.argsort(x[indices], axis=0)]
            n_left = np.arange(1, len(indices))[:, None]
            left_sums = np.cumsum(y[order] - y[indices].mean(), axis=0)[:-1]
            is_valid_split = np.diff(np.take_along_axis(x, order, axis=0), axis=0) > 0
            gain = (
                left_sums**2
                * len(indices)
                / (n_left * (len(indices) - n_left))
                * is_valid_split
            )
            if gain.size and gain.max() > 1e-12:
                split_index, feature_index = np.unravel_index(gain.argmax(), gain.shape)
                gains[feature_index] += gain[split_index, feature_index]
                nodes += np.split(order[:, feature_index], [split_index + 1])
        importances.append(gains / gains.sum())
    return np.mean(importances, axis=0)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points, k, num_restarts=200):
    """Return the lowest inertia across random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(num_restarts):
        labels = assign_clusters(points, rng.choice(points, k, replace=False))
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                assign_clusters(points, cluster_means(points, labels)),
                labels,
            )
        best_inertia = min(best_inertia, inertia(points, labels))
    return best_inertia
