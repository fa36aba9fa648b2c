"""Brute-force reference implementations for results that can't be expressed in SQL."""

import numpy as np


def standardize(
    vectors: np.ndarray, train_vectors: np.ndarray | None = None
) -> np.ndarray:
    train_vectors = vectors if train_vectors is None else train_vectors
    std = np.where(
        np.ptp(train_vectors, axis=0) > 0, train_vectors.std(axis=0, ddof=1), np.inf
    )
    return (vectors - train_vectors.mean(axis=0)) / std


def gradient_descent(
    vectors: np.ndarray, labels: np.ndarray, hinge: bool = False
) -> np.ndarray:
    weights = np.zeros(vectors.shape[1])
    signs = 2 * labels - 1
    for t in range(1, 11):
        margins = signs * (vectors @ weights)
        learning_rate = t**-0.5
        gradient_scale = margins < 1 if hinge else np.exp(-np.logaddexp(0, margins))
        step = learning_rate * (
            (signs * gradient_scale) @ vectors / len(labels) - 0.01 * hinge * weights
        )
        weights = weights + step
        if t > 1 and np.linalg.norm(step) < 0.001 * max(np.linalg.norm(weights), 1):
            break
    return weights


def logistic_loss(
    vectors: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    return np.logaddexp(0, (1 - 2 * labels) * (vectors @ weights)).mean()


def bayes_margin(
    vectors: np.ndarray, labels: np.ndarray, test_vectors: np.ndarray
) -> np.ndarray:
    smoothed_totals = [
        vectors[labels == label].clip(0).sum(axis=0) + 1 for label in (0, 1)
    ]
    log_probs_0, log_probs_1 = (
        np.log(total / total.sum()) for total in smoothed_totals
    )
    return np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)) + test_vectors @ (
        log_probs_1 - log_probs_0
    )


def confusion_counts(predictions: np.ndarray, labels: np.ndarray) -> list[int]:
    cases = ((1, 1), (1, 0), (0, 1), (0, 0))
    return [
        int(((predictions == prediction) & (labels == label)).sum())
        for prediction, label in cases
    ]


def impurity(positives, count, kind: str):
    """Return a node's impurity weighted by its sample count."""
    probs = np.stack([positives / count, 1 - positives / count])
    terms = (
        probs * (1 - probs) if kind == "gini" else -probs * np.log2(probs.clip(1e-300))
    )
    return count * terms.sum(axis=0)


def best_split(
    vectors: np.ndarray, labels: np.ndarray, kind: str
) -> tuple[float, int, float]:
    """Return the gain, feature and threshold of the best split, found by exhaustive search."""
    order = vectors.argsort(axis=0)
    values = np.take_along_axis(vectors, order, 0)
    left_positives = labels[order].cumsum(axis=0)[:-1]
    count = len(labels)
    left_counts = np.arange(1, len(labels))[:, None]
    child_impurity = impurity(left_positives, left_counts, kind) + impurity(
        labels.sum() - left_positives, count - left_counts, kind
    )
    gains = np.where(
        values[1:] > values[:-1],
        impurity(labels.sum(), count, kind) - child_impurity,
        0,
    )
    split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), feature, values[split_index : split_index + 2, feature].mean()


def predict_greedy_tree(
    vectors, labels, test_vectors, kind: str, max_depth: int
) -> np.ndarray:
    """Fit a greedy decision tree and return its predictions for `test_vectors`."""
    predictions = np.full(len(test_vectors), labels.mean() > 0.5)
    if max_depth and np.ptp(labels):
        gain, feature, threshold = best_split(vectors, labels, kind)
        for compare in (np.less_equal, np.greater) if gain > 1e-9 else ():
            train_mask = compare(vectors[:, feature], threshold)
            test_mask = compare(test_vectors[:, feature], threshold)
            branch_data = (
                vectors[train_mask],
                labels[train_mask],
                test_vectors[test_mask],
            )
            predictions[test_mask] = predict_greedy_tree(
                *branch_data, kind, max_depth - 1
            )
    return predictions


def svd(matrix: np.ndarray, k: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values and right singular vectors (as columns).

    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    k = (singular_values[:k] > 1e-6 * singular_values[0]).sum()
    return (
        singular_values[:k],
        np.array([v * np.sign(v[np.abs(v).argmax()]) for v in vt[:k]]).T,
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def top_k_items(scores: dict, k: int = 10) -> list:
    return sorted(scores, key=lambda item: (-scores[item], item))[:k]


def average_precision(recommended: list, relevant: list, k: int = 10) -> float:
    hits = np.isin(recommended[:k], relevant)
    return (hits.cumsum() / np.arange(1, len(hits) + 1))[hits].sum() / min(
        len(relevant), k
    )


def assert_converged(
    vectors: np.ndarray, assignments: np.ndarray, costs: np.ndarray
) -> None:
    """Assert that all five clusters are non-empty and another k-means iteration changes little."""
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [vectors[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert costs.sum() <= 1.03 * ((vectors - centroids[assignments]) ** 2).sum()
    assert (
        squared_distances(vectors, centroids).argmin(axis=1) == assignments
    ).mean() >= 0.85
