"""Exchange clustering for class bigram models (Kneser and Ney, 1993).

Let N(c, d) be the count of class c followed by class d, and N(c) the count of class c. Up to a
constant, the log-likelihood of the training text is the sum of N log N over class pairs minus twice
that sum over classes. Each symbol in turn is reassigned to the class that maximizes it.
"""

import numpy as np

# Convergence threshold: stop once an iteration gains no more than this many nats per token.
_MIN_GAIN = 1e-4


def run_exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the class of each symbol, given a matrix of symbol bigram counts.

    Symbol 0 marks text boundaries and is the only member of class 0. All other symbols are assigned
    to classes 1 to ``n_classes``.
    """
    counts = bigrams.sum(axis=0)
    symbols_by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[symbols_by_frequency] = 1 + np.arange(len(symbols_by_frequency)) % n_classes
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes + 1)
    reverse_bigrams = np.ascontiguousarray(bigrams.T)

    while True:
        total_gain = 0.0
        for symbol in symbols_by_frequency[counts[symbols_by_frequency] > 0]:
            current_class = classes[symbol]
            self_count = bigrams[symbol, symbol]
            right_counts = np.bincount(classes, bigrams[symbol], len(class_bigrams))
            left_counts = np.bincount(
                classes, reverse_bigrams[symbol], len(class_bigrams)
            )
            right_counts[current_class] -= self_count
            left_counts[current_class] -= self_count
            _add_symbol(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            gains = _likelihood_gains(
                class_bigrams, left_counts, right_counts, self_count
            )
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[current_class]:
                total_gain += gains[best_class] - gains[current_class]
                classes[symbol] = best_class
            _add_symbol(
                class_bigrams, classes[symbol], left_counts, right_counts, self_count
            )
        if total_gain <= _MIN_GAIN * counts.sum():
            return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate symbol bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def compute_neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the per-neighbour gain from assigning a word to each class.

    Rows are the left neighbour classes followed by the right neighbour classes. This approximates
    the exchange criterion for a word whose count is small relative to any class.
    """
    log_sizes = np.log(class_bigrams.sum(axis=0) + len(class_bigrams))
    return np.log(np.concatenate([class_bigrams, class_bigrams.T]) + 1) - log_sizes


def _add_symbol(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count


def _likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned symbol to each class."""
    diagonal = class_bigrams.diagonal()
    rows = np.flatnonzero(left_counts)
    columns = np.flatnonzero(right_counts)
    return (
        _n_log_n_delta(class_bigrams[:, columns], right_counts[columns]).sum(axis=1)
        + _n_log_n_delta(class_bigrams[rows], left_counts[rows, None]).sum(axis=0)
        + _n_log_n_delta(diagonal, left_counts + right_counts + self_count)
        - _n_log_n_delta(diagonal, left_counts)
        - _n_log_n_delta(diagonal, right_counts)
        - 2
        * _n_log_n_delta(
            class_bigrams.sum(axis=0) + right_counts, left_counts.sum() + self_count
        )
    )


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in N log N when ``increment`` is added to ``counts``."""
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
