"""Exchange clustering of words (Kneser and Ney, 1993), and smoothing of the resulting class n-grams."""

import numpy as np

# Token 0 marks the end of a text and is the only member of class 0.
END_CLASS = 0


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    membership = np.eye(num_classes)[labels]
    return membership.T @ bigrams @ membership


def exchange_classes(bigrams: np.ndarray, num_classes: int, sweeps: int) -> np.ndarray:
    """Assign each token to a class, given a matrix of bigram counts.

    Each sweep visits tokens by descending frequency and moves each to the class that maximises the likelihood of
    the class bigram model. The likelihood never decreases, and iteration stops early once no assignment changes.
    """
    bigrams = bigrams.astype(float)
    frequencies = bigrams.sum(axis=1)
    order = 1 + np.argsort(-frequencies[1:], kind="stable")
    labels = np.full(len(bigrams), END_CLASS)
    labels[order] = 1 + np.arange(len(order)) % (num_classes - 1)
    joint = count_class_bigrams(bigrams, labels, num_classes)
    for _ in range(sweeps):
        prev_labels = labels.copy()
        for token in order[frequencies[order] > 0]:
            old_class = labels[token]
            self_count = bigrams[token, token]
            succ, pred = (
                np.bincount(labels, counts, num_classes)
                for counts in (bigrams[token], bigrams[:, token])
            )
            succ[old_class] -= self_count
            pred[old_class] -= self_count
            _update_class_counts(joint, old_class, -succ, -pred, -self_count)
            gains = _log_likelihood_gains(joint, succ, pred, self_count)
            gains[END_CLASS] = -np.inf
            if gains.max() > gains[old_class] + 1e-6:
                labels[token] = gains.argmax()
            _update_class_counts(joint, labels[token], succ, pred, self_count)
        if (labels == prev_labels).all():
            break
    return labels


def _update_class_counts(
    joint: np.ndarray, label: int, succ: np.ndarray, pred: np.ndarray, self_count: float
) -> None:
    joint[label] += succ
    joint[:, label] += pred
    joint[label, label] += self_count


def _log_likelihood_gains(
    joint: np.ndarray, succ: np.ndarray, pred: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a token to each class, given its successor and predecessor counts."""
    baseline, diag = _x_log_x(joint), joint.diagonal()
    row_gains = (_x_log_x(joint + succ) - baseline).sum(axis=1)
    column_gains = (_x_log_x(joint + pred[:, None]) - baseline).sum(axis=0)
    overlap = (
        _x_log_x(diag + succ + pred + self_count)
        - _x_log_x(diag + succ)
        - _x_log_x(diag + pred)
        + _x_log_x(diag)
    )
    totals = joint.sum(axis=1) + pred
    return (
        row_gains
        + column_gains
        + overlap
        - 2 * (_x_log_x(totals + succ.sum() + self_count) - _x_log_x(totals))
    )


def context_affinities(joint: np.ndarray) -> np.ndarray:
    """Return a rare word's gain in each class (columns) per predecessor class, then per successor class (rows).

    This is a first-order approximation of the exchange criterion, since one rare word barely changes class counts.
    """
    smoothed = joint + 1
    pmi = np.log(
        smoothed * smoothed.sum() / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0))
    )
    return np.vstack([pmi, pmi.T])


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the Witten-Bell smoothed P(last item | history) from n-gram counts with one axis per position.

    Each order is interpolated with the next lower order, and unigrams with the uniform distribution.
    """
    lower_order = (
        witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def encode_ngram_ids(sequence: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode each item and its history as the digits of one integer. Texts end with 0, which resets the history."""
    ngram_ids = sequence.astype(np.int64)
    history = sequence
    in_text = np.ones(len(sequence), bool)
    for lag in range(1, order):
        history = np.roll(history, 1)
        in_text &= history != END_CLASS
        ngram_ids += history * in_text * np.int64(base**lag)
    return ngram_ids
