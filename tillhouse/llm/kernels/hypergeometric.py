"""Sample the communication matrix of a uniform shuffle: the row count for each source and target partition pair."""

import numpy as np


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw ``num_draws`` items without replacement and return the number drawn from each category of ``counts``.

    NumPy's sampler is limited to a billion items. This one selects each item independently, which is uniform
    conditional on the sample size, then corrects any surplus or shortfall in the same way.
    """
    sampled = np.zeros_like(counts)
    while shortfall := num_draws - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_allocation_row(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Return how many rows ``source`` sends to each target, from a random matrix with the given row and column sums.

    Target capacity is split recursively between the two halves of the source range until only ``source`` remains.
    Each split is seeded by its range, so all tasks sample the same matrix without materialising it.
    """
    low = 0
    high = len(source_sizes)
    capacities = target_sizes
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_half = sample_multivariate_hypergeometric(
            rng, capacities, int(source_sizes[low:mid].sum())
        )
        low, high, capacities = (
            (low, mid, lower_half)
            if source < mid
            else (mid, high, capacities - lower_half)
        )
    return capacities


def split_evenly(total: int, num_parts: int) -> np.ndarray:
    """Split ``total`` into ``num_parts`` sizes that differ by at most one."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
