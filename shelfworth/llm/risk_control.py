"""Risk-controlled threshold selection, following Angelopoulos et al., "Learn then Test" (2021)."""

from __future__ import annotations

import numpy as np


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most ``errors`` in ``trials``. ``rate`` must be strictly between 0 and 1."""
    k = np.arange(min(errors, trials))
    log_ratios = np.log((trials - k) / (k + 1)) + np.log(rate / (1 - rate))
    return float(
        np.exp(trials * np.log1p(-rate) + np.append(0, np.cumsum(log_ratios))).sum()
    )


def clopper_pearson_upper_bound(errors: int, trials: int, delta: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the error rate at confidence level 1 - ``delta``."""
    low, high = 0.0, 1.0
    while errors < trials and high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(errors, trials, mid) > delta else (low, mid)
        )
    return high


def select_strictness_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_rate: float, delta: float
) -> int | None:
    """Select a strictness level, given the number of good and bad examples first rejected at each level.

    Level 0 rejects nothing, and the last entry of each array counts the examples that no level rejects. Levels are
    tested in order for a false rejection rate of at most ``max_rate``, stopping at the first failure. Fixed-sequence
    testing bounds the family-wise error rate by ``delta``, so any passing level is valid. Of those with the fewest
    misclassifications, the middle one is returned. Returns None if there are too few good examples for even a level
    with no false rejections to pass.
    """
    trials = int(good_counts.sum())
    false_rejections = np.cumsum(good_counts)[:-1]
    if binomial_cdf(0, trials, max_rate) > delta:
        return None
    failing = (
        level
        for level, errors in enumerate(false_rejections)
        if binomial_cdf(errors, trials, max_rate) > delta
    )
    net_errors = (false_rejections - np.cumsum(bad_counts)[:-1])[
        : next(failing, len(false_rejections))
    ]
    best_levels = np.flatnonzero(net_errors == net_errors.min())
    return int(best_levels[len(best_levels) // 2])
