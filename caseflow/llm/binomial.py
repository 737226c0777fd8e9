"""Exact binomial probabilities and confidence bounds."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, probability: float) -> np.ndarray:
    """Return the binomial CDF at 0, 1, ..., ``successes``. Requires ``0 < probability < 1``."""
    counts = np.arange(successes)
    log_pmf_ratios = (
        np.log((trials - counts) / (counts + 1))
        + math.log(probability)
        - math.log1p(-probability)
    )
    return np.cumsum(
        np.exp(
            trials * math.log1p(-probability)
            + np.concatenate([[0], np.cumsum(log_pmf_ratios)])
        )
    )


def upper_bound(successes: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence ``1 - error``."""
    low, high = 0.0, 1.0
    while successes < trials and high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(successes, trials, middle)[-1] > error
            else (low, middle)
        )
    return high
