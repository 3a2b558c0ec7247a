"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np


def lower_tail(successes: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, ``P(X <= successes)``. The rate must be strictly between 0 and 1."""
    if not 0 <= successes < trials:
        return float(successes >= 0)
    if successes > trials * rate:
        return 1 - lower_tail(trials - successes - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    max_term = math.exp(
        log_coefficient
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )
    # Terms more than twelve standard deviations below the largest are negligible at double precision.
    counts = np.arange(
        successes, max(successes - 12 * math.isqrt(successes) - 50, 0), -1
    )
    return float(
        max_term
        * (1 + np.cumprod(counts * (1 - rate) / ((trials - counts + 1) * rate)).sum())
    )


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= successes)`` equals ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if lower_tail(successes, trials, middle) > alpha
            else (low, middle)
        )
    return high
