"""Exact binomial tail probabilities and confidence bounds, for any number of trials."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, given a success ``rate`` in (0, 1)."""
    if successes >= trials:
        return 1.0
    if successes > trials * rate:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    largest_term = math.exp(
        log_coefficient
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )
    # The remaining terms decrease monotonically, so truncate the sum where they fall below double precision.
    counts = np.arange(
        successes, max(0, successes - 12 * math.isqrt(successes) - 64), -1
    )
    ratios = counts * (1 - rate) / ((trials - counts + 1) * rate)
    return largest_term * (1 + float(np.cumprod(ratios).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, level: float) -> float:
    """Return the Clopper-Pearson upper bound, which the true rate exceeds with probability at most ``level``."""
    if successes >= trials:
        return 1.0
    low, high = successes / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > level else (low, mid)
        )
    return high
