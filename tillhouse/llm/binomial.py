"""Exact confidence bounds for a binomial proportion."""

from __future__ import annotations

import math

import numpy as np

_BISECTION_STEPS = 50


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on a proportion at confidence level ``1 - alpha``.

    ``alpha`` must be below 0.5. With zero trials, the bound is 1.
    """
    if successes >= trials:
        return 1.0
    low, high = successes / trials, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if mid < 1 and _binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high


def _binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Evaluate the binomial CDF below the mean, omitting terms that are negligible in double precision."""
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    largest_term = math.exp(
        log_coefficient
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )
    counts = np.arange(
        successes, max(successes - 50 - 10 * math.isqrt(successes), 0), -1
    )
    return largest_term * (
        1 + np.cumprod(counts / (trials - counts + 1) * (1 - p) / p).sum()
    )
