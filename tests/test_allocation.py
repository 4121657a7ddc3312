"""Efficient frontier, rebalancing and the monthly backtest of portfolios.  All
prices and holdings here are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quantlake.operators import allocation


def least_variance_by_trying_all_supports(mu, cov, least):
    """The least variance over all sets of members, with and without the return condition binding."""
    best = np.inf
    for size in range(1, len(mu) + 1):
        for support in map(list, combinations(range(len(mu)), size)):
            for fixed, wanted in ((np.ones((1, size)), [1.0]), (np.stack([np.ones(size), mu[support]]), [1.0, least])):
                k = len(fixed)
                system = np.block([[cov[np.ix_(support, support)], fixed.T], [fixed, np.zeros((k, k))]])
                w = np.linalg.lstsq(system, np.concatenate([np.zeros(size), wanted]), rcond=None)[0][:size]
                if (w > -1e-12).all() and abs(w.sum() - 1) < 1e-9 and mu[support] @ w >= least - 1e-9:
                    best = min(best, w @ cov[np.ix_(support, support)] @ w)
    return best


@pytest.mark.parametrize("seed", range(40))
def test_frontier_weights_have_the_least_variance(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 7))
    x = rng.normal(size=(30, n)) @ rng.normal(size=(n, n)) * 0.1
    mu, cov = rng.normal(0.1, 0.2, n), np.atleast_2d(np.cov(x.T)) * 252
    variances = []
    for target in np.linspace(mu.min(), mu.max(), 7):
        w = allocation.least_variance_weights(mu, cov, target)
        assert (w >= 0).all() and abs(w.sum() - 1) < 1e-9 and mu @ w >= target - 1e-9 * max(1, abs(target))
        variances.append(w @ cov @ w)
        assert variances[-1] <= least_variance_by_trying_all_supports(mu, cov, target) * (1 + 1e-6) + 1e-12
    assert all(b >= a * (1 - 1e-9) for a, b in zip(variances, variances[1:]))


def test_trades_lead_to_suggested_weights(spark):
    positions = spark.createDataFrame([(1, " a", 1.0, 5.0), (1, "A", 2.0, 8.0), (1, "B", 4.0, 1.0), (1, "GONE", 1.0, 1.0),
                                       (2, "A", 0.0, 1.0)], "portfolio_id long, ticker string, quantity double, average_price double")
    day = datetime(2024, 1, 1)
    closes = spark.createDataFrame([("A", day, 1.0), ("A", day + timedelta(1), 10.0), ("A", day + timedelta(2), None),
                                    ("B", day, 5.0)], "ticker string, ts timestamp, close double")
    weights = spark.createDataFrame([(1, "A", 0.2), (1, "B", 0.8), (2, "A", None)], "portfolio_id long, ticker string, weight double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in allocation.rebalance_portfolios(positions, closes, weights).collect()}
    assert got[1, "A"] == pytest.approx((3.0, 21.0, 10.0, 30.0, 0.6, 0.2, -0.4, -2.0))
    assert got[1, "B"] == pytest.approx((4.0, 4.0, 5.0, 20.0, 0.4, 0.8, 0.4, 4.0))
    assert got[1, "GONE"] == (1.0, 1.0, None, None, None, 0.0, None, None)
    assert got[2, "A"] == (0.0, 0.0, 10.0, 0.0, None, None, None, None)
