"""Simulated portfolio values against all possible outcomes.  Prices are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest

from quantlake.operators import simulation

CLOSES = {"A": [10.0, 11.0, 9.9, 9.9], "B": [5.0, 4.0, 4.4, 6.6]}


def tables(spark):
    day = datetime(2024, 1, 1)
    rows = [(1, day + timedelta(i), t, c) for t, closes in CLOSES.items() for i, c in enumerate(closes)]
    aligned = spark.createDataFrame([*rows, (2, day, "A", 10.0)], "portfolio_id long, ts timestamp, ticker string, close double")
    values = spark.createDataFrame([(1, "A", 100.0), (1, "B", 50.0), (1, "GONE", None), (2, "A", 1.0)],
                                   "portfolio_id long, ticker string, market_value double")
    return aligned, values


def test_quantiles_lie_in_the_exact_distribution(spark):
    aligned, values = tables(spark)
    (row,) = simulation.simulate_portfolios(aligned, values, horizon=3, paths=10_000, seed=7).collect()
    assert (row.portfolio_id, row.value_now) == (1, 150.0)
    ends = Counter()
    for draws in product((1, 2, 3), repeat=3):
        end = 0.0
        for ticker, value in (("A", 100.0), ("B", 50.0)):
            for i in draws:
                value *= CLOSES[ticker][i] / CLOSES[ticker][i - 1]
            end += value
        ends[round(end, 6)] += 1 / 27
    for level, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert sum(p for end, p in ends.items() if end < got - 1e-5) <= level + 0.025
        assert sum(p for end, p in ends.items() if end <= got + 1e-5) >= level - 0.025
    again = simulation.simulate_portfolios(aligned.repartition(3), values, horizon=3, paths=10_000, seed=7).collect()
    assert again == [row]


def test_blocks_of_a_long_history_give_the_same_paths(spark):
    aligned, _ = tables(spark)
    whole, cut = ({(r.ticker, r.path): r.factor for r in simulation.path_growth(aligned, 5, 200, 3, block_rows=n).collect()}
                  for n in (100, 1))
    assert len(whole) == 400 and cut == pytest.approx(whole)


def test_short_histories_are_simulated_whole_with_the_same_result(spark):
    aligned, values = tables(spark)
    whole, cut = (simulation.simulate_portfolios(aligned, values, 5, 500, 3, block_rows=n).collect() for n in (4, 3))
    assert len(whole) == 1 and [tuple(r) for r in cut] == [pytest.approx(tuple(r)) for r in whole]
