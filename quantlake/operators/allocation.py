"""What follows from a portfolio's return moments: its efficient frontier, the
trades that lead to better weights, and how such weights would have done.

Joins, windows and aggregates prepare the moments.  The optimisation itself is
one small problem per portfolio, or per portfolio and month, in pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators import series as S
from quantlake.operators.cleaning import strip
from quantlake.operators.portfolio import (PERIODS_PER_YEAR, moments_of, optimize_portfolios, sums_to_covariance, time_sums,
                                           with_covariances)


def least_variance_weights(mu: np.ndarray, cov: np.ndarray, least_return: float) -> np.ndarray:
    """Weights >= 0 with sum 1 and mu.w >= ``least_return`` that minimise w'Cw."""
    mu = np.asarray(mu, float)
    cov = (np.asarray(cov, float) + np.asarray(cov, float).T) / 2
    cov = cov + 1e-13 * max(np.trace(cov) / len(mu), 1e-300) * np.eye(len(mu))
    low, high = int(np.argmin(mu)), int(np.argmax(mu))
    span = mu[high] - mu[low]
    w = _minimise(cov, np.ones((1, len(mu))), np.eye(len(mu))[int(np.argmin(np.diag(cov)))])
    if mu @ w >= least_return or span <= 0:
        return w
    if least_return >= mu[high] - 1e-12 * span:
        best = np.flatnonzero(mu == mu[high])
        w = np.zeros(len(mu))
        w[best] = _minimise(cov[np.ix_(best, best)], np.ones((1, len(best))), np.eye(len(best))[0])
        return w
    start = np.zeros(len(mu))
    start[high] = max(0.0, (least_return - mu[low]) / span)
    start[low] = 1 - start[high]
    return _minimise(cov, np.stack([np.ones(len(mu)), (mu - mu[low]) / span]), start)


def _minimise(cov: np.ndarray, fixed: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Minimise w'Cw over w >= 0 while ``fixed`` @ w stays as it is at the start:
    an active-set search.  Weights at zero are left out until letting one grow
    lowers the variance; a step ends where a weight reaches zero."""
    free = w > 0
    wanted = fixed @ w
    for _ in range(100 * len(w) + 100):
        c, a = cov[np.ix_(free, free)], fixed[:, free]
        scale = max(float(np.abs(c).max()), 1e-300)
        system = np.block([[c / scale, a.T], [a, np.zeros((len(a), len(a)))]])
        solved = np.linalg.lstsq(system, np.concatenate([np.zeros(len(c)), wanted]), rcond=1e-15)[0]
        target = np.zeros(len(w))
        target[free] = solved[:len(c)]
        falls = free & (target < 0)
        if falls.any():
            steps = np.where(falls, w / np.where(falls, w - target, 1), np.inf)
            w = np.maximum(w + steps.min() * (target - w), 0)
            w[int(np.argmin(steps))] = 0
            free = free & (w > 0)
            continue
        w = target
        gain = cov @ w / scale + fixed.T @ solved[len(c):]
        gain[free] = 0
        enters = int(np.argmin(gain))
        if gain[enters] >= -1e-12:
            break
        free = free.copy()
        free[enters] = True
    return w / w.sum()


FRONTIER = ("portfolio_id long, point int, target_return double, expected_return double, volatility double, "
            "weights map<string,double>")


def efficient_frontier(mu: DataFrame, cov: DataFrame, points: int = 7) -> DataFrame:
    """The least volatile long-only weights of every portfolio at ``points`` levels
    of expected return, evenly spaced from its lowest to its highest member's.
    Portfolios with a member under two returns are left out."""
    columns = ["portfolio_id", "point", "target_return", "expected_return", "volatility", "weights"]

    def trace(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        names, m, c = moments_of(members)
        rows = []
        for k in range(points if c is not None else 0):
            target = m.min() + k * (m.max() - m.min()) / max(points - 1, 1)
            w = least_variance_weights(m, c, target)
            rows.append((*key, k + 1, target, m @ w, np.sqrt(max(w @ c @ w, 0.0)), dict(zip(names, w.tolist(), strict=True))))
        return pd.DataFrame(rows, columns=columns)

    return with_covariances(mu, cov, ["portfolio_id"]).groupBy("portfolio_id").applyInPandas(trace, FRONTIER)


def holding_values(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Quantity, cost and, at its newest close, value of each portfolio's tickers."""
    held = (positions.groupBy("portfolio_id", F.upper(strip("ticker")).alias("ticker"))
            .agg(F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("average_price")).alias("cost")))
    latest = closes.filter(F.col("close").isNotNull()).groupBy("ticker").agg(F.max_by("close", "ts").alias("price"))
    return held.join(latest, "ticker", "left").withColumn("market_value", F.col("quantity") * F.col("price"))


def rebalance_portfolios(positions: DataFrame, closes: DataFrame, weights: DataFrame) -> DataFrame:
    """Every holding's value, its current and suggested weight, and the units to buy
    (or, if negative, to sell) to get from one to the other.

    ``closes`` is (ticker, ts, close), of which the newest counts.  ``weights`` is
    (portfolio_id, ticker, weight); a holding that it lacks has weight 0 if the
    portfolio has weights at all.  What can't be computed is NULL."""
    valued = holding_values(positions, closes)
    totals = valued.groupBy("portfolio_id").agg(F.sum("market_value").alias("total"))
    solved = weights.filter(F.col("weight").isNotNull())
    x = (valued.join(totals, "portfolio_id")
         .join(solved.select("portfolio_id", "ticker", F.col("weight").alias("_w")), ["portfolio_id", "ticker"], "left")
         .join(solved.select("portfolio_id", F.lit(0.0).alias("_none")).distinct(), "portfolio_id", "left"))
    x = (x.withColumn("current_weight", F.when(F.col("total") > 0, F.col("market_value") / F.col("total")))
         .withColumn("suggested_weight", F.coalesce("_w", "_none"))
         .withColumn("weight_change", F.col("suggested_weight") - F.col("current_weight"))
         .withColumn("trade_quantity", F.try_divide(F.col("weight_change") * F.col("total"), F.col("price"))))
    return x.select("portfolio_id", "ticker", "quantity", "cost", "price", "market_value", "current_weight",
                    "suggested_weight", "weight_change", "trade_quantity")


def growth(returns: DataFrame, keys: list[str]) -> DataFrame:
    """``returns`` (keys, ts, r) with ``growth``, the product of 1 + r so far, and
    ``drawdown``, how far it lies below its highest value so far, the start (1) included."""
    lost = F.lit(float("-inf"))
    logs = returns.withColumn("_log", F.when(F.col("r") <= -1, lost).otherwise(F.log1p("r")))
    summed = S.owned(S.carry(S.layout(logs, keys, ["ts"]), keys, sums={"_sum": "_log"}))
    peaked = S.owned(S.carry(S.layout(summed, keys, ["ts"]), keys, maxes={"_peak": "_sum"}))
    return (peaked.withColumn("growth", F.exp("_sum"))
            .withColumn("drawdown", F.col("growth") / F.greatest(F.exp("_peak"), F.lit(1.0)) - 1)
            .drop("_log", "_sum", "_peak"))


def weighted_figures(returns: DataFrame, mu: DataFrame, weights: DataFrame, rf: float = 0.02,
                     periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Expected return, volatility, Sharpe ratio and maximum drawdown of each
    portfolio under each ``kind`` of weights (portfolio_id, ticker, kind, weight),
    rebalanced at every time.  ``returns`` is (portfolio_id, ts, ticker, r)."""
    known, keys = weights.filter(F.col("weight").isNotNull()), ["portfolio_id", "kind"]
    expected = (known.join(mu, ["portfolio_id", "ticker"]).groupBy(*keys)
                .agg(F.sum(F.col("weight") * F.col("mu")).alias("expected_return")))
    path = (returns.join(known, ["portfolio_id", "ticker"]).groupBy(*keys, "ts")
            .agg(F.sum(F.col("weight") * F.col("r")).alias("r")))
    risk = growth(path, keys).groupBy(*keys).agg((F.stddev_samp("r") * periods ** 0.5).alias("volatility"),
                                                 F.min("drawdown").alias("max_drawdown"))
    return expected.join(risk, keys).withColumn(
        "sharpe", F.try_divide(F.col("expected_return") - rf, F.col("volatility")))


def monthly_weights(aligned: DataFrame, returns: DataFrame, rf: float = 0.02) -> DataFrame:
    """The weights (portfolio_id, month, ticker, weight) with which each portfolio
    enters each month, and whether they are new (``solved``).

    Prices and returns are summed up by month; running totals of the months
    before give the moments that the optimiser would have seen.  If it finds no
    weights, those of the month before stay; the first ones are equal."""
    month = F.date_trunc("month", "ts").alias("month")
    member = Window.partitionBy("portfolio_id", "ticker").orderBy("month")
    before = member.rowsBetween(Window.unboundedPreceding, -1)
    months = aligned.groupBy("portfolio_id", "ticker", month).agg(
        F.min_by("close", "ts").alias("_first"), F.max_by("close", "ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    seen = months.select("portfolio_id", "ticker", "month", F.first("_first").over(before).alias("_first"),
                         F.last("_last").over(before).alias("_last"), (F.sum("_n").over(before) - 1).alias("n_returns"))
    mu = F.pow(F.try_divide(F.col("_last"), F.col("_first")), F.lit(float(PERIODS_PER_YEAR)) / F.col("n_returns")) - 1
    pair = Window.partitionBy("portfolio_id", "ticker_a", "ticker_b").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = time_sums(returns, "month").withColumnRenamed("chunk", "month")
    sums = sums.select("portfolio_id", "month", "ticker_a", "ticker_b",
                       *[F.sum(c).over(pair).alias(c) for c in ("n", "sum_a", "sum_b", "sum_ab")])
    by = ["portfolio_id", "month"]
    solved = optimize_portfolios(seen.filter("n_returns >= 1").select(*by, "ticker", "n_returns", mu.alias("mu")),
                                 sums_to_covariance(sums, by), rf, by, ["portfolio_id", F.year("month")])
    size = Window.partitionBy("portfolio_id", "month")
    return (months.select(*by, "ticker").join(solved.select(*by, "ticker", "weight"), [*by, "ticker"], "left")
            .withColumn("solved", F.col("weight").isNotNull())
            .withColumn("weight", F.coalesce(F.last("weight", ignorenulls=True).over(member), 1 / F.count("ticker").over(size))))


def backtest_portfolios(aligned: DataFrame, returns: DataFrame, weights: DataFrame, capital: float = 10_000.0) -> DataFrame:
    """Each portfolio's value over time under ``monthly_weights``, and that of equal
    parts bought at the first aligned time and held."""
    enters = Window.partitionBy("portfolio_id", "month")
    path = (returns.withColumn("month", F.date_trunc("month", "ts")).join(weights, ["portfolio_id", "month", "ticker"])
            .groupBy("portfolio_id", "month", "ts").agg(F.sum(F.col("weight") * F.col("r")).alias("r"), F.max("solved").alias("solved"))
            .withColumn("rebalanced", F.col("solved") & (F.col("ts") == F.min("ts").over(enters))))
    starts = aligned.groupBy("portfolio_id", "ticker").agg(F.min_by("close", "ts").alias("_first"))
    held = (aligned.join(starts, ["portfolio_id", "ticker"]).groupBy("portfolio_id", "ts")
            .agg((F.avg(F.col("close") / F.col("_first")) * capital).alias("hold_value")))
    grown = growth(path.select("portfolio_id", "ts", "r", "rebalanced"), ["portfolio_id"])
    return grown.join(held, ["portfolio_id", "ts"]).select(
        "portfolio_id", "ts", F.col("r").alias("strategy_return"), (F.col("growth") * capital).alias("strategy_value"),
        "hold_value", "rebalanced", "drawdown")


def backtest_figures(curves: DataFrame, capital: float = 10_000.0, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Total and annual return, maximum drawdown, share of times with a gain and
    the final gain over buy and hold, for every portfolio."""
    last = curves.groupBy("portfolio_id").agg(
        (F.max_by("strategy_value", "ts") / capital - 1).alias("total_return"), F.count(F.lit(1)).alias("_n"),
        F.min("drawdown").alias("max_drawdown"), F.avg((F.col("strategy_return") > 0).cast("int")).alias("win_rate"),
        (F.max_by(F.col("strategy_value") - F.col("hold_value"), "ts")).alias("gain_over_hold"))
    return last.withColumn("annual_return", F.pow(F.col("total_return") + 1, periods / F.col("_n")) - 1).drop("_n")
