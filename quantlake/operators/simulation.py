"""Where portfolios may stand after some days, by redrawing days from their past."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.operators import series as S

LEVELS = (0.05, 0.5, 0.95)


def drawn_times(seed: int, portfolio_id: int, paths: int, horizon: int, times: int) -> np.ndarray:
    """For every path, ``horizon`` positions from 1 to ``times`` - 1, the same in every task."""
    rng = np.random.default_rng([seed, portfolio_id & (2 ** 64 - 1)])
    return rng.integers(1, times, size=(paths, horizon))


def path_growth(aligned: DataFrame, horizon: int, paths: int, seed: int, block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """(portfolio_id, ticker, path, factor): by what the draws of each path multiply
    each member.  All members of a portfolio share the drawn times.

    A task holds one block of a portfolio's times.  It makes all draws anew from the
    seed and multiplies those that fall into its block, so that a long history is
    never in one place; the blocks' factors are then multiplied."""
    keys = ["portfolio_id", "ticker"]
    x = S.layout(aligned, keys, ["ts"], halo=1, block_rows=block_rows)
    x = x.withColumn("ratio", F.try_divide("close", F.lag("close").over(S.ordered(keys))))
    x = x.filter(F.col(S.OWN) & (F.col(S.POS) > 0)).select(*keys, S.POS, S.BLOCK, S.N_SERIES, "ratio")

    def draw(block: pd.DataFrame) -> pd.DataFrame:
        ratios = block.pivot(index=S.POS, columns="ticker", values="ratio").sort_index()
        pid, first = int(block["portfolio_id"].iloc[0]), int(ratios.index[0])
        at = drawn_times(seed, pid, paths, horizon, int(block[S.N_SERIES].iloc[0])) - first
        inside = (at >= 0) & (at < len(ratios))
        at = np.where(inside, at, 0)
        return pd.concat([pd.DataFrame({"portfolio_id": pid, "ticker": name, "path": np.arange(paths),
                                        "factor": np.where(inside, ratios[name].to_numpy(float)[at], 1.0).prod(axis=1)})
                          for name in ratios.columns])

    parts = x.groupBy("portfolio_id", S.BLOCK).applyInPandas(
        draw, "portfolio_id long, ticker string, path int, factor double")
    return parts.groupBy(*keys, "path").agg(_in_order("factor", 1.0, lambda a, b: a * b).alias("factor"))


def _in_order(column, start: float, merge) -> F.Column:
    """A sum or product that does not depend on the order in which rows arrive."""
    return F.aggregate(F.sort_array(F.collect_list(column)), F.lit(start), merge)


def quantiles(values: np.ndarray, levels: tuple[float, ...] = LEVELS) -> list[float]:
    """Interpolated as by Spark's exact ``percentile``."""
    ordered, out = np.sort(values), []
    for level in levels:
        rank = level * (len(ordered) - 1)
        low, high = int(np.floor(rank)), int(np.ceil(rank))
        out.append(float(ordered[low] if ordered[low] == ordered[high]
                         else (high - rank) * ordered[low] + (rank - low) * ordered[high]))
    return out


def _simulate_whole(horizon: int, paths: int, seed: int):
    """All paths of a portfolio whose history fits into one task, of which only the
    quantiles leave it."""

    def run(history: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        closes = history.pivot(index="ts", columns="ticker", values="close").sort_index()
        held = held[held["ticker"].isin(closes.columns)]
        if len(closes) < 2 or held.empty:
            return pd.DataFrame(columns=["portfolio_id", "value_now", "q"], dtype=object)
        pid = int(held["portfolio_id"].iloc[0])
        at = drawn_times(seed, pid, paths, horizon, len(closes))
        values, ends = held["value"].to_numpy(float), np.empty((len(held), paths))
        for i, name in enumerate(held["ticker"]):
            close = closes[name].to_numpy(float)
            ratio = np.full(len(close), np.nan)
            np.divide(close[1:], close[:-1], out=ratio[1:], where=close[:-1] != 0)
            factor = ratio[at].prod(axis=1)
            ends[i] = values[i] * np.where(np.isnan(factor), 1.0, factor)
        # Added in order of size, so that the sums do not depend on the order of rows.
        ends.sort(axis=0)
        return pd.DataFrame({"portfolio_id": [pid], "value_now": [sum(sorted(values.tolist()))], "q": [quantiles(ends.sum(axis=0))]})

    return run


def simulate_portfolios(aligned: DataFrame, values: DataFrame, horizon: int = 30, paths: int = 10_000,
                        seed: int = 42, block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Today's value of every portfolio and the 5th, 50th and 95th percentile of its
    value after ``horizon`` steps, from ``paths`` simulated ones.

    Each step repeats a random time of the past for all members at once, so they
    move together as they did.  ``aligned`` is (portfolio_id, ts, ticker, close)
    and ``values`` (portfolio_id, ticker, market_value).  Portfolios with under
    two aligned times are left out.  The same seed and input give the same rows;
    holdings without a value count 0.

    A portfolio of up to ``block_rows`` times is simulated in one task.  Only for
    longer histories, cut into blocks, are the paths themselves shuffled."""
    keys = ["portfolio_id", "ticker"]
    worth = values.select(F.col("portfolio_id").cast("long").alias("portfolio_id"), "ticker",
                          F.coalesce("market_value", F.lit(0.0)).alias("value"))
    aligned = aligned.select(F.col("portfolio_id").cast("long").alias("portfolio_id"), "ts", "ticker", "close")
    long = aligned.groupBy(*keys).count().filter(F.col("count") > block_rows).select("portfolio_id").distinct()
    whole = (aligned.join(long, "portfolio_id", "left_anti").groupBy("portfolio_id").cogroup(worth.groupBy("portfolio_id"))
             .applyInPandas(_simulate_whole(horizon, paths, seed), "portfolio_id long, value_now double, q array<double>"))
    growth = path_growth(aligned.join(long, "portfolio_id", "left_semi"), horizon, paths, seed, block_rows)
    ends = (growth.join(worth, keys).groupBy("portfolio_id", "path")
            .agg(_in_order("value", 0.0, lambda a, b: a + b).alias("value_now"),
                 _in_order(F.col("value") * F.col("factor"), 0.0, lambda a, b: a + b).alias("end")))
    # ``paths`` values a portfolio.
    found = whole.unionByName(ends.groupBy("portfolio_id").agg(
        F.max("value_now").alias("value_now"), F.percentile("end", F.array(*map(F.lit, LEVELS))).alias("q")))
    return found.select("portfolio_id", "value_now", *[F.col("q")[i].alias(f"p{round(100 * q):02}") for i, q in enumerate(LEVELS)])
