"""Moving-average crossover backtests for every symbol and parameter pair.

A backtest holds ``units`` shares while the short mean is above the long mean,
trading at the bar's close with no costs.  Positions, cash and equity are
running sums on the block layout, so no series is ever one task, and all
parameter pairs share one layout: pairs are exploded after the layout, which
keeps the (series, block) partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators import series as S

DEFAULT_PAIRS = ((20, 50), (10, 30))


def _signals(x: DataFrame, keys: list[str]) -> DataFrame:
    """x has ``short``/``long`` columns and their ``short_ma``/``long_ma``."""
    w = S.ordered(keys)
    x = x.withColumn("signal", F.when(F.col("short_ma") > F.col("long_ma"), F.lit(1)).otherwise(F.lit(0)))
    return x.withColumn("trade", F.coalesce(F.col("signal") - F.lag("signal").over(w), F.lit(0)))


def _with_pairs(laid: DataFrame, pairs: Sequence[tuple[int, int]], keys: list[str]) -> DataFrame:
    """One row per input row and parameter pair with both trailing means; the
    explode keeps the layout's (series, block) partitioning."""
    lengths = sorted({n for p in pairs for n in p})
    x = laid
    for n in lengths:
        x = x.withColumn(f"_sma_{n}", F.avg("close").over(S.trailing(keys, n)))
    pair_structs = [F.struct(F.lit(s).alias("short"), F.lit(lg).alias("long"),
                             F.col(f"_sma_{s}").alias("short_ma"), F.col(f"_sma_{lg}").alias("long_ma"))
                    for s, lg in pairs]
    x = x.withColumn("_pair", F.explode(F.array(*pair_structs)))
    return x.select(*[c for c in x.columns if not c.startswith("_sma_") and c != "_pair"],
                    "_pair.short", "_pair.long", "_pair.short_ma", "_pair.long_ma")


def _block_rows_for(pairs, block_rows: int) -> int:
    return max(block_rows, max(n for p in pairs for n in p) + 2)


def _layout_for(df: DataFrame, pairs, keys, order, block_rows) -> DataFrame:
    longest = max(n for p in pairs for n in p)
    return S.layout(df, keys, order, halo=longest + 2, block_rows=_block_rows_for(pairs, block_rows))


def crossover_signals(df: DataFrame, short: int = 20, long: int = 50, keys=("ticker",), order=("ts",),
                      block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Per series: trailing means of close over ``short`` and ``long`` rows,
    signal 1 while the short mean is strictly above the long one, trade = the
    signal's change (0 on the first row)."""
    keys = list(keys)
    x = _with_pairs(_layout_for(df, [(short, long)], keys, order, block_rows), [(short, long)], keys)
    x = _signals(x, keys + ["short", "long"])
    return S.owned(x).select(*keys, *order, "close", "short_ma", "long_ma", "signal", "trade")


def _positions(laid: DataFrame, pairs, keys: list[str], units: float) -> DataFrame:
    """Signals, holdings, the cost of each trade and its running sum within the block."""
    pkeys = keys + ["short", "long"]
    x = _signals(_with_pairs(laid, pairs, keys), pkeys)
    first = F.col(S.POS) == 0
    x = x.withColumn("holding", F.lit(float(units)) * F.col("signal") * F.col("close"))
    x = x.withColumn("_spent", F.when(first, F.lit(0.0)).otherwise(F.lit(float(units)) * F.col("trade") * F.col("close")))
    upto = S.ordered(pkeys).rowsBetween(Window.unboundedPreceding, 0)
    return x.withColumn("_local_spent", F.sum(F.when(F.col(S.OWN), F.col("_spent"))).over(upto))


def equity_curves(df: DataFrame, pairs: Sequence[tuple[int, int]] = DEFAULT_PAIRS, capital: float = 10_000.0,
                  units: float = 100.0, keys=("ticker",), order=("ts",), block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Equity curve of every series and (short, long) pair: holding = units *
    signal * close; cash = capital minus the running cost of trades (NULL on
    the first row); total, per-bar return (NULL on the first two rows) and
    drawdown from the running peak (NULL on the first row).

    The running cost and peak cross block boundaries through two per-block
    summaries: the block's total trade cost and the best ``holding - cost so
    far in the block``; a scan over those gives each block its carried cost
    and the peak total before it."""
    keys = list(keys)
    pkeys = keys + ["short", "long"]
    laid = _layout_for(df, pairs, keys, order, block_rows)
    x = _positions(laid, pairs, keys, units)
    not_first = F.col(S.POS) > 0
    inner = _positions(S.before_last_block(laid), pairs, keys, units).filter(F.col(S.OWN))
    blocks = inner.groupBy(*pkeys, S.BLOCK).agg(
        F.sum("_spent").alias("_s"),
        F.max(F.when(not_first, F.col("holding") - F.col("_local_spent"))).alias("_m"))
    upto_b = Window.partitionBy(*pkeys).orderBy(S.BLOCK).rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("_cum", F.sum("_s").over(upto_b))
    blocks = blocks.withColumn("_v", F.col("_m") - (F.col("_cum") - F.col("_s")))
    carries = blocks.select(*pkeys, (F.col(S.BLOCK) + 1).alias(S.BLOCK), F.col("_cum").alias("_carry_spent"),
                            (F.lit(float(capital)) + F.max("_v").over(upto_b)).alias("_carry_peak"))
    x = x.join(carries, [*pkeys, S.BLOCK], "left")
    carried = F.coalesce(F.col("_carry_spent"), F.lit(0.0))
    # The halo row just before the block ends the previous block: its cost so far is the carry.
    block_start = F.col(S.BLOCK) * F.lit(_block_rows_for(pairs, block_rows))
    spent = (F.when(F.col(S.OWN), F.col("_local_spent") + carried)
             .when(F.col(S.POS) == block_start - 1, carried))
    x = x.withColumn("cash", F.when(not_first, F.lit(float(capital)) - spent))
    x = x.withColumn("total", F.col("cash") + F.col("holding"))
    x = x.withColumn("ret", F.try_divide(F.col("total"), F.lag("total").over(S.ordered(pkeys))) - F.lit(1.0))
    upto = S.ordered(pkeys).rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.max(F.when(F.col(S.OWN), F.col("total"))).over(upto), F.col("_carry_peak"))
    x = x.withColumn("drawdown", F.try_divide(F.col("total"), peak) - F.lit(1.0))
    return S.owned(x).select(*keys, "short", "long", *order, "close", "signal", "trade", "holding", "cash",
                             "total", "ret", "drawdown")


def equity_curve(signals_input: DataFrame, short: int = 20, long: int = 50, capital: float = 10_000.0,
                 units: float = 100.0, keys=("ticker",), order=("ts",), block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """The equity curve of one parameter pair."""
    return equity_curves(signals_input, [(short, long)], capital, units, keys, order, block_rows).select(
        *keys, *order, "signal", "holding", "cash", "total", "ret", "drawdown")


def backtest_summary(curves: DataFrame, capital: float = 10_000.0, keys=("ticker", "short", "long"),
                     order: str = "ts") -> DataFrame:
    """Per series and pair: total return from the last total, Sharpe of the
    per-bar returns (sqrt(252) * mean / sample std, 0 when undefined), the
    deepest drawdown and the share of positive returns (0 without returns)."""
    r = F.col("ret")
    agg = curves.groupBy(*keys).agg(
        F.max_by("total", order).alias("_last"), F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_sd"),
        F.min("drawdown").alias("max_drawdown"), F.count_if(r > 0).alias("_wins"), F.count(r).alias("_n"))
    sharpe = F.coalesce(F.try_divide(F.lit(sqrt(252.0)) * F.col("_mean"), F.col("_sd")), F.lit(0.0))
    return agg.select(*keys,
                      (F.col("_last") / F.lit(float(capital)) - F.lit(1.0)).alias("total_return"),
                      F.when(F.isnan(sharpe), F.lit(0.0)).otherwise(sharpe).alias("sharpe"),
                      "max_drawdown",
                      F.coalesce(F.try_divide(F.col("_wins").cast("double"), F.col("_n")), F.lit(0.0)).alias("win_rate"))


def run_backtests(df: DataFrame, pairs: Sequence[tuple[int, int]] = DEFAULT_PAIRS, capital: float = 10_000.0,
                  units: float = 100.0, keys=("ticker",), order=("ts",)) -> tuple[DataFrame, DataFrame]:
    """Curves and summaries for every series and parameter pair in one job."""
    curves = equity_curves(df, pairs, capital, units, keys, order)
    return curves, backtest_summary(curves, capital, [*keys, "short", "long"], order[0])
