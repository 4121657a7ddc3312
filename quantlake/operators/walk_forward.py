"""Honest accuracy of next-close forecasts: every month is predicted by a model
that has seen only the time before it.

The model is a ridge regression of the next relative price change on indicators
in relative units, pooled over all series.  Such a fit needs only sums of
products, so the rows are summed up once per month, and running totals of the
months before give each month's model: there is no refit over all of history
for every month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators import series as S
from quantlake.operators.forecast import forecast_metrics

# Columns in price units: levels count by their distance from the close, spans by their size.
LEVELS = ("open", "high", "low", "sma_7", "sma_14", "sma_21", "sma_50", "sma_200", "ema_7", "ema_14", "ema_21", "ema_50",
          "ema_200", "bb_upper", "bb_lower", "vwap")
SPANS = ("macd", "macd_signal", "atr")
PERCENTAGES = ("rsi", "stoch_k", "stoch_d", "plus_di", "minus_di", "adx")
INPUTS = 1 + len(LEVELS) + len(SPANS) + len(PERCENTAGES) + 1


def next_rows(df: DataFrame, block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Each row of ``df`` (ticker, ts, close, ...) with time and close of its
    ticker's next row, as ``target_ts`` and ``actual``; last rows are dropped."""
    x = S.layout(df, block_rows=block_rows).filter(F.col(S.OWN))
    later = x.select("ticker", (F.col(S.POS) - 1).alias(S.POS), F.col("ts").alias("target_ts"), F.col("close").alias("actual"))
    return x.join(later, ["ticker", S.POS]).select(*df.columns, "target_ts", "actual")


def relative_inputs() -> F.Column:
    """Model inputs without units, so that cheap and dear tickers share one model.
    What can't be computed counts 0; values beyond 10 either way count as 10."""
    close = F.col("close")
    raw = [F.lit(1.0), *[F.try_divide(F.col(c), close) - 1 for c in LEVELS], *[F.try_divide(F.col(c), close) for c in SPANS],
           *[F.col(c) / 100 - 0.5 for c in PERCENTAGES], F.col("sentiment_score")]
    return F.array(*[F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)))) for c in raw])


def monthly_products(rows: DataFrame) -> DataFrame:
    """Sums over each ``month`` of all products of two of (inputs ``x``, change
    ``y``), one row per month and cell.  Tasks sum up their rows before the shuffle."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for month, part in batch.groupby("month"):
                z = np.column_stack([np.stack(part["x"].to_list()), part["y"].to_numpy(float)])
                sums[month] = sums.get(month, 0.0) + z.T @ z
        for month, total in sums.items():
            yield pd.DataFrame({"month": month, "cell": np.arange(total.size), "v": total.ravel()})

    return (rows.select("month", "x", "y").mapInPandas(run, "month date, cell int, v double")
            .groupBy("month", "cell").agg(F.sum("v").alias("v")))


def ridge(products: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients from the products of inputs and change.  Inputs are weighed by
    their spread, and the penalty makes every system solvable."""
    gram, xy = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-12))
    return np.linalg.solve(gram / np.outer(scale, scale) + penalty * np.eye(len(scale)), xy / scale) / scale


def monthly_models(products: DataFrame, penalty: float = 1e-3) -> DataFrame:
    """(month, coefficients) of a model fitted on all months before, for every
    month but the first."""
    before = Window.partitionBy("cell").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen = products.withColumn("v", F.sum("v").over(before)).filter(F.col("v").isNotNull())

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        total = cells.sort_values("cell")["v"].to_numpy(float).reshape(INPUTS + 1, INPUTS + 1)
        return pd.DataFrame({"month": [cells["month"].iloc[0]], "coefficients": [ridge(total, penalty).tolist()]})

    return seen.groupBy("month").applyInPandas(solve, "month date, coefficients array<double>")


def walk_forward(features: DataFrame, penalty: float = 1e-3) -> DataFrame:
    """Predicted next close of every row of ``features`` (OHLCV, sentiment score and
    all indicators) whose next row lies in a later month than the earliest.

    A row belongs to the month of its next row.  Its model was fitted on rows
    whose next row lies before that month, and its inputs date from its own
    time, so no prediction sees its future.  ``naive`` is the close at hand."""
    rows = next_rows(features).withColumn("month", F.trunc("target_ts", "month")).withColumn("x", relative_inputs())
    change = F.try_divide(F.col("actual"), F.col("close")) - 1
    products = monthly_products(rows.withColumn("y", change).filter(F.col("y").isNotNull() & ~F.isnan("y")))
    # One row per month: small however many rows the months hold.
    fitted = rows.join(monthly_models(products, penalty), "month")
    guess = F.aggregate(F.zip_with("x", "coefficients", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return fitted.select("ticker", "ts", "target_ts", "month", "actual", F.col("close").alias("naive"),
                         (F.col("close") * (1 + guess)).alias("predicted"))


def monthly_accuracy(predictions: DataFrame) -> DataFrame:
    """Error figures of the model and the naive forecast for every month and ticker."""
    long = predictions.unpivot(["ticker", "ts", "month", "actual"], ["predicted", "naive"], "model", "value")
    long = long.withColumn("model", F.when(F.col("model") == "predicted", "ridge").otherwise(F.col("model")))
    return forecast_metrics(long, "actual", "value", ["ticker", "month", "model"])


def months_to_retrain(accuracy: DataFrame, least: float = 55.0) -> DataFrame:
    """Months in which the model's directional accuracy, over all tickers by their
    number of steps, is not above ``least`` percent."""
    steps = F.greatest(F.col("n") - 1, F.lit(0))
    months = accuracy.filter(F.col("model") == "ridge").groupBy("month").agg(F.coalesce(
        F.try_divide(F.sum(F.col("directional_accuracy") * steps), F.sum(steps)), F.lit(50.0)).alias("directional_accuracy"))
    return months.filter(F.col("directional_accuracy") <= least)
