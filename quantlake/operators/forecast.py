"""Forecast features, baselines and error metrics per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators import series as S


def forecast_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", keys=("ticker",),
                     order=("ts",), block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Per series, over (actual, predicted) pairs in order after dropping pairs
    with a NULL: RMSE, MAE, MAPE in percent (a pair with |actual| <= 1e-8 adds
    0 but still counts), directional accuracy in percent over the steps where
    either series moved (50 when none did) and the pair count n.  A series
    whose pairs are all dropped gets zeros."""
    keys = list(keys)
    y, p = F.col(actual), F.col(predicted)
    pairs = df.filter(y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p))
    x = S.layout(pairs.select(*keys, *order, actual, predicted), keys, order, halo=1, block_rows=block_rows)
    w = S.ordered(keys)
    dy = F.signum(y - F.lag(y).over(w))
    dp = F.signum(p - F.lag(p).over(w))
    x = x.withColumn("_dy", dy).withColumn("_dp", dp)
    x = S.owned(x.withColumn("_dy", F.when(F.col(S.POS) > 0, F.col("_dy"))).withColumn(
        "_dp", F.when(F.col(S.POS) > 0, F.col("_dp"))))
    moved = (F.col("_dy") != 0) | (F.col("_dp") != 0)
    err = y - p
    agg = x.groupBy(*keys).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.count_if(moved & (F.col("_dy") == F.col("_dp"))).alias("_hits"), F.count_if(moved).alias("_moves"),
        (F.avg(F.when(F.abs(y) > 1e-8, F.abs(err) / F.abs(y)).otherwise(F.lit(0.0))) * 100.0).alias("mape"),
        F.count(F.lit(1)).alias("n"))
    da = F.when(F.col("_moves") > 0, F.col("_hits") * 100.0 / F.col("_moves")).otherwise(F.lit(50.0))
    scored = agg.select(*keys, "rmse", "mae", da.alias("directional_accuracy"), "mape", "n")
    everyone = df.select(*keys).distinct()
    return (everyone.join(scored, keys, "left")
            .select(*keys, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
                             ("rmse", "mae", "directional_accuracy", "mape")],
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def baseline_predictions(df: DataFrame, window: int = 7, value: str = "close", keys=("ticker",), order=("ts",),
                         block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """``naive`` = previous value, ``ma_<window>`` = mean of up to ``window``
    strictly earlier values, both across split boundaries."""
    keys = list(keys)
    x = S.layout(df, keys, order, halo=window, block_rows=max(block_rows, window))
    x = x.withColumn("naive", F.lag(value).over(S.ordered(keys)))
    x = x.withColumn(f"ma_{window}", F.avg(value).over(S.strictly_before(keys, window)))
    return S.owned(x)


def evaluate_baselines(dataset: DataFrame, window: int = 7, value: str = "close", keys=("ticker",),
                       order=("ts",)) -> DataFrame:
    """Test-split metrics of the naive and moving-average forecasts per series,
    using the earlier splits as history."""
    keys = list(keys)
    preds = baseline_predictions(dataset, window, value, keys, order).filter(F.col("split") == "test")
    ma = f"ma_{window}"
    long = preds.select(*keys, *order, F.col(value).alias("actual"),
                        F.explode(F.array(F.struct(F.lit("naive").alias("model"), F.col("naive").alias("predicted")),
                                          F.struct(F.lit(ma).alias("model"), F.col(ma).alias("predicted")))).alias("_m"))
    long = long.select(*keys, *order, "actual", "_m.model", "_m.predicted")
    return forecast_metrics(long, "actual", "predicted", [*keys, "model"], order).select(
        *keys, "model", "rmse", "mae", "directional_accuracy", "mape", "n")


def compare_to_baselines(candidates: DataFrame, baselines: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per series, candidate model and baseline: is the candidate's RMSE strictly
    lower, and its directional accuracy strictly higher."""
    keys = list(keys)
    c = candidates.select(*keys, "model", F.col("rmse").alias("_c_rmse"), F.col("directional_accuracy").alias("_c_da"))
    b = baselines.select(*keys, F.col("model").alias("baseline"), F.col("rmse").alias("_b_rmse"),
                         F.col("directional_accuracy").alias("_b_da"))
    return c.join(b, keys).select(*keys, "model", "baseline",
                                  F.coalesce(F.col("_c_rmse") < F.col("_b_rmse"), F.lit(False)).alias("rmse_better"),
                                  F.coalesce(F.col("_c_da") > F.col("_b_da"), F.lit(False)).alias("da_better"))


def next_step_label(df: DataFrame, target: str = "close", keys=("ticker",), order=("ts",),
                    block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """``label`` = the next row's ``target`` within the same series and split;
    each split's last row and rows with a NULL are dropped.  The next row is
    found by position (an equi-join on position + 1), which needs no window
    across block boundaries."""
    k2 = [*keys, "split"]
    x = S.layout(df, k2, order, block_rows=block_rows).filter(F.col(S.OWN))
    nxt = x.select(*k2, (F.col(S.POS) - 1).alias(S.POS), F.col(target).alias("label"))
    return x.join(nxt, [*k2, S.POS]).select(*df.columns, "label").dropna()


def assemble_features(df: DataFrame, feature_cols: Sequence[str], target: str = "close", keys=("ticker",),
                      order=("ts",)) -> DataFrame:
    """``features`` = [target, *feature_cols] as an array of doubles."""
    return df.select(*keys, *order, F.array(F.col(target).cast("double"),
                                            *[F.col(c).cast("double") for c in feature_cols]).alias("features"))


def sequence_windows(df: DataFrame, seq_len: int = 21, features: str = "features", target_index: int = 0,
                     keys=("ticker",), order=("ts",), block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """For each row with at least ``seq_len`` earlier rows in its series and
    split: the features of those rows, oldest first, and the row's close."""
    keys = list(keys)
    k2 = [*keys, "split"]
    x = S.layout(df, k2, order, halo=seq_len, block_rows=max(block_rows, seq_len))
    x = x.withColumn("window", F.collect_list(features).over(S.strictly_before(k2, seq_len)))
    x = x.filter(F.col(S.OWN) & (F.col(S.POS) >= seq_len))
    return x.select(*keys, *order, "split", "window", F.col(features)[target_index].alias("label"))


def latest_windows(df: DataFrame, seq_len: int = 21, features: str = "features", keys=("ticker",),
                   order=("ts",)) -> DataFrame:
    """The features of each series' newest ``seq_len`` rows, oldest first: what a
    forecast of the next, still unknown row starts from.  Shorter series are absent."""
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    rows = df.withColumn("_back", F.row_number().over(newest)).filter(F.col("_back") <= seq_len)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("_at"), F.col(features).alias("_f"))))
    windows = rows.groupBy(*keys).agg(ordered.alias("_w")).filter(F.size("_w") == seq_len)
    return windows.select(*keys, F.col("_w._f").alias("window"))


def simple_returns(df: DataFrame, value: str = "close", out: str = "ret", keys=("ticker",), order=("ts",),
                   block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """``value / previous value - 1`` per series; NULL on the first row and when
    the previous value is 0."""
    keys = list(keys)
    x = S.layout(df, keys, order, halo=1, block_rows=block_rows)
    prev = F.nullif(F.lag(value).over(S.ordered(keys)), F.lit(0.0))
    return S.owned(x.withColumn(out, F.try_divide(F.col(value), prev) - F.lit(1.0)))
