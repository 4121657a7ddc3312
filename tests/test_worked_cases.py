"""Small cases worked out by hand.  All rows here are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from quantlake.operators import forecast, models, prep

DAY = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(12)]


def closes(spark, values, splits):
    return spark.createDataFrame([("T", DAY[i], s, float(v)) for i, (v, s) in enumerate(zip(values, splits))],
                                 "ticker string, ts timestamp, split string, close double")


def test_baselines_use_earlier_splits(spark):
    df = closes(spark, [1, 2, 3, 4, 5, 6, 7, 8, 10, 9], ["train"] * 6 + ["val"] * 2 + ["test"] * 2)
    got = {r["model"]: r for r in forecast.evaluate_baselines(df).collect()}
    naive, mean = got["naive"], got["ma_7"]  # forecasts 8, 10 and 5, 43/7 of 10, 9
    assert (naive["rmse"], naive["mae"]) == pytest.approx((2.5 ** 0.5, 1.5))
    assert naive["mape"] == pytest.approx((2 / 10 + 1 / 9) / 2 * 100)
    assert mean["mae"] == pytest.approx((5 + 9 - 43 / 7) / 2)
    assert naive["directional_accuracy"] == mean["directional_accuracy"] == 0.0 and naive["n"] == 2


def test_better_means_strictly_better(spark):
    schema = "ticker string, model string, rmse double, directional_accuracy double"
    model = spark.createDataFrame([("T", "gbt", 1.0, 50.0)], schema)
    baselines = spark.createDataFrame([("T", "naive", 1.0, 40.0), ("T", "ma_7", 2.0, 50.0)], schema)
    got = {r["baseline"]: (r["rmse_better"], r["da_better"]) for r in forecast.compare_to_baselines(model, baselines).collect()}
    assert got == {"naive": (False, True), "ma_7": (True, False)}


def test_labels_and_windows_stay_inside_a_split(spark):
    df = closes(spark, [1, 2, 3, 4, 5, 6], ["train"] * 4 + ["test"] * 2)
    labels = {(r["close"], r["label"]) for r in forecast.next_step_label(df).collect()}
    assert labels == {(1, 2), (2, 3), (3, 4), (5, 6)}
    vectors = forecast.assemble_features(df.withColumn("twice", df["close"] * 2), ["twice"])
    assert {tuple(r["features"]) for r in vectors.collect()} == {(float(v), 2.0 * v) for v in range(1, 7)}
    windows = forecast.sequence_windows(vectors.join(df.select("ticker", "ts", "split"), ["ticker", "ts"]), 2).collect()
    assert sorted((r["label"], [f[0] for f in r["window"]]) for r in windows) == [(3, [1, 2]), (4, [2, 3])]


def test_approximate_quartiles_are_values_of_the_series(spark):
    df = spark.createDataFrame([("T", float(v)) for v in range(1, 6)] + [("T", None)], "ticker string, close double")
    r = prep.approx_profile_columns(df, ["close"]).first()
    assert (r["n"], r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == (5, 1.0, 2.0, 3.0, 4.0, 5.0)


def test_recursive_forecast_feeds_predictions_back(spark):
    rows = spark.createDataFrame([("T", float(x), 1.0, 2.0 * x) for x in range(1, 9)],
                                 "ticker string, close double, fixed double, label double")
    doubling = Pipeline(stages=[VectorAssembler(inputCols=["close", "fixed"], outputCol="_features"),
                                LinearRegression(featuresCol="_features")]).fit(rows)
    steps = models.forecast_recursive(doubling, rows.filter("close = 1"), ["close", "fixed"], 7).collect()
    assert [r["prediction"] for r in sorted(steps, key=lambda r: r["step"])] == pytest.approx([2.0 ** k for k in range(1, 8)])


def test_validation_error_of_each_round(spark):
    rows = spark.createDataFrame([(float(x), float(x * x)) for x in range(40)], "close double, label double")
    model = models.fit_gbt(rows, ["close"], max_depth=3, rounds=4)
    errors = [r["mse"] for r in models.errors_by_round(model, rows).orderBy("round").collect()]
    assert len(errors) == 4 and errors[-1] < errors[0]
    assert models.errors_by_round(model, rows.filter("close < 0")).isEmpty()


def test_explosive_series_is_not_extrapolated():
    with pytest.raises(ValueError):
        models.arima_forecast(1.1 ** np.arange(120.0), (1, 1, 1), 30)
