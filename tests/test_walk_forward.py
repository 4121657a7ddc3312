"""Monthly models see only the past.  All prices and scores are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.operators import walk_forward as W
from quantlake.plans.features import sentiment_features

SPLIT = datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def bars(spark):
    rng = np.random.default_rng(4)
    rows = []
    for ticker, first, price in (("A", 0, 100.0), ("B", 0, 0.01), ("NEW", 95, 5.0)):
        for i in range(first, 150):
            close = price * (1 + 0.01 * rng.normal())
            rows.append((ticker, datetime(2024, 1, 1) + timedelta(i), price, max(price, close) * 1.01, min(price, close) * 0.99, close,
                         float(rng.integers(1, 99))))
            price = close
    return spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume double")


def features(spark, bars):
    facts = spark.createDataFrame([("A", datetime(2024, 2, 3), 0.5)], "ticker string, ts timestamp, sentiment_score double")
    return sentiment_features(bars, facts)


def test_changed_future_leaves_earlier_predictions_alone(spark, bars):
    later = F.col("ts") >= F.lit(SPLIT)
    changed = bars.select("ticker", "ts", *[F.when(later, F.col(c) * 3 + F.dayofmonth("ts")).otherwise(F.col(c)).alias(c)
                                            for c in ("open", "high", "low", "close", "volume")])
    one, two = ({(r.ticker, r.ts): r for r in W.walk_forward(features(spark, x)).collect()} for x in (bars, changed))
    assert set(one) == set(two) and min(r.month for r in one.values()).month == 2
    early = [k for k in one if k[1] < SPLIT]
    assert any(one[k].target_ts == SPLIT for k in early) and any(k[0] == "NEW" for k in one)
    for k in early:
        assert one[k].predicted == pytest.approx(two[k].predicted, rel=1e-9)
    assert any(abs(one[k].predicted - two[k].predicted) > 1 for k in one if k[1] > SPLIT)


def test_model_equals_a_full_refit(spark, bars):
    rows = W.next_rows(features(spark, bars), block_rows=40).withColumn("x", W.relative_inputs()).toPandas()
    past = rows[rows["target_ts"] < SPLIT]
    x, y = np.stack(past["x"].to_list()), (past["actual"] / past["close"] - 1).to_numpy()
    scale = np.sqrt(np.maximum((x ** 2).sum(axis=0), 1e-12))
    # The penalty as additional rows of a least-squares problem.
    stacked = np.vstack([x / scale, np.sqrt(1e-3) * np.eye(x.shape[1])])
    want = np.linalg.lstsq(stacked, np.concatenate([y, np.zeros(x.shape[1])]), rcond=None)[0] / scale
    got = W.walk_forward(features(spark, bars)).filter("month = '2024-04-01'").toPandas().set_index(["ticker", "ts"])["predicted"]
    april = rows[(rows["target_ts"] >= SPLIT) & (rows["target_ts"] < datetime(2024, 5, 1))]
    assert len(april) == len(got)
    for r in april.itertuples():
        assert got[r.ticker, r.ts] == pytest.approx(r.close * (1 + np.dot(r.x, want)), rel=1e-7)


def test_months_that_point_the_wrong_way_are_reported(spark):
    day = datetime(2024, 2, 1)
    closes = [1.0, 2.0, 1.0, 2.0, 1.0]
    rows = [("A", day.replace(month=m) + timedelta(i), day.replace(month=m).date(), c, 1.0, c if m == 2 else -c)
            for m in (2, 3) for i, c in enumerate(closes)]
    accuracy = W.monthly_accuracy(spark.createDataFrame(
        rows, "ticker string, ts timestamp, month date, actual double, naive double, predicted double"))
    assert {(r.month.month, r.model): r.directional_accuracy for r in accuracy.collect()} == {
        (2, "ridge"): 100.0, (3, "ridge"): 0.0, (2, "naive"): 0.0, (3, "naive"): 0.0}
    assert [(r.month.month, r.directional_accuracy) for r in W.months_to_retrain(accuracy).collect()] == [(3, 0.0)]
