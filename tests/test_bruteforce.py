"""Operators without a SQL statement, checked against brute-force versions and
round trips on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quantlake.operators import indicators, prep
from quantlake.plans import jobs


def ema_loop(xs, span):
    a = 2.0 / (span + 1)
    out, y = [], None
    for x in xs:
        y = x if y is None else a * x + (1 - a) * y
        out.append(y)
    return out


def rsi_loop(xs, period=14):
    w = 1 - 1 / period
    out, g, lo, prev = [], 0.0, 0.0, None
    for i, x in enumerate(xs):
        d = 0.0 if prev is None else x - prev
        g = w * g + max(d, 0.0)
        lo = w * lo + max(-d, 0.0)
        out.append(50.0 if i < period - 1 or lo == 0 else 100 - 100 / (1 + g / lo))
        prev = x
    return out


def close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_recurrences_match_loops(spark, small_dir):
    daily = jobs.daily_series_of(spark, small_dir)
    got = indicators.indicators(daily).select("ticker", "ts", "close", "ema_7", "ema_200", "rsi", "macd",
                                              "macd_signal").toPandas().sort_values(["ticker", "ts"])
    for _, g in got.groupby("ticker"):
        xs = g["close"].tolist()
        for col, want in (("ema_7", ema_loop(xs, 7)), ("ema_200", ema_loop(xs, 200)), ("rsi", rsi_loop(xs))):
            assert all(close(a, b, 1e-8) for a, b in zip(g[col], want)), col
        m = [f - s for f, s in zip(ema_loop(xs, 12), ema_loop(xs, 26))]
        assert all(close(a, b) for a, b in zip(g["macd"], m))
        assert all(close(a, b) for a, b in zip(g["macd_signal"], ema_loop(m, 9)))


def test_scaling_round_trip(spark, small_dir):
    daily = jobs.daily_series_of(spark, small_dir)
    split = prep.time_split(daily.select("ticker", "ts")).select("ticker", "ts", "split")
    x = daily.join(split, ["ticker", "ts"]).drop("source")
    for kind in ("minmax", "standard", "robust"):
        params = prep.fit_scaler(x, kind=kind)
        back = prep.apply_scaler(prep.apply_scaler(x, params), params, inverse=True)
        a = x.orderBy("ticker", "ts").collect()
        b = back.orderBy("ticker", "ts").collect()
        for r, s in zip(a, b):
            for c in ("open", "high", "low", "close", "volume"):
                assert r[c] == pytest.approx(s[c], rel=1e-9, abs=1e-9)


def test_latest_bars_match_a_scan(spark, small_dir):
    latest = {r["ticker"]: r for r in jobs.latest_bars_job(spark, small_dir).collect()}
    stored = jobs.stored_bars(spark, small_dir).toPandas()
    rank = {"YAHOO": 0, "BINANCE": 1, "KRAKEN": 2, "COINBASE": 3}
    ticks = jobs.decode_ticks_job(spark, small_dir).toPandas()
    as_of = ticks["arrival_ts"].max()
    for ticker, g in stored.groupby("ticker"):
        best = sorted(g.itertuples(), key=lambda r: (r.ts, -rank.get(r.source, 4)))[-1]
        t = ticks[ticks["ticker"] == ticker].sort_values(["arrival_ts", "tick_id"])
        live = len(t) and (as_of - t.iloc[-1]["arrival_ts"]).total_seconds() < 60
        if live:
            assert latest[ticker]["source"] == "CACHE"
        else:
            assert (latest[ticker]["ts"], latest[ticker]["close"]) == (best.ts.to_pydatetime(), best.close)


def test_training_set_split_sizes(spark):
    """200 complete made-up daily bars of one ticker give 199 rows split 139 / 30 / 30."""
    import random
    from datetime import datetime, timedelta

    from quantlake.plans import features
    rng = random.Random(42)
    price, rows = 100.0, []
    for i in range(200):
        nxt = price + rng.gauss(0, 2)
        rows.append(("T", datetime(2023, 1, 1) + timedelta(days=i), price, max(price, nxt) + 1, min(price, nxt) - 1,
                     nxt, float(rng.randint(1_000_000, 9_999_999))))
        price = nxt
    bars = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, "
                                       "close double, volume double")
    facts = spark.createDataFrame([], "ticker string, ts timestamp, sentiment_score double")
    out = features.build_training_set(bars, facts).data
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"train": 139, "val": 30, "test": 30}
    train = out.filter(F.col("split") == "train")
    assert train.agg(F.min("close"), F.max("close")).first() == (0.0, 1.0)


@pytest.mark.parametrize("aqe", ["true", "false"])
def test_number_rows_matches_a_single_window(spark, aqe):
    from pyspark.sql import Window

    from quantlake.operators.series import number_rows

    # Keys with NULLs, ties on the first column and fully equal rows.
    rows = [(None if i % 17 == 0 else f"t{(i * 7919) % 53:02d}", (i * 31) % 11, "x" if i % 5 else None)
            for i in range(600)] + [("t00", 0, "x")] * 5
    spark.conf.set("spark.sql.adaptive.enabled", aqe)
    try:
        df = spark.createDataFrame(rows, "ticker string, k int, v string").repartition(9)
        order = ["ticker", "k", "v"]
        got = [tuple(r) for r in number_rows(df, order).orderBy("rank").collect()]
        want = [tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *order)
                .orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == want and [r[0] for r in got] == list(range(1, len(rows) + 1))


def test_number_rows_of_an_empty_frame(spark):
    from quantlake.operators.series import number_rows

    df = spark.createDataFrame([], "ticker string")
    assert number_rows(df, ["ticker"]).count() == 0


def test_exact_quantiles_match_percentile(spark):
    from quantlake.operators.series import exact_quantiles

    # One hot group, repeated values, NULLs, a one-value group and an all-NULL group.
    rows = [("hot", float((i * 37) % 101) if i % 13 else None) for i in range(3000)]
    rows += [("tie", 2.0)] * 7 + [("tie", 1.0)] * 3 + [("one", -4.5), ("none", None), ("none", None)]
    df = spark.createDataFrame(rows, "ticker string, value double").repartition(7)
    qs = [0.05, 0.25, 0.5, 0.75, 1.0 / 3]
    got = {r["ticker"]: r["_q"] for r in exact_quantiles(df, ["ticker"], "value", qs).collect()}
    want = {r["ticker"]: r["q"] for r in df.groupBy("ticker").agg(
        F.percentile("value", F.array(*[F.lit(q) for q in qs])).alias("q")).collect() if r["q"] is not None}
    assert got.keys() == want.keys() == {"hot", "tie", "one"}
    for k in want:
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[k], want[k])), k
