"""Hand-worked cases that pin the unusual definitions of each operator.
All rows here are small made-up series built for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quantlake.operators import backtest, cleaning, forecast, indicators, prep
from quantlake.sources import news as news_sources

T0 = datetime(2024, 1, 1)


def bars(spark, closes, highs=None, lows=None, volumes=None, ticker="T"):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        v = volumes[i] if volumes else 1.0
        rows.append((ticker, T0 + timedelta(days=i), float(c), float(h), float(lo), float(c), float(v)))
    return spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, "
                                       "close double, volume double")


def col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def test_validate_and_repair_bar(spark):
    raw = spark.createDataFrame([
        (1, "a", "stock", "yahoo", "2024-01-01T00:00:00", "0", "1", "1", "1", "5"),
        (2, "b", "stock", "yahoo", "2024-01-01T00:00:00", "1000000", "1000000", "1", "1", "0"),
        (3, "c", "stock", "yahoo", "2024-01-01T00:00:00", "10", "8", "12", "11", "-1"),
        (4, "d", "stock", "yahoo", "2024-01-01T00:00:00", "10", "8", "12", "11", "7"),
        (5, " e\t", None, "", "1704067200", "1", "1", "1", "1", "1"),
        (6, "f", "crypto", "binance", "2024-01-01T07:00:00+07:00", "2.675", "3", "0.125", "1", "1.005"),
    ], "msg_id long, ticker string, asset_class string, source string, timestamp string, open string, "
       "high string, low string, close string, volume string").withColumn("arrival_ts", F.lit(T0)).withColumn(
        "queue", F.lit("stock_data"))
    out = {r["msg_id"]: r for r in cleaning.clean_bar_messages(raw).collect()}
    assert out[1]["reject_reason"] == "price_out_of_range"
    assert out[2]["reject_reason"] is None
    assert out[3]["reject_reason"] == "volume_out_of_range"
    assert (out[4]["high"], out[4]["low"]) == (12.0, 10.0)
    assert out[5]["reject_reason"] == "bad_timestamp" and out[5]["ticker"] == "E"
    assert (out[5]["asset_class"], out[5]["source"]) == ("STOCK", "UNKNOWN")
    assert out[6]["ts"] == datetime(2024, 1, 1, 0, 0)
    assert out[6]["open"] == 2.675 and out[6]["low"] == 0.125 and out[6]["volume"] == 1.0


def test_ema_and_rsi_examples(spark):
    assert col(indicators.ema(bars(spark, [10, 12, 11]), spans=(3,)), "ema_3") == [10.0, 11.0, 11.0]
    r = col(indicators.rsi(bars(spark, [10, 13, 12, 14]), period=2), "rsi")
    assert r[:3] == [50.0, 50.0, 60.0] and r[3] == pytest.approx(84.6154, abs=1e-4)
    assert set(col(indicators.rsi(bars(spark, [1, 2, 3, 4, 5, 6]), period=2), "rsi")) == {50.0}


def test_bollinger_obv_adx_examples(spark):
    b = indicators.bollinger(bars(spark, [10, 12])).orderBy("ts").collect()
    assert b[0]["bb_upper"] is None and b[1]["bb_upper"] == pytest.approx(13.8284, abs=1e-4)
    assert b[0]["bb_width"] == 0.0 and b[1]["bb_width"] == pytest.approx(0.5143, abs=1e-4)
    assert col(indicators.obv(bars(spark, [10, 12, 12, 11], volumes=[5, 6, 7, 8])), "obv") == [0, 6, 6, -2]
    a = indicators.adx(bars(spark, [10, 10], highs=[11, 12], lows=[9, 8])).orderBy("ts").collect()[1]
    assert (a["plus_di"], round(a["minus_di"], 4), a["adx"]) == (0.0, 16.6667, 50.0)


def test_interpolate_and_split_examples(spark):
    df = bars(spark, [0, 1, 0, 0, 4, 0]).withColumn(
        "close", F.when(F.col("close") == 0, F.lit(None)).otherwise(F.col("close")))
    assert col(prep.interpolate_missing(df, ["close"]), "close") == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert col(prep.fill_missing(df, ["close"]), "close") == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]
    for n, sizes in ((100, (70, 15, 15)), (90, (62, 14, 14))):
        split = prep.time_split(bars(spark, list(range(1, n + 1))))
        got = tuple(split.filter(F.col("split") == s).count() for s in ("train", "val", "test"))
        assert got == sizes


def test_clip_and_metrics_examples(spark):
    df = bars(spark, [1, 2, 4, 10, 100])
    assert col(prep.clip_outliers_iqr(df, ["close"]), "close") == [1.0, 2.0, 4.0, 10.0, 22.0]
    pairs = bars(spark, [10, 12, 11]).withColumn("predicted", F.element_at(
        F.array(F.lit(9.0), F.lit(10.0), F.lit(12.0)), F.datediff(F.col("ts"), F.lit(T0)) + 1))
    m = forecast.forecast_metrics(pairs, "close", "predicted").collect()[0]
    assert m["rmse"] == pytest.approx(1.4142, abs=1e-4) and m["mae"] == pytest.approx(1.3333, abs=1e-4)
    assert m["directional_accuracy"] == 50.0 and m["mape"] == pytest.approx(11.9192, abs=1e-4)


def test_crossover_backtest_example(spark):
    curves = backtest.equity_curves(bars(spark, [10, 11, 12, 11]), [(1, 2)])
    c = curves.orderBy("ts").collect()
    assert [r["signal"] for r in c] == [0, 1, 1, 0]
    assert [r["total"] for r in c] == [None, 10000.0, 10100.0, 10000.0]
    s = backtest.backtest_summary(curves).collect()[0]
    assert s["total_return"] == 0.0 and s["win_rate"] == 0.5
    assert s["max_drawdown"] == pytest.approx(-0.009901, abs=1e-6) and s["sharpe"] == pytest.approx(0.0558, abs=1e-4)


def test_keyword_priority_and_freshness(spark):
    df = spark.createDataFrame([("1", "Whether Apple can grow", "")], "id string, title string, content string")
    t = news_sources.tag_symbols(df.withColumn("arrival_ts", F.lit(T0))).collect()[0]
    assert (t["symbol_api"], t["symbol_rss"]) == ("AAPL", "ETH")
    arrival = datetime(2024, 1, 3, 0, 0, 0)
    news = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2023-12-31T23:59:59Z",), ("yesterday",)],
                                 "_raw_ts string").withColumn("arrival_ts", F.lit(arrival))
    kept = [r["_raw_ts"] for r in news_sources.filter_fresh(news).collect()]
    assert kept == ["2024-01-01T00:00:00Z", "yesterday"]


def test_results_do_not_depend_on_block_size(spark, small_dir):
    from quantlake.plans.jobs import daily_series_of
    daily = daily_series_of(spark, small_dir)
    whole = indicators.indicators(daily).orderBy("ticker", "ts").collect()
    split = indicators.indicators(daily, block_rows=150).orderBy("ticker", "ts").collect()
    assert len(whole) == len(split)
    for a, b in zip(whole, split):
        for k in a.asDict():
            x, y = a[k], b[k]
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x)), k
    filled = prep.fill_missing(daily, block_rows=40).orderBy("ticker", "ts").collect()
    assert filled == prep.fill_missing(daily).orderBy("ticker", "ts").collect()


def test_curves_fills_and_splits_do_not_depend_on_block_size(spark, small_dir):
    from quantlake.operators import backtest
    from quantlake.plans.jobs import daily_series_of, load_daily_bars_job
    daily = daily_series_of(spark, small_dir)
    order = ["ticker", "short", "long", "ts"]
    a = backtest.equity_curves(daily).orderBy(*order).collect()
    b = backtest.equity_curves(daily, block_rows=60).orderBy(*order).collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            u, v = x[k], y[k]
            assert (u is None and v is None) or u == v or abs(u - v) <= 1e-9 * max(1.0, abs(u)), k
    raw = load_daily_bars_job(spark, small_dir).drop("source")
    assert (prep.interpolate_missing(raw, block_rows=25).orderBy("ticker", "ts").collect()
            == prep.interpolate_missing(raw).orderBy("ticker", "ts").collect())
    assert (prep.time_split(daily, block_rows=33).orderBy("ticker", "ts").collect()
            == prep.time_split(daily).orderBy("ticker", "ts").collect())


def test_required_columns_and_file_kinds(spark):
    from quantlake.sources.bars import load_daily_bars
    partial = spark.createDataFrame([("T", T0, 1.0)], "ticker string, ts timestamp, close double")
    with pytest.raises(ValueError, match="open, high, low, volume"):
        load_daily_bars(partial)
    with pytest.raises(ValueError, match="unsupported"):
        news_sources.read_news_files(spark, "/nowhere/articles.xml")


def test_daily_bars_prefer_providers_and_drop_repeats(spark):
    from quantlake.sources.bars import load_daily_bars
    rows = [("T", T0, 1.0, 1.0, 1.0, 1.0, 1.0, "COINBASE"), ("T", T0, 2.0, 2.0, 2.0, 2.0, 2.0, "YAHOO"),
            ("T", T0, 2.0, 2.0, 2.0, 2.0, 2.0, "YAHOO"), ("U", T0, 1.0, 1.0, 1.0, float("nan"), 1.0, "ZETA"),
            ("U", T0, 1.0, 1.0, 1.0, 3.0, 1.0, "ALPHA")]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, "
                                     "close double, volume double, source string")
    got = {r["ticker"]: r for r in load_daily_bars(df).collect()}
    assert got["T"]["source"] == "YAHOO" and got["T"]["close"] == 2.0
    assert got["U"]["source"] == "ALPHA" and got["U"]["close"] == 3.0
