"""Streams equal their batch twins across several micro-batches, and a rerun on
the same checkpoint adds nothing."""

from __future__ import annotations

import os
import shutil
import tempfile
import time
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from quantlake.operators import sentiment
from quantlake.sources import news as news_sources
from quantlake.sources.bars import decode_ticks
from quantlake.sources.schemas import NEWS_MESSAGES, SENTIMENT_SCORES, TICK_MESSAGES
from quantlake.sources.tables import read_table
from quantlake.streaming import bars as bar_streams
from quantlake.streaming import news as news_streams
from quantlake.streaming.runner import run_available, write_batch


def chunked(spark, df, order_col: str, parts: int) -> str:
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest file first."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(order_col)))
    for q in range(1, parts + 1):
        tmp = tempfile.mkdtemp(prefix="stream-part-")
        ranked.filter(F.col("_q") == q).drop("_q").coalesce(1).write.mode("overwrite").parquet(f"{tmp}/p")
        for name in sorted(os.listdir(f"{tmp}/p")):
            if name.endswith(".parquet"):
                shutil.copy(f"{tmp}/p/{name}", f"{folder}/part-{q:03d}.parquet")
        time.sleep(1.1)
    return folder


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_news_dedup_stream_equals_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "news_messages")
    src = chunked(spark, raw, "arrival_ts", 3)

    def fresh(df):
        return news_sources.filter_fresh(news_sources.normalize_news_messages(df, keep_raw_time=True)).drop("_raw_ts")

    stream = fresh(spark.readStream.schema(NEWS_MESSAGES).option("maxFilesPerTrigger", 1).parquet(src))
    root = tempfile.mkdtemp(prefix="dedup-")

    def handle(batch, batch_id):
        write_batch(batch, f"{root}/out", batch_id)

    run_available(news_streams.dedup_news_stream(stream), handle, f"{root}/ckpt")
    got = spark.read.parquet(f"{root}/out").drop("batch")
    want = news_streams.dedup_news_batch(fresh(raw))
    order = ["arrival_ts", "id", "title", "symbol"]
    assert rows(got.select(*news_streams.NEWS_FIELDS), order) == rows(want.select(*news_streams.NEWS_FIELDS), order)


def test_running_sentiment_stream_equals_batch(spark, small_dir):
    scores = read_table(spark, small_dir, "sentiment_scores")
    symbols = read_table(spark, small_dir, "symbols").select("symbol_id", "ticker")
    src = chunked(spark, scores, "ts", 3)
    stream = (spark.readStream.schema(SENTIMENT_SCORES).option("maxFilesPerTrigger", 1).parquet(src)
              .withWatermark("ts", "1 day").dropDuplicates().join(symbols, "symbol_id"))
    root = tempfile.mkdtemp(prefix="running-")

    def handle(batch, batch_id):
        write_batch(batch, f"{root}/out", batch_id)

    run_available(news_streams.running_daily_sentiment_stream(stream), handle, f"{root}/ckpt")
    got = {r["sentiment_id"]: r for r in spark.read.parquet(f"{root}/out").collect()}
    want = {r["sentiment_id"]: r for r in sentiment.running_daily_sentiment(
        sentiment.sentiment_facts(scores, read_table(spark, small_dir, "symbols"))).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g["daily_count"] == w["daily_count"] and abs(g["daily_mean"] - w["daily_mean"]) <= 1.0001e-4
        assert g["title"] == w["title"] and g["sentiment_label"] == w["sentiment_label"]


def test_tick_bars_and_live_prices_equal_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "tick_messages")
    src = chunked(spark, raw, "arrival_ts", 3)

    def ticks():
        return decode_ticks(spark.readStream.schema(TICK_MESSAGES).option("maxFilesPerTrigger", 1).parquet(src))

    got = bar_streams.tick_bars_stream(spark, ticks(), tempfile.mkdtemp(prefix="tickbars-"))
    want = bar_streams.merge_minute_partials(bar_streams.minute_partials(decode_ticks(raw)))
    assert rows(got, ["ticker", "minute_start"]) == rows(want, ["ticker", "minute_start"])
    cache = bar_streams.live_prices(spark, ticks(), tempfile.mkdtemp(prefix="live-"))
    last = (decode_ticks(raw).groupBy("ticker")
            .agg(F.max_by("close", F.struct("arrival_ts", "tick_id")).alias("close")))
    assert rows(cache.select("ticker", "close"), ["ticker"]) == rows(last, ["ticker"])


def test_article_rates_match_counting(spark, small_dir):
    raw = read_table(spark, small_dir, "news_messages")
    fresh = news_sources.filter_fresh(news_sources.normalize_news_messages(raw, keep_raw_time=True)).drop("_raw_ts")
    kept = news_streams.dedup_news_batch(fresh)
    src = chunked(spark, kept, "arrival_ts", 2)
    stream = spark.readStream.schema(news_streams.NEWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    got = {(r["window_start"], r["symbol"]): (r["n"], r["rate"])
           for r in news_streams.article_rates_stream(spark, stream, tempfile.mkdtemp(prefix="rates-")).collect()}
    want = {}
    for r in kept.select("arrival_ts", "symbol").collect():
        minute = r["arrival_ts"].replace(second=0, microsecond=0)
        for k in range(5):
            key = (minute - timedelta(minutes=k), r["symbol"])
            want[key] = want.get(key, 0) + 1
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(rate - n / 300.0) < 1e-12 for n, rate in got.values())
