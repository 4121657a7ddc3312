"""Scored news, from batches and from streams.  All articles here are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pandas as pd
from quantlake.operators.models import score_sentiment
from quantlake.plans import jobs
from quantlake.sources import news as news_sources
from quantlake.sources.schemas import API_ARTICLES, FEED_ENTRIES, NEWS_MESSAGES
from quantlake.streaming import feed
from quantlake.streaming import jobs as streams

NOON = datetime(2024, 3, 1, 12)


def rows_of(spark, schema, rows):
    """A table with the columns of ``schema``; those that a row lacks are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def message(title, hours, age_hours=0, content="No news"):
    arrival = NOON + timedelta(hours=hours)
    written = (arrival - timedelta(hours=age_hours)).isoformat() + "Z"
    return {"title": title, "content": content, "symbol": "ACME", "source": "wire", "timestamp": written,
            "arrival_ts": arrival}


def test_ingest_scores_kept_articles_and_counts_the_others(spark, tmp_path):
    rows = [message("Profit surge", 0), message("Profit surge", 1), message("Old", 2, age_hours=60),
            message("Crash", 3, content="Heavy loss"), message("Profit surge", 25)]
    rows_of(spark, NEWS_MESSAGES, rows).write.parquet(f"{tmp_path}/in/news_messages.parquet")
    root = f"{tmp_path}/store"
    for _ in range(2):  # the second run finds nothing new
        stored = streams.ingest_news_stream_job(spark, f"{tmp_path}/in", root)
        assert stored.columns == ["id", "symbol", "source", "ts", "arrival_ts", "title", "sentiment_score", "sentiment_label"]
        facts = stored.collect()
        assert sorted((r["title"], r["sentiment_label"]) for r in facts) == [
            ("Crash", "NEGATIVE"), ("Profit surge", "POSITIVE"), ("Profit surge", "POSITIVE")]
        assert all((r["sentiment_score"] > 0) == (r["sentiment_label"] == "POSITIVE") for r in facts)
        outcomes = spark.read.parquet(f"{root}/outcomes").groupBy("outcome").sum("n").collect()
        assert dict(map(tuple, outcomes)) == {"kept": 3, "repeated": 1, "stale": 1}


def test_dashboard_shows_the_latest_score_in_each_window(spark, tmp_path):
    rows = [message("Profit surge", 0), message("Crash", 1 / 60), message("A meeting", 1)]
    rows_of(spark, NEWS_MESSAGES, rows).write.parquet(f"{tmp_path}/in/news_messages.parquet")
    got = streams.scoring_dashboard_job(spark, f"{tmp_path}/in", f"{tmp_path}/store").collect()
    assert all(r["mean_latency"] > 0 and (r["symbol"], r["source"]) == ("ACME", "wire") for r in got)
    windows = {(r["window_start"] - NOON).total_seconds() / 60: (r["n"], (r["latest_score"] > 0) - (r["latest_score"] < 0)) for r in got}
    assert windows == {-4: (1, 1)} | {m: (2, -1) for m in range(-3, 1)} | {1: (1, -1)} | {m: (1, 0) for m in range(56, 61)}


def test_batch_holds_both_sources_with_repeats_and_scores_every_row(spark, tmp_path):
    article = dict(query="q", fetched_at=NOON, title="Strong growth", description="Profit", source=("wire", "Wire"), url="u")
    entries = [dict(feed_url="f", entry_pos=i, fetched_at=NOON, title=f"Fraud probe widens {i}", summary="Heavy loss")
               for i in range(7)]
    rows_of(spark, API_ARTICLES, [article, article]).write.parquet(f"{tmp_path}/api_articles.parquet")
    rows_of(spark, FEED_ENTRIES, entries).write.parquet(f"{tmp_path}/feed_entries.parquet")
    batch = jobs.news_batch_job(spark, str(tmp_path)).collect()
    assert sorted(r["title"] for r in batch) == [f"Fraud probe widens {i}" for i in range(5)] + ["Strong growth"] * 2
    assert {(r["symbol"], r["ts"]) for r in batch} == {("GENERAL", NOON)}
    scored = jobs.batch_sentiment_scoring_job(spark, str(tmp_path)).collect()
    assert sorted((r["origin"], r["sentiment_label"]) for r in scored) == [("api", "POSITIVE")] * 2 + [("rss", "NEGATIVE")] * 5
    assert {r["text"] for r in scored if r["origin"] == "api"} == {"Strong growth Strong growth. Profit"}


def test_blank_text_is_neutral(spark):
    texts = spark.createDataFrame([("  ",), (None,), ("Strong growth",), ("Fraud probe",), ("A meeting",)], "text string")
    got = [(r["sentiment_label"], r["sentiment_score"]) for r in score_sentiment(texts, "text").collect()]
    assert got[:2] == [("NEUTRAL", 0.0)] * 2
    assert [label for label, _ in got[2:]] == ["POSITIVE", "NEGATIVE", "NEUTRAL"]
    assert got[2][1] > 0 > got[3][1] and got[4][1] == 0


class CountingModel:
    """Calls every text positive, as sure as the number of texts it got at once."""

    def predict(self, texts):
        return pd.DataFrame({"label": "positive", "confidence": float(len(texts))}, index=range(len(texts)))


def test_model_gets_texts_in_batches(spark):
    texts = spark.range(0, 25, numPartitions=1).selectExpr("'text' AS text")
    scored = score_sentiment(texts, "text", CountingModel, batch_size=10).collect()
    assert [r["sentiment_score"] for r in scored] == [10.0] * 20 + [5.0] * 5
    assert all(r["scoring_seconds"] > 0 for r in scored)


def test_symbol_table_grows_once(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/symbols"
    first = jobs.register_symbols_job(spark, tiny_dir, path)
    stored = spark.read.parquet(path)
    assert stored.count() == first.count() == stored.select("symbol_id").distinct().count()
    again = jobs.register_symbols_job(spark, tiny_dir, path)
    assert again.filter("is_new").count() == 0 and spark.read.parquet(path).count() == first.count()


def test_feed_streams_every_kind_of_update(spark, tiny_dir):
    messages = streams.update_feed_job(spark, tiny_dir)
    assert messages.columns == ["channel", "payload", "event_ts"]
    kinds = {r["channel"].split(":")[0] for r in messages.select("channel").distinct().collect()}
    assert kinds == {"price", "sentiment", "forecast"}


def test_feed_messages_go_to_channels_named_by_symbol(spark):
    ticks = spark.createDataFrame([("ACME", 1.0, 2.0, 3.0, 0.5, 7.0, NOON, "X")],
                                  "ticker string, close double, open double, high double, low double, volume double, "
                                  "ts timestamp, source string")
    forecasts = spark.createDataFrame([("ACME", "naive", 2, 5.0), ("ACME", "naive", 1, 4.0)],
                                      "ticker string, model string, step int, prediction double")
    messages = feed.price_messages(ticks).unionByName(feed.forecast_messages(forecasts))
    got = {r["channel"]: json.loads(r["payload"]) for r in messages.collect()}
    assert got["price:ACME"]["close"] == 1.0 and got["forecast:ACME"]["predictions"] == [4.0, 5.0]
    assert [r["channel"] for r in feed.select_channels(messages, ["forecast:*"]).collect()] == ["forecast:ACME"]
