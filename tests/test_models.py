"""Portfolio optimisation, ARIMA, sentiment scoring and news shaping.
All rows and texts here are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.operators import models
from quantlake.plans import jobs
from quantlake.sources import news as news_sources


def test_arima_follows_a_trend():
    t = np.arange(200, dtype=float)
    y = 100 + 0.5 * t + np.sin(t / 3.0)
    pred = models.arima_forecast(y, (2, 1, 2), 5)
    assert pred.shape == (5,) and np.all(np.isfinite(pred))
    assert abs(pred[0] - (100 + 0.5 * 200 + np.sin(200 / 3.0))) < 2.0


def test_arima_keeps_cycles_bounded_and_refuses_growth():
    t = np.arange(300, dtype=float)
    for period in (2.5, 3.0, 7.0, 11.0):
        y = 50 + np.cumsum(np.sin(t / period))
        pred = models.arima_forecast(y, (2, 1, 2), 200)
        assert np.abs(pred - y.mean()).max() < 3 * np.ptp(y)
    with pytest.raises(ValueError, match="stationary"):
        models.arima_forecast(np.cumsum(1.05 ** t), (1, 1, 0), 5)


def test_sentiment_scores_and_labels(spark):
    df = spark.createDataFrame([("1", "Shares rally on record profit"), ("2", "Hack and lawsuit trigger selloff"),
                                ("3", "   "), ("4", "Company publishes report")], "id string, text string")
    got = {r["id"]: r for r in models.score_sentiment(df, "text").collect()}
    assert got["1"]["sentiment_label"] == "POSITIVE" and got["1"]["sentiment_score"] > 0
    assert got["2"]["sentiment_label"] == "NEGATIVE" and got["2"]["sentiment_score"] < 0
    assert (got["3"]["sentiment_label"], got["3"]["sentiment_score"]) == ("NEUTRAL", 0.0)
    assert got["4"]["sentiment_score"] == 0.0
    for r in got.values():
        assert -1 <= r["sentiment_score"] <= 1


def test_article_id_and_sources(spark):
    import hashlib
    ts = datetime(2024, 5, 1, 12, 30, 0)
    api = spark.createDataFrame(
        [("q", ts, "Apple beats", "desc", ("the-bourse", None), "2024-05-01T12:00:00Z", "u1"),
         ("q", ts, None, None, (None, "Wire"), "", None)],
        "query string, fetched_at timestamp, title string, description string, "
        "source struct<id:string,name:string>, publishedAt string, url string")
    first, second = news_sources.articles_from_api(api).collect()
    assert first["source"] == "The Bourse" and first["symbol"] == "AAPL" and first["content"] == "Apple beats. desc"
    text = "The Bourse:Apple beats:2024-05-01T12:00:00+00:00"
    assert first["id"] == hashlib.sha256(text.encode()).hexdigest()[:16]
    assert second["source"] == "Wire" and second["ts"] == ts and second["title"] == "" and second["url"] == ""


def test_rss_entries_are_cleaned(spark):
    entries = spark.createDataFrame([
        ("f", 0, datetime(2024, 1, 2), "Bitcoin &amp; more", "<![CDATA[Rally <b>now</b> &amp;amp; then]]>", None,
         " web:https://x.test/a ", "Tue, 02 Jan 2024 10:00:00 EST", None),
        ("f", 1, datetime(2024, 1, 2), "Tiny", "x", None, "l", None, None),
        ("f", 15, datetime(2024, 1, 2), "Sixteenth entry is never read at all", "long enough summary", None, "l",
         None, None)],
        "feed_url string, entry_pos int, fetched_at timestamp, title string, summary string, description string, "
        "link string, published string, updated string")
    out = news_sources.articles_from_rss(entries).collect()
    assert len(out) == 1
    r = out[0]
    assert r["title"] == "Bitcoin & more" and r["content"] == "Bitcoin & more. Rally now &amp; then"
    assert r["url"] == "https://x.test/a" and r["symbol"] == "BTC"
    assert r["ts"] == datetime(2024, 1, 2, 15, 0, 0)


def test_model_and_baselines_share_one_training_set(spark, tiny_dir, monkeypatch):
    built = []
    build = jobs.build_training_set_job
    monkeypatch.setattr(jobs, "build_training_set_job", lambda *args: built.append(build(*args)) or built[-1])
    monkeypatch.setattr(jobs, "GBT_PARAMS", {"max_depth": 2, "rounds": 2, "rate": 0.1})
    got = jobs.compare_to_baselines_job(spark, tiny_dir)
    assert {r["baseline"] for r in got.collect()} == {"naive", "ma_7"} and len(built) == 1
