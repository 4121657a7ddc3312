"""Streaming entry points: each reads its input tables of a data folder as file
streams, runs to the end of the available input with checkpoints under a
fresh folder of the session's checkpoint root, and returns the written output
read back as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.operators import cleaning
from quantlake.operators.mentions import link_news
from quantlake.operators.models import score_sentiment
from quantlake.operators.topics import trending_topics
from quantlake.session import use_utc, work_path
from quantlake.sources import news as news_sources
from quantlake.sources.tables import read_table, stream_table
from quantlake.streaming import alerts as alert_streams
from quantlake.streaming import bars as bar_streams
from quantlake.streaming import news as news_streams
from quantlake.streaming.runner import run_available, write_batch


def _stream(spark, data_dir, name) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, data_dir, name)


def ingest_bar_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The bar table stored under ``root`` (default: a new folder) once all bar
    messages are in.  A later run with the same ``root`` takes only new ones."""
    root = root or work_path(spark, "bar_ingest")
    paths = bar_streams.ingest_bar_stream(spark, _stream(spark, data_dir, "bar_feed"),
                                          read_table(spark, data_dir, "symbols"), root)
    return bar_streams.stored_bar_table(spark, paths["bars"])


def live_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = bar_streams.tick_stream(_stream(spark, data_dir, "tick_messages"))
    cache = bar_streams.live_prices(spark, ticks, work_path(spark, "live_prices"))
    return bar_streams.price_cache_view(cache)


def tick_bars_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = bar_streams.tick_stream(_stream(spark, data_dir, "tick_messages"))
    return bar_streams.tick_bars_stream(spark, ticks, work_path(spark, "tick_bars"))


def _fresh_news(spark, data_dir) -> DataFrame:
    norm = news_sources.normalize_news_messages(_stream(spark, data_dir, "news_messages"), keep_raw_time=True)
    return news_sources.filter_fresh(norm).drop("_raw_ts")


def _run_to_folder(stream: DataFrame, root: str) -> str:
    def handle(batch, batch_id):
        write_batch(batch, f"{root}/out", batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return f"{root}/out"


def dedup_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_to_folder(news_streams.dedup_news_stream(_fresh_news(spark, data_dir)), work_path(spark, "dedup_news"))
    return spark.read.schema(news_streams.NEWS_SCHEMA).parquet(out).drop("batch")


def trending_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_topics(dedup_news_job(spark, data_dir))


def link_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol, active or not, that each article mentions."""
    return link_news(dedup_news_job(spark, data_dir), read_table(spark, data_dir, "symbols"))


def sentiment_facts_of(articles: DataFrame) -> DataFrame:
    scored = score_sentiment(news_sources.prepare_text(articles), "stream_text")
    return scored.select("id", "symbol", "source", "ts", "arrival_ts", "title", "sentiment_score", "sentiment_label",
                         "scoring_seconds")


def ingest_news_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The sentiment facts stored under ``root`` (default: a new folder) once all
    news messages are in.  A later run with the same ``root`` takes only new ones."""
    news = news_sources.normalize_news_messages(_stream(spark, data_dir, "news_messages"), keep_raw_time=True)
    stale = news.withColumn("stale", news_sources.is_stale()).drop("_raw_ts")
    paths = news_streams.ingest_news_stream(stale, sentiment_facts_of, root or work_path(spark, "news_ingest"))
    return spark.read.schema(news_streams.FACT_SCHEMA).parquet(paths["facts"]).drop("scoring_seconds", "batch")


def scoring_dashboard_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Watches the facts that the news ingest stores under ``root``."""
    root = root or work_path(spark, "scoring")
    ingest_news_stream_job(spark, data_dir, f"{root}/news")
    facts = spark.readStream.schema(news_streams.FACT_SCHEMA).parquet(f"{root}/news/facts")
    return news_streams.scoring_dashboard_stream(spark, facts, f"{root}/dashboard")


def _running_sentiment(spark: SparkSession, data_dir: str, root: str) -> str:
    """The folder under ``root`` with an update for every sentiment fact so far."""
    # Repeated rows are equal in their id.  Without a watermark no late fact is dropped.
    scores = _stream(spark, data_dir, "sentiment_scores").dropDuplicates(["sentiment_id"])
    facts = scores.join(read_table(spark, data_dir, "symbols").select("symbol_id", "ticker"), "symbol_id")
    return _run_to_folder(news_streams.running_daily_sentiment_stream(facts), root)


def running_daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _running_sentiment(spark, data_dir, work_path(spark, "running_sentiment"))
    return spark.read.schema(news_streams.UPDATE_SCHEMA).parquet(out).drop("batch")


def trigger_alerts_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alerts stored under ``root`` (default: a new folder) once all ticks and
    sentiment facts are in.  A later run with the same ``root`` takes only new ones."""
    root = root or work_path(spark, "alerts")
    with_batch = T.StructType([*news_streams.UPDATE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    sentiment = spark.readStream.schema(with_batch).parquet(_running_sentiment(spark, data_dir, f"{root}/sentiment"))
    ticks = bar_streams.tick_stream(_stream(spark, data_dir, "tick_messages"))
    updates = ticks.select(F.lit("price").alias("kind"), "ticker", F.col("arrival_ts").alias("event_ts"),
                           F.col("tick_id").alias("event_id"), F.col("close").alias("value")).unionByName(
        sentiment.select(F.lit("sentiment").alias("kind"), F.col("symbol").alias("ticker"), F.col("ts").alias("event_ts"),
                         F.col("sentiment_id").alias("event_id"), F.col("daily_mean").alias("value")))
    rules = alert_streams.holding_rules(read_table(spark, data_dir, "portfolios"), read_table(spark, data_dir, "positions"))
    return alert_streams.trigger_alerts(spark, updates, rules, root).drop("batch")


def article_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "article_rates")
    kept = _run_to_folder(news_streams.dedup_news_stream(_fresh_news(spark, data_dir)), f"{root}/dedup")
    with_batch = T.StructType([*news_streams.NEWS_SCHEMA.fields, T.StructField("batch", T.LongType())])
    articles = spark.readStream.schema(with_batch).parquet(kept)
    return news_streams.article_rates_stream(spark, articles, root)


def update_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from quantlake.operators.models import naive_forecasts
    from quantlake.plans.jobs import daily_series_of
    from quantlake.streaming.feed import update_feed
    ticks = bar_streams.tick_stream(_stream(spark, data_dir, "tick_messages"))
    facts = _stream(spark, data_dir, "sentiment_scores").join(
        read_table(spark, data_dir, "symbols").select("symbol_id", "ticker"), "symbol_id")
    bars = cleaning.good_bars(cleaning.clean_bar_messages(_stream(spark, data_dir, "bar_feed")))
    forecasts = naive_forecasts(daily_series_of(spark, data_dir))
    return update_feed(spark, [ticks, bars], facts, forecasts, work_path(spark, "update_feed"))
