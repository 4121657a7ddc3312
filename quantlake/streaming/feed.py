"""The update feed: price, sentiment and forecast updates as JSON messages on
channels named ``price:<ticker>``, ``sentiment:<symbol>`` and
``forecast:<ticker>``, selected by channel patterns with ``*`` wildcards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.streaming.runner import run_available, write_batch

MESSAGES = "channel string, payload string, event_ts timestamp"
DEFAULT_PATTERNS = ("price:*", "sentiment:*", "forecast:*")


def price_messages(ticks: DataFrame) -> DataFrame:
    body = F.struct("ticker", "close", "open", "high", "low", "volume", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"), "source")
    return ticks.select(F.concat(F.lit("price:"), "ticker").alias("channel"), F.to_json(body).alias("payload"),
                        F.col("ts").alias("event_ts"))


def sentiment_messages(facts: DataFrame) -> DataFrame:
    body = F.struct(F.col("ticker").alias("symbol"), "sentiment_score", "sentiment_label",
                    F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"))
    return facts.select(F.concat(F.lit("sentiment:"), "ticker").alias("channel"), F.to_json(body).alias("payload"),
                        F.col("ts").alias("event_ts"))


def forecast_messages(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` is (ticker, model, step, prediction); one message per
    ticker and model with the predictions in step order."""
    grouped = forecasts.groupBy("ticker", "model").agg(
        F.sort_array(F.collect_list(F.struct("step", "prediction"))).alias("p"))
    body = F.struct("ticker", F.col("model").alias("model_type"), F.col("p.prediction").alias("predictions"))
    return grouped.select(F.concat(F.lit("forecast:"), "ticker").alias("channel"), F.to_json(body).alias("payload"),
                          F.lit(None).cast("timestamp").alias("event_ts"))


def select_channels(messages: DataFrame, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Messages whose channel matches any pattern (``*`` matches any text)."""
    cond = F.lit(False)
    for p in patterns:
        like = p.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%")
        cond = cond | F.col("channel").like(like)
    return messages.filter(cond)


def update_feed(spark: SparkSession, prices: Sequence[DataFrame], facts: DataFrame, forecasts: DataFrame, root: str,
                patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """One stream of price, sentiment and forecast messages whose channels match
    ``patterns``, stored batch by batch under ``root`` and read back.

    ``prices`` are streams of ticks or bars and ``facts`` one of sentiment facts.
    The messages of ``forecasts``, a finished table, join the stream as one more run
    of the forecast job."""
    published = f"{root}/forecasts"
    forecast_messages(forecasts).write.mode("append").parquet(published)
    parts = [*map(price_messages, prices), sentiment_messages(facts), spark.readStream.schema(MESSAGES).parquet(published)]
    stream = select_channels(reduce(DataFrame.unionByName, parts), patterns)

    def handle(batch, batch_id):
        write_batch(batch, f"{root}/messages", batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return spark.read.schema(MESSAGES).parquet(f"{root}/messages").drop("batch")
