"""Streaming news: deduplication, sentiment ingest, running daily sentiment and
article rates."""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quantlake.streaming.runner import run_available, write_batch

DAY_MS = 86_400_000

NEWS_FIELDS = ["id", "title", "content", "source", "symbol", "ts", "url", "arrival_ts"]
NEWS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()), T.StructField("arrival_ts", T.TimestampType())])

FACT_SCHEMA = ("id string, symbol string, source string, ts timestamp, arrival_ts timestamp, title string, "
               "sentiment_score double, sentiment_label string, scoring_seconds double")


def _micros(s: pd.Series) -> pd.Series:
    return pd.to_datetime(s, utc=True).astype("int64") // 1000


def first_within(pdf: pd.DataFrame, kept: dict, window_us: int) -> pd.Series:
    """Walk rows in (arrival_ts, id) order; a row is a first one unless its
    (symbol, title) was kept with an arrival less than ``window_us`` from its own,
    before it or, if the row comes late, after it.  ``kept`` maps
    "symbol\x00title" to the arrivals kept and is updated in place."""
    arrival = _micros(pdf["arrival_ts"])
    order = pd.DataFrame({"a": arrival, "id": pdf["id"].fillna("")}).sort_values(["a", "id"]).index
    first = pd.Series(False, index=pdf.index)
    for i, sym, title, a in zip(order, pdf["symbol"][order], pdf["title"][order], arrival[order].tolist()):
        key = f"{sym}\x00{title}"
        if all(abs(a - t) >= window_us for t in kept.get(key, ())):
            first[i] = True
            kept.setdefault(key, []).append(a)
    return first


def judge_news_stream(news: DataFrame, ttl_hours: int = 24, buckets: int = 16, memory_days: int = 60) -> DataFrame:
    """Every article with its ``outcome``: ``stale`` where the column ``stale`` of
    ``news`` says so, ``repeated`` if one with its symbol and exact title was kept
    within ``ttl_hours`` of its arrival, else ``kept``.

    Keyed state is grouped by symbol and a hash bucket of the title, so one
    state call covers many titles and a busy symbol is spread over
    ``buckets`` keys.  Each bucket's state maps its titles to the arrivals of
    their kept articles; later duplicates do not renew them.

    No article is dropped for coming late, so there is no watermark.  Arrivals
    more than ``memory_days`` older than a bucket's newest are forgotten; an
    article later than that is kept, even if it repeats a forgotten one."""
    window_us = ttl_hours * 3_600_000_000

    def step(key, frames, state: GroupState):
        kept = json.loads(state.get[0]) if state.exists else {}
        pdf = pd.concat(list(frames), ignore_index=True)
        first = first_within(pdf[~pdf["stale"]], kept, window_us).reindex(pdf.index, fill_value=False)
        newest = max((a for times in kept.values() for a in times), default=0)
        oldest = newest - memory_days * DAY_MS * 1000
        remembered = {title: [a for a in times if a >= oldest] for title, times in kept.items()}
        state.update((json.dumps({title: times for title, times in remembered.items() if times}),))
        outcome = np.select([pdf["stale"], first], ["stale", "kept"], "repeated")
        yield pdf[NEWS_FIELDS].assign(outcome=outcome)

    bucket = F.pmod(F.xxhash64(F.col("title")), F.lit(buckets))
    return (news.withColumn("_bucket", bucket).groupBy("symbol", "_bucket")
            .applyInPandasWithState(step, T.StructType([*NEWS_SCHEMA.fields, T.StructField("outcome", T.StringType())]),
                                    "titles string", "append", GroupStateTimeout.NoTimeout))


def dedup_news_stream(news: DataFrame, ttl_hours: int = 24, buckets: int = 16, memory_days: int = 60) -> DataFrame:
    """First article per (symbol, exact title) within ``ttl_hours`` of arrival."""
    judged = judge_news_stream(news.withColumn("stale", F.lit(False)), ttl_hours, buckets, memory_days)
    return judged.filter(F.col("outcome") == "kept").drop("outcome")


def ingest_news_stream(news: DataFrame, score: Callable[[DataFrame], DataFrame], root: str) -> dict[str, str]:
    """Write the sentiment facts of a stream of articles under ``root/facts`` and,
    for every batch and symbol, how many were kept, stale and repeated under
    ``root/outcomes``.  ``score`` turns kept articles into facts.  Writes are keyed
    by batch, so a restart from ``root/checkpoint`` neither loses nor repeats any."""
    paths = {k: f"{root}/{k}" for k in ("facts", "outcomes", "checkpoint")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = batch.persist()  # both writes below read it
        write_batch(score(judged.filter(F.col("outcome") == "kept").drop("outcome")), paths["facts"], batch_id)
        write_batch(judged.groupBy("symbol", "outcome").agg(F.count(F.lit(1)).alias("n")), paths["outcomes"], batch_id)
        judged.unpersist()

    run_available(judge_news_stream(news), handle, paths["checkpoint"])
    return paths


def dedup_news_batch(news: DataFrame, ttl_hours: int = 24) -> DataFrame:
    """The batch twin of ``dedup_news_stream``: each (symbol, title) group is
    walked in arrival order."""
    window_us = ttl_hours * 3_600_000_000

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[first_within(pdf, {}, window_us)]

    return news.select(*NEWS_FIELDS).groupBy("symbol", "title").applyInPandas(step, NEWS_SCHEMA)


UPDATE_SCHEMA = T.StructType([
    T.StructField("sentiment_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("ts", T.TimestampType()),
    T.StructField("daily_mean", T.DoubleType()), T.StructField("daily_count", T.LongType()),
    T.StructField("latest_score", T.DoubleType()), T.StructField("sentiment_label", T.StringType()),
    T.StructField("title", T.StringType())])


def running_daily_sentiment_stream(facts: DataFrame) -> DataFrame:
    """One update per fact with the running mean (exact decimal sum, rounded
    half up to 4 places) and count of its symbol and UTC day.  State is a sum and
    a count for each symbol and day; it is kept, so that a fact of any age counts.

    Most symbols have few facts a day, and a state call costs far more than a fact.
    So one call covers a symbol's year, and its state holds up to 366 days."""
    x = facts.select(F.col("ticker").alias("symbol"), F.to_date("ts").alias("day"), "ts", "sentiment_id", "sentiment_score",
                     "sentiment_label", F.coalesce(F.substring("text_snippet", 1, 200), F.lit("")).alias("title"),
                     F.year("ts").alias("_year"))

    def step(key, frames, state: GroupState):
        days = json.loads(state.get[0]) if state.exists else {}
        days = {day: (Decimal(total), count) for day, (total, count) in days.items()}
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(["ts", "sentiment_id"])
        means, counts = [], []
        for day, s in zip(pdf["day"].astype(str), pdf["sentiment_score"].tolist(), strict=True):
            total, count = days.get(day, (Decimal(0), 0))
            total, count = days[day] = total + Decimal(repr(float(s))), count + 1
            means.append(float((total / count).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)))
            counts.append(count)
        state.update((json.dumps({day: (str(total), count) for day, (total, count) in days.items()}),))
        yield pdf.assign(daily_mean=means, daily_count=counts, latest_score=pdf["sentiment_score"])[UPDATE_SCHEMA.names]

    return (x.groupBy("symbol", "_year")
            .applyInPandasWithState(step, UPDATE_SCHEMA, "days string", "append", GroupStateTimeout.NoTimeout))


def rate_partials(articles: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per micro-batch: articles per sliding window and symbol, by arrival."""
    return (articles.groupBy(F.window("arrival_ts", length, slide).alias("w"), "symbol")
            .agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("window_start"), "symbol", "n"))


def merge_rates(partials: DataFrame, seconds: int = 300) -> DataFrame:
    return (partials.groupBy("window_start", "symbol").agg(F.sum("n").alias("n"))
            .withColumn("rate", F.col("n") / F.lit(float(seconds))))


def article_rates_stream(spark: SparkSession, articles: DataFrame, root: str) -> DataFrame:
    """Articles per second by symbol over 5-minute windows sliding every
    minute.  Each micro-batch appends its window counts and the result sums
    them, so no row is ever dropped for lateness and no state is kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rate_partials(batch), f"{root}/partials", batch_id)

    run_available(articles, handle, f"{root}/checkpoint")
    return merge_rates(spark.read.parquet(f"{root}/partials"))


def scoring_dashboard_stream(spark: SparkSession, facts: DataFrame, root: str, length: str = "5 minutes",
                             slide: str = "1 minute") -> DataFrame:
    """Articles, latest score and mean scoring time by symbol and source over
    sliding windows of arrival.  Each micro-batch appends its part of every window and
    the result merges the parts, so no row is dropped for lateness."""
    keys = ["window_start", "symbol", "source"]
    newest = F.struct("arrival_ts", "id", "title", "sentiment_score")

    def handle(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(F.window("arrival_ts", length, slide).alias("w"), "symbol", "source").agg(
            F.count(F.lit(1)).alias("n"), F.sum("scoring_seconds").alias("seconds"), F.max(newest).alias("newest"))
        write_batch(windows.withColumn("window_start", F.col("w.start")).drop("w"), f"{root}/partials", batch_id)

    run_available(facts, handle, f"{root}/checkpoint")
    merged = spark.read.parquet(f"{root}/partials").groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("newest")["sentiment_score"].alias("latest_score"), F.sum("seconds").alias("seconds"))
    return merged.withColumn("mean_latency", F.col("seconds") / F.col("n")).drop("seconds")
