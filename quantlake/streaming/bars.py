"""Streaming bar ingest, live price cache and one-minute tick bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import cleaning, market
from quantlake.sources.bars import OHLCV, decode_ticks
from quantlake.streaming.runner import latest_per_key, read_batches, run_available, write_batch


def ingest_bar_stream(spark: SparkSession, feed: DataFrame, symbols: DataFrame, root: str) -> dict[str, str]:
    """Ingest a stream of raw bar messages into the stored bar table under ``root``.

    Each micro-batch is cleaned; rejects go to ``root/quarantine`` with their
    reason; unseen tickers are registered in ``root/symbols_added`` (sources
    outside the providers included); good bars of known providers are
    inserted once per (ticker, ts, source), first arrival winning, into
    ``root/bars`` partitioned by bar month.  The insert reads only the stored
    months the batch touches.  Every write is keyed by batch id, so a replayed
    batch rewrites its own output and changes nothing else.
    """
    paths = {k: f"{root}/{k}" for k in ("bars", "quarantine", "symbols_added", "checkpoint")}
    base_symbols = symbols.select("symbol_id", "ticker", "name", "asset_class", "exchange", "is_active")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_bar_messages(batch).persist()
        write_batch(cleaning.rejected_bars(cleaned), paths["quarantine"], batch_id)
        good = cleaning.good_bars(cleaned)
        added = read_batches(spark, paths["symbols_added"])
        known = base_symbols
        if added is not None:
            known = known.unionByName(added.filter(F.col("batch") < batch_id).drop("batch", "is_new"))
        new = market.register_symbols(known, good).filter(F.col("is_new"))
        write_batch(new, paths["symbols_added"], batch_id)
        fresh = market.append_new_bars(None, good).withColumn("bar_month", F.date_trunc("month", "ts").cast("date"))
        stored = read_batches(spark, paths["bars"])
        if stored is not None:
            touched = fresh.select("bar_month").distinct()
            earlier = stored.filter(F.col("batch") < batch_id).join(touched, "bar_month", "left_semi")
            fresh = fresh.join(earlier.select("ticker", "ts", "source"), ["ticker", "ts", "source"], "left_anti")
        # Ranges follow the rows, so several tasks share a busy month.
        fresh = fresh.repartitionByRange("bar_month", "ticker", "ts")
        write_batch(fresh, paths["bars"], batch_id, ["bar_month"])
        cleaned.unpersist()

    run_available(feed, handle, paths["checkpoint"], name=None)
    return paths


def stored_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*market.STORED_BAR_COLUMNS)


def live_prices(spark: SparkSession, ticks: DataFrame, root: str) -> DataFrame:
    """Last arrived tick per ticker (ties: greatest tick id), kept as keyed state
    in update mode; each batch's changed rows land under ``root/updates`` and
    the cache is the newest row per ticker."""
    row = F.struct("ts", "arrival_ts", *OHLCV)
    latest = (ticks.groupBy("ticker").agg(F.max_by(row, F.struct("arrival_ts", "tick_id")).alias("t"))
              .select("ticker", "t.*"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/updates", batch_id)

    run_available(latest, handle, f"{root}/checkpoint", output_mode="update")
    return latest_per_key(spark.read.parquet(f"{root}/updates"), ["ticker"])


def price_cache_view(cache: DataFrame, as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """The cache with its expiry and whether it is still live at ``as_of``
    (default: the newest arrival in the cache)."""
    t = F.lit(as_of).cast("timestamp") if as_of is not None else cache.agg(F.max("arrival_ts")).scalar()
    expires = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(ttl_seconds * 1_000_000))
    return cache.select("ticker", "ts", "arrival_ts", "close", "open", "high", "low", "volume",
                        expires.alias("expires_at")).withColumn("is_live", F.col("expires_at") > t)


def tick_bars_stream(spark: SparkSession, ticks: DataFrame, root: str) -> DataFrame:
    """One-minute bars per ticker from a tick stream, every tick counted however
    late.  Each micro-batch appends mergeable partial bars (first and last tick
    by (ts, tick_id), high, low, count); the result merges the partials, so no
    unbounded streaming state is kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(minute_partials(batch), f"{root}/partials", batch_id)

    run_available(ticks, handle, f"{root}/checkpoint")
    return merge_minute_partials(spark.read.parquet(f"{root}/partials"))


def minute_partials(ticks: DataFrame) -> DataFrame:
    order = F.struct("ts", "tick_id")
    return (ticks.groupBy("ticker", F.date_trunc("minute", "ts").alias("minute_start"))
            .agg(F.min(order).alias("first"), F.min_by("close", order).alias("open"),
                 F.max(order).alias("last"), F.max_by("close", order).alias("close"),
                 F.max("close").alias("high"), F.min("close").alias("low"), F.count(F.lit(1)).alias("tick_count")))


def merge_minute_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("ticker", "minute_start")
            .agg(F.min_by("open", "first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "last").alias("close"), F.sum("tick_count").alias("tick_count"))
            .select("ticker", "minute_start", "open", "high", "low", "close", "tick_count"))


def tick_stream(raw_ticks: DataFrame) -> DataFrame:
    """Decoded ticks of a raw tick-message stream."""
    return decode_ticks(raw_ticks)
