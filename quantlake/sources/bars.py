"""Bar sources: the daily bar export, provider responses and live ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.parse import DECIMAL_NUMBER, INTEGER, decimal_or_null
from quantlake.sources.schemas import TICK_BODY

PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV = ["open", "high", "low", "close", "volume"]
REQUIRED_BAR_COLUMNS = ["ticker", "ts", *OHLCV]

# Providers whose bars are stored, in order of preference for a (ticker, time).
PROVIDERS = ["YAHOO", "BINANCE", "KRAKEN", "COINBASE"]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def read_bars(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a bar file (Parquet or CSV with a header), check the required
    columns and cast them: ``ts`` to timestamp, prices and volume to double."""
    if format == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.format(format).load(path)
    require_columns(raw, REQUIRED_BAR_COLUMNS)
    typed = raw.withColumn("ts", F.col("ts").cast("timestamp"))
    for c in OHLCV:
        typed = typed.withColumn(c, F.col(c).try_cast("double") if format == "csv" else F.col(c).cast("double"))
    return typed


def provider_rank(source) -> F.Column:
    """0..3 for the providers in preference order, 4 for any other source."""
    s = F.col(source) if isinstance(source, str) else source
    out = F.when(F.lit(False), F.lit(None))
    for i, p in enumerate(PROVIDERS):
        out = out.when(s == p, F.lit(i))
    return out.otherwise(F.lit(len(PROVIDERS)))


def load_daily_bars(df: DataFrame) -> DataFrame:
    """One clean row per (ticker, ts) from a daily bar export.

    NaN becomes NULL and exact repeats count once.  Among several rows of one
    (ticker, ts) the source earliest in ``PROVIDERS`` wins, then other sources
    alphabetically, then the greatest close (NULL last); the remaining columns
    break any further tie.  Values are passed through unrepaired.  This is one
    aggregate with map-side combining, so a hot ticker is spread over tasks.
    """
    require_columns(df, REQUIRED_BAR_COLUMNS)
    if "source" not in df.columns:
        df = df.withColumn("source", F.lit(None).cast("string"))
    clean = df.select("ticker", "ts", *[F.nanvl(F.col(c), F.lit(None)).alias(c) for c in OHLCV], "source")
    worst = F.lit(float("inf"))
    rank = F.struct(
        provider_rank("source").alias("r"),
        F.coalesce(F.col("source"), F.lit("￿")).alias("s"),
        *[F.coalesce(-F.col(c), worst).alias(c) for c in ["close", "open", "high", "low", "volume"]],
    )
    row = F.struct(*OHLCV, "source")
    best = clean.groupBy("ticker", "ts").agg(F.min_by(row, rank).alias("b"))
    return best.select("ticker", "ts", *[F.col(f"b.{c}").alias(c) for c in OHLCV], F.col("b.source").alias("source"))


def daily_series(df: DataFrame) -> DataFrame:
    """``load_daily_bars`` without rows that hold a NULL price or volume."""
    return load_daily_bars(df).dropna(subset=OHLCV)


def quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Provider-adjusted daily quotes to stock bars; rows with any NULL or NaN
    among the five values are skipped, repeats kept, nothing repaired."""
    ok = F.lit(True)
    for c in OHLCV:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return quotes.filter(ok).select(
        "ticker", "ts", *OHLCV, F.lit("STOCK").alias("asset_class"), F.lit("YAHOO").alias("source"))


def klines_to_bars(responses: DataFrame) -> DataFrame:
    """Exchange kline responses to daily crypto bars, one row per well-formed
    candle: at least 6 elements, element 0 an integer epoch in milliseconds and
    elements 1-5 decimal numbers.  A bad candle drops only itself."""
    candles = responses.select("response_id", F.col("symbol").alias("ticker"),
                               F.posexplode("klines").alias("pos", "k"))
    el = [F.get(F.col("k"), i) for i in range(6)]
    good = (F.size("k") >= 6) & el[0].rlike(INTEGER)
    for e in el[1:]:
        good = good & e.rlike(DECIMAL_NUMBER)
    good = F.coalesce(good, F.lit(False))
    return candles.filter(good).select(
        "response_id", F.col("pos").cast("int").alias("pos"), "ticker",
        F.timestamp_millis(el[0].cast("long")).alias("ts"),
        *[el[i + 1].cast("double").alias(c) for i, c in enumerate(OHLCV)],
        F.lit("CRYPTO").alias("asset_class"), F.lit("BINANCE").alias("source"))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Live ticker JSON to typed ticks.  The fields may sit under ``data``.
    Rows with invalid JSON, an empty symbol or a non-numeric price or volume
    are dropped; a missing or zero event time ``E`` becomes the arrival time."""
    body = F.from_json(F.col("body"), TICK_BODY, {"mode": "PERMISSIVE"})
    x = messages.select("tick_id", "arrival_ts", body.alias("j"))
    f = F.when(F.col("j.data").isNotNull(), F.col("j.data")).otherwise(
        F.struct(*[F.col(f"j.{n}").alias(n) for n in ["E", "s", "o", "h", "l", "c", "v"]]))
    x = x.select("tick_id", "arrival_ts", f.alias("t"))
    good = F.col("t").isNotNull() & F.col("t.s").isNotNull() & (F.col("t.s") != "")
    for n in ["o", "h", "l", "c", "v"]:
        good = good & F.col(f"t.{n}").rlike(DECIMAL_NUMBER)
    good = F.coalesce(good, F.lit(False))
    event = F.when(F.col("t.E").isNotNull() & (F.col("t.E") != 0), F.timestamp_millis(F.col("t.E")))
    return x.filter(good).select(
        "tick_id", "arrival_ts", F.col("t.s").alias("ticker"),
        F.coalesce(event, F.col("arrival_ts")).alias("ts"),
        *[decimal_or_null(F.col(f"t.{n}")).alias(c) for n, c in zip("ohlcv", OHLCV)],
        F.lit("BINANCE_WS").alias("source"))
