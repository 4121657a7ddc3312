"""Sentiment facts: daily means, running means, current state, feeds and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators import series as S
from quantlake.operators.cleaning import strip

LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]
DAY_MICROS = 86_400_000_000


def sentiment_facts(scores: DataFrame, symbols: DataFrame) -> DataFrame:
    """Stored sentiment facts, exact repeats once, with the ticker of their
    symbol; facts without a known symbol are dropped."""
    return scores.distinct().join(symbols.select("symbol_id", "ticker"), "symbol_id")


def daily_sentiment(facts: DataFrame) -> DataFrame:
    """Unweighted, unrounded mean score and count per ticker and UTC day."""
    return facts.groupBy("ticker", F.to_date("ts").alias("date")).agg(
        F.avg("sentiment_score").alias("sentiment"), F.count(F.lit(1)).alias("n"))


def join_sentiment(bars: DataFrame, daily: DataFrame, lag_days: int = 0) -> DataFrame:
    """Each bar with its ticker's mean score of the bar's UTC day (or
    ``lag_days`` earlier), 0.0 when there is none."""
    d = daily.select("ticker", F.date_add("date", lag_days).alias("_date"), F.col("sentiment").alias("_s"))
    return (bars.withColumn("_date", F.to_date("ts")).join(d, ["ticker", "_date"], "left")
            .withColumn("sentiment_score", F.coalesce(F.col("_s"), F.lit(0.0))).drop("_date", "_s"))


def label_counts(facts: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Articles labelled positive, negative and neutral (labels trimmed and
    upper-cased), and all articles, per group; zeros included."""
    label = F.upper(strip("sentiment_label"))
    return facts.groupBy(*by).agg(
        *[F.count_if(label == lab).alias(f"n_{lab.lower()}") for lab in LABELS],
        F.count(F.lit(1)).alias("n_total"))


def running_daily_sentiment(facts: DataFrame, block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """One update per fact, in (ts, sentiment_id) order within each symbol and
    UTC day: the running count and mean (to 4 places) of that day, the fact's
    own score and label, and its snippet cut to 200 characters as title."""
    x = facts.select(F.col("ticker").alias("symbol"), F.to_date("ts").alias("day"), "ts", "sentiment_id",
                     "sentiment_score", "sentiment_label", "text_snippet")
    keys = ["symbol", "day"]
    x = S.layout(x, keys, ["ts", "sentiment_id"], block_rows=block_rows, chunk="hour")
    # Exact decimal sums, so a mean that lies exactly half-way rounds the same everywhere.
    x = x.withColumn("_one", F.lit(1)).withColumn("_score", F.col("sentiment_score").cast("decimal(24,10)"))
    x = S.carry(x, keys, sums={"_sum": "_score", "_count": "_one"})
    mean = F.round(F.col("_sum") / F.col("_count"), 4).cast("double")
    return S.owned(x).select(
        "sentiment_id", "symbol", "day", "ts", mean.alias("daily_mean"),
        F.col("_count").cast("long").alias("daily_count"), F.col("sentiment_score").alias("latest_score"),
        "sentiment_label", F.coalesce(F.substring("text_snippet", 1, 200), F.lit("")).alias("title"))


def _as_of(updates: DataFrame, as_of, column: str = "ts"):
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return updates.agg(F.max(column)).scalar()


def current_sentiment(updates: DataFrame, as_of=None, ttl_hours: int = 24) -> DataFrame:
    """Latest update per symbol at ``as_of`` (default: the newest update),
    absent once it is ``ttl_hours`` old."""
    t = _as_of(updates, as_of)
    row = F.struct("ts", F.col("daily_mean").alias("sentiment_score"), "sentiment_label", "daily_count", "latest_score")
    latest = (updates.filter(F.col("ts") <= t).groupBy("symbol")
              .agg(F.max_by(row, F.struct("ts", "sentiment_id")).alias("u")))
    fresh = F.unix_micros(F.col("u.ts")) > F.unix_micros(t) - F.lit(ttl_hours * 3_600_000_000)
    return latest.filter(fresh).select("symbol", "u.ts", "u.sentiment_score", "u.sentiment_label", "u.daily_count",
                                       "u.latest_score")


def sentiment_history(updates: DataFrame, as_of=None, cap: int = 1000, hours: int = 24) -> DataFrame:
    """Per symbol, updates of the last ``hours`` up to ``as_of``, newest first
    (ties: greater id first), ranked, at most ``cap``."""
    t = _as_of(updates, as_of)
    lo = F.unix_micros(t) - F.lit(hours * 3_600_000_000)
    recent = updates.filter((F.col("ts") <= t) & (F.unix_micros("ts") > lo))
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc(), F.col("sentiment_id").desc())
    return (recent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap)
            .select("symbol", F.col("rank").cast("int").alias("rank"), "sentiment_id", "ts", "daily_mean",
                    "sentiment_label", "title"))


def news_feed_view(history: DataFrame, symbols: Sequence[str] | None = None, as_of=None, k: int = 100,
                   hours: int = 48) -> DataFrame:
    """Merged feed of the symbols' histories: items taken symbol by symbol in
    list order (default: all symbols ascending), each in rank order; items
    older than ``hours`` before ``as_of`` dropped; the first copy of each
    title kept; the newest ``k`` returned with a rank."""
    t = _as_of(history, as_of)
    x = history
    if symbols is not None:
        order = F.array_position(F.array(*[F.lit(s) for s in symbols]), F.col("symbol"))
        x = x.withColumn("_list", order).filter(F.col("_list") > 0)
    else:
        x = x.withColumn("_list", F.lit(0))
    x = x.filter(F.unix_micros("ts") >= F.unix_micros(t) - F.lit(hours * 3_600_000_000))
    taken = F.struct(F.col("_list"), F.col("symbol"), F.col("rank"))
    row = F.struct("symbol", "sentiment_id", "ts", "title", "daily_mean", "_list", "rank")
    firsts = x.groupBy("title").agg(F.min_by(row, taken).alias("r")).select("r.*")
    top = firsts.orderBy(F.col("ts").desc(), "_list", "symbol", "rank").limit(k)
    w = Window.orderBy(F.col("ts").desc(), "_list", "symbol", "rank")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "sentiment_id", "ts", "title",
                      "daily_mean")


def sentiment_gauge(current: DataFrame) -> DataFrame:
    """Gauge 0-100 from the score, its colour band and the mood word."""
    g = F.floor((F.col("sentiment_score") + 1.0) * 50.0 + 0.5).cast("long")
    return current.select("symbol", "sentiment_score", g.alias("gauge"),
                          F.when(g < 30, "low").when(g < 70, "mid").otherwise("high").alias("band"),
                          mood(F.col("sentiment_score")).alias("mood"))


def mood(score) -> F.Column:
    return F.when(score > 0.5, "Bullish").when(score < -0.5, "Bearish").otherwise("Neutral")


def news_symbol(ticker) -> F.Column:
    """The ticker with its first ``USDT`` removed (crypto pair to news symbol)."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.regexp_replace(t, r"^(.*?)USDT", "$1")


def market_overview(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Latest price beside the current sentiment of the ticker's news symbol;
    no sentiment gives 0 and Neutral."""
    cur = current.select(F.col("symbol").alias("news_symbol"), F.col("sentiment_score").alias("_s"))
    x = latest.select("ticker", "ts", "close", news_symbol("ticker").alias("news_symbol")).join(
        cur, "news_symbol", "left")
    score = F.coalesce(F.col("_s"), F.lit(0.0))
    return x.select("ticker", "ts", "close", "news_symbol", score.alias("sentiment_score"),
                    mood(score).alias("sentiment_label"))
