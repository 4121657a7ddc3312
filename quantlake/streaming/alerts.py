"""Alerts on streams of prices and sentiment: users are told when a condition of
theirs becomes true, not again while it stays so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import series as S
from quantlake.operators.cleaning import strip
from quantlake.streaming.feed import MESSAGES
from quantlake.streaming.runner import read_batches, run_available, write_batch

UPDATES = ["kind", "ticker", "event_ts", "event_id", "value"]
ALERTS = ("kind string, position_id long, event_id long, user_id string, ticker string, event_ts timestamp, "
          "threshold double, value double")
LATEST = "kind string, ticker string, event_ts timestamp, event_id long, value double, batch long"


def holding_rules(portfolios: DataFrame, positions: DataFrame, low_sentiment: float = -0.5) -> DataFrame:
    """Two rules for every position: its price rises above what was paid for it
    (``price``), and the day's sentiment falls below ``low_sentiment`` (``sentiment``)."""
    users = portfolios.groupBy("portfolio_id").agg(F.min("user_id").alias("user_id"))
    kinds = F.array(F.struct(F.lit("price").alias("kind"), F.col("average_price").cast("double").alias("threshold")),
                    F.struct(F.lit("sentiment").alias("kind"), F.lit(low_sentiment).alias("threshold")))
    return (positions.join(users, "portfolio_id", "left")
            .select("position_id", "user_id", F.upper(strip("ticker")).alias("ticker"), F.inline(kinds)))


def with_previous(updates: DataFrame, latest: DataFrame | None, block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Each update with the value before it (``previous``) of its kind and ticker,
    NULL at the first.  ``latest`` holds the newest updates handled earlier;
    updates older than those come too late to tell anyone and are left out."""
    keys, order = ["kind", "ticker"], ["event_ts", "event_id"]
    x = updates.select(*UPDATES, F.lit(True).alias("new"))
    if latest is not None:
        known = latest.select(*UPDATES)
        newest = known.select(*keys, F.struct(*order).alias("_newest"))
        x = x.join(newest, keys, "left").filter(F.col("_newest").isNull() | (F.struct(*order) > F.col("_newest"))).drop("_newest")
        x = x.unionByName(known.withColumn("new", F.lit(False)))
    x = S.layout(x, keys, order, halo=1, block_rows=block_rows, chunk="day")
    return S.owned(x.withColumn("previous", F.lag("value").over(S.ordered(keys)))).filter("new").drop("new")


def crossings(moves: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``moves`` joined with the ``thresholds`` (kind, ticker, threshold; each once)
    from the lower to the higher of ``value`` and ``previous``, both included.

    Comparing each move with every threshold of its ticker would take time with the
    product of both.  Instead, prices are cut into bins as wide as the move, rounded up
    to a power of two.  A move then touches few bins and meets only thresholds near it.
    A threshold has one bin for every width that its ticker's moves have.  Moves
    without a finite size are compared with all thresholds."""
    keys = ["kind", "ticker"]
    low, high = F.least("value", "previous"), F.greatest("value", "previous")
    size = high - low
    finite = F.coalesce((size > 0) & (size < float("inf")), F.lit(False))
    width = F.pow(F.lit(2.0), F.ceil(F.log2(size)).cast("double"))
    near = moves.filter(finite).withColumn("_width", width)
    near = near.withColumn("_bin", F.explode(F.sequence(F.floor(low / F.col("_width")), F.floor(high / F.col("_width")))))
    widths = moves.filter(finite).select(*keys, width.alias("_width")).distinct()
    binned = thresholds.join(widths, keys).withColumn("_bin", F.floor(F.col("threshold") / F.col("_width")))
    met = near.join(binned, [*keys, "_width", "_bin"]).filter(F.col("threshold").between(low, high)).drop("_width", "_bin")
    return met.unionByName(moves.filter(~finite).join(thresholds, keys))


def fired(updates: DataFrame, rules: DataFrame) -> DataFrame:
    """The updates of ``with_previous`` at which a rule's condition holds and did
    not hold just before, one row for each rule."""
    value, previous, threshold = F.col("value"), F.col("previous"), F.col("threshold")
    price = F.col("kind") == "price"
    # Only a move in the right direction can make a condition true.
    moved = updates.filter(previous.isNull() | F.when(price, value > previous).otherwise(value < previous))
    crossed = F.when(price, (value > threshold) & F.coalesce(previous <= threshold, F.lit(True))).otherwise(
        (value < threshold) & F.coalesce(previous >= threshold, F.lit(True)))
    # Rules with the same threshold fire together, so each threshold is compared once.
    found = crossings(moved, rules.select("kind", "ticker", "threshold").distinct()).filter(crossed)
    return found.join(rules, ["kind", "ticker", "threshold"]).select(
        "kind", "position_id", "event_id", "user_id", "ticker", "event_ts", "threshold", "value")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One message per alert on its user's channel; alerts without a user share ``alert:``."""
    return alerts.select(F.concat(F.lit("alert:"), F.coalesce("user_id", F.lit(""))).alias("channel"),
                         F.to_json(F.struct(*alerts.columns)).alias("payload"), "event_ts")


def trigger_alerts(spark: SparkSession, updates: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """All alerts of a stream of ``updates`` (kind, ticker, event_ts, event_id,
    value) so far, stored under ``root`` with their messages.

    What must be remembered is the newest update of each kind and ticker, not the
    state of each rule.  Every batch stores the ones it changes, keyed by batch, so
    a later run goes on from there and a repeated batch replaces its own output."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(spark, f"{root}/latest", LATEST)
        order = F.struct("event_ts", "event_id")
        row = F.struct("event_ts", "event_id", "value")
        latest = None if stored is None else stored.filter(F.col("batch") < batch_id).groupBy("kind", "ticker").agg(
            F.max_by(row, order).alias("r")).select("kind", "ticker", "r.*")
        seen = with_previous(batch, latest).persist()  # alerts and the newest updates both come from it
        alerts = fired(seen, rules).persist()
        write_batch(alerts, f"{root}/alerts", batch_id)
        write_batch(alert_messages(alerts), f"{root}/messages", batch_id)
        write_batch(seen.groupBy("kind", "ticker").agg(F.max_by(row, order).alias("r")).select("kind", "ticker", "r.*"),
                    f"{root}/latest", batch_id)
        alerts.unpersist()
        seen.unpersist()

    run_available(updates, handle, f"{root}/checkpoint")
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")


def read_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(f"{root}/messages")
