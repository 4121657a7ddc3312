"""Normalising, validating and repairing raw bar messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.parse import decimal_or_null, iso_to_utc, round_written
from quantlake.sources.bars import OHLCV, PRICE_COLUMNS

# Inclusive bounds a stored bar must respect.
MIN_PRICE, MAX_PRICE = 1e-8, 1e6
MIN_VOLUME, MAX_VOLUME = 0.0, 1e15

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["missing_ticker", "bad_timestamp", "bad_number", "price_out_of_range", "volume_out_of_range"]

ASSET_CLASSES = ["STOCK", "CRYPTO", "FOREX", "COMMODITY"]

# Characters Python's str.strip() removes at both ends of a field.
_EDGE_SPACE = r"^[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+|[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$"


def strip(c) -> F.Column:
    """Trim white space (tabs and newlines included) at both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Ticker stripped and upper-cased; asset class and source stripped and
    upper-cased with defaults STOCK and UNKNOWN; ``ts`` parsed from ISO text to
    UTC, NULL when it is anything else."""
    def up(c):
        return F.upper(strip(c))

    return (raw
            .withColumn("ticker", up("ticker"))
            .withColumn("asset_class", F.coalesce(F.nullif(up("asset_class"), F.lit("")), F.lit("STOCK")))
            .withColumn("source", F.coalesce(F.nullif(up("source"), F.lit("")), F.lit("UNKNOWN")))
            .withColumn("ts", iso_to_utc(F.col("timestamp"))))


def validate_bars(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first failing rule, NULL when the bar is good),
    parse the numbers of good bars and round them: prices to 8 places and
    volume to 2, half to even on the written decimal.  Rejects keep NULL
    ``ts`` and numbers."""
    nums = {c: decimal_or_null(F.col(c)) for c in OHLCV}
    bad_number = F.lit(False)
    for c in OHLCV:
        bad_number = bad_number | nums[c].isNull()
    price_bad = F.lit(False)
    for c in PRICE_COLUMNS:
        price_bad = price_bad | ~nums[c].between(MIN_PRICE, MAX_PRICE)
    volume_bad = ~nums["volume"].between(MIN_VOLUME, MAX_VOLUME)
    reason = (F.when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("missing_ticker"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
              .when(bad_number, F.lit("bad_number"))
              .when(price_bad, F.lit("price_out_of_range"))
              .when(volume_bad, F.lit("volume_out_of_range")))
    x = df.withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    x = x.withColumn("ts", F.when(good, F.col("ts")))
    for c in PRICE_COLUMNS:
        x = x.withColumn(c, F.when(good, round_written(F.col(c), 8)))
    return x.withColumn("volume", F.when(good, round_written(F.col("volume"), 2)))


def repair_ohlc(df: DataFrame) -> DataFrame:
    """``high = max(open, high, low, close)``, then ``low = min(open, low, close)``.
    The old high is overwritten first, so it never becomes the low."""
    return (df.withColumn("high", F.greatest("open", "high", "low", "close"))
              .withColumn("low", F.least("open", "low", "close")))


def clean_bar_messages(feed: DataFrame) -> DataFrame:
    """Every raw bar message normalised, validated and, when good, repaired.
    One row per message, repeats kept; ``reject_reason`` is NULL for good bars."""
    x = repair_ohlc(validate_bars(normalize_bars(feed)))
    return x.select("msg_id", "arrival_ts", "ticker", "asset_class", "source", "ts",
                    *OHLCV, "reject_reason")


def good_bars(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_bars(cleaned: DataFrame) -> DataFrame:
    """The quarantine: rejected messages with their reason."""
    return cleaned.filter(F.col("reject_reason").isNotNull())


def union_bar_feeds(*feeds: DataFrame) -> DataFrame:
    """Stock and crypto bar feeds as one feed for one cleaner; batch or stream."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
