"""Declared schemas of every input table.  Reads never infer a schema."""

from pyspark.sql import types as T

_S, _D, _L, _TS, _B, _I = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.BooleanType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYMBOLS = _struct(("symbol_id", _L), ("ticker", _S), ("name", _S), ("asset_class", _S),
                  ("exchange", _S), ("is_active", _B), ("created_at", _TS))

BAR_FEED = _struct(("msg_id", _L), ("queue", _S), ("arrival_ts", _TS), ("ticker", _S),
                   ("asset_class", _S), ("source", _S), ("timestamp", _S), ("open", _S),
                   ("high", _S), ("low", _S), ("close", _S), ("volume", _S))

OHLCV_DAILY = _struct(("ticker", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D),
                      ("close", _D), ("volume", _D), ("source", _S))

KLINE_RESPONSES = _struct(("response_id", _L), ("symbol", _S), ("fetched_at", _TS),
                          ("klines", T.ArrayType(T.ArrayType(_S))))

TICK_MESSAGES = _struct(("tick_id", _L), ("arrival_ts", _TS), ("body", _S))

NEWS_MESSAGES = _struct(("id", _S), ("title", _S), ("content", _S), ("source", _S), ("symbol", _S),
                        ("timestamp", _S), ("url", _S), ("arrival_ts", _TS))

FEED_ENTRIES = _struct(("feed_url", _S), ("entry_pos", _I), ("fetched_at", _TS), ("title", _S),
                       ("summary", _S), ("description", _S), ("link", _S), ("published", _S),
                       ("updated", _S))

API_ARTICLES = _struct(("query", _S), ("fetched_at", _TS), ("title", _S), ("description", _S),
                       ("source", _struct(("id", _S), ("name", _S))), ("publishedAt", _S), ("url", _S))

SENTIMENT_SCORES = _struct(("sentiment_id", _L), ("symbol_id", _L), ("source", _S), ("ts", _TS),
                           ("sentiment_score", _D), ("sentiment_label", _S), ("text_snippet", _S))

PORTFOLIOS = _struct(("portfolio_id", _L), ("user_id", _S), ("name", _S), ("description", _S),
                     ("created_at", _TS))

POSITIONS = _struct(("position_id", _L), ("portfolio_id", _L), ("ticker", _S), ("quantity", _D),
                    ("average_price", _D))

# A tick message body; the same fields may sit under "data" in an envelope.  The
# event-type field "e" is not read: names resolve case-insensitively, so it
# would clash with the event time "E".
TICK_FIELDS = _struct(("E", _L), ("s", _S), ("o", _S), ("h", _S), ("l", _S), ("c", _S), ("v", _S))
TICK_BODY = T.StructType(TICK_FIELDS.fields + [T.StructField("stream", _S, True),
                                               T.StructField("data", TICK_FIELDS, True)])

TABLES = {
    "symbols": SYMBOLS,
    "bar_feed": BAR_FEED,
    "ohlcv_daily": OHLCV_DAILY,
    "kline_responses": KLINE_RESPONSES,
    "tick_messages": TICK_MESSAGES,
    "news_messages": NEWS_MESSAGES,
    "feed_entries": FEED_ENTRIES,
    "api_articles": API_ARTICLES,
    "sentiment_scores": SENTIMENT_SCORES,
    "portfolios": PORTFOLIOS,
    "positions": POSITIONS,
}
