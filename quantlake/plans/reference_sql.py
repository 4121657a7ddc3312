"""Reference SQL (DuckDB dialect) stating what the jobs of ``jobs.py`` return.

Each constant is a complete query over the input tables, registered as views
under their table names; tests run it in DuckDB and compare it with the Spark
job of the same name.  Times are UTC instants: every day or hour boundary is
taken ``AT TIME ZONE 'UTC'``.
"""

from quantlake.functions.text import API_KEYWORDS, RSS_KEYWORDS

# The stored daily bars: NaN as NULL, exact repeats once, one row per
# (ticker, ts) by provider preference, then source, then greatest values.
_BARS = """
raw AS (
  SELECT DISTINCT ticker, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         source
  FROM ohlcv_daily),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, ts
    ORDER BY CASE source WHEN 'YAHOO' THEN 0 WHEN 'BINANCE' THEN 1 WHEN 'KRAKEN' THEN 2
                         WHEN 'COINBASE' THEN 3 ELSE 4 END,
             source, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM raw),
bars AS (SELECT ticker, ts, open, high, low, close, volume, source FROM ranked WHERE rn = 1),
daily AS (
  SELECT ticker, ts, open, high, low, close, volume FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL)
"""

WITH_BARS = "WITH " + _BARS

LOAD_DAILY_BARS = WITH_BARS + "SELECT * FROM bars"

SYMBOL_STATS = WITH_BARS + """
SELECT ticker, count(*)::BIGINT AS bar_count, min(close) AS min_close, max(close) AS max_close,
       avg(close) AS avg_close, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(close, ts) AS first_close, arg_max(close, ts) AS latest_close,
       CASE WHEN arg_min(close, ts) = 0 THEN 0.0
            ELSE round((arg_max(close, ts) - arg_min(close, ts)) / arg_min(close, ts) * 100, 4) END AS change_pct
FROM daily GROUP BY ticker
"""

MARKET_MOVERS = WITH_BARS + """
, closes AS (SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, arg_max(close, ts) AS close
             FROM bars WHERE close IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close FROM closes),
m AS (SELECT *, (close - previous_close) / previous_close * 100 AS change_pct FROM p WHERE previous_close <> 0),
r AS (SELECT *, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side FROM m WHERE change_pct <> 0)
SELECT date, side, CAST(row_number() OVER w AS INTEGER) AS rank, ticker, close, previous_close, change_pct
FROM r WINDOW w AS (PARTITION BY date, side ORDER BY abs(change_pct) DESC, ticker) QUALIFY rank <= 10
"""

_W = "OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN {} PRECEDING AND CURRENT ROW)"
_RUN = "OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ORD = "OVER (PARTITION BY ticker ORDER BY ts)"

SMA = WITH_BARS + "SELECT ticker, ts, " + ", ".join(
    f"avg(close) {_W.format(n - 1)} AS sma_{n}" for n in (7, 14, 21, 50, 200)) + " FROM daily"

STRICT_MOVING_AVERAGE = WITH_BARS + f"""
SELECT ticker, ts, close,
       CASE WHEN count(*) {_W.format(4)} = 5 THEN avg(close) {_W.format(4)} END AS ma_n
FROM daily
"""

SIMPLE_RETURNS = WITH_BARS + f"""
SELECT ticker, ts, close, close / nullif(lag(close) {_ORD}, 0) - 1 AS ret FROM daily
"""

BOLLINGER = WITH_BARS + f"""
, b AS (SELECT ticker, ts, avg(close) {_W.format(19)} AS bb_mid, stddev_samp(close) {_W.format(19)} AS sd FROM daily)
SELECT ticker, ts, bb_mid, bb_mid + 2 * sd AS bb_upper, bb_mid - 2 * sd AS bb_lower,
       coalesce(CASE WHEN bb_mid <> 0 THEN (4 * sd) / bb_mid END, 0.0) AS bb_width
FROM b
"""

STOCHASTIC = WITH_BARS + f"""
, s AS (SELECT ticker, ts, close, min(low) {_W.format(13)} AS lo, max(high) {_W.format(13)} AS hi FROM daily),
k AS (SELECT ticker, ts, CASE WHEN hi = lo THEN 50.0 ELSE 100 * (close - lo) / (hi - lo) END AS stoch_k FROM s)
SELECT ticker, ts, stoch_k, avg(stoch_k) {_W.format(2)} AS stoch_d FROM k
"""

_TR = f"""
, t AS (SELECT *, lag(close) {_ORD} AS pc, lag(high) {_ORD} AS ph, lag(low) {_ORD} AS pl FROM daily),
tr AS (SELECT *, CASE WHEN pc IS NULL THEN high - low
                      ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM t)
"""

ATR = WITH_BARS + _TR + f"SELECT ticker, ts, tr, avg(tr) {_W.format(13)} AS atr FROM tr"

OBV = WITH_BARS + f"""
, o AS (SELECT ticker, ts, coalesce(sign(close - lag(close) {_ORD}) * volume, 0.0) AS step FROM daily)
SELECT ticker, ts, sum(step) {_RUN} AS obv FROM o
"""

VWAP = WITH_BARS + f"""
, v AS (SELECT ticker, ts, sum((high + low + close) / 3 * volume) {_RUN} AS pv, sum(volume) {_RUN} AS vv FROM daily)
SELECT ticker, ts, CASE WHEN vv <> 0 THEN pv / vv END AS vwap FROM v
"""

ADX = WITH_BARS + _TR + f"""
, dm AS (SELECT *, high - ph AS up, pl - low AS down FROM tr),
dm2 AS (SELECT *, CASE WHEN up > down AND up > 0 THEN up ELSE 0.0 END AS pdm FROM dm),
dm3 AS (SELECT *, CASE WHEN down > pdm AND down > 0 THEN down ELSE 0.0 END AS mdm FROM dm2),
m AS (SELECT ticker, ts, avg(tr) {_W.format(13)} AS a, avg(pdm) {_W.format(13)} AS p,
             avg(mdm) {_W.format(13)} AS q FROM dm3),
di AS (SELECT ticker, ts, CASE WHEN a = 0 THEN 0.0 ELSE 100 * p / a END AS plus_di,
              CASE WHEN a = 0 THEN 0.0 ELSE 100 * q / a END AS minus_di FROM m),
dx AS (SELECT *, CASE WHEN plus_di + minus_di = 0 THEN 0.0
                      ELSE 100 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx FROM di)
SELECT ticker, ts, plus_di, minus_di, avg(dx) {_W.format(13)} AS adx FROM dx
"""

CROSSOVER_SIGNALS = WITH_BARS + f"""
, m AS (SELECT ticker, ts, close, avg(close) {_W.format(19)} AS short_ma, avg(close) {_W.format(49)} AS long_ma
        FROM daily),
s AS (SELECT *, CASE WHEN short_ma > long_ma THEN 1 ELSE 0 END AS signal FROM m)
SELECT ticker, ts, close, short_ma, long_ma, signal::INTEGER AS signal,
       coalesce(signal - lag(signal) {_ORD}, 0)::INTEGER AS trade
FROM s
"""

EQUITY_CURVE = WITH_BARS + f"""
, m AS (SELECT ticker, ts, close, avg(close) {_W.format(19)} AS s, avg(close) {_W.format(49)} AS l,
               row_number() {_ORD} - 1 AS pos FROM daily),
g AS (SELECT *, CASE WHEN s > l THEN 1 ELSE 0 END AS signal FROM m),
t AS (SELECT *, coalesce(signal - lag(signal) {_ORD}, 0) AS trade FROM g),
c AS (SELECT *, 100.0 * signal * close AS holding,
             CASE WHEN pos = 0 THEN NULL
                  ELSE 10000.0 - sum(CASE WHEN pos = 0 THEN 0.0 ELSE 100.0 * trade * close END) {_RUN} END AS cash
      FROM t),
e AS (SELECT *, cash + holding AS total FROM c)
SELECT ticker, ts, signal::INTEGER AS signal, holding, cash, total,
       total / lag(total) {_ORD} - 1 AS ret,
       total / max(total) {_RUN} - 1 AS drawdown
FROM e
"""

TIME_SPLIT = WITH_BARS + f"""
, p AS (SELECT ticker, ts, close, row_number() {_ORD} - 1 AS pos, count(*) OVER (PARTITION BY ticker) AS n FROM daily)
SELECT ticker, ts,
       CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN pos < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END AS split,
       pos::BIGINT AS pos, close
FROM p
"""

REQUIRE_HISTORY = WITH_BARS + """
SELECT ticker, count(*)::BIGINT AS n_rows, count(*) >= 50 AS kept FROM daily GROUP BY ticker
"""

DROP_SPARSE_ROWS = WITH_BARS + """
SELECT ticker, ts, open, high, low, close, volume FROM bars
WHERE (ts IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
      + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT >= 4
"""


def _fill(c: str) -> str:
    return (f"coalesce({c}, last_value({c} IGNORE NULLS) {_RUN}, "
            f"first_value({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


FILL_MISSING = WITH_BARS + "SELECT ticker, ts, " + ", ".join(
    _fill(c) for c in ("open", "high", "low", "close", "volume")) + " FROM bars"


def _interp(c: str) -> str:
    after = "OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    p0 = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {_RUN}"
    v0 = f"last_value({c} IGNORE NULLS) {_RUN}"
    p1 = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {after}"
    v1 = f"first_value({c} IGNORE NULLS) {after}"
    return (f"coalesce({c}, CASE WHEN ({p0}) IS NOT NULL AND ({p1}) IS NOT NULL THEN "
            f"({v0}) + (({v1}) - ({v0})) * (pos - ({p0})) / (({p1}) - ({p0})) END, {v0}, {v1}) AS {c}")


INTERPOLATE_MISSING = WITH_BARS + f""", pb AS (SELECT *, row_number() {_ORD} - 1 AS pos FROM bars)
SELECT ticker, ts, """ + ", ".join(_interp(c) for c in ("open", "high", "low", "close", "volume")) + " FROM pb"

_LONG = """
, long AS (UNPIVOT (SELECT ticker, open, high, low, close, volume FROM bars)
           ON open, high, low, close, volume INTO NAME "column" VALUE value)
"""
# UNPIVOT drops NULL values; the NULL counts come from the wide table.
_NULLS = """
, nulls AS (
  SELECT ticker, "column", n_null FROM (
    SELECT ticker, count(*) - count(open) AS open, count(*) - count(high) AS high, count(*) - count(low) AS low,
           count(*) - count(close) AS close, count(*) - count(volume) AS volume FROM bars GROUP BY ticker)
  UNPIVOT (n_null FOR "column" IN (open, high, low, close, volume)))
"""

PROFILE_COLUMNS = WITH_BARS + _LONG + _NULLS + """
, s AS (
  SELECT ticker, "column", count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(value) AS max,
         CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew
  FROM long GROUP BY ticker, "column")
SELECT n.ticker, n."column", coalesce(s.n, 0)::BIGINT AS n, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max, s.skew,
       n.n_null::BIGINT AS null_count
FROM nulls n LEFT JOIN s USING (ticker, "column")
"""

_COLS = ("open", "high", "low", "close", "volume")

CORRELATION_MATRIX = WITH_BARS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT ticker, '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count({a} + {b}) >= 2
             AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END)
                                        * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END)) END AS corr,
       count({a} + {b})::BIGINT AS n_pairs
FROM bars GROUP BY ticker"""
    for a in _COLS for b in _COLS)

HISTOGRAM = WITH_BARS + _LONG + """
, bounds AS (SELECT ticker, "column", min(value) AS lo, max(value) AS hi FROM long GROUP BY ALL),
binned AS (
  SELECT l.ticker, l."column",
         CASE WHEN b.hi > b.lo THEN least(floor(50.0 * (l.value - b.lo) / (b.hi - b.lo)), 49) ELSE 0 END::INTEGER AS bin
  FROM long l JOIN bounds b USING (ticker, "column")),
counts AS (SELECT ticker, "column", bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT ticker, "column", lo, hi, unnest(range(0, CASE WHEN hi > lo THEN 50 ELSE 1 END))::INTEGER AS bin
         FROM bounds)
SELECT g.ticker, g."column", g.bin,
       CASE WHEN g.hi > g.lo THEN g.lo + g.bin * ((g.hi - g.lo) / 50.0) ELSE g.lo END AS lower,
       CASE WHEN g.hi > g.lo THEN g.lo + (g.bin + 1) * ((g.hi - g.lo) / 50.0) ELSE g.hi END AS upper,
       coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c USING (ticker, "column", bin)
"""


def _clip_select(lo: str, hi: str) -> str:
    parts = []
    for c in _COLS:
        parts.append(f"CASE WHEN {c} IS NULL THEN NULL WHEN {lo.format(c=c)} IS NOT NULL AND {c} < {lo.format(c=c)} "
                     f"THEN {lo.format(c=c)} WHEN {hi.format(c=c)} IS NOT NULL AND {c} > {hi.format(c=c)} "
                     f"THEN {hi.format(c=c)} ELSE {c} END AS {c}")
    return ", ".join(parts)


CLIP_OUTLIERS_IQR = WITH_BARS + ", q AS (SELECT ticker, " + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in _COLS
) + " FROM bars GROUP BY ticker)\nSELECT ticker, ts, " + _clip_select(
    "(q1_{c} - 1.5 * (q3_{c} - q1_{c}))", "(q3_{c} + 1.5 * (q3_{c} - q1_{c}))") + " FROM bars JOIN q USING (ticker)"

CLIP_OUTLIERS_ZSCORE = WITH_BARS + ", q AS (SELECT ticker, " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_samp({c}) > 0 THEN stddev_samp({c}) END AS s_{c}" for c in _COLS
) + " FROM bars GROUP BY ticker)\nSELECT ticker, ts, " + _clip_select(
    "(m_{c} - 3.0 * s_{c})", "(m_{c} + 3.0 * s_{c})") + " FROM bars JOIN q USING (ticker)"

_SPLIT_BARS = f"""
, p AS (SELECT *, row_number() {_ORD} - 1 AS pos, count(*) OVER (PARTITION BY ticker) AS n FROM daily),
sb AS (SELECT ticker, ts, open, high, low, close, volume,
              CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                   WHEN pos < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END AS split FROM p),
sc AS (SELECT ticker, """ + ", ".join(
    f"min({c}) FILTER (WHERE split = 'train') AS c_{c}, "
    f"CASE WHEN max({c}) FILTER (WHERE split = 'train') - min({c}) FILTER (WHERE split = 'train') = 0 THEN 1.0 "
    f"ELSE max({c}) FILTER (WHERE split = 'train') - min({c}) FILTER (WHERE split = 'train') END AS s_{c}"
    for c in _COLS) + " FROM sb GROUP BY ticker)\n"

_SCALERS = (("minmax", "min({0})", "max({0}) - min({0})"), ("standard", "avg({0})", "stddev_pop({0})"),
            ("robust", "quantile_cont({0}, 0.5)", "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)"))
FIT_SCALER = WITH_BARS + _SPLIT_BARS + "\nUNION ALL\n".join(
    f"SELECT ticker, '{c}' AS \"column\", '{kind}' AS kind, {center.format(c)} AS center, "
    f"CASE WHEN {scale.format(c)} = 0 THEN 1.0 ELSE {scale.format(c)} END AS scale "
    f"FROM sb WHERE split = 'train' GROUP BY ticker" for c in _COLS for kind, center, scale in _SCALERS)

APPLY_SCALER = WITH_BARS + _SPLIT_BARS + "SELECT ticker, ts, split, " + ", ".join(
    f"({c} - c_{c}) / s_{c} AS {c}" for c in _COLS) + " FROM sb JOIN sc USING (ticker)"

_FACTS = """
WITH f AS (SELECT DISTINCT * FROM sentiment_scores),
facts AS (SELECT f.*, s.ticker FROM f JOIN symbols s USING (symbol_id))
"""

DAILY_SENTIMENT = _FACTS + """
SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, avg(sentiment_score) AS sentiment,
       count(*)::BIGINT AS n
FROM facts GROUP BY ALL
"""

JOIN_SENTIMENT = WITH_BARS + """
, f AS (SELECT DISTINCT * FROM sentiment_scores),
facts AS (SELECT f.*, s.ticker FROM f JOIN symbols s USING (symbol_id)),
ds AS (SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, avg(sentiment_score) AS s FROM facts GROUP BY ALL)
SELECT daily.ticker, daily.ts, daily.close, coalesce(ds.s, 0.0) AS sentiment_score
FROM daily LEFT JOIN ds ON ds.ticker = daily.ticker AND ds.d = CAST(daily.ts AT TIME ZONE 'UTC' AS DATE)
"""

LABEL_COUNTS = _FACTS + """
SELECT ticker AS symbol,
       count(*) FILTER (WHERE upper(trim(sentiment_label)) = 'POSITIVE')::BIGINT AS n_positive,
       count(*) FILTER (WHERE upper(trim(sentiment_label)) = 'NEGATIVE')::BIGINT AS n_negative,
       count(*) FILTER (WHERE upper(trim(sentiment_label)) = 'NEUTRAL')::BIGINT AS n_neutral,
       count(*)::BIGINT AS n_total
FROM facts GROUP BY ticker
"""

_RUNNING = _FACTS + """
, r AS (
  SELECT sentiment_id, ticker AS symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, ts,
         CAST(sign(avg(CAST(sentiment_score AS DECIMAL(24, 10))) OVER w)
              * round(abs(avg(CAST(sentiment_score AS DECIMAL(24, 10))) OVER w), 4) AS DOUBLE) AS daily_mean, (count(*) OVER w)::BIGINT AS daily_count,
         sentiment_score AS latest_score, sentiment_label, coalesce(substring(text_snippet, 1, 200), '') AS title
  FROM facts
  WINDOW w AS (PARTITION BY ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY ts, sentiment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUNNING_DAILY_SENTIMENT = _RUNNING + "SELECT * FROM r"

CURRENT_SENTIMENT = _RUNNING + """
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, sentiment_id DESC) AS k
  FROM r WHERE ts <= (SELECT max(ts) FROM r))
SELECT symbol, ts, daily_mean AS sentiment_score, sentiment_label, daily_count, latest_score
FROM latest WHERE k = 1 AND ts > (SELECT max(ts) FROM r) - INTERVAL 24 HOUR
"""

SENTIMENT_HISTORY = _RUNNING + """
, h AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, sentiment_id DESC) AS rank
  FROM r WHERE ts <= (SELECT max(ts) FROM r) AND ts > (SELECT max(ts) FROM r) - INTERVAL 24 HOUR)
SELECT symbol, rank::INTEGER AS rank, sentiment_id, ts, daily_mean, sentiment_label, title FROM h WHERE rank <= 1000
"""

SENTIMENT_GAUGE = CURRENT_SENTIMENT.replace(
    "SELECT symbol, ts, daily_mean AS sentiment_score, sentiment_label, daily_count, latest_score\n"
    "FROM latest WHERE k = 1",
    ", cur AS (SELECT symbol, daily_mean AS sentiment_score FROM latest WHERE k = 1") + """)
SELECT symbol, sentiment_score, floor((sentiment_score + 1) * 50 + 0.5)::BIGINT AS gauge,
       CASE WHEN floor((sentiment_score + 1) * 50 + 0.5) < 30 THEN 'low'
            WHEN floor((sentiment_score + 1) * 50 + 0.5) < 70 THEN 'mid' ELSE 'high' END AS band,
       CASE WHEN sentiment_score > 0.5 THEN 'Bullish' WHEN sentiment_score < -0.5 THEN 'Bearish' ELSE 'Neutral' END
         AS mood
FROM cur
"""

CHECK_CONSTRAINTS = """
WITH known AS (SELECT DISTINCT symbol_id FROM symbols),
ids AS (SELECT sentiment_id, count(*) AS c FROM sentiment_scores GROUP BY ALL),
x AS (SELECT s.*, ids.c, k.symbol_id IS NOT NULL AS known
      FROM sentiment_scores s JOIN ids USING (sentiment_id) LEFT JOIN known k USING (symbol_id)),
broken AS (
  SELECT sentiment_id, 'score_out_of_range' AS rule FROM x WHERE sentiment_score < -1 OR sentiment_score > 1
  UNION ALL SELECT sentiment_id, 'bad_label' FROM x
    WHERE sentiment_label IS NOT NULL AND sentiment_label NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
  UNION ALL SELECT sentiment_id, 'snippet_too_long' FROM x WHERE length(text_snippet) > 1000
  UNION ALL SELECT sentiment_id, 'source_too_long' FROM x WHERE length(source) > 255
  UNION ALL SELECT sentiment_id, 'duplicate_id' FROM x WHERE c > 1
  UNION ALL SELECT sentiment_id, 'orphan_symbol' FROM x WHERE NOT known)
SELECT sentiment_id, rule, count(*)::BIGINT AS rows FROM broken GROUP BY ALL
"""

LIST_SYMBOLS = """
SELECT row_number() OVER (ORDER BY ticker COLLATE "C", symbol_id)::BIGINT AS rank, ticker, symbol_id, name,
       asset_class, exchange
FROM symbols WHERE is_active
"""

BARS_FOR_SYMBOLS = WITH_BARS + """
, dim AS (SELECT ticker, arg_min(symbol_id, symbol_id) AS symbol_id, arg_min(name, symbol_id) AS name,
                 arg_min(asset_class, symbol_id) AS asset_class
          FROM symbols WHERE is_active GROUP BY ticker)
SELECT b.ticker, b.ts, d.symbol_id, d.name, d.asset_class, b.open, b.high, b.low, b.close, b.volume, b.source
FROM bars b JOIN dim d USING (ticker)
"""

BAR_HISTORY = WITH_BARS + f"""
, h AS (SELECT ticker, row_number() {_ORD}::BIGINT AS row_num, ts, open, high, low, close, volume FROM daily)
SELECT * FROM h WHERE row_num <= 500
"""

QUOTES_TO_BARS = """
SELECT ticker, ts, open, high, low, close, volume, 'STOCK' AS asset_class, 'YAHOO' AS source
FROM ohlcv_daily
WHERE source = 'YAHOO' AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
  AND NOT isnan(volume)
"""

_DEC = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"

KLINES_TO_BARS = f"""
WITH c AS (
  SELECT response_id, symbol, unnest(range(0, len(klines)))::INTEGER AS pos, unnest(klines) AS k
  FROM kline_responses)
SELECT response_id, pos, symbol AS ticker, make_timestamptz(CAST(k[1] AS BIGINT) * 1000) AS ts,
       CAST(k[2] AS DOUBLE) AS open, CAST(k[3] AS DOUBLE) AS high, CAST(k[4] AS DOUBLE) AS low,
       CAST(k[5] AS DOUBLE) AS close, CAST(k[6] AS DOUBLE) AS volume, 'CRYPTO' AS asset_class, 'BINANCE' AS source
FROM c
WHERE len(k) >= 6 AND coalesce(regexp_full_match(k[1], '^[+-]?\\d+$'), false)
  AND coalesce(regexp_full_match(k[2], {_DEC}), false) AND coalesce(regexp_full_match(k[3], {_DEC}), false)
  AND coalesce(regexp_full_match(k[4], {_DEC}), false) AND coalesce(regexp_full_match(k[5], {_DEC}), false)
  AND coalesce(regexp_full_match(k[6], {_DEC}), false)
"""

# A bar message's ISO time as a UTC instant; NULL when the text is anything else.
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$'"


def _iso(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_ISO}) THEN CAST(CASE WHEN regexp_matches({c}, '(Z|[+-]\\d\\d:\\d\\d)$') "
            f"THEN {c} ELSE {c} || '+00:00' END AS TIMESTAMPTZ) END")


_STRIP = r"'^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DEC}) THEN CAST({c} AS DOUBLE) END"


_CLEAN = f"""
n AS (
  SELECT msg_id, arrival_ts, upper(regexp_replace(ticker, {_STRIP}, '', 'g')) AS ticker,
         coalesce(nullif(upper(regexp_replace(asset_class, {_STRIP}, '', 'g')), ''), 'STOCK') AS asset_class,
         coalesce(nullif(upper(regexp_replace(source, {_STRIP}, '', 'g')), ''), 'UNKNOWN') AS source,
         {_iso('timestamp')} AS ts,
         {_num('open')} AS o, {_num('high')} AS h, {_num('low')} AS l, {_num('close')} AS c, {_num('volume')} AS v,
         open AS so, high AS sh, low AS sl, close AS sc, volume AS sv
  FROM bar_feed),
r AS (
  SELECT *, CASE WHEN ticker IS NULL OR ticker = '' THEN 'missing_ticker'
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL THEN 'bad_number'
                 WHEN NOT (o BETWEEN 1e-8 AND 1e6 AND h BETWEEN 1e-8 AND 1e6 AND l BETWEEN 1e-8 AND 1e6
                           AND c BETWEEN 1e-8 AND 1e6) THEN 'price_out_of_range'
                 WHEN NOT (v BETWEEN 0 AND 1e15) THEN 'volume_out_of_range' END AS reject_reason
  FROM n),
rd AS (
  SELECT msg_id, arrival_ts, ticker, asset_class, source, reject_reason,
         CASE WHEN reject_reason IS NULL THEN ts END AS ts,
         CASE WHEN reject_reason IS NULL THEN CAST(round_even(CAST(so AS DECIMAL(38, 18)), 8) AS DOUBLE) END AS open,
         CASE WHEN reject_reason IS NULL THEN CAST(round_even(CAST(sh AS DECIMAL(38, 18)), 8) AS DOUBLE) END AS high,
         CASE WHEN reject_reason IS NULL THEN CAST(round_even(CAST(sl AS DECIMAL(38, 18)), 8) AS DOUBLE) END AS low,
         CASE WHEN reject_reason IS NULL THEN CAST(round_even(CAST(sc AS DECIMAL(38, 18)), 8) AS DOUBLE) END AS close,
         CASE WHEN reject_reason IS NULL THEN CAST(round_even(CAST(sv AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS volume
  FROM r),
cleaned AS (
  SELECT msg_id, arrival_ts, ticker, asset_class, source, ts, open, greatest(open, high, low, close) AS high,
         least(open, low, close) AS low, close, volume, reject_reason
  FROM rd)
"""

CLEAN_BAR_MESSAGES = "WITH " + _CLEAN + "SELECT * FROM cleaned"

_STORED = _CLEAN + """,
stored AS (
  SELECT ticker, ts, source, asset_class, open, high, low, close, volume, msg_id, arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts, source ORDER BY arrival_ts, msg_id) AS k
    FROM cleaned WHERE reject_reason IS NULL AND source IN ('YAHOO', 'BINANCE', 'KRAKEN', 'COINBASE'))
  WHERE k = 1)
"""

RESAMPLE_BARS = "WITH " + _STORED + """
SELECT ticker, source, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS bucket_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*)::BIGINT AS bar_count
FROM stored GROUP BY ALL
"""

FORECAST_METRICS = WITH_BARS + f"""
, p AS (SELECT ticker, ts, close AS y, lag(close) {_ORD} AS p FROM daily),
q AS (SELECT * FROM p WHERE y IS NOT NULL AND p IS NOT NULL),
d AS (SELECT *, sign(y - lag(y) {_ORD}) AS dy, sign(p - lag(p) {_ORD}) AS dp FROM q),
m AS (
  SELECT ticker, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
         count(*) FILTER (WHERE (dy <> 0 OR dp <> 0) AND dy = dp) AS hits,
         count(*) FILTER (WHERE dy <> 0 OR dp <> 0) AS moves,
         avg(CASE WHEN abs(y) > 1e-8 THEN abs(y - p) / abs(y) ELSE 0.0 END) * 100 AS mape, count(*) AS n
  FROM d GROUP BY ticker),
everyone AS (SELECT DISTINCT ticker FROM daily)
SELECT e.ticker, coalesce(rmse, 0.0) AS rmse, coalesce(mae, 0.0) AS mae,
       coalesce(CASE WHEN moves > 0 THEN hits * 100.0 / moves ELSE 50.0 END, 0.0) AS directional_accuracy,
       coalesce(mape, 0.0) AS mape, coalesce(n, 0)::BIGINT AS n
FROM everyone e LEFT JOIN m USING (ticker)
"""

PORTFOLIO_MEMBERS = """
members AS (SELECT DISTINCT p.portfolio_id, upper(regexp_replace(p.ticker, '^\\s+|\\s+$', '', 'g')) AS ticker
            FROM positions p JOIN portfolios USING (portfolio_id))
"""

ALIGN_PRICES = WITH_BARS + ", " + PORTFOLIO_MEMBERS + """
, closes AS (SELECT ticker, ts, close FROM bars WHERE close IS NOT NULL),
mb AS (SELECT m.portfolio_id, c.ticker, c.ts, c.close FROM members m JOIN closes c USING (ticker)),
starts AS (SELECT portfolio_id, max(f) AS start FROM (SELECT portfolio_id, ticker, min(ts) AS f FROM mb GROUP BY ALL)
           GROUP BY ALL),
times AS (SELECT DISTINCT mb.portfolio_id, mb.ts FROM mb JOIN starts s USING (portfolio_id) WHERE mb.ts >= s.start),
present AS (SELECT DISTINCT portfolio_id, ticker FROM mb),
grid AS (SELECT t.portfolio_id, t.ts, p.ticker FROM times t JOIN present p USING (portfolio_id))
SELECT g.portfolio_id, g.ts, g.ticker, mb.close
FROM grid g ASOF JOIN mb ON g.portfolio_id = mb.portfolio_id AND g.ticker = mb.ticker AND g.ts >= mb.ts
"""

EXPECTED_RETURNS = "WITH aligned AS (" + ALIGN_PRICES + """)
SELECT portfolio_id, ticker, (count(*) - 1)::BIGINT AS n_returns,
       pow(arg_max(close, ts) / arg_min(close, ts), 252.0 / (count(*) - 1)) - 1 AS mu
FROM aligned GROUP BY ALL HAVING count(*) >= 2
"""

RETURN_COVARIANCE = "WITH aligned AS (" + ALIGN_PRICES + """),
r AS (SELECT portfolio_id, ticker, ts,
             close / lag(close) OVER (PARTITION BY portfolio_id, ticker ORDER BY ts) - 1 AS r FROM aligned),
rr AS (SELECT * FROM r WHERE r IS NOT NULL)
SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b, 252 * covar_samp(a.r, b.r) AS cov
FROM rr a JOIN rr b ON a.portfolio_id = b.portfolio_id AND a.ts = b.ts
GROUP BY ALL
"""

_NEWS = """
n AS (
  SELECT id AS raw_id, coalesce(title, '') AS title, coalesce(content, '') AS content,
         coalesce(nullif(source, ''), 'unknown') AS source, coalesce(nullif(symbol, ''), 'GENERAL') AS symbol,
         coalesce(""" + _iso("timestamp") + """, arrival_ts) AS ts, coalesce(url, '') AS url, arrival_ts,
         timestamp AS raw_ts
  FROM news_messages),
norm AS (
  SELECT coalesce(nullif(raw_id, ''), substring(sha256(source || ':' || title || ':' ||
           strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ||
           CASE WHEN microsecond(ts AT TIME ZONE 'UTC') % 1000000 <> 0
                THEN '.' || lpad(CAST(microsecond(ts AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00'), 1, 16)) AS id,
         title, content, source, symbol, ts, url, arrival_ts, raw_ts
  FROM n)
"""

NORMALIZE_NEWS_MESSAGES = "WITH " + _NEWS + "SELECT id, title, content, source, symbol, ts, url, arrival_ts FROM norm"

FILTER_FRESH_NEWS = "WITH " + _NEWS + """
SELECT id, title, content, source, symbol, ts, url, arrival_ts FROM norm
WHERE """ + _iso("raw_ts") + """ IS NULL OR epoch_us(arrival_ts) - epoch_us(""" + _iso("raw_ts") + """) <= 172800000000
"""

PREPARE_TEXT = "WITH " + _NEWS + f"""
SELECT id, arrival_ts,
       CASE WHEN regexp_replace(title || ' ' || content, {_STRIP}, '', 'g') = '' THEN 'No content'
            ELSE title || ' ' || content END AS batch_text,
       substring(title || '. ' || content, 1, 2000) AS stream_text
FROM norm
"""


def _tag(text: str, pairs) -> str:
    return "CASE " + " ".join(f"WHEN contains(lower({text}), '{w}') THEN '{s}'" for w, s in pairs) + " ELSE 'GENERAL' END"


TAG_SYMBOLS = "WITH " + _NEWS + f"""
SELECT id, arrival_ts, title, {_tag('title', API_KEYWORDS)} AS symbol_api,
       {_tag("title || ' ' || content", RSS_KEYWORDS)} AS symbol_rss
FROM norm
"""

_TICKS = f"""
tv AS (SELECT tick_id, arrival_ts, body FROM tick_messages WHERE coalesce(json_valid(body), false)),
tj AS (SELECT tick_id, arrival_ts,
              CASE WHEN json_extract(body, '$.data') IS NOT NULL AND json_type(json_extract(body, '$.data')) <> 'NULL'
                   THEN json_extract(body, '$.data') ELSE body::JSON END AS m
       FROM tv WHERE json_type(body::JSON) = 'OBJECT'),
tf AS (SELECT tick_id, arrival_ts, m ->> 's' AS s, TRY_CAST(m ->> 'E' AS BIGINT) AS e,
              m ->> 'o' AS o, m ->> 'h' AS h, m ->> 'l' AS l, m ->> 'c' AS c, m ->> 'v' AS vol FROM tj),
ticks AS (
  SELECT tick_id, arrival_ts, s AS ticker,
         CASE WHEN e IS NOT NULL AND e <> 0 THEN make_timestamptz(e * 1000) ELSE arrival_ts END AS ts,
         CAST(o AS DOUBLE) AS open, CAST(h AS DOUBLE) AS high, CAST(l AS DOUBLE) AS low, CAST(c AS DOUBLE) AS close,
         CAST(vol AS DOUBLE) AS volume, 'BINANCE_WS' AS source
  FROM tf
  WHERE s IS NOT NULL AND s <> ''
    AND coalesce(regexp_full_match(o, {_DEC}), false) AND coalesce(regexp_full_match(h, {_DEC}), false)
    AND coalesce(regexp_full_match(l, {_DEC}), false) AND coalesce(regexp_full_match(c, {_DEC}), false)
    AND coalesce(regexp_full_match(vol, {_DEC}), false))
"""

DECODE_TICKS = "WITH " + _TICKS + "SELECT * FROM ticks"

LATEST_BARS = "WITH " + _STORED + ", " + _TICKS + """,
lb AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC,
         CASE source WHEN 'YAHOO' THEN 0 WHEN 'BINANCE' THEN 1 WHEN 'KRAKEN' THEN 2 WHEN 'COINBASE' THEN 3 ELSE 4 END)
         AS k FROM stored),
lt AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY arrival_ts DESC, tick_id DESC) AS k FROM ticks),
live AS (SELECT * FROM lt WHERE k = 1 AND arrival_ts > (SELECT max(arrival_ts) FROM ticks) - INTERVAL 60 SECOND
                      AND arrival_ts <= (SELECT max(arrival_ts) FROM ticks)),
b AS (SELECT * FROM lb WHERE k = 1)
SELECT coalesce(live.ticker, b.ticker) AS ticker,
       CASE WHEN live.ticker IS NOT NULL THEN live.ts ELSE b.ts END AS ts,
       CASE WHEN live.ticker IS NOT NULL THEN coalesce(live.open, live.close) ELSE b.open END AS open,
       CASE WHEN live.ticker IS NOT NULL THEN coalesce(live.high, live.close) ELSE b.high END AS high,
       CASE WHEN live.ticker IS NOT NULL THEN coalesce(live.low, live.close) ELSE b.low END AS low,
       CASE WHEN live.ticker IS NOT NULL THEN live.close ELSE b.close END AS close,
       CASE WHEN live.ticker IS NOT NULL THEN coalesce(live.volume, 0.0) ELSE b.volume END AS volume,
       CASE WHEN live.ticker IS NOT NULL THEN 'CACHE' ELSE b.source END AS source
FROM b FULL OUTER JOIN live ON b.ticker = live.ticker
"""

EXPORT_PRICE_SNAPSHOT = WITH_BARS + f"""
, dim AS (SELECT DISTINCT ticker FROM symbols),
p AS (SELECT b.ticker, b.ts, b.close FROM bars b JOIN dim USING (ticker) WHERE b.close IS NOT NULL)
SELECT ticker AS symbol, ts AS "timestamp", close AS price,
       CASE WHEN count(*) {_W.format(4)} = 5 THEN avg(close) {_W.format(4)} END AS ma5,
       DATE '2025-01-01' AS run_date
FROM p
"""

NEWS_FEED_VIEW = "WITH hist AS (" + SENTIMENT_HISTORY + """),
latest AS (SELECT max(ts) AS t FROM hist),
recent AS (SELECT * FROM hist WHERE ts >= (SELECT t FROM latest) - INTERVAL 48 HOUR),
firsts AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY symbol, rank) AS k FROM recent),
top AS (SELECT * FROM firsts WHERE k = 1 ORDER BY ts DESC, symbol, rank LIMIT 100)
SELECT (row_number() OVER (ORDER BY ts DESC, symbol, rank))::INTEGER AS rank, symbol, sentiment_id, ts, title,
       daily_mean
FROM top
"""

MARKET_OVERVIEW = "WITH lbq AS (" + LATEST_BARS + "), cs AS (" + CURRENT_SENTIMENT + """)
SELECT l.ticker, l.ts, l.close, regexp_replace(l.ticker, '^(.*?)USDT', '\\1') AS news_symbol,
       coalesce(cs.sentiment_score, 0.0) AS sentiment_score,
       CASE WHEN coalesce(cs.sentiment_score, 0.0) > 0.5 THEN 'Bullish'
            WHEN coalesce(cs.sentiment_score, 0.0) < -0.5 THEN 'Bearish' ELSE 'Neutral' END AS sentiment_label
FROM lbq l LEFT JOIN cs ON cs.symbol = regexp_replace(l.ticker, '^(.*?)USDT', '\\1')
"""

PREPROCESS = WITH_BARS + """
, sparse AS (
  SELECT ticker, ts, open, high, low, close, volume FROM bars
  WHERE (ts IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
        + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT >= 4),
filled AS (SELECT ticker, ts, """ + ", ".join(_fill(c) for c in _COLS) + """ FROM sparse),
fences AS (SELECT ticker, """ + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in _COLS) + """
           FROM filled GROUP BY ticker),
clipped AS (SELECT ticker, ts, """ + _clip_select("(q1_{c} - 1.5 * (q3_{c} - q1_{c}))",
                                                 "(q3_{c} + 1.5 * (q3_{c} - q1_{c}))") + """
            FROM filled JOIN fences USING (ticker)),
pos AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS i,
               count(*) OVER (PARTITION BY ticker) AS n FROM clipped),
split AS (SELECT *, CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train'
                         WHEN i < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END AS split
          FROM pos),
scale AS (SELECT ticker, """ + ", ".join(
    f"min({c}) FILTER (WHERE split = 'train') AS c_{c}, "
    f"CASE WHEN max({c}) FILTER (WHERE split = 'train') - min({c}) FILTER (WHERE split = 'train') = 0 THEN 1.0 "
    f"ELSE max({c}) FILTER (WHERE split = 'train') - min({c}) FILTER (WHERE split = 'train') END AS s_{c}"
    for c in _COLS) + """ FROM split GROUP BY ticker)
SELECT ticker, ts, split, """ + ", ".join(f"({c} - c_{c}) / s_{c} AS {c}" for c in _COLS) + """
FROM split JOIN scale USING (ticker)
"""

# The exponential recurrences, stated row by row with a recursive query.
_SPANS = (7, 14, 21, 50, 200)
_A = {n: 2.0 / (n + 1) for n in (*_SPANS, 12, 26, 9)}
_W14 = 1 - 1 / 14

def _recurrences() -> str:
    spans = (*_SPANS, 12, 26)
    seed = ", ".join(f"close AS e{n}" for n in spans)
    step = ", ".join(f"{_A[n]!r} * b.close + (1 - {_A[n]!r}) * r.e{n}" for n in spans)
    fast = f"({_A[12]!r} * b.close + (1 - {_A[12]!r}) * r.e12)"
    slow = f"({_A[26]!r} * b.close + (1 - {_A[26]!r}) * r.e26)"
    signal = f"{_A[9]!r} * ({fast} - {slow}) + (1 - {_A[9]!r}) * r.sig"
    return WITH_BARS.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, base AS (SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS i FROM daily),
rec AS (
  SELECT ticker, ts, i, close, {seed}, 0.0::DOUBLE AS sig, 0.0::DOUBLE AS g, 0.0::DOUBLE AS l
  FROM base WHERE i = 0
  UNION ALL
  SELECT b.ticker, b.ts, b.i, b.close, {step}, {signal},
         {_W14!r} * r.g + greatest(b.close - r.close, 0), {_W14!r} * r.l + greatest(r.close - b.close, 0)
  FROM rec r JOIN base b ON b.ticker = r.ticker AND b.i = r.i + 1)
"""


RECURRENCES = _recurrences()

EMA = RECURRENCES + "SELECT ticker, ts, " + ", ".join(f"e{n} AS ema_{n}" for n in _SPANS) + " FROM rec"

RSI = RECURRENCES + """SELECT ticker, ts, CASE WHEN i < 13 OR l = 0 THEN 50.0 ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM rec"""

MACD = RECURRENCES + """SELECT ticker, ts, e12 - e26 AS macd, sig AS macd_signal, (e12 - e26) - sig AS macd_hist FROM rec"""

_PARTS = {"sma": SMA, "ema": EMA, "rsi": RSI, "macd": MACD, "bb": BOLLINGER, "st": STOCHASTIC, "atr": ATR,
          "obv": OBV, "vw": VWAP, "adx": ADX}

TECHNICAL_INDICATORS = "WITH " + ", ".join(f"{k} AS ({v})" for k, v in _PARTS.items()) + ", d AS (" + WITH_BARS + \
    """SELECT * FROM daily)
SELECT d.ticker, d.ts, d.open, d.high, d.low, d.close, d.volume,
       sma.sma_7, sma.sma_14, sma.sma_21, sma.sma_50, sma.sma_200,
       ema.ema_7, ema.ema_14, ema.ema_21, ema.ema_50, ema.ema_200, rsi.rsi,
       macd.macd, macd.macd_signal, macd.macd_hist, bb.bb_mid, bb.bb_upper, bb.bb_lower, bb.bb_width,
       st.stoch_k, st.stoch_d, atr.atr, obv.obv, vw.vwap, adx.plus_di, adx.minus_di, adx.adx
FROM d """ + " ".join(f"JOIN {k} USING (ticker, ts)" for k in _PARTS) + "\n"

BUILD_FEATURES = "WITH t AS (" + TECHNICAL_INDICATORS + ") SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL"

REFERENCE_SQL = {
    "load_daily_bars": LOAD_DAILY_BARS,
    "market_movers": MARKET_MOVERS,
    "symbol_stats": SYMBOL_STATS,
    "sma": SMA,
    "strict_moving_average": STRICT_MOVING_AVERAGE,
    "simple_returns": SIMPLE_RETURNS,
    "bollinger": BOLLINGER,
    "stochastic": STOCHASTIC,
    "atr": ATR,
    "obv": OBV,
    "vwap": VWAP,
    "adx": ADX,
    "crossover_signals": CROSSOVER_SIGNALS,
    "equity_curve": EQUITY_CURVE,
    "time_split": TIME_SPLIT,
    "require_history": REQUIRE_HISTORY,
    "drop_sparse_rows": DROP_SPARSE_ROWS,
    "fill_missing": FILL_MISSING,
    "interpolate_missing": INTERPOLATE_MISSING,
    "profile_columns": PROFILE_COLUMNS,
    "correlation_matrix": CORRELATION_MATRIX,
    "histogram": HISTOGRAM,
    "clip_outliers_iqr": CLIP_OUTLIERS_IQR,
    "clip_outliers_zscore": CLIP_OUTLIERS_ZSCORE,
    "fit_scaler": FIT_SCALER,
    "apply_scaler": APPLY_SCALER,
    "daily_sentiment": DAILY_SENTIMENT,
    "join_sentiment": JOIN_SENTIMENT,
    "label_counts": LABEL_COUNTS,
    "running_daily_sentiment": RUNNING_DAILY_SENTIMENT,
    "current_sentiment": CURRENT_SENTIMENT,
    "sentiment_history": SENTIMENT_HISTORY,
    "sentiment_gauge": SENTIMENT_GAUGE,
    "check_constraints": CHECK_CONSTRAINTS,
    "list_symbols": LIST_SYMBOLS,
    "bars_for_symbols": BARS_FOR_SYMBOLS,
    "bar_history": BAR_HISTORY,
    "quotes_to_bars": QUOTES_TO_BARS,
    "klines_to_bars": KLINES_TO_BARS,
    "clean_bar_messages": CLEAN_BAR_MESSAGES,
    "resample_bars": RESAMPLE_BARS,
    "forecast_metrics": FORECAST_METRICS,
    "align_prices": ALIGN_PRICES,
    "expected_returns": EXPECTED_RETURNS,
    "return_covariance": RETURN_COVARIANCE,
    "normalize_news_messages": NORMALIZE_NEWS_MESSAGES,
    "filter_fresh_news": FILTER_FRESH_NEWS,
    "prepare_text": PREPARE_TEXT,
    "tag_symbols": TAG_SYMBOLS,
    "decode_ticks": DECODE_TICKS,
    "export_price_snapshot": EXPORT_PRICE_SNAPSHOT,
    "latest_bars": LATEST_BARS,
    "news_feed_view": NEWS_FEED_VIEW,
    "market_overview": MARKET_OVERVIEW,
    "preprocess": PREPROCESS,
    "ema": EMA,
    "rsi": RSI,
    "macd": MACD,
    "technical_indicators": TECHNICAL_INDICATORS,
    "build_features": BUILD_FEATURES,
}
