"""Technical indicators per symbol, computed for every symbol in one job.

Rolling frames count rows, not time, and accept a partial frame at the start
of a series.  The families and their defaults:

* ``sma_n``    trailing mean of close over n rows (7, 14, 21, 50, 200)
* ``ema_n``    y0 = close0, y = a*close + (1-a)*y_prev with a = 2/(n+1)
* ``rsi``      exponentially weighted gains G and losses L with weight
               w = 1 - 1/period per row of age; 100 - 100/(1 + G/L); 50 on the
               first period - 1 rows and whenever L is 0
* ``macd``     ema_12 - ema_26, its 9-span EMA as signal, and their difference
* Bollinger    mean and sample deviation of close over 20 rows, bands at 2
               deviations, width (upper - lower) / mid or 0
* stochastic   %K over 14 rows (50 on a flat range), %D its mean over 3 rows
* ``atr``      simple mean of true range over 14 rows
* ``obv``      running sum of sign(close change) * volume
* ``vwap``     running typical-price volume sum over running volume sum
* ADX          +DM/-DM with ties going to -DM, simple means over 14 rows

All families run on the block layout of ``quantlake.operators.series``: the
rolling windows as JVM window functions with a halo as long as the longest
look-back, the running sums with per-block carries.  The exponential
recurrences have no window-frame form; they run in Arrow-batched pandas per
block in three passes, which is exact for any series length:

1. each block except a series' last is summarised by the affine map
   ``state_out = M @ state_in + v`` of its recurrences (found by running the
   block from the zero state and from each unit state);
2. the maps of each series are composed in block order, a scan over one small
   row per block, giving every block its incoming state;
3. every block is run once more from its incoming state.

A series that fits in one block (all daily series) skips straight to pass 3.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.operators import series as S


@dataclass(frozen=True)
class IndicatorConfig:
    sma_windows: tuple = (7, 14, 21, 50, 200)
    ema_spans: tuple = (7, 14, 21, 50, 200)
    rsi_period: int | None = 14
    macd: tuple | None = (12, 26, 9)
    bollinger: tuple | None = (20, 2.0)
    stochastic: tuple | None = (14, 3)
    atr_period: int | None = 14
    obv: bool = True
    vwap: bool = True
    adx_period: int | None = 14

    def columns(self) -> list[str]:
        cols = [f"sma_{n}" for n in self.sma_windows] + [f"ema_{n}" for n in self.ema_spans]
        if self.rsi_period:
            cols.append("rsi")
        if self.macd:
            cols += ["macd", "macd_signal", "macd_hist"]
        if self.bollinger:
            cols += ["bb_mid", "bb_upper", "bb_lower", "bb_width"]
        if self.stochastic:
            cols += ["stoch_k", "stoch_d"]
        if self.atr_period:
            cols.append("atr")
        if self.obv:
            cols.append("obv")
        if self.vwap:
            cols.append("vwap")
        if self.adx_period:
            cols += ["plus_di", "minus_di", "adx"]
        return cols

    def lookback(self) -> int:
        """Rows of history the rolling families need, the current row included."""
        need = [1, *self.sma_windows]
        if self.bollinger:
            need.append(self.bollinger[0])
        if self.stochastic:
            need.append(self.stochastic[0] + self.stochastic[1] - 1)
        if self.atr_period:
            need.append(self.atr_period + 1)
        if self.adx_period:
            need.append(2 * self.adx_period + 1)
        return max(need) + 1

    def has_recurrences(self) -> bool:
        return bool(self.ema_spans or self.rsi_period or self.macd)


FULL = IndicatorConfig()
BASIC = IndicatorConfig(sma_windows=(7, 14), ema_spans=(7, 14), rsi_period=14, macd=None, bollinger=None,
                        stochastic=None, atr_period=None, obv=False, vwap=False, adx_period=None)
NONE = IndicatorConfig(sma_windows=(), ema_spans=(), rsi_period=None, macd=None, bollinger=None,
                       stochastic=None, atr_period=None, obv=False, vwap=False, adx_period=None)
PRESETS = {"full": FULL, "all": FULL, "basic": BASIC}


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row pandas frame whose column types match ``schema``."""
    kinds = {T.DoubleType: "float64", T.LongType: "int64", T.IntegerType: "int32", T.BooleanType: "bool"}
    return pd.DataFrame({f.name: pd.Series([], dtype=kinds.get(type(f.dataType), "object")) for f in schema.fields})


def _ewm(x: np.ndarray, a: float) -> np.ndarray:
    """y0 = x0, y = a*x + (1-a)*y_prev."""
    return pd.Series(x).ewm(alpha=a, adjust=False).mean().to_numpy()


def _state_names(cfg: IndicatorConfig) -> list[str]:
    names = [f"ema_{n}" for n in cfg.ema_spans]
    if cfg.macd:
        names += ["_ema_fast", "_ema_slow", "_signal"]
    if cfg.rsi_period:
        names += ["_gain", "_loss"]
    return names


def _run_block(close: np.ndarray, prev_close: float, first_pos: int, state, cfg: IndicatorConfig):
    """Run the recurrences over one block's rows.  ``state`` is None at the
    start of a series, else the incoming state vector.  Returns the output
    columns and the outgoing state."""
    n = len(close)
    steps = np.arange(1, n + 1, dtype=float)
    out, end = {}, []
    it = iter(state) if state is not None else None

    def ema(x, a):
        y = _ewm(x, a)
        if it is None:
            return y
        incoming = next(it)
        return y + np.power(1.0 - a, steps) * (incoming - x[0])

    for span in cfg.ema_spans:
        y = ema(close, 2.0 / (span + 1))
        out[f"ema_{span}"] = y
        end.append(y[-1])
    if cfg.macd:
        fast, slow, sig = cfg.macd
        ef, es = ema(close, 2.0 / (fast + 1)), ema(close, 2.0 / (slow + 1))
        m = ef - es
        s = ema(m, 2.0 / (sig + 1))
        out.update(macd=m, macd_signal=s, macd_hist=m - s)
        end += [ef[-1], es[-1], s[-1]]
    if cfg.rsi_period:
        p = cfg.rsi_period
        w = 1.0 - 1.0 / p
        prev = np.concatenate([[prev_close], close[:-1]])
        d = np.where(np.isnan(prev), 0.0, close - prev)
        gain, loss = np.maximum(d, 0.0), np.maximum(-d, 0.0)
        decay = np.power(w, steps)
        g_in = next(it) if it is not None else 0.0
        l_in = next(it) if it is not None else 0.0
        g = (_ewm(gain, 1.0 - w) - decay * gain[0]) / (1.0 - w) + decay * g_in
        lo = (_ewm(loss, 1.0 - w) - decay * loss[0]) / (1.0 - w) + decay * l_in
        # The ewm of all-zero input is exactly zero, so "no loss yet" stays exactly 0.
        g = np.where(gain.cumsum() == 0, decay * g_in, g)
        lo = np.where(loss.cumsum() == 0, decay * l_in, lo)
        pos = first_pos + np.arange(n)
        with np.errstate(divide="ignore", invalid="ignore"):
            r = 100.0 - 100.0 / (1.0 + g / lo)
        out["rsi"] = np.where((pos < p - 1) | (lo == 0.0), 50.0, r)
        end += [g[-1], lo[-1]]
    return out, np.array(end, dtype=float)


def _split_block(pdf: pd.DataFrame):
    pdf = pdf.sort_values(S.POS)
    own = pdf[S.OWN].to_numpy(dtype=bool)
    halo = pdf[~own]
    prev_close = float(halo["close"].iloc[-1]) if len(halo) else float("nan")
    return pdf[own], prev_close


def _recurrences(x: DataFrame, keys: list[str], cfg: IndicatorConfig, source: DataFrame) -> DataFrame:
    """The three-pass exact scan.  Block maps come from ``source`` (the bare
    layout frame); returns ``x`` with the recurrence columns added (NULL on
    halo copies), computed on its existing (series, block) partitioning."""
    names = _state_names(cfg)
    k = len(names)
    key_fields = [f for f in x.schema.fields if f.name in keys]
    arr = T.ArrayType(T.DoubleType())

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        own, prev_close = _split_block(pdf)
        close = own["close"].to_numpy(dtype=float)
        first_pos = int(own[S.POS].iloc[0])
        if first_pos == 0:
            _, v = _run_block(close, prev_close, first_pos, None, cfg)
            m = np.zeros((k, k))
        else:
            _, v = _run_block(close, prev_close, first_pos, np.zeros(k), cfg)
            m = np.empty((k, k))
            for i in range(k):
                e = np.zeros(k)
                e[i] = 1.0
                m[:, i] = _run_block(close, prev_close, first_pos, e, cfg)[1] - v
        return pd.DataFrame({**{c: [own[c].iloc[0]] for c in keys}, S.BLOCK: [int(own[S.BLOCK].iloc[0])],
                             "_v": [v.tolist()], "_m": [m.ravel().tolist()]})

    summary_schema = T.StructType(key_fields + [T.StructField(S.BLOCK, T.LongType()),
                                                T.StructField("_v", arr), T.StructField("_m", arr)])
    inner = S.before_last_block(source).select(*keys, S.BLOCK, S.POS, S.OWN, "close")
    summaries = inner.groupBy(*keys, S.BLOCK).applyInPandas(summarise, summary_schema)

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(S.BLOCK)
        state, rows = None, []
        for b, v, m in zip(pdf[S.BLOCK], pdf["_v"], pdf["_m"]):
            v = np.asarray(v, dtype=float)
            m = np.asarray(m, dtype=float).reshape(k, k)
            state = v if state is None else m @ state + v
            rows.append((int(b) + 1, state.tolist()))
        return pd.DataFrame({**{c: [pdf[c].iloc[0]] * len(rows) for c in keys},
                             S.BLOCK: [b for b, _ in rows], "_carry": [s for _, s in rows]})

    carry_schema = T.StructType(key_fields + [T.StructField(S.BLOCK, T.LongType()), T.StructField("_carry", arr)])
    carries = summaries.groupBy(*keys).applyInPandas(compose, carry_schema)

    out_cols = [c for c in cfg.columns() if c.startswith("ema_") or c in ("rsi", "macd", "macd_signal", "macd_hist")]
    out_schema = T.StructType(list(x.schema.fields) + [T.StructField(c, T.DoubleType()) for c in out_cols])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(S.POS).reset_index(drop=True)
        own = pdf[S.OWN].to_numpy(dtype=bool)
        carry = pdf["_carry"].iloc[0] if len(pdf) else None
        pdf = pdf.drop(columns=["_carry"])
        columns = {c: np.full(len(pdf), np.nan) for c in out_cols}
        if own.any():
            closes = pdf["close"].to_numpy(dtype=float)
            first = int(np.argmax(own))
            prev_close = closes[first - 1] if first > 0 else float("nan")
            state = np.asarray(carry, dtype=float) if isinstance(carry, (list, np.ndarray)) else None
            out, _ = _run_block(closes[own], prev_close, int(pdf[S.POS].iloc[first]), state, cfg)
            for c in out_cols:
                columns[c][own] = out[c]
        return pdf.assign(**columns)

    with_carry = x.join(carries, [*keys, S.BLOCK], "left")
    return with_carry.groupBy(*keys, S.BLOCK).applyInPandas(finish, out_schema)


def _rolling(x: DataFrame, keys: list[str], cfg: IndicatorConfig, source: DataFrame) -> DataFrame:
    w = S.ordered(keys)
    for n in cfg.sma_windows:
        x = x.withColumn(f"sma_{n}", F.avg("close").over(S.trailing(keys, n)))
    if cfg.bollinger:
        p, kk = cfg.bollinger
        sd = F.stddev_samp("close").over(S.trailing(keys, p))
        x = (x.withColumn("bb_mid", F.avg("close").over(S.trailing(keys, p))).withColumn("_sd", sd)
             .withColumn("bb_upper", F.col("bb_mid") + kk * F.col("_sd"))
             .withColumn("bb_lower", F.col("bb_mid") - kk * F.col("_sd"))
             .withColumn("bb_width", F.coalesce(F.try_divide(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_mid")),
                                                F.lit(0.0)))
             .drop("_sd"))
    if cfg.stochastic:
        kp, dp = cfg.stochastic
        lo = F.min("low").over(S.trailing(keys, kp))
        hi = F.max("high").over(S.trailing(keys, kp))
        x = x.withColumn("_lo", lo).withColumn("_hi", hi).withColumn(
            "stoch_k", F.when(F.col("_hi") == F.col("_lo"), F.lit(50.0))
            .otherwise(100.0 * (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
        x = x.withColumn("stoch_d", F.avg("stoch_k").over(S.trailing(keys, dp))).drop("_lo", "_hi")
    need_tr = cfg.atr_period or cfg.adx_period
    if need_tr:
        prev_close = F.lag("close").over(w)
        x = x.withColumn("tr", F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev_close),
                                          F.abs(F.col("low") - prev_close)))
    if cfg.atr_period:
        x = x.withColumn("atr", F.avg("tr").over(S.trailing(keys, cfg.atr_period)))
    if cfg.adx_period:
        p = cfg.adx_period
        up = F.col("high") - F.lag("high").over(w)
        down = F.lag("low").over(w) - F.col("low")
        x = x.withColumn("_up", up).withColumn("_down", down)
        x = x.withColumn("_pdm", F.when((F.col("_up") > F.col("_down")) & (F.col("_up") > 0), F.col("_up"))
                         .otherwise(F.lit(0.0)))
        x = x.withColumn("_mdm", F.when((F.col("_down") > F.col("_pdm")) & (F.col("_down") > 0), F.col("_down"))
                         .otherwise(F.lit(0.0)))
        x = x.withColumn("_atr_adx", F.avg("tr").over(S.trailing(keys, p)))
        for side, dm in (("plus_di", "_pdm"), ("minus_di", "_mdm")):
            x = x.withColumn(side, F.when(F.col("_atr_adx") == 0, F.lit(0.0)).otherwise(
                100.0 * F.avg(dm).over(S.trailing(keys, p)) / F.col("_atr_adx")))
        total = F.col("plus_di") + F.col("minus_di")
        x = x.withColumn("_dx", F.when(total == 0, F.lit(0.0)).otherwise(
            100.0 * F.abs(F.col("plus_di") - F.col("minus_di")) / total))
        x = x.withColumn("adx", F.avg("_dx").over(S.trailing(keys, p)))
        x = x.drop("_up", "_down", "_pdm", "_mdm", "_atr_adx", "_dx")
    steps = {}
    if cfg.obv:
        steps["_obv_step"] = F.coalesce(F.signum(F.col("close") - F.lag("close").over(w)) * F.col("volume"),
                                        F.lit(0.0))
    if cfg.vwap:
        steps["_pv"] = (F.col("high") + F.col("low") + F.col("close")) / 3.0 * F.col("volume")
    if steps:
        sums = {"obv": "_obv_step"} if cfg.obv else {}
        if cfg.vwap:
            sums.update(_cum_pv="_pv", _cum_v="volume")
        x = S.carry(x.withColumns(steps), keys, sums=sums, source=source, derive=lambda b: b.withColumns(steps))
    if cfg.vwap:
        x = x.withColumn("vwap", F.when(F.col("_cum_v") != 0, F.col("_cum_pv") / F.col("_cum_v")))
    return x.drop("_obv_step", "_pv", "_cum_pv", "_cum_v")


def compute_indicators(df: DataFrame, cfg: IndicatorConfig = FULL, keys=("ticker",), order=("ts",),
                       block_rows: int = S.BLOCK_ROWS, keep_tr: bool = False) -> DataFrame:
    """Indicator columns of ``cfg`` for every series of ``df`` (keys, order and
    OHLCV, no NULLs), one output row per input row: the input columns, then the
    indicators in ``cfg.columns()`` order.  The data is shuffled once, by
    (series, block); every later step keeps that partitioning."""
    keys = list(keys)
    base_cols = list(df.columns)
    block_rows = max(block_rows, cfg.lookback())
    halo = cfg.lookback()
    laid = S.layout(df, keys, order, halo=halo, block_rows=block_rows)
    # JVM windows first: the pandas pass gives its output new column identities,
    # so anything placed after it would need a second shuffle.
    x = _rolling(laid, keys, cfg, laid)
    if cfg.has_recurrences():
        x = _recurrences(x, keys, cfg, source=laid)
    extra = ["tr"] if keep_tr and (cfg.atr_period or cfg.adx_period) else []
    return S.owned(x).select(*base_cols, *cfg.columns(), *extra)


def indicators(df: DataFrame, preset: str = "full", config: IndicatorConfig | None = None, **kw) -> DataFrame:
    """All indicator families of a preset (``full``/``all``: 26 columns,
    ``basic``: sma_7, sma_14, ema_7, ema_14 and rsi), or of ``config``."""
    cfg = config or PRESETS[preset]
    return compute_indicators(df, cfg, **kw)


def _only(**families) -> IndicatorConfig:
    return replace(NONE, **families)


def _family(df, cfg, cols, keys=("ticker",), order=("ts",), **kw):
    return compute_indicators(df, cfg, keys, order, **kw).select(*keys, *order, *cols)


def sma(df, windows=(7, 14, 21, 50, 200), **kw):
    return _family(df, _only(sma_windows=tuple(windows)), [f"sma_{n}" for n in windows], **kw)


def ema(df, spans=(7, 14, 21, 50, 200), **kw):
    return _family(df, _only(ema_spans=tuple(spans)), [f"ema_{n}" for n in spans], **kw)


def rsi(df, period=14, **kw):
    return _family(df, _only(rsi_period=period), ["rsi"], **kw)


def macd(df, fast=12, slow=26, signal=9, **kw):
    return _family(df, _only(macd=(fast, slow, signal)), ["macd", "macd_signal", "macd_hist"], **kw)


def bollinger(df, period=20, k=2.0, **kw):
    return _family(df, _only(bollinger=(period, k)), ["bb_mid", "bb_upper", "bb_lower", "bb_width"], **kw)


def stochastic(df, k=14, d=3, **kw):
    return _family(df, _only(stochastic=(k, d)), ["stoch_k", "stoch_d"], **kw)


def atr(df, period=14, keys=("ticker",), order=("ts",), **kw):
    return compute_indicators(df, _only(atr_period=period), keys, order, keep_tr=True, **kw).select(
        *keys, *order, "tr", "atr")


def obv(df, **kw):
    return _family(df, _only(obv=True), ["obv"], **kw)


def vwap(df, **kw):
    return _family(df, _only(vwap=True), ["vwap"], **kw)


def adx(df, period=14, **kw):
    return _family(df, _only(adx_period=period), ["plus_di", "minus_di", "adx"], **kw)


def strict_moving_average(df: DataFrame, n: int = 5, value: str = "close", keys=("ticker",), order=("ts",),
                          out: str = "ma_n", block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Mean of ``value`` over this and the ``n - 1`` previous rows, NULL until
    ``n`` rows exist."""
    keys = list(keys)
    x = S.layout(df, keys, order, halo=n, block_rows=block_rows)
    w = S.trailing(keys, n)
    x = x.withColumn(out, F.when(F.count(F.lit(1)).over(w) == n, F.avg(value).over(w)))
    return S.owned(x)

