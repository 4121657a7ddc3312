"""Model jobs: sentiment scoring, boosted-tree and ARIMA forecasts, and rolling
sequence-model forecasts, each spread over articles or series.

No pretrained language or sequence network ships with this library.  Scoring
takes a function that loads a model with ``predict(texts) -> DataFrame[label, confidence]``;
the default ``LexiconSentimentModel`` is a small deterministic finance-word
classifier.  Forecast jobs train their models on the data with Spark MLlib.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quantlake.operators.cleaning import strip
from quantlake.session import cut_lineage

# Words that usually signal good or bad news for a market or company.
POSITIVE_WORDS = ("gain", "gains", "rally", "rallies", "rebound", "growth", "profit", "profits", "upgrade",
                  "beat", "beats", "surge", "surges", "record", "approve", "approval", "buyback", "dividend",
                  "bullish", "strong", "rise", "rises", "up", "boost", "recovery", "outperform", "tăng")
NEGATIVE_WORDS = ("loss", "losses", "slump", "selloff", "sell-off", "hack", "delisting", "probe", "cut", "cuts",
                  "downgrade", "miss", "misses", "fall", "falls", "drop", "drops", "crash", "bearish", "weak",
                  "lawsuit", "fraud", "default", "inflation", "pause", "giảm", "risk")

_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*", re.UNICODE)


@dataclass(frozen=True)
class LexiconSentimentModel:
    """Counts positive and negative finance words; the class is the larger
    side (neutral on a tie) and the confidence a softmax over (positive,
    negative, neutral) evidence with a neutral prior of 1."""

    positive: frozenset = frozenset(POSITIVE_WORDS)
    negative: frozenset = frozenset(NEGATIVE_WORDS)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        labels, confs = [], []
        for t in texts.fillna("").tolist():
            words = _WORD.findall(t.lower())
            p = sum(w in self.positive for w in words)
            n = sum(w in self.negative for w in words)
            logits = np.array([p, n, 1.0], dtype=float)
            probs = np.exp(logits - logits.max())
            probs /= probs.sum()
            k = 0 if p > n and p > 0 else 1 if n > p and n > 0 else 2
            labels.append(("positive", "negative", "neutral")[k])
            confs.append(float(probs[k]))
        return pd.DataFrame({"label": labels, "confidence": confs})


PREDICTION = "label string, confidence double, seconds double"


@cache
def loaded_model(load: Callable[[], object]) -> object:
    """The model that ``load`` returns, loaded once in each Python worker."""
    return load()


def score_sentiment(df: DataFrame, text_col: str, load_model: Callable[[], object] = LexiconSentimentModel,
                    batch_size: int = 256) -> DataFrame:
    """Add ``sentiment_label`` (upper case), ``sentiment_score`` (+confidence
    for positive, -confidence for negative, 0 otherwise, to 4 places) and
    ``scoring_seconds``, the time the model took for the text.  Blank text scores 0
    and NEUTRAL.

    ``load_model`` is called where the texts are, so a large model need not travel
    with the job; the model gets ``batch_size`` texts at a time."""
    @pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = loaded_model(load_model)
        for texts in batches:
            scored = []
            for i in range(0, max(len(texts), 1), batch_size):
                some, began = texts.iloc[i:i + batch_size], time.perf_counter()
                found = model.predict(some)
                scored.append(found.assign(seconds=max(time.perf_counter() - began, 1e-9) / max(len(some), 1)))
            yield pd.concat(scored, ignore_index=True)

    blank = F.coalesce(strip(F.col(text_col)) == "", F.lit(True))
    x = df.withColumn("_p", predict(F.col(text_col)))
    label = F.lower(F.col("_p.label"))
    signed = (F.when(label == "positive", F.col("_p.confidence"))
              .when(label == "negative", -F.col("_p.confidence")).otherwise(F.lit(0.0)))
    return (x.withColumn("sentiment_score", F.when(blank, F.lit(0.0)).otherwise(F.round(signed, 4)))
            .withColumn("sentiment_label", F.when(blank, F.lit("NEUTRAL")).otherwise(F.upper(F.col("_p.label"))))
            .withColumn("confidence", F.when(blank, F.lit(None).cast("double")).otherwise(F.col("_p.confidence")))
            .withColumn("scoring_seconds", F.col("_p.seconds")).drop("_p"))


# ---- boosted trees -------------------------------------------------------------------

def fit_gbt(train: DataFrame, feature_cols: Sequence[str], label: str = "label", max_depth: int = 6,
            rounds: int = 100, rate: float = 0.1, seed: int = 42) -> PipelineModel:
    """Squared-error boosted trees over the pooled rows of every series."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_features", handleInvalid="error")
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction", maxDepth=max_depth,
                       maxIter=rounds, stepSize=rate, seed=seed, lossType="squared")
    return Pipeline(stages=[assembler, gbt]).fit(train)


def errors_by_round(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Mean squared error on the rows of ``df`` after each boosting round; none
    without rows."""
    assembler, trees = model.stages
    rows = assembler.transform(df)
    errors = [] if rows.isEmpty() else trees.evaluateEachIteration(rows, "squared")
    return df.sparkSession.createDataFrame(list(enumerate(errors, 1)), "round int, mse double")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop("_features")


def forecast_recursive(model: PipelineModel, latest: DataFrame, feature_cols: Sequence[str], horizon: int = 7,
                       target: str = "close", keys=("ticker",)) -> DataFrame:
    """``horizon`` steps per series from its latest feature row: each step's
    prediction replaces the target feature for the next; every other feature
    stays frozen.  Horizons of 7, 14 or 30 steps are allowed."""
    if horizon not in (7, 14, 30):
        raise ValueError("horizon must be 7, 14 or 30")
    cur = cut_lineage(latest.select(*keys, *feature_cols))
    steps = []
    for s in range(1, horizon + 1):
        # Each step is stored before the next one reads it, so the plan stays one step deep.
        scored = cut_lineage(predict(model, cur))
        steps.append(scored.select(*keys, F.lit(s).alias("step"), F.col("prediction")))
        cur = scored.withColumn(target, F.col("prediction")).drop("prediction")
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def naive_forecasts(series: DataFrame, horizon: int = 7, keys=("ticker",)) -> DataFrame:
    """The last close repeated ``horizon`` times per series (the naive model)."""
    last = series.groupBy(*keys).agg(F.max_by("close", "ts").alias("prediction"))
    return last.select(*keys, F.lit("naive").alias("model"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias(
        "step"), "prediction")


# ---- ARIMA ---------------------------------------------------------------------------

# A pure cycle has roots on the unit circle; rounding may put them just outside.
UNIT_ROOT_TOLERANCE = 1e-6


def _lagmat(x: np.ndarray, lags: int) -> np.ndarray:
    n = len(x)
    return np.column_stack([x[lags - i - 1:n - i - 1] for i in range(lags)]) if lags else np.empty((n - lags, 0))


def fit_arma_hr(d: np.ndarray, p: int, q: int):
    """Hannan-Rissanen estimate of an ARMA(p, q) with constant: a long AR fit
    gives residuals, then least squares on lagged values and residuals."""
    n = len(d)
    m = max(p + q + 2, min(20, n // 4))
    if n < m + max(p, q) + 10:
        raise ValueError("series too short")
    X = np.column_stack([np.ones(n - m), _lagmat(d, m)])
    beta, *_ = np.linalg.lstsq(X, d[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = d[m:] - X @ beta
    k = max(p, q)
    rows = np.arange(m + k, n)
    cols = [np.ones(len(rows))] + [d[rows - i] for i in range(1, p + 1)] + [e[rows - j] for j in range(1, q + 1)]
    Z = np.column_stack(cols)
    coef, *_ = np.linalg.lstsq(Z, d[rows], rcond=None)
    resid = np.zeros(n)
    resid[rows] = d[rows] - Z @ coef
    if not np.all(np.isfinite(coef)):
        raise ValueError("fit did not converge")
    if p and np.abs(np.roots([1.0, *-coef[1:1 + p]])).max(initial=0.0) > 1.0 + UNIT_ROOT_TOLERANCE:
        raise ValueError("fit is not stationary")
    return coef, resid


def arima_forecast(y: np.ndarray, order=(2, 1, 2), horizon: int = 1) -> np.ndarray:
    """Multi-step forecast of an ARIMA(p, 1, q) fitted to ``y`` from its end."""
    p, _, q = order
    d = np.diff(y)
    coef, e = fit_arma_hr(d, p, q)
    c, phi, theta = coef[0], coef[1:1 + p], coef[1 + p:]
    hist_d, hist_e = list(d), list(e)
    out, level = [], y[-1]
    for _ in range(horizon):
        nxt = c + sum(phi[i] * hist_d[-1 - i] for i in range(p)) + sum(theta[j] * hist_e[-1 - j] for j in range(q))
        hist_d.append(nxt)
        hist_e.append(0.0)
        level = level + nxt
        out.append(level)
    out = np.array(out)
    if not np.all(np.isfinite(out)):
        raise ValueError("forecast is not finite")
    return out


ARIMA_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("step", T.IntegerType()), T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("order", T.StringType()),
    T.StructField("status", T.StringType())])


def forecast_arima(split_series: DataFrame, order=(2, 1, 2), fallback=(1, 1, 1), horizon: int | None = None,
                   target: str = "close") -> DataFrame:
    """Per series: fit on the train and val rows, forecast the whole test span
    (or ``horizon`` steps) from the end of val.  A failed fit retries
    ``fallback``; a series where both fail reports status ``failed``."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        hist = pdf[pdf["split"] != "test"][target].to_numpy(dtype=float)
        test = pdf[pdf["split"] == "test"]
        n = len(test) if horizon is None else horizon
        used, status, pred = None, "failed", np.full(n, np.nan)
        for o in (order, fallback):
            try:
                pred = arima_forecast(hist, o, n)
                used, status = o, "ok" if o == order else "fallback"
                break
            except (ValueError, np.linalg.LinAlgError):
                continue
        ts = list(test["ts"])[:n] + [None] * max(0, n - len(test))
        actual = list(test[target].astype(float))[:n] + [None] * max(0, n - len(test))
        return pd.DataFrame({"ticker": [pdf["ticker"].iloc[0]] * n, "ts": ts, "step": list(range(1, n + 1)),
                             "actual": actual, "predicted": [None if np.isnan(v) else float(v) for v in pred],
                             "order": [str(tuple(used)) if used else None] * n, "status": [status] * n})

    return split_series.select("ticker", "ts", "split", target).groupBy("ticker").applyInPandas(fit, ARIMA_SCHEMA)


# ---- sequence model ------------------------------------------------------------------

@dataclass(frozen=True)
class LinearSequenceModel:
    """A linear map from a flattened window (seq_len x features) to the next close."""

    coef: tuple
    intercept: float
    seq_len: int
    n_features: int

    def predict(self, windows: np.ndarray) -> np.ndarray:
        flat = windows.reshape(len(windows), self.seq_len * self.n_features)
        return flat @ np.asarray(self.coef) + self.intercept


def fit_sequence_model(windows: DataFrame, seq_len: int, n_features: int, reg: float = 1e-3) -> LinearSequenceModel:
    """Ridge regression of the label on the flattened window, pooled over series."""
    flat = windows.select(F.flatten("window").alias("x"), "label")
    cols = [F.col("x")[i].alias(f"x{i}") for i in range(seq_len * n_features)]
    data = VectorAssembler(inputCols=[f"x{i}" for i in range(seq_len * n_features)], outputCol="v").transform(
        flat.select(*cols, "label"))
    lr = LinearRegression(featuresCol="v", labelCol="label", regParam=reg, elasticNetParam=0.0, solver="normal",
                          standardization=True)
    m = lr.fit(data)
    return LinearSequenceModel(tuple(float(c) for c in m.coefficients), float(m.intercept), seq_len, n_features)


SEQ_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("step", T.IntegerType()),
                           T.StructField("prediction", T.DoubleType())])


def forecast_sequence(latest_windows: DataFrame, model: LinearSequenceModel, horizon: int = 7,
                      target_index: int = 0) -> DataFrame:
    """Roll each series' latest window forward ``horizon`` steps: predict, drop
    the oldest row, append a copy of the newest row with the target replaced
    by the prediction.  Runs batch-wise in Arrow over all series."""
    def roll(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            w = np.stack([np.stack(list(x)) for x in pdf["window"]]).astype(float)
            tickers, steps, preds = [], [], []
            for s in range(1, horizon + 1):
                p = model.predict(w)
                tickers += list(pdf["ticker"])
                steps += [s] * len(pdf)
                preds += [float(v) for v in p]
                nxt = w[:, -1, :].copy()
                nxt[:, target_index] = p
                w = np.concatenate([w[:, 1:, :], nxt[:, None, :]], axis=1)
            yield pd.DataFrame({"ticker": tickers, "step": steps, "prediction": preds})

    return latest_windows.select("ticker", "window").mapInPandas(roll, SEQ_SCHEMA)
