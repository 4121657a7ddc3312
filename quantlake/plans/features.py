"""Feature tables and training sets for forecasting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quantlake.operators import prep
from quantlake.operators.indicators import FULL, IndicatorConfig, compute_indicators
from quantlake.operators.sentiment import daily_sentiment, join_sentiment
from quantlake.session import cut_lineage
from quantlake.sources.bars import OHLCV


@dataclass(frozen=True)
class PreprocessConfig:
    sparse_threshold: float = 0.3
    fill: str = "ffill"
    outliers: str | None = "iqr"
    iqr_k: float = 1.5
    zscore: float = 3.0
    train: float = 0.7
    val: float = 0.15
    scaler: str = "minmax"
    scaler_fit_on: str = "train"


def build_features(series: DataFrame, config: IndicatorConfig = FULL) -> DataFrame:
    """Full indicators per series, then rows with any NULL removed (so every
    series loses at least its first row, where the Bollinger band is NULL)."""
    return compute_indicators(series, config).dropna()


@dataclass
class Preprocessed:
    data: DataFrame
    profile: DataFrame
    scaler: DataFrame
    sizes: DataFrame


def preprocess(bars: DataFrame, config: PreprocessConfig = PreprocessConfig(), cols=OHLCV) -> Preprocessed:
    """Per series, in order: profile (side output), drop sparse rows, fill,
    clip outliers fitted on all remaining rows, split, fit the scaler on the
    training rows and scale.  Columns outside ``cols`` keep their units."""
    profile = prep.profile_columns(bars, cols)
    x = prep.drop_sparse_rows(bars, config.sparse_threshold, ("ts", *cols))
    x = cut_lineage(prep.fill_missing(x, cols, config.fill))
    if config.outliers == "iqr":
        x = prep.clip_outliers_iqr(x, cols, config.iqr_k)
    elif config.outliers == "zscore":
        x = prep.clip_outliers_zscore(x, cols, config.zscore)
    positions = prep.time_split(x.select("ticker", "ts"), config.train, config.val).select("ticker", "ts", "split")
    x = cut_lineage(x.join(positions, ["ticker", "ts"]))
    scaler = prep.fit_scaler(x, cols, config.scaler, config.scaler_fit_on)
    scaled = prep.apply_scaler(x, scaler, cols)
    return Preprocessed(scaled, profile, scaler, prep.split_sizes(x))


@dataclass
class TrainingSet:
    data: DataFrame
    too_short: DataFrame
    scaler: DataFrame
    sizes: DataFrame


def sentiment_features(series: DataFrame, facts: DataFrame, lag_days: int = 0) -> DataFrame:
    """OHLCV, the day's mean sentiment and full indicators per series, in raw
    units, without rows that hold a NULL."""
    with_sentiment = join_sentiment(series, daily_sentiment(facts), lag_days)
    return compute_indicators(with_sentiment.select("ticker", "ts", *OHLCV, "sentiment_score"), FULL).dropna()


def build_training_set(series: DataFrame, facts: DataFrame, min_rows: int = 10,
                       config: PreprocessConfig = PreprocessConfig(), lag_days: int = 0) -> TrainingSet:
    """Sentiment join, full indicators, NULL drop, length check, then the
    preprocessing chain on open, high, low, close and volume.  Indicators and
    the sentiment score keep raw units."""
    features = cut_lineage(sentiment_features(series, facts, lag_days))
    kept, too_short = prep.long_enough(features, min_rows)
    done = preprocess(kept, config)
    cols = ["ticker", "ts", "split", *OHLCV, "sentiment_score", *FULL.columns()]
    return TrainingSet(done.data.select(*cols), too_short, done.scaler, done.sizes)


def feature_columns(df: DataFrame, target: str = "close", exclude=()) -> list[str]:
    """Every numeric column except keys, time, split and OHLCV, with the target
    first: the model inputs."""
    skip = {"ticker", "ts", "split", "symbol_id", *OHLCV, *exclude}
    numeric = [f.name for f in df.schema.fields
               if f.name not in skip and f.dataType.typeName() in ("double", "float", "long", "integer")]
    return [target, *numeric]
