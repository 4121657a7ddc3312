"""Entry points: each job reads the input tables of a data folder and returns
its result as a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet file
or folder per input table (``bar_feed.parquet``, ``ohlcv_daily.parquet``...).
Jobs that must also persist a table (features, splits, scalers, curves, run
records, extracts) write it under a fresh folder of the session's checkpoint
root and return the result read back from storage, which also cuts the lineage
of long plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import (allocation, backtest, cleaning, forecast, indicators, market, portfolio, prep, sentiment,
                                 simulation, text_model, walk_forward)
from quantlake.operators import series as S
from quantlake.operators.models import (LexiconSentimentModel, errors_by_round, fit_gbt, fit_sequence_model, forecast_arima, forecast_recursive,
                                        forecast_sequence, predict, score_sentiment)
from quantlake.plans import features
from quantlake.session import use_utc, work_path
from quantlake.sources import bars as bar_sources
from quantlake.sources import news as news_sources
from quantlake.sources.bars import OHLCV
from quantlake.sources.sinks import record_runs, write_dated, write_splits, write_table
from quantlake.sources.tables import path_exists, read_present, read_splits, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def daily_series_of(spark, data_dir) -> DataFrame:
    """The daily series: one clean row per (ticker, ts) without NULL values."""
    return bar_sources.daily_series(_t(spark, data_dir, "ohlcv_daily"))


_daily = daily_series_of


def _persist(spark: SparkSession, df: DataFrame, name: str, **kw) -> DataFrame:
    path = work_path(spark, name)
    write_table(df, path, **kw)
    return spark.read.parquet(path)


# ---- bars: sources, cleaning, store ------------------------------------------------

def load_daily_bars_job(spark, data_dir):
    return bar_sources.load_daily_bars(read_present(spark, data_dir, "ohlcv_daily"))


def quotes_to_bars_job(spark, data_dir):
    quotes = _t(spark, data_dir, "ohlcv_daily").filter(F.col("source") == "YAHOO")
    return bar_sources.quotes_to_bars(quotes)


def klines_to_bars_job(spark, data_dir):
    return bar_sources.klines_to_bars(_t(spark, data_dir, "kline_responses"))


def decode_ticks_job(spark, data_dir):
    return bar_sources.decode_ticks(_t(spark, data_dir, "tick_messages"))


def clean_bar_messages_job(spark, data_dir):
    """Every message cleaned; rejected ones are also stored in a quarantine table."""
    cleaned = _persist(spark, cleaning.clean_bar_messages(_t(spark, data_dir, "bar_feed")), "clean_bars")
    _persist(spark, cleaning.rejected_bars(cleaned), "rejected_bars")
    return cleaned


def stored_bars(spark, data_dir) -> DataFrame:
    """The stored bar table after ingesting the whole feed: per (ticker, ts,
    source) the first arriving good bar of a known provider."""
    good = cleaning.good_bars(cleaning.clean_bar_messages(_t(spark, data_dir, "bar_feed")))
    return market.append_new_bars(None, good)


def register_symbols_job(spark, data_dir, path: str | None = None):
    """Adds unseen tickers to the symbol table stored at ``path`` (default: a new
    one), which starts as a copy of the input table."""
    path = path or work_path(spark, "symbols")
    if not path_exists(spark, path):
        _t(spark, data_dir, "symbols").write.parquet(path)
    stored = spark.read.parquet(path)
    good = cleaning.good_bars(cleaning.clean_bar_messages(_t(spark, data_dir, "bar_feed")))
    registered = _persist(spark, market.register_symbols(stored, good), "registered_symbols")
    new = registered.filter("is_new").withColumn("created_at", F.current_timestamp())
    new.select(*stored.columns).write.mode("append").parquet(path)
    return registered


def list_symbols_job(spark, data_dir):
    return market.list_symbols(_t(spark, data_dir, "symbols"))


def bars_for_symbols_job(spark, data_dir):
    return market.bars_for_symbols(load_daily_bars_job(spark, data_dir), _t(spark, data_dir, "symbols"))


def latest_bars_job(spark, data_dir):
    ticks = bar_sources.decode_ticks(_t(spark, data_dir, "tick_messages"))
    return market.latest_bars(stored_bars(spark, data_dir), ticks)


def bar_history_job(spark, data_dir):
    return market.bar_history(_daily(spark, data_dir))


def symbol_stats_job(spark, data_dir):
    return market.symbol_stats(_daily(spark, data_dir))


def resample_bars_job(spark, data_dir):
    return market.resample_bars(stored_bars(spark, data_dir))


def check_constraints_job(spark, data_dir):
    return market.check_constraints(_t(spark, data_dir, "sentiment_scores"), _t(spark, data_dir, "symbols"))


def market_movers_job(spark, data_dir):
    return market.market_movers(load_daily_bars_job(spark, data_dir))


def export_price_snapshot_job(spark, data_dir, run_date: str = "2025-01-01", path: str | None = None):
    """The extract of ``run_date``, stored under ``path`` (default: a new folder)
    beside those of other dates; a rerun replaces only its own date."""
    snap = market.price_snapshot(load_daily_bars_job(spark, data_dir), _t(spark, data_dir, "symbols"), run_date)
    path = path or work_path(spark, "price_snapshot")
    write_dated(snap, path)
    return spark.read.parquet(path).filter(F.col("run_date") == F.lit(run_date).cast("date")).select(
        "symbol", "timestamp", "price", "ma5", "run_date")


def approx_profile_columns_job(spark, data_dir):
    return prep.approx_profile_columns(stored_bars(spark, data_dir))


# ---- indicators ------------------------------------------------------------------

def technical_indicators_job(spark, data_dir):
    return indicators.indicators(_daily(spark, data_dir).drop("source"), "full")


def sma_job(spark, data_dir):
    return indicators.sma(_daily(spark, data_dir))


def ema_job(spark, data_dir):
    return indicators.ema(_daily(spark, data_dir))


def rsi_job(spark, data_dir):
    return indicators.rsi(_daily(spark, data_dir))


def macd_job(spark, data_dir):
    return indicators.macd(_daily(spark, data_dir))


def bollinger_job(spark, data_dir):
    return indicators.bollinger(_daily(spark, data_dir))


def stochastic_job(spark, data_dir):
    return indicators.stochastic(_daily(spark, data_dir))


def atr_job(spark, data_dir):
    return indicators.atr(_daily(spark, data_dir))


def obv_job(spark, data_dir):
    return indicators.obv(_daily(spark, data_dir))


def vwap_job(spark, data_dir):
    return indicators.vwap(_daily(spark, data_dir))


def adx_job(spark, data_dir):
    return indicators.adx(_daily(spark, data_dir))


def strict_moving_average_job(spark, data_dir):
    return indicators.strict_moving_average(_daily(spark, data_dir).select("ticker", "ts", "close"), n=5)


def simple_returns_job(spark, data_dir):
    return forecast.simple_returns(_daily(spark, data_dir).select("ticker", "ts", "close"))


def build_features_job(spark, data_dir):
    return _persist(spark, features.build_features(_daily(spark, data_dir).drop("source")), "features")


# ---- preparation -------------------------------------------------------------------

def fill_missing_job(spark, data_dir):
    return prep.fill_missing(load_daily_bars_job(spark, data_dir).drop("source"))


def interpolate_missing_job(spark, data_dir):
    return prep.interpolate_missing(load_daily_bars_job(spark, data_dir).drop("source"))


def drop_sparse_rows_job(spark, data_dir):
    return prep.drop_sparse_rows(load_daily_bars_job(spark, data_dir).drop("source"))


def require_history_job(spark, data_dir):
    return prep.require_history(_daily(spark, data_dir), 50)


def time_split_job(spark, data_dir):
    return prep.time_split(_daily(spark, data_dir).select("ticker", "ts", "close")).select(
        "ticker", "ts", "split", "pos", "close")


def profile_columns_job(spark, data_dir):
    return prep.profile_columns(load_daily_bars_job(spark, data_dir))


def correlation_matrix_job(spark, data_dir):
    return prep.correlation_matrix(load_daily_bars_job(spark, data_dir))


def histogram_job(spark, data_dir):
    return prep.histogram(load_daily_bars_job(spark, data_dir))


def clip_outliers_iqr_job(spark, data_dir):
    return prep.clip_outliers_iqr(load_daily_bars_job(spark, data_dir).drop("source"))


def clip_outliers_zscore_job(spark, data_dir):
    return prep.clip_outliers_zscore(load_daily_bars_job(spark, data_dir).drop("source"))


def _split_bars(spark, data_dir) -> DataFrame:
    daily = _daily(spark, data_dir)
    split = prep.time_split(daily.select("ticker", "ts")).select("ticker", "ts", "split")
    return daily.join(split, ["ticker", "ts"]).select("ticker", "ts", "split", *OHLCV)


def fit_scaler_job(spark, data_dir):
    bars = _split_bars(spark, data_dir)
    minmax, standard, robust = (prep.fit_scaler(bars, kind=kind, fit_on="train") for kind in prep.SCALER_KINDS)
    return _persist(spark, minmax.union(standard).union(robust), "scaler")


def apply_scaler_job(spark, data_dir):
    x = _split_bars(spark, data_dir)
    return prep.apply_scaler(x, prep.fit_scaler(x, kind="minmax", fit_on="train"))


def preprocess_job(spark, data_dir):
    done = features.preprocess(load_daily_bars_job(spark, data_dir).drop("source"))
    _persist(spark, done.profile, "profile")
    _persist(spark, done.scaler, "scaler")
    _persist(spark, done.sizes, "split_sizes")
    return done.data.select("ticker", "ts", "split", *OHLCV)


# ---- sentiment ---------------------------------------------------------------------

def _facts(spark, data_dir) -> DataFrame:
    return sentiment.sentiment_facts(_t(spark, data_dir, "sentiment_scores"), _t(spark, data_dir, "symbols"))


def daily_sentiment_job(spark, data_dir):
    return sentiment.daily_sentiment(_facts(spark, data_dir))


def join_sentiment_job(spark, data_dir):
    daily = _daily(spark, data_dir).select("ticker", "ts", "close")
    return sentiment.join_sentiment(daily, sentiment.daily_sentiment(_facts(spark, data_dir)))


def label_counts_job(spark, data_dir):
    return sentiment.label_counts(_facts(spark, data_dir)).withColumnRenamed("ticker", "symbol")


def running_daily_sentiment_batch(spark, data_dir) -> DataFrame:
    return sentiment.running_daily_sentiment(_facts(spark, data_dir))


def current_sentiment_job(spark, data_dir):
    return sentiment.current_sentiment(running_daily_sentiment_batch(spark, data_dir))


def sentiment_history_job(spark, data_dir):
    return sentiment.sentiment_history(running_daily_sentiment_batch(spark, data_dir))


def news_feed_view_job(spark, data_dir):
    updates = running_daily_sentiment_batch(spark, data_dir)
    as_of = updates.agg(F.max("ts")).scalar()
    return sentiment.news_feed_view(sentiment.sentiment_history(updates), None, as_of)


def sentiment_gauge_job(spark, data_dir):
    return sentiment.sentiment_gauge(current_sentiment_job(spark, data_dir))


def market_overview_job(spark, data_dir):
    return sentiment.market_overview(latest_bars_job(spark, data_dir), current_sentiment_job(spark, data_dir))


# ---- news --------------------------------------------------------------------------

def normalize_news_messages_job(spark, data_dir):
    return news_sources.normalize_news_messages(_t(spark, data_dir, "news_messages"))


def filter_fresh_news_job(spark, data_dir):
    norm = news_sources.normalize_news_messages(_t(spark, data_dir, "news_messages"), keep_raw_time=True)
    return news_sources.filter_fresh(norm).drop("_raw_ts")


def prepare_text_job(spark, data_dir):
    return news_sources.prepare_text(normalize_news_messages_job(spark, data_dir)).select(
        "id", "arrival_ts", "batch_text", "stream_text")


def tag_symbols_job(spark, data_dir):
    return news_sources.tag_symbols(normalize_news_messages_job(spark, data_dir))


def articles_from_api_job(spark, data_dir):
    return news_sources.articles_from_api(_t(spark, data_dir, "api_articles"))


def articles_from_rss_job(spark, data_dir):
    return news_sources.articles_from_rss(_t(spark, data_dir, "feed_entries")).drop("entry_pos")


def news_batch_job(spark, data_dir):
    batch = news_sources.news_batch(_t(spark, data_dir, "api_articles"), _t(spark, data_dir, "feed_entries"))
    path = work_path(spark, "news_batch")
    batch.repartition(1).write.json(path)  # one file, but many tasks prepare it
    return batch


# ---- backtests and forecasts ---------------------------------------------------------

def crossover_signals_job(spark, data_dir):
    return backtest.crossover_signals(_daily(spark, data_dir))


def equity_curve_job(spark, data_dir):
    return backtest.equity_curve(_daily(spark, data_dir))


def run_backtests_job(spark, data_dir):
    curves = backtest.equity_curves(_daily(spark, data_dir))
    path = work_path(spark, "equity_curves")
    curves.write.mode("overwrite").partitionBy("short", "long").parquet(path)
    stored = spark.read.parquet(path)
    return backtest.backtest_summary(stored).select(
        "ticker", F.col("short").cast("int").alias("short"), F.col("long").cast("int").alias("long"),
        "total_return", "sharpe", "max_drawdown", "win_rate")


def forecast_metrics_job(spark, data_dir):
    daily = _daily(spark, data_dir).select("ticker", "ts", "close")
    x = S.layout(daily, ["ticker"], ["ts"], halo=1)
    x = S.owned(x.withColumn("predicted", F.lag("close").over(S.ordered(["ticker"]))))
    return forecast.forecast_metrics(x.withColumnRenamed("close", "actual"))


def training_set(spark, data_dir) -> features.TrainingSet:
    return features.build_training_set(_daily(spark, data_dir), _facts(spark, data_dir))


def build_training_set_job(spark, data_dir):
    ts = training_set(spark, data_dir)
    root = work_path(spark, "training_set")
    write_splits(ts.data, f"{root}/splits/parquet")
    write_table(ts.scaler, f"{root}/scaler")
    write_table(ts.too_short, f"{root}/too_short")
    write_table(ts.sizes, f"{root}/split_sizes")
    return read_splits(spark, f"{root}/splits")


def read_splits_job(spark, data_dir, tickers=None, kind: str = "parquet"):
    """Saves the training set's splits as Parquet or CSV and loads them."""
    root = work_path(spark, "saved_splits")
    write_splits(build_training_set_job(spark, data_dir), f"{root}/{kind}", kind)
    return read_splits(spark, root, tickers)


def evaluate_baselines_job(spark, data_dir):
    return forecast.evaluate_baselines(build_training_set_job(spark, data_dir))


def record_runs_job(spark, data_dir, path: str | None = None):
    """Appends this run's records to the runs table at ``path`` (default: a new
    one) and returns the whole table."""
    path = path or work_path(spark, "runs")
    record_runs(evaluate_baselines_job(spark, data_dir), path)
    return spark.read.parquet(path)


def next_step_label_job(spark, data_dir):
    feats = build_features_job(spark, data_dir)
    split = prep.time_split(feats.select("ticker", "ts")).select("ticker", "ts", "split")
    x = feats.select("ticker", "ts", "close").join(split, ["ticker", "ts"])
    return forecast.next_step_label(x).select("ticker", "ts", "split", "close", "label")


def assemble_features_job(spark, data_dir):
    feats = build_features_job(spark, data_dir)
    return forecast.assemble_features(feats, indicators.FULL.columns())


def sequence_windows_job(spark, data_dir):
    feats = build_features_job(spark, data_dir)
    split = prep.time_split(feats.select("ticker", "ts")).select("ticker", "ts", "split")
    x = forecast.assemble_features(feats, indicators.FULL.columns()).join(split, ["ticker", "ts"])
    return forecast.sequence_windows(x, 21)


# ---- portfolios --------------------------------------------------------------------

def portfolio_holdings_job(spark, data_dir):
    return portfolio.portfolio_holdings(_t(spark, data_dir, "portfolios"), _t(spark, data_dir, "positions"))


def aligned_prices(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    closes = load_daily_bars_job(spark, data_dir).filter(F.col("close").isNotNull()).select("ticker", "ts", "close")
    portfolios = _t(spark, data_dir, "portfolios").select("portfolio_id")
    positions = _t(spark, data_dir, "positions").join(portfolios, "portfolio_id", "left_semi")
    return portfolio.align_prices(closes, portfolio.portfolio_members(positions))


def align_prices_job(spark, data_dir):
    aligned, skipped = aligned_prices(spark, data_dir)
    _persist(spark, skipped, "skipped_members")
    return aligned


def expected_returns_job(spark, data_dir):
    return portfolio.expected_returns(aligned_prices(spark, data_dir)[0])


def return_covariance_job(spark, data_dir):
    aligned = _persist(spark, aligned_prices(spark, data_dir)[0], "aligned_prices")
    return portfolio.return_covariance(portfolio.member_returns(aligned))


def optimize_portfolios_job(spark, data_dir, rf: float = 0.02):
    aligned = _persist(spark, aligned_prices(spark, data_dir)[0], "aligned_prices")
    mu = portfolio.expected_returns(aligned)
    cov = portfolio.return_covariance(portfolio.member_returns(aligned))
    return portfolio.optimize_portfolios(mu, cov, rf)


def portfolio_risk_job(spark, data_dir):
    aligned = _persist(spark, aligned_prices(spark, data_dir)[0], "aligned_prices")
    mu = portfolio.expected_returns(aligned)
    returns = portfolio.member_returns(aligned)
    weights = portfolio.optimize_portfolios(mu, portfolio.return_covariance(returns))
    return portfolio.portfolio_risk(returns, weights)


def _moments(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Aligned prices and member returns, both stored, mean returns and covariances."""
    aligned = _persist(spark, aligned_prices(spark, data_dir)[0], "aligned_prices")
    returns = _persist(spark, portfolio.member_returns(aligned), "member_returns")
    return aligned, returns, portfolio.expected_returns(aligned), portfolio.return_covariance(returns)


def efficient_frontier_job(spark, data_dir, points: int = 7):
    _, _, mu, cov = _moments(spark, data_dir)
    return allocation.efficient_frontier(mu, cov, points)


def rebalance_portfolios_job(spark, data_dir, path: str | None = None):
    """Trades towards the best weights; return and risk of the current and the
    suggested weights are stored at ``path`` (default: a new folder)."""
    _, returns, mu, cov = _moments(spark, data_dir)
    positions = _t(spark, data_dir, "positions").join(_t(spark, data_dir, "portfolios"), "portfolio_id", "left_semi")
    trades = _persist(spark, allocation.rebalance_portfolios(
        positions, load_daily_bars_job(spark, data_dir), portfolio.optimize_portfolios(mu, cov)), "trades")
    weights = trades.select("portfolio_id", "ticker", F.col("current_weight").alias("current"),
                            F.col("suggested_weight").alias("suggested")).unpivot(
        ["portfolio_id", "ticker"], ["current", "suggested"], "kind", "weight")
    write_table(allocation.weighted_figures(returns, mu, weights), path or work_path(spark, "allocation_figures"))
    return trades


def backtest_portfolios_job(spark, data_dir, path: str | None = None):
    """Value of every portfolio when its weights are chosen anew each month from past
    prices.  The weights and the summary are stored under ``path`` (default: a new folder)."""
    path = path or work_path(spark, "portfolio_backtest")
    aligned, returns, _, _ = _moments(spark, data_dir)
    write_table(allocation.monthly_weights(aligned, returns), f"{path}/weights")
    curves = _persist(spark, allocation.backtest_portfolios(aligned, returns, spark.read.parquet(f"{path}/weights")), "curves")
    write_table(allocation.backtest_figures(curves), f"{path}/summary")
    return curves.drop("drawdown")


def simulate_portfolios_job(spark, data_dir, horizon: int = 30, paths: int = 10_000, seed: int = 42):
    """Range of every portfolio's value after ``horizon`` days."""
    aligned = _persist(spark, aligned_prices(spark, data_dir)[0], "aligned_prices")
    values = allocation.holding_values(_t(spark, data_dir, "positions"), load_daily_bars_job(spark, data_dir))
    return simulation.simulate_portfolios(aligned, values, horizon, paths, seed)


def running_daily_sentiment_job(spark, data_dir):
    return running_daily_sentiment_batch(spark, data_dir)


# ---- models --------------------------------------------------------------------------

def train_sentiment_model_job(spark, data_dir, path: str | None = None):
    """Learn sentiment from stored labelled articles and predict the latest 15% of them.

    Writes under ``path`` the model (for ``model_path`` of the scoring jobs), its accuracy
    beside that of always predicting the commonest label, and precision and recall."""
    root = path or work_path(spark, "sentiment_model")
    facts = text_model.labelled_snippets(_t(spark, data_dir, "sentiment_scores")).withColumn("series", F.lit("all"))
    split = prep.time_split(facts, keys=["series"], order=["ts", "sentiment_id"])
    split = _persist(spark, split.select("sentiment_id", "ts", "actual", "text_snippet", "split"), "snippets")
    train, val, test = (split.where(F.col("split") == x) for x in ("train", "val", "test"))
    write_table(text_model.fit_text_model(train, val, "text_snippet", "actual"), f"{root}/model")
    write_table(text_model.predict_labels(test, text_model.load_text_model(spark, f"{root}/model")), f"{root}/test")
    predicted = spark.read.parquet(f"{root}/test")
    write_table(text_model.accuracy(predicted, train), f"{root}/accuracy")
    write_table(text_model.precision_recall(predicted), f"{root}/labels")
    return predicted


def _sentiment_model(spark, model_path: str | None):
    """The trained model saved at ``model_path``, or the word lists."""
    return text_model.load_text_model(spark, model_path) if model_path else LexiconSentimentModel


def score_sentiment_job(spark, data_dir, model_path: str | None = None):
    texts = news_sources.prepare_text(normalize_news_messages_job(spark, data_dir))
    return score_sentiment(texts, "batch_text", _sentiment_model(spark, model_path)).select("id", "symbol", "batch_text", "sentiment_score",
                                                        "sentiment_label", "confidence")


def batch_sentiment_scoring_job(spark, data_dir, model_path: str | None = None):
    batch = news_sources.news_batch(_t(spark, data_dir, "api_articles"), _t(spark, data_dir, "feed_entries"))
    texts = news_sources.prepare_text(batch).withColumnRenamed("batch_text", "text")
    scored = score_sentiment(texts, "text", _sentiment_model(spark, model_path)).select("id", "origin", "title", "text", "source", "ts",
                                                   "sentiment_score", "sentiment_label")
    root = work_path(spark, "batch_scoring")
    write_table(scored, f"{root}/scored", "parquet")
    stored = spark.read.parquet(f"{root}/scored")
    write_table(sentiment.label_counts(stored, by=["origin"]), f"{root}/label_counts")
    return stored


GBT_PARAMS = {"max_depth": 6, "rounds": 100, "rate": 0.1}


def _gbt_inputs(spark, data_dir):
    data = build_training_set_job(spark, data_dir)
    cols = features.feature_columns(data)
    labelled = forecast.next_step_label(data.select("ticker", "ts", "split", *cols))
    return data, cols, labelled


def _fit_gbt(spark, data_dir):
    data, cols, labelled = _gbt_inputs(spark, data_dir)
    labelled = _persist(spark, labelled, "gbt_rows")
    model = fit_gbt(labelled.filter(F.col("split") == "train"), cols, **GBT_PARAMS)
    return data, cols, labelled, model


def _gbt_test(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """The training set and the test predictions of the trees fitted on it."""
    data, cols, labelled, model = _fit_gbt(spark, data_dir)
    root = work_path(spark, "gbt")
    model.write().overwrite().save(f"{root}/model")
    write_table(errors_by_round(model, labelled.filter(F.col("split") == "val")), f"{root}/validation")
    test = predict(model, labelled.filter(F.col("split") == "test")).select(
        "ticker", "ts", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    test = _persist(spark, test, "gbt_test")
    metrics = forecast.forecast_metrics(test).withColumn("model", F.lit("gbt"))
    write_table(metrics, f"{root}/metrics")
    record_runs(metrics.select("ticker", "model", "rmse", "mae", "directional_accuracy", "mape"), f"{root}/runs",
                {"gbt": {k: str(v) for k, v in GBT_PARAMS.items()}})
    return data, test


def train_gbt_forecaster_job(spark, data_dir):
    return _gbt_test(spark, data_dir)[1]


def compare_to_baselines_job(spark, data_dir):
    """The trees and the baselines share one training set."""
    data, test = _gbt_test(spark, data_dir)
    candidates = forecast.forecast_metrics(test).withColumn("model", F.lit("gbt"))
    return forecast.compare_to_baselines(candidates, forecast.evaluate_baselines(data))


def forecast_recursive_job(spark, data_dir, horizon: int = 7):
    data, cols, _, model = _fit_gbt(spark, data_dir)
    latest = data.groupBy("ticker").agg(F.max_by(F.struct(*cols), "ts").alias("r")).select("ticker", "r.*")
    return forecast_recursive(model, latest, cols, horizon).select(
        "ticker", F.col("step").cast("int").alias("step"), "prediction")


def forecast_arima_job(spark, data_dir):
    daily = daily_series_of(spark, data_dir)
    split = prep.time_split(daily.select("ticker", "ts", "close")).select("ticker", "ts", "split", "close")
    return forecast_arima(split)


def forecast_sequence_job(spark, data_dir, seq_len: int = 21, horizon: int = 7):
    """Forecasts from each ticker's newest ``seq_len`` feature rows, sentiment
    included: step 1 is the close after the newest known one."""
    inputs = ["sentiment_score", *indicators.FULL.columns()]
    feats = _persist(spark, features.sentiment_features(_daily(spark, data_dir), _facts(spark, data_dir)), "features")
    split = prep.time_split(feats.select("ticker", "ts")).select("ticker", "ts", "split")
    vectors = forecast.assemble_features(feats, inputs)
    windows = _persist(spark, forecast.sequence_windows(vectors.join(split, ["ticker", "ts"]), seq_len), "sequence_windows")
    n_features = 1 + len(inputs)
    model = fit_sequence_model(windows.filter(F.col("split") == "train"), seq_len, n_features)
    return forecast_sequence(forecast.latest_windows(vectors, seq_len), model, horizon)


def walk_forward_validation_job(spark, data_dir, path: str | None = None):
    """Next closes predicted month by month from the past alone.  Error figures by
    month and ticker (``accuracy``) and the months whose model points the right way
    too seldom (``retrain``) are stored under ``path`` (default: a new folder)."""
    root = path or work_path(spark, "walk_forward")
    feats = _persist(spark, features.sentiment_features(_daily(spark, data_dir), _facts(spark, data_dir)), "features")
    write_table(walk_forward.walk_forward(feats), f"{root}/predictions")
    predictions = spark.read.parquet(f"{root}/predictions")
    write_table(walk_forward.monthly_accuracy(predictions), f"{root}/accuracy")
    write_table(walk_forward.months_to_retrain(spark.read.parquet(f"{root}/accuracy")), f"{root}/retrain")
    return predictions


def read_news_files_job(spark, data_dir):
    """Writes the normalised news messages in every kind of news file and reads them back."""
    news = normalize_news_messages_job(spark, data_dir)
    news = news.withColumn("timestamp", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).drop("ts", "arrival_ts")
    paths = news_sources.write_news_files(news, work_path(spark, "news_files"))
    return reduce(DataFrame.unionByName, [
        news_sources.read_news_files(spark, path).select(*news.columns, F.lit(kind).alias("file_kind"))
        for kind, path in paths.items()])
