"""Writing tables: features, scored news, splits, run records and dated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.sources.tables import SPLIT_CSV, SPLITS, path_exists

FORMATS = ("parquet", "csv", "json")


def write_table(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, CSV with a header, or JSON Lines."""
    if format not in FORMATS:
        raise ValueError(f"unsupported format {format!r}")
    w = df.write.mode(mode)
    if format == "csv":
        w = w.option("header", True)
    w.format(format).save(path)
    return path


def write_splits(df: DataFrame, path: str, format: str = "parquet") -> str:
    """One data set per split (``split=train`` ...), those without rows included,
    or a single one when ``df`` has no ``split`` column."""
    options = SPLIT_CSV if format == "csv" else {}
    if "split" not in df.columns:
        df.write.mode("overwrite").options(**options).format(format).save(path)
        return path
    df.write.mode("overwrite").options(**options).partitionBy("split").format(format).save(path)
    for name in SPLITS:
        if not path_exists(df.sparkSession, f"{path}/split={name}"):
            empty = df.sparkSession.createDataFrame([], df.drop("split").schema)
            empty.write.options(**options).format(format).save(f"{path}/split={name}")
    return path


def write_dated(df: DataFrame, path: str, partition: str = "run_date") -> str:
    """Write under ``partition=<value>`` folders, replacing only the partitions
    present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    return path


RUN_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("directional_accuracy", T.DoubleType()), T.StructField("mape", T.DoubleType()),
    T.StructField("is_baseline", T.BooleanType())])

BASELINE_MODELS = ("naive", "ma_7")


def run_records(metrics: DataFrame, hyperparameters: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """One run record per (ticker, model): a parameter map with the model, the
    symbol and, for non-baselines, the model's hyperparameters as strings; the
    four metrics; and whether the model is a baseline."""
    hyper = hyperparameters or {}
    params = F.map_concat(F.create_map(F.lit("model"), F.col("model"), F.lit("symbol"), F.col("ticker")),
                          F.coalesce(_hyper_map(hyper), F.create_map().cast("map<string,string>")))
    return metrics.select("ticker", "model", params.alias("params"), "rmse", "mae", "directional_accuracy", "mape",
                          F.col("model").isin(*BASELINE_MODELS).alias("is_baseline"))


def _hyper_map(hyper: dict[str, dict[str, str]]):
    out = F.lit(None).cast("map<string,string>")
    for model, params in hyper.items():
        if model in BASELINE_MODELS or not params:
            continue
        m = F.create_map(*[F.lit(str(x)) for kv in params.items() for x in kv])
        out = F.when(F.col("model") == model, m).otherwise(out)
    return out


def record_runs(metrics: DataFrame, path: str, hyperparameters: dict[str, dict[str, str]] | None = None) -> str:
    """Append run records to the runs table at ``path``."""
    run_records(metrics, hyperparameters).write.mode("append").parquet(path)
    return path
