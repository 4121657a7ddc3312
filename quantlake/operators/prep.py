"""Data preparation per series: missing values, profiles, outliers, splits, scaling.

Per-series statistics are ``groupBy`` aggregates with map-side combining, so
they are never one task per series; fitted bounds and scalers are small tables
(one row per series and column) joined back on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.operators import series as S
from quantlake.sources.bars import OHLCV

QUARTILES = [0.25, 0.5, 0.75]


def _long(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """(keys..., column, value) with one row per input row and column."""
    return df.unpivot(list(keys), list(cols), "column", "value")


def drop_sparse_rows(df: DataFrame, threshold: float = 0.3, cols: Sequence[str] = ("ts", *OHLCV)) -> DataFrame:
    """Keep rows with at least ``int((1 - threshold) * len(cols))`` non-null cells
    among ``cols``; key columns are not counted unless listed."""
    need = int((1 - threshold) * len(cols))
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    return df.filter(present >= need)


def fill_missing(df: DataFrame, cols: Sequence[str] = OHLCV, strategy: str = "ffill", keys=("ticker",),
                 order=("ts",), block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Fill NULLs of each column per series: ``ffill`` carries the last earlier
    value forward, then leading NULLs take the first later value; ``bfill``
    does it the other way round; ``drop`` removes rows with a NULL first.
    A column NULL on all of a series' rows stays NULL."""
    keys = list(keys)
    if strategy == "drop":
        return df.dropna(subset=list(cols))
    if strategy == "interpolate":
        return interpolate_missing(df, cols, keys, order, block_rows)
    if strategy not in ("ffill", "bfill"):
        raise ValueError(f"unknown fill strategy {strategy!r}")
    x = S.layout(df, keys, order, block_rows=block_rows)
    x = S.carry(x, keys, last_before={f"_f_{c}": c for c in cols}, first_after={f"_b_{c}": c for c in cols})
    for c in cols:
        first, second = (f"_f_{c}", f"_b_{c}") if strategy == "ffill" else (f"_b_{c}", f"_f_{c}")
        x = x.withColumn(c, F.coalesce(F.col(c), F.col(f"{first}.value"), F.col(f"{second}.value")))
    return S.owned(x).select(*df.columns)


def interpolate_missing(df: DataFrame, cols: Sequence[str] = OHLCV, keys=("ticker",), order=("ts",),
                        block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Linear interpolation by row position (not time) between the nearest
    non-null neighbours; leading NULLs take the first value, trailing the last."""
    keys = list(keys)
    x = S.layout(df, keys, order, block_rows=block_rows)
    x = S.carry(x, keys, last_before={f"_p_{c}": c for c in cols}, first_after={f"_n_{c}": c for c in cols})
    for c in cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        p0, v0, p1, v1 = p["pos"], p["value"], n["pos"], n["value"]
        between = v0 + (v1 - v0) * (F.col(S.POS) - p0) / (p1 - p0)
        x = x.withColumn(c, F.coalesce(F.col(c), F.when(p.isNotNull() & n.isNotNull(), between), v0, v1))
    return S.owned(x).select(*df.columns)


def profile_columns(df: DataFrame, cols: Sequence[str] = OHLCV, keys=("ticker",)) -> DataFrame:
    """Per series and column over the non-null values: n, mean, sample std,
    min, interpolated quartiles, max, bias-corrected skew and the NULL count."""
    keys = list(keys)
    long = _long(df, keys, cols)
    v = F.col("value")
    agg = long.groupBy(*keys, "column").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.skewness(v).alias("_g1"), F.count_if(v.isNull()).alias("null_count"))
    agg = agg.join(S.exact_quantiles(long, [*keys, "column"], "value", QUARTILES), [*keys, "column"], "left")
    n = F.col("n").cast("double")
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("min") == F.col("max"), F.lit(0.0))
            .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    return agg.select(*keys, "column", "n", "mean", "std", "min",
                      *[F.col("_q")[i].alias(f"q{int(q * 100)}") for i, q in enumerate(QUARTILES)],
                      "max", skew.alias("skew"), "null_count")


def approx_profile_columns(df: DataFrame, cols: Sequence[str] = OHLCV, keys=("ticker",),
                           accuracy: int = 10_000) -> DataFrame:
    """Quartiles with a bounded rank error (1/accuracy of n) for series too long
    for exact percentiles: each is a value of the series.  n, min, max exact."""
    keys = list(keys)
    long = _long(df, keys, cols)
    v = F.col("value")
    agg = long.groupBy(*keys, "column").agg(
        F.count(v).alias("n"), F.min(v).alias("min"),
        F.percentile_approx(v, [float(q) for q in QUARTILES], accuracy).alias("_q"), F.max(v).alias("max"))
    return agg.filter(F.col("n") > 0).select(*keys, "column", "n", "min", F.col("_q")[0].alias("q25"),
                                             F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = OHLCV, keys=("ticker",)) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` per series, over
    rows where both are present; NULL with under 2 rows or a constant column."""
    keys = list(keys)
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            corr = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr"),
                                 F.count_if(both).alias("n_pairs")))
    wide = df.groupBy(*keys).agg(F.array(*aggs).alias("_pairs"))
    return wide.select(*keys, F.inline("_pairs"))


def histogram(df: DataFrame, cols: Sequence[str] = OHLCV, bins: int = 50, keys=("ticker",)) -> DataFrame:
    """Equal-width bins per series and column between its min and max, last bin
    closed, empty bins included; one bin holding every value when min = max."""
    keys = list(keys)
    long = _long(df, keys, cols).filter(F.col("value").isNotNull())
    bounds = long.groupBy(*keys, "column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    x = long.join(bounds, [*keys, "column"])
    width = F.col("hi") - F.col("lo")
    b = F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width), F.lit(bins - 1))
               ).otherwise(F.lit(0)).cast("int")
    counts = x.groupBy(*keys, "column", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "column", "lo", "hi", F.explode(F.sequence(
        F.lit(0), F.when(F.col("hi") > F.col("lo"), F.lit(bins - 1)).otherwise(F.lit(0)))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    spread = F.col("hi") > F.col("lo")
    return (grid.join(counts, [*keys, "column", "bin"], "left")
            .select(*keys, "column", "bin",
                    F.when(spread, F.col("lo") + F.col("bin") * step).otherwise(F.col("lo")).alias("lower"),
                    F.when(spread, F.col("lo") + (F.col("bin") + 1) * step).otherwise(F.col("hi")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _clamp(c: str, lo: str, hi: str) -> F.Column:
    """Limit ``c`` to [lo, hi]; NULL stays NULL and NULL bounds leave it alone."""
    v = F.col(c)
    v = F.when(F.col(lo).isNotNull() & (v < F.col(lo)), F.col(lo)).otherwise(v)
    return F.when(F.col(hi).isNotNull() & (v > F.col(hi)), F.col(hi)).otherwise(v)


def iqr_bounds(df: DataFrame, cols: Sequence[str] = OHLCV, k: float = 1.5, keys=("ticker",)) -> DataFrame:
    """Fences q1 - k*IQR and q3 + k*IQR per series and column, one row per series."""
    keys = list(keys)
    quartiles = S.exact_quantiles(_long(df, keys, cols), [*keys, "column"], "value", [0.25, 0.75])
    q = quartiles.groupBy(*keys).agg(*[
        F.max_by("_q", F.when(F.col("column") == c, F.lit(1))).alias(f"_q_{c}") for c in cols])
    out = []
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        out += [(q1 - k * (q3 - q1)).alias(f"_lo_{c}"), (q3 + k * (q3 - q1)).alias(f"_hi_{c}")]
    return q.select(*keys, *out)


def zscore_bounds(df: DataFrame, cols: Sequence[str] = OHLCV, z: float = 3.0, keys=("ticker",)) -> DataFrame:
    """Bounds mean -+ z * sample std per series and column; none when std is 0 or NULL."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}")]
    s = df.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        m, sd = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        ok = sd.isNotNull() & (sd != 0)
        out += [F.when(ok, m - z * sd).alias(f"_lo_{c}"), F.when(ok, m + z * sd).alias(f"_hi_{c}")]
    return s.select(*keys, *out)


def apply_bounds(df: DataFrame, bounds: DataFrame, cols: Sequence[str] = OHLCV, keys=("ticker",)) -> DataFrame:
    x = df.join(bounds, list(keys), "left")
    for c in cols:
        x = x.withColumn(c, _clamp(c, f"_lo_{c}", f"_hi_{c}"))
    return x.select(*df.columns)


def clip_outliers_iqr(df: DataFrame, cols: Sequence[str] = OHLCV, k: float = 1.5, keys=("ticker",),
                      fit_on: DataFrame | None = None) -> DataFrame:
    """Clip each column per series to its interquartile fences; no row removed.
    Fences are fitted on ``fit_on`` (default: ``df`` itself)."""
    return apply_bounds(df, iqr_bounds(fit_on if fit_on is not None else df, cols, k, keys), cols, keys)


def clip_outliers_zscore(df: DataFrame, cols: Sequence[str] = OHLCV, z: float = 3.0, keys=("ticker",),
                         fit_on: DataFrame | None = None) -> DataFrame:
    """Clip each column per series to mean -+ z sample deviations; constant
    columns are left alone."""
    return apply_bounds(df, zscore_bounds(fit_on if fit_on is not None else df, cols, z, keys), cols, keys)


def time_split(df: DataFrame, train: float = 0.7, val: float = 0.15, keys=("ticker",), order=("ts",),
               block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """Chronological split per series: 0-based position ``pos`` below
    floor(n*train) is train, below floor(n*(train+val)) val, the rest test.
    Products are taken in DOUBLE, as in Python."""
    keys = list(keys)
    x = S.layout(df, keys, order, block_rows=block_rows)
    x = x.withColumn("pos", F.col(S.POS)).withColumn("_n", F.col(S.N_SERIES))
    x = S.owned(x)
    n = F.col("_n").cast("double")
    split = (F.when(F.col("pos") < F.floor(n * F.lit(float(train))), F.lit("train"))
             .when(F.col("pos") < F.floor(n * F.lit(float(train + val))), F.lit("val"))
             .otherwise(F.lit("test")))
    return x.withColumn("split", split).drop("_n")


def split_sizes(split_df: DataFrame, keys=("ticker",)) -> DataFrame:
    """Rows per series and split."""
    return split_df.groupBy(*keys).agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}")
                                         for s in ("train", "val", "test")])


SCALER_KINDS = ("minmax", "standard", "robust")


def fit_scaler(split_df: DataFrame, cols: Sequence[str] = OHLCV, kind: str = "minmax", fit_on: str = "train",
               keys=("ticker",)) -> DataFrame:
    """Scaling parameters per series and column as a long table
    (keys, column, kind, center, scale): min and range, mean and population
    std, or median and IQR.  A scale of 0 becomes 1."""
    if kind not in SCALER_KINDS:
        raise ValueError(f"unknown scaler kind {kind!r}")
    keys = list(keys)
    rows = split_df.filter(F.col("split") == "train") if fit_on == "train" else split_df
    long = _long(rows, keys, cols)
    v = F.col("value")
    if kind == "minmax":
        fitted = long.groupBy(*keys, "column").agg(F.min(v).alias("center"), (F.max(v) - F.min(v)).alias("scale"))
    elif kind == "standard":
        fitted = long.groupBy(*keys, "column").agg(F.avg(v).alias("center"), F.stddev_pop(v).alias("scale"))
    else:
        q, groups = F.col("_q"), [*keys, "column"]
        quartiles = S.exact_quantiles(long, groups, "value", [0.25, 0.5, 0.75])
        fitted = (long.select(*groups).distinct().join(quartiles, groups, "left")
                  .select(*groups, q[1].alias("center"), (q[2] - q[0]).alias("scale")))
    return fitted.select(*keys, "column", F.lit(kind).alias("kind"), "center",
                         F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")).alias("scale"))


def apply_scaler(df: DataFrame, params: DataFrame, cols: Sequence[str] = OHLCV, inverse: bool = False,
                 keys=("ticker",)) -> DataFrame:
    """``(x - center) / scale`` per series and column, or ``x * scale + center``
    when ``inverse``.  Other columns are unchanged."""
    keys = list(keys)
    wide = params.groupBy(*keys).agg(*[
        F.max_by(F.struct("center", "scale"), F.when(F.col("column") == c, F.lit(1))).alias(f"_p_{c}")
        for c in cols])
    x = df.join(wide, keys, "left")
    for c in cols:
        ce, sc = F.col(f"_p_{c}.center"), F.col(f"_p_{c}.scale")
        x = x.withColumn(c, F.col(c) * sc + ce if inverse else (F.col(c) - ce) / sc)
    return x.select(*df.columns)


def require_history(df: DataFrame, min_rows: int = 50, keys=("ticker",)) -> DataFrame:
    """Rows per series and whether it reaches ``min_rows``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("kept", F.col("n_rows") >= min_rows))


def long_enough(df: DataFrame, min_rows: int, keys=("ticker",)) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of series with at least ``min_rows`` rows and
    the list of series set aside (keys, n_rows)."""
    counts = require_history(df, min_rows, keys)
    kept = df.join(counts.filter("kept").select(*keys), list(keys), "left_semi")
    return kept, counts.filter(~F.col("kept")).drop("kept")
