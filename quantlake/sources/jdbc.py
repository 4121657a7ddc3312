"""Reading bar or sentiment series from a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_series(spark: SparkSession, url: str, table: str, tickers: Sequence[str] | None = None,
                     symbol_ids: Sequence[int] | None = None, time_column: str = "ts",
                     properties: dict | None = None, partition_column: str | None = None,
                     lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                     limit: int | None = None) -> DataFrame:
    """Rows of ``table`` for the chosen tickers or symbol ids, in time order.

    The ticker and id filters are pushed into the database query.  Give
    ``partition_column`` with bounds and ``num_partitions`` to read in parallel
    ranges.  ``limit`` keeps the oldest rows of each series, which reproduces a
    capped read on request; by default every row is read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    df = reader.load()
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    if symbol_ids is not None:
        df = df.filter(F.col("symbol_id").isin(list(symbol_ids)))
    key = "ticker" if "ticker" in df.columns else "symbol_id"
    if limit is not None:
        from pyspark.sql import Window
        w = Window.partitionBy(key).orderBy(time_column)
        df = df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit).drop("_n")
    return df.orderBy(key, time_column)
