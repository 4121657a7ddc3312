"""Running a stream to the end of its available input and writing batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now with ``handle(batch, batch_id)`` and
    stop; progress is kept in ``checkpoint``, so a later run resumes there."""
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch=<id>`` (and any extra partition
    columns), replacing only those partitions: a replayed batch overwrites its
    own earlier output instead of adding to it."""
    parts = [*(extra_partitions or []), "batch"]
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches written under ``path`` so far, or None before the first."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key (update-mode output merged)."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))
