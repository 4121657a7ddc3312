"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.sources.schemas import TABLES

BATCH_BYTES = 16 << 30
SPLITS = ("train", "val", "test")
SPLIT_CSV = {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, without the declared columns that the files lack and
    that would otherwise read as NULL."""
    present = set(spark.read.parquet(table_path(data_dir, name)).columns)
    table = read_table(spark, data_dir, name)
    return table.select(*[c for c in table.columns if c in present])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system behind it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, in whichever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.  A table
    stored as one file is streamed from its folder with a file-name filter.  A
    backlog is worked off in batches of about ``batch_bytes`` of files."""
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def decode_messages(raw: DataFrame, schema, body: str = "body") -> DataFrame:
    """JSON message bodies to typed rows; bodies that are not valid JSON objects
    are dropped.  Works on a batch or a stream."""
    parsed = F.from_json(F.col(body), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    x = raw.withColumn("_m", parsed)
    valid = F.col(body).isNotNull() & F.expr(f"try_parse_json({body}) IS NOT NULL")
    return x.filter(valid).select(*[c for c in raw.columns if c != body], "_m.*")


def read_splits(spark: SparkSession, path: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """The saved train, val and test rows (of ``tickers``, if given), as saved by
    ``write_splits`` in the folder ``parquet`` or ``csv`` of ``path``.  Parquet is
    preferred; a format that lacks a split isn't read."""
    for kind in ("parquet", "csv"):
        folder = f"{path}/{kind}"
        if not all(path_exists(spark, f"{folder}/split={name}") for name in SPLITS):
            continue
        if kind == "parquet":
            rows = spark.read.parquet(folder)
        else:
            names = spark.read.option("header", True).csv(folder).drop("split").columns
            types = {"ticker": "string", "ts": "timestamp"}
            schema = ", ".join(f"`{name}` {types.get(name, 'double')}" for name in names)
            rows = spark.read.schema(f"{schema}, split string").options(**SPLIT_CSV).csv(folder)
        rows = rows.select("ticker", "ts", "split", *[c for c in rows.columns if c not in ("ticker", "ts", "split")])
        return rows if tickers is None else rows.filter(F.col("ticker").isin(list(tickers)))
    raise FileNotFoundError(f"{path} does not hold the splits {', '.join(SPLITS)} in one format")
